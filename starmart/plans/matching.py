"""Customer ids that are probably one party although their names are spelt differently.

Names at most two edits apart agree once up to two characters are deleted from each.  So
every name is filed under what remains of it after two deletions, and only names that meet
there are compared.  A common ending such as "Partners" brings nobody together, which
matters in a city that holds a large share of all customers.  The number of such remainders
grows with the square of a name's length; long names are filed under thirds instead, one of
which two edits must leave whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import spread

MAX_EDITS = 2
# Names of more characters than this are filed under their thirds.
LONG_NAME = 40

# What remains of a name after deleting two characters; deleting the spaces put behind it counts for none.
_REMAINDERS = """
    flatten(transform(sequence(1, length(name) + 1), i ->
        transform(sequence(i + 1, length(name) + 2), j ->
            xxhash64(block, rtrim(concat(
                substr(name || '  ', 1, i - 1), substr(name || '  ', i + 1, j - i - 1), substr(name || '  ', j + 1)))))))
"""
# Thirds of a name, and in a name of up to two characters more, every place where such a third may lie.
_THIRDS = """
    transform(sequence(0, 2), i -> xxhash64(block, length(name), i,
        substr(name, length(name) * i div 3 + 1, length(name) * (i + 1) div 3 - length(name) * i div 3)))
"""
_PLACES_OF_THIRDS = """
    flatten(flatten(transform(sequence(length(name) - 2, length(name)), n -> transform(sequence(0, 2), i ->
        transform(sequence(-2, 2), shift -> xxhash64(block, n, i,
            substr(name, greatest(n * i div 3 + 1 + shift, 1), n * (i + 1) div 3 - n * i div 3)))))))
"""


def comparable_name(name: Column) -> Column:
    """The name in lower case, without outer spaces and with runs of spaces as one."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def _members(customers: DataFrame) -> DataFrame:
    """(customer_id, name, block, place): each name in its city and under its phone number."""
    city = F.lower(F.trim("city"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    blocks = F.array(
        F.when(city != "", F.concat(F.lit("city "), city)),
        F.when(F.length(digits) >= 7, F.concat(F.lit("phone "), F.right(digits, F.lit(7)))),
    )
    named = customers.filter("customer_id is not null and customer_name is not null")
    rows = named.select("customer_id", comparable_name(F.col("customer_name")).alias("name"), F.explode(blocks).alias("block"))
    return rows.filter("block is not null").distinct().withColumn("place", F.xxhash64("block", "name"))


def _meeting(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places filed under one key on both sides."""
    # Each side holds hundreds of keys per name, which Spark's estimate of its size leaves out: no broadcast.
    met = left.alias("a").join(right.alias("b").hint("merge"), F.expr("a.key = b.key and a.place != b.place"))
    return met.select(F.least("a.place", "b.place").alias("place_a"), F.greatest("a.place", "b.place").alias("place_b"))


def fuzzy_matches(customers: DataFrame) -> DataFrame:
    """Pairs of customer ids with names at most two edits apart in one city or under one phone number.

    Returns (id_a, id_b, name_distance), ``id_a`` first in text order, with the least distance
    among their records.  Every such pair is found.  Phones compare by their last seven
    digits.  Records without an id or a name, and blank cities, match nothing.
    """
    members = _members(customers)
    names = spread(members.select("name", "block", "place").distinct(), "place")
    short = names.filter(F.length("name") <= LONG_NAME + MAX_EDITS).select("place", F.explode(F.expr(_REMAINDERS)).alias("key"))
    long = names.filter(F.length("name") > LONG_NAME)
    thirds = long.select("place", F.explode(F.expr(_THIRDS)).alias("key"))
    probes = long.select("place", F.explode(F.expr(_PLACES_OF_THIRDS)).alias("key"))
    shared = members.groupBy("place").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    candidates = (
        _meeting(short, short).unionByName(_meeting(thirds, probes)).distinct()
        .unionByName(shared.select(F.col("place").alias("place_a"), F.col("place").alias("place_b")))
    )
    a, b = (members.select(*[F.col(c).alias(f"{c}_{side}") for c in members.columns]) for side in "ab")
    distance = F.levenshtein("name_a", "name_b", MAX_EDITS)
    pairs = (
        candidates.join(a, "place_a").join(b, "place_b")
        .filter("block_a = block_b and customer_id_a != customer_id_b")
        .withColumn("distance", distance).filter("distance >= 0")
    )
    return pairs.groupBy(
        F.least("customer_id_a", "customer_id_b").alias("id_a"), F.greatest("customer_id_a", "customer_id_b").alias("id_b")
    ).agg(F.min("distance").cast("int").alias("name_distance"))
