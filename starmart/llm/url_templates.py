"""URL filter: explicit rules first, then a tree of path templates learnt per host.

Paths of a host that differ only in a variable part (an id, a date, a title) are one
template.  Each value in a place of the tree is first judged by its labels: if its share
of good ones differs significantly from that of its place, it stays a branch of its own,
be it a word or a number, and however many values the place has.  All others are merged
into a wildcard, with what is below them.  A template is blocked if its purity, the share
of good labels smoothed towards its host's, is below one half.

Everything is DataFrame expressions.  Statistics are aggregated per host and template
before any join, so a host with a third of all pages stays a handful of rows.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.shared import stored

# Labels that the prior of the host (and of all hosts) weighs as much as.
SMOOTHING = 10.0
# Labels stand apart if a share of their own makes them so much likelier (as a natural
# logarithm; 2 is about two standard errors), and there are at least so many.
DIFFERENT = 2.0
MIN_LABELS = 3
MIN_PURITY = 0.5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct (rule, verdict) of the longest fitting rule, or null.

    A rule such as ``("block", "example.org/en/")`` fits its host and all subdomains
    when the path starts with the rule's path.
    """
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _log_likelihood(good: Column, n: Column) -> Column:
    """Of ``good`` among ``n`` labels, if each is good with the probability good / n."""
    term = lambda k: F.when(k > 0, k * F.ln(k / F.greatest(n, F.lit(1)))).otherwise(0.0)
    return term(good) + term(n - good)


def _stands_apart(n: Column, good: Column, all_n: Column, all_good: Column) -> Column:
    """Whether ``good`` of ``n`` labels differ significantly from the others of ``all_n``."""
    gain = _log_likelihood(good, n) + _log_likelihood(all_good - good, all_n - n) - _log_likelihood(all_good, all_n)
    return (n >= MIN_LABELS) & (gain > DIFFERENT)


def _generalised(paths: DataFrame, above: str, name_single: bool) -> DataFrame:
    """``paths`` with ``names``: their parts, variable ones as ``#`` (with a digit) or ``*``.

    A place is a host and the first parts of ``above``.  A value keeps its name if its
    labels stand apart or, with ``name_single``, if it is the only one of its place.
    """
    placed = paths.select("*", F.posexplode_outer("parts").alias("at", "part"))
    placed = placed.withColumn("place", F.slice(above, F.lit(1), F.coalesce("at", F.lit(0))))
    values = placed.filter("part is not null").groupBy("host", "place", "part").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    places = values.groupBy("host", "place").agg(
        F.count(F.lit(1)).alias("values"), F.min("part").alias("single"), F.sum("n").alias("all_n"), F.sum("good").alias("all_good")
    )
    apart = _stands_apart(*map(F.col, ("n", "good", "all_n", "all_good")))
    # Most values have too few labels to stand apart, so few are left of a large place.
    kept = values.filter(F.col("n") >= MIN_LABELS).join(places, ["host", "place"]).filter(apart).select("host", "place", "part")
    if name_single:
        kept = kept.union(places.filter("values = 1").select("host", "place", "single"))
    kept = kept.withColumn("kept", F.lit(True))
    name = F.when(F.col("kept"), F.col("part")).when(F.col("part").rlike("[0-9]"), "#").when(F.col("part").isNotNull(), "*")
    return (
        placed.join(kept, ["host", "place", "part"], "left")
        .groupBy("host", "parts")
        .agg(F.first("n").alias("n"), F.first("good").alias("good"), F.collect_list(F.struct("at", name.alias("name"))).alias("all"))
        .withColumn("names", F.array_compact(F.array_sort("all")["name"]))
        .drop("all")
    )


def learn_templates(pages: DataFrame) -> DataFrame:
    """(host, parts, template, purity) for every distinct path.

    ``pages`` has ``host``, ``parts`` and ``label`` (1 good, 0 bad, null unknown).  In a
    template, ``#`` is any value with a digit and ``*`` any other.
    """
    known, good = F.count("label"), F.coalesce(F.sum("label"), F.lit(0))
    paths = pages.groupBy("host", "parts").agg(known.alias("n"), good.alias("good"))
    # First by the exact parts above; then places with the same general parts above are one.
    general = stored(_generalised(paths, "parts", False).withColumnRenamed("names", "general"), "url-paths")
    named = _generalised(general, "general", True).withColumn("template", F.concat(F.lit("/"), F.array_join("names", "/")))
    named = stored(named.select("host", "parts", "template", "n", "good"), "url-templates")

    templates = named.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    everywhere = named.agg((F.coalesce(F.sum("good"), F.lit(0)) + SMOOTHING) / (F.coalesce(F.sum("n"), F.lit(0)) + SMOOTHING)).scalar()
    of_host = Window.partitionBy("host")
    host_share = (F.sum("good").over(of_host) + SMOOTHING * F.col("everywhere")) / (F.sum("n").over(of_host) + SMOOTHING)
    purity = (F.col("good") + SMOOTHING * F.col("host_share")) / (F.col("n") + SMOOTHING)
    judged = templates.withColumn("everywhere", everywhere).withColumn("host_share", host_share)
    return named.select("host", "parts", "template").join(judged.select("host", "template", purity.alias("purity")), ["host", "template"])


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id", url: str = "url", label: str = "label"
) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) per row.

    ``rule`` is the longest fitting rule and decides where there is one; else the
    template's purity does.  Null URLs and those without ``://`` have an empty host
    and path and share one template.  Without any labels everything is allowed that
    no rule blocks.  Repeated rows are judged alike; other columns are ignored.
    """
    known = F.when(F.col(label).isin(0, 1), F.col(label)).cast("int")
    split = pages.select(
        F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), known.alias("label")
    ).withColumn("parts", F.filter(F.split("path", "/"), lambda p: p != ""))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    learnt = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return (
        split.join(learn_templates(split), ["host", "parts"], "left")
        .withColumn("found", rule)
        .select(
            "page_id", "host", "path", F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", learnt).alias("verdict"), "template", "purity",
        )
    )
