"""Skew-aware left lookup join.

A fact table is enriched by left-joining it to dimension tables.  Two things make
the naive ``left.join(right, key, "left")`` wrong or slow at scale:

* Semantics.  Null keys must match null keys (the walk-in customer record joins
  the order lines without a customer), duplicate dimension keys multiply rows,
  and the result keeps the left columns first, then the right non-key columns.
  ``eqNullSafe`` keeps the join an equi-join, so Spark can still plan a hash or
  sort-merge join on it.
* Skew.  A single key (one very large account, or the null key) can hold a large
  share of the left rows.  In batch jobs adaptive execution sees that at run time
  and splits the key's rows over several tasks.  Streams are planned without such
  figures: for them, hot keys found in the history (:func:`find_hot_keys`) are
  spread over salt buckets, and only their dimension rows are copied into each.

Salting never changes the result: every left row still meets exactly the right
rows with an equal key.  Whether the join runs as a broadcast or a sort-merge join
is left to adaptive execution, which checks the dimension's real size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_lookup_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hot values of one key column and the number of salt buckets for each."""

    buckets: dict = field(default_factory=dict)
    null_buckets: int = 1

    def __bool__(self) -> bool:
        return bool(self.buckets) or self.null_buckets > 1


def _shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    value = conf.get("spark.sql.shuffle.partitions", "200") or "200"
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def _estimated_rows(df: DataFrame) -> int | None:
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        if stats.rowCount().isDefined():
            return int(str(stats.rowCount().get()))
        return int(str(stats.sizeInBytes())) // 64
    except Exception:
        return None


def sample_fraction(df: DataFrame, target_rows: int = 100_000_000, largest: float = 0.02, smallest: float = 1e-4) -> float:
    """Sampling fraction that yields about ``target_rows`` sampled rows, within [smallest, largest]."""
    rows = _estimated_rows(df)
    if not rows:
        return largest
    return max(smallest, min(largest, target_rows / rows))


def find_hot_keys(
    df: DataFrame,
    keys: list[str],
    *,
    fraction: float | None = None,
    min_share: float | None = None,
    seed: int = 17,
) -> dict[str, HotKeys]:
    """Estimate, from one sampled pass, which values of each key column are hot.

    The sample fraction defaults to about 10^8 rows' worth of the input (2% at
    most): enough to see every key above a few hundredths of a percent, while
    the pass reads only the key columns.

    A value is hot when its estimated share of rows exceeds ``min_share``
    (default: the smaller of 5% and one shuffle partition's fair share).  It gets
    ``ceil(share * shuffle_partitions)`` salt buckets, at least 2.  No more than
    ``1 / min_share`` values can be hot, which bounds what reaches the driver.
    """
    if not keys:
        return {}
    parts = _shuffle_partitions(df)
    if fraction is None:
        fraction = sample_fraction(df)
    if min_share is None:
        min_share = min(0.05, 1.0 / parts)
    max_keys = math.ceil(1 / min_share)
    sample = df.select(*[F.col(k) for k in keys]).sample(False, fraction, seed)
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    for i, k in enumerate(keys):
        aggs.append(F.count_if(F.col(k).isNull()).alias(f"nulls_{i}"))
        aggs.append(
            F.expr(f"approx_top_k(`{k}`, {max_keys}, {min(max_keys * 64, 1_000_000)})").alias(f"top_{i}")
        )
    row = sample.agg(*aggs).collect()[0]
    n = row["n"] or 0
    result: dict[str, HotKeys] = {}
    for i, k in enumerate(keys):
        if n == 0:
            result[k] = HotKeys()
            continue

        def buckets_for(count: int) -> int:
            share = count / n
            return max(2, math.ceil(share * parts))

        hot = {}
        for item in row[f"top_{i}"] or []:
            value, count = item[0], item[1]
            if value is not None and count / n > min_share:
                hot[value] = buckets_for(count)
        nulls = row[f"nulls_{i}"] or 0
        null_buckets = buckets_for(nulls) if nulls / n > min_share else 1
        result[k] = HotKeys(hot, null_buckets)
    return result


def _bucket_count(key: Column, hot: HotKeys) -> Column:
    expr = F.lit(1)
    if hot.buckets:
        pairs = []
        for value, n in hot.buckets.items():
            pairs += [F.lit(value), F.lit(int(n))]
        expr = F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(1))
    if hot.null_buckets > 1:
        expr = F.when(key.isNull(), F.lit(int(hot.null_buckets))).otherwise(expr)
    return expr


def _rename_clashes(left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: tuple[str, str]):
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if not clash:
        return left, right
    left = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    right = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return left, right


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    hot: HotKeys | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
    salt_by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``right`` onto ``left`` on ``key`` with null-safe equality.

    Output columns: all of ``left`` in order, then ``right`` without its key.
    Non-key columns present on both sides get ``suffixes``.  ``hot`` (from
    :func:`find_hot_keys`) turns on salting for the listed key values; the bucket is a
    hash of the columns ``salt_by`` (all left columns if none are named), so a task
    that runs again puts each row where it was.  Columns in ``within``, present on both
    sides, must be equal as well.
    """
    if key not in left.columns:
        raise ValueError(f"join key {key!r} is not a column of the left table")
    if key not in right.columns:
        raise ValueError(f"join key {key!r} is not a column of the right table")
    left, right = _rename_clashes(left, right, [key, *within], suffixes)
    right_cols = [c for c in right.columns if c != key and c not in within]
    r = right.withColumnsRenamed({key: "_lookup_key", **{c: f"_lookup_{c}" for c in within}})

    def same(a: DataFrame, b: DataFrame) -> Column:
        return reduce(lambda x, c: x & a[c].eqNullSafe(b[f"_lookup_{c}"]), within, a[key].eqNullSafe(b["_lookup_key"]))

    if not hot:
        joined = left.join(r, same(left, r), "left")
        return joined.select(*[left[c] for c in left.columns], *[r[c] for c in right_cols])

    lkey = F.col(key)
    spread = F.xxhash64(*[F.col(c) for c in salt_by or left.columns])
    salted_left = left.withColumn(SALT, F.pmod(spread, _bucket_count(lkey, hot)).cast("int"))
    # Right rows of a hot key are copied once per bucket; the rest keep salt 0.
    rkey = F.col("_lookup_key")
    salted_right = r.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), (_bucket_count(rkey, hot) - 1).cast("int")))
    )
    joined = salted_left.join(
        salted_right,
        same(salted_left, salted_right) & (salted_left[SALT] == salted_right[SALT]),
        "left",
    )
    return joined.select(
        *[salted_left[c] for c in left.columns], *[salted_right[c] for c in right_cols]
    )
