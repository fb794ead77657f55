"""Exact rank-based scores without a global sort into one task.

``score = 1 + floor(k * (rows with a strictly smaller value) / n)`` only changes
at ``k - 1`` thresholds.  We build the histogram of distinct values (an
aggregate), range-partition it, and get each value's count of strictly smaller
values from per-partition offsets plus a running sum inside the partition.  The
``k - 1`` thresholds per score reach the driver; the scores themselves are a
plain projection of the input.  Work is spread over all partitions however
many rows share one value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def score_thresholds(df: DataFrame, values: Mapping[str, Column], buckets: int = 5, parts: int | None = None) -> dict[str, list]:
    """Per named value: the smallest value reaching each score 2..buckets (None if none does)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    names = list(values)
    if parts is None:
        parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200") or 200))
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("m"), values[n].alias("v")) for i, n in enumerate(names)])).alias("r")
    ).select("r.*").filter(F.col("v").isNotNull())
    hist = long.groupBy("m", "v").agg(F.count(F.lit(1)).alias("c"))
    ranged = hist.repartitionByRange(parts, "m", "v").withColumn("b", F.spark_partition_id()).checkpoint()
    per_bucket = ranged.groupBy("m", "b").agg(F.sum("c").alias("bc"))
    wb = Window.partitionBy("m").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("off", F.coalesce(F.sum("bc").over(wb), F.lit(0))).withColumn(
        "n", F.sum("bc").over(Window.partitionBy("m"))
    )
    wv = Window.partitionBy("m", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    smaller = (
        ranged.withColumn("within", F.coalesce(F.sum("c").over(wv), F.lit(0)))
        .join(offsets.select("m", "b", "off", "n"), ["m", "b"])
        .withColumn("smaller", F.col("off") + F.col("within"))
    )
    aggs = [
        F.min(F.when(F.col("smaller") * buckets >= F.col("n") * k, F.col("v"))).alias(f"t{k}")
        for k in range(1, buckets)
    ]
    rows = {r["m"]: r for r in smaller.groupBy("m").agg(*aggs).collect()}
    out = {}
    for i, n in enumerate(names):
        r = rows.get(i)
        out[n] = [r[f"t{k}"] if r is not None else None for k in range(1, buckets)]
    return out


def score_by_quintile(df: DataFrame, values: Mapping[str, Column], buckets: int = 5) -> DataFrame:
    """Add one score column per named value: 1 + floor(buckets * smaller / n), in 1..buckets.

    Rows with a null value get a null score.
    """
    base = df.checkpoint()
    thresholds = score_thresholds(base, values, buckets)
    cols = {}
    for name, expr in values.items():
        score = F.lit(1)
        for t in thresholds[name]:
            if t is not None:
                score = score + F.when(expr >= F.lit(t), 1).otherwise(0)
        cols[name] = F.when(expr.isNotNull(), score).cast("int")
    return base.withColumns(cols)
