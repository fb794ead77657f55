"""Distinct buyers of any period, told from one small stored summary per order day.

A summary holds a few bitmaps of fixed size.  Each customer sets one bit, always the same:
three in four customers do so in the first bitmap, three in four of the others in the
second, and so on.  Summaries merge by OR, so repeated lines change nothing and no order of
merging matters.  The count comes from the bitmaps that are not yet crowded (Estan, Varghese
and Fisk, "Bitmap algorithms for counting active flows on high speed links", 2003).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.incremental import merge_keyed
from starmart.plans.lines import priced_lines

# Bits in one of Spark's aggregated bitmaps.
BITS = 32_768
# A bitmap with a larger share of its bits set is too crowded to count from.
CROWDED = 0.93


def daily_summaries(sales: DataFrame) -> DataFrame:
    """(order_day, level, bits) of the buyers of each day; lines without buyer or readable date are left out."""
    known = priced_lines(sales).filter("customer_id is not null and order_day is not null")
    code = known.select("order_day", F.xxhash64("customer_id").alias("h"))
    rest = F.shiftrightunsigned("h", 15)
    # The lowest set bit less one has as many bits set as the number has trailing zeros.
    zeros = F.bit_count(rest.bitwiseAND(-rest) - 1)
    flags = code.select("order_day", F.floor(zeros / 2).cast("int").alias("level"), F.pmod("h", F.lit(BITS)).alias("position"))
    return flags.distinct().groupBy("order_day", "level").agg(F.bitmap_construct_agg("position").alias("bits"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys, "level").agg(F.bitmap_or_agg("bits").alias("bits"))


def add_buyers(spark: SparkSession, store: str, sales: DataFrame, batch_id: int, *, buckets: int = 16) -> None:
    """Add the buyers of a batch of order lines to the stored summaries of their days."""

    def merge(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
        if current is not None:
            incoming = _merged(current.select("order_day", F.inline("bitmaps")).unionByName(incoming), "order_day")
        return incoming.groupBy("order_day").agg(F.collect_list(F.struct("level", "bits")).alias("bitmaps"))

    merge_keyed(spark, store, daily_summaries(sales), ["order_day"], merge, batch_id, buckets=buckets)


def month_periods(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """(period_start, period_end): every run of whole months from the month of ``first`` to that of ``last``."""
    months = F.sequence(F.trunc(F.lit(first), "month"), F.lit(last), F.expr("interval 1 month"))
    starts = spark.range(1).select(F.explode(months).alias("period_start"))
    ends = F.explode(F.sequence("period_start", F.lit(last), F.expr("interval 1 month")))
    return starts.select("period_start", ends.alias("m")).select("period_start", F.last_day("m").alias("period_end"))


def _parts(periods: DataFrame) -> DataFrame:
    """Each period cut into whole months and, at its ends, single days."""
    months = F.sequence(F.trunc("period_start", "month"), "period_end", F.expr("interval 1 month"))
    cut = periods.filter("period_start <= period_end").select("period_start", "period_end", F.explode(months).alias("m"))
    whole = (F.col("m") >= F.col("period_start")) & (F.last_day("m") <= F.col("period_end"))
    days = F.sequence(F.greatest("m", "period_start"), F.least(F.last_day("m"), "period_end"))
    return cut.select(
        "period_start", "period_end", whole.alias("is_month"), F.explode(F.when(whole, F.array("m")).otherwise(days)).alias("part")
    )


def distinct_buyers(spark: SparkSession, store: str, periods: DataFrame) -> DataFrame:
    """Estimated distinct buyers of each (period_start, period_end), both days included.

    Reads the stored summaries alone.  The standard error is below 1 %.
    """
    days = spark.read.parquet(store).select(F.col("order_day").alias("part"), F.inline("bitmaps"))
    months = _merged(days.withColumn("part", F.trunc("part", "month")), "part")
    stored = days.withColumn("is_month", F.lit(False)).unionByName(months.withColumn("is_month", F.lit(True)))
    keys = ["period_start", "period_end"]
    found = _merged(_parts(periods.distinct()).join(stored, ["is_month", "part"]), *keys)
    share = found.select(*keys, "level", (F.bitmap_count("bits") / BITS).alias("share"))
    levels = share.groupBy(*keys).agg(
        F.coalesce(F.max(F.when(F.col("share") > CROWDED, F.col("level") + 1)), F.lit(0)).alias("base"),
        F.array_sort(F.collect_list(F.struct("level", "share"))).alias("levels"),
    )
    counted = F.expr(f"aggregate(filter(levels, x -> x.level >= base), 0D, (n, x) -> n - {BITS} * ln(1 - x.share))")
    estimates = levels.select(*keys, F.round(counted * F.pow(F.lit(4.0), "base")).cast("long").alias("n"))
    return periods.join(estimates, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).alias("est_customers"))
