"""Grouped summaries with exact, order-independent totals.

Money is summed as exact decimals (cents), so a total is the same whatever the
partitioning; means are an exact decimal sum divided once by the count, then
rounded half to even at two places.  Rows with a null group key are dropped and
a sum over only nulls is 0.  Aggregation is partial (map side) then final, so a
group holding a third of all rows costs one small buffer per task, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.numeric import MONEY, RATIO, exact_sum


@dataclass(frozen=True)
class Measure:
    """One output column of a summary.

    kind is one of ``count`` (non-null values), ``rows`` (all rows), ``money``
    (exact sum of a two-place amount, 0 when none), ``units`` (integer sum, 0
    when none), ``mean_money`` (mean of a two-place amount), ``mean_ratio``
    (mean of an arbitrary fraction) or ``distinct`` (exact distinct count).
    """

    name: str
    kind: str
    column: str | None = None


def money_total(c: Column | str, scale: T.DecimalType = MONEY) -> Column:
    """Exact sum of a two-place amount as a double, 0 when all are null."""
    return exact_sum(c, scale).cast("double") + F.lit(0.0)


def mean_round2(c: Column | str, scale: T.DecimalType = RATIO) -> Column:
    """Mean of non-null values rounded half to even at two places, from an exact sum."""
    c = F.col(c) if isinstance(c, str) else c
    total = F.sum(c.cast(scale)).cast("double")
    return F.rint(total * 100 / F.count(c)) / 100 + F.lit(0.0)


def measure_column(m: Measure) -> Column:
    if m.kind == "rows":
        out = F.count(F.lit(1))
    elif m.kind == "count":
        out = F.count(F.col(m.column))
    elif m.kind == "money":
        out = money_total(m.column)
    elif m.kind == "units":
        out = F.coalesce(F.sum(F.col(m.column)), F.lit(0)).cast("bigint")
    elif m.kind == "mean_money":
        out = mean_round2(m.column, MONEY)
    elif m.kind == "mean_ratio":
        out = mean_round2(m.column, RATIO)
    elif m.kind == "distinct":
        out = F.count_distinct(F.col(m.column))
    else:
        raise ValueError(f"unknown measure kind {m.kind!r}")
    return out.alias(m.name)


def summarize(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure], *, drop_null_keys: bool = True
) -> DataFrame:
    """Group ``df`` by ``keys`` and compute ``measures``; null keys dropped by default."""
    missing = [c for c in list(keys) + [m.column for m in measures if m.column] if c not in df.columns]
    if missing:
        raise ValueError(f"summary needs columns that are absent: {sorted(set(missing))}")
    if drop_null_keys and keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        df = df.filter(cond)
    return df.groupBy(*keys).agg(*[measure_column(m) for m in measures])


def sort_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order summary rows ascending by their keys (a range shuffle, done last)."""
    return df.orderBy(*[F.col(k).asc() for k in keys])
