"""Numeric column helpers: two-place rounding, safe division and exact sums.

Money in the mart is a binary double rounded to cents the way a spreadsheet user
expects from ``x.round(2)``: scale by 100, round half to even, scale back.  Sums of
money are taken over exact decimals so a total never depends on the order in
which partitions are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact decimal used for money sums: 38 digits, two after the point.
MONEY = T.DecimalType(38, 2)
# Exact decimal used for sums and means of ratios such as discounts.
RATIO = T.DecimalType(38, 12)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round a double to two places: rint(x * 100) / 100, with -0.0 turned into 0.0."""
    return F.rint(_col(c) * 100) / 100 + F.lit(0.0)


def nan_to_null(c: Column | str) -> Column:
    """Treat a floating NaN as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator) / d)


def exact_sum(c: Column | str, scale_type: T.DecimalType = MONEY) -> Column:
    """Sum of a double column as an exact decimal, 0 when every value is null.

    The values are first taken to ``scale_type`` (cents for money), so the total
    is the same however the rows are partitioned or merged.  A value that the decimal
    type cannot hold, such as an amount of 1e40 from a broken cell, is left out; the
    rows themselves keep it.
    """
    return F.coalesce(F.sum(_col(c).try_cast(scale_type)), F.lit(0).cast(scale_type))


def decimal_round2(c: Column | str) -> Column:
    """Round an exact decimal half to even at two places and return a double."""
    return F.bround(_col(c), 2).cast("double") + F.lit(0.0)


def round_table(df: DataFrame) -> DataFrame:
    """Round every floating or decimal column of a table to two places; leave the others."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(round2(F.col(field.name)).alias(field.name))
        elif isinstance(field.dataType, T.DecimalType):
            cols.append(decimal_round2(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
