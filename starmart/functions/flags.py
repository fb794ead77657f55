"""Flag helpers for the catalogue activity switch and the discount threshold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active(c: Column | str = "is_active") -> Column:
    """True only when the flag's text, upper-cased, is exactly ``TRUE``.

    ``1``, ``yes``, `` TRUE`` and null are inactive; a boolean column works too,
    since its text form is ``true``/``false``.
    """
    return F.coalesce(F.upper(_col(c).cast("string")) == F.lit("TRUE"), F.lit(False))


def is_bad_flag_text(c: Column | str = "is_active") -> Column:
    """True for non-null flags that read as neither TRUE nor FALSE."""
    u = F.upper(_col(c).cast("string"))
    return _col(c).isNotNull() & ~u.isin("TRUE", "FALSE")


def high_discount(c: Column | str = "discount", threshold: float = 0.25) -> Column:
    """discount > threshold, false when the discount is missing."""
    return F.coalesce(_col(c) > F.lit(float(threshold)), F.lit(False))
