"""Date and calendar helpers.

Dates arrive as text.  Only ``yyyy-MM-dd`` with an optional `` HH:mm:ss`` part is
accepted; anything else (other layouts, impossible days, junk) becomes null.
Values are zone-less timestamps, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text: an ISO day, optionally followed by a space and a wall-clock time.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str | None = None) -> Column:
    """Text to TIMESTAMP_NTZ; null unless the text is an ISO day with optional time.

    With ``fmt`` (a Spark datetime pattern such as ``MM/dd/yyyy``), text in that
    layout is parsed instead; anything else is null.
    """
    c = _col(c)
    if fmt is not None:
        # Read as UTC, so that no clock change of the session's time zone moves a time.
        instant = F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit(f"{fmt} XXX"))
        start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_add("MICROSECOND", F.unix_micros(instant), start)
    return F.when(c.rlike(ISO_DAY_PATTERN), c.try_cast("timestamp_ntz"))


def is_bad_date_text(c: Column | str) -> Column:
    """True for non-null text that does not parse as an accepted date."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp(c).isNull()


def as_of_literal(as_of: dt.datetime | dt.date | str | None) -> Column:
    """A zone-less timestamp literal for a run's as-of instant (now when not given)."""
    if as_of is None:
        as_of = dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, dt.datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, dt.date):
        text = as_of.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def tenure_days(c: Column | str, as_of: Column | None = None) -> Column:
    """Whole days from ``c`` to ``as_of``, floored (a time 18 hours ahead gives -1).

    ``as_of`` defaults to the current instant, fixed when the plan is built.
    """
    if as_of is None:
        as_of = as_of_literal(None)
    micros = F.timestamp_diff("MICROSECOND", _col(c), as_of)
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def first_of_month(c: Column | str) -> Column:
    """The first day of the month of a timestamp or date, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def order_year(c: Column | str) -> Column:
    """Calendar year."""
    return F.year(_col(c))


def order_month(c: Column | str) -> Column:
    """Month, 1-12."""
    return F.month(_col(c))


def order_month_name(c: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(_col(c), "MMMM")


def order_quarter(c: Column | str) -> Column:
    """Calendar quarter, 1-4."""
    return F.quarter(_col(c))


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Year, month, English month name and quarter of a timestamp."""
    return {
        "order_year": order_year(c),
        "order_month": order_month(c),
        "order_month_name": order_month_name(c),
        "order_quarter": order_quarter(c),
    }
