"""Decoding of the encoded time values the inspection feeds deliver.

The feeds carry change stamps as text ``yyyyMMddHHmmss.fffffffff`` (nine
fraction digits, no time zone) and business dates as ``yyyyMMdd``.  Bad values
must decode to NULL without failing the job, and the result must not depend
on the session time zone, so the decoders below first check the shape and
then parse straight into ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A change stamp: 14 digits of date and time, a dot, 9 fraction digits.
CHANGE_STAMP_SHAPE = r"^[0-9]{14}\.[0-9]{9}\z"
# Business dates are plain yyyyMMdd; 00000000 means "no date".
FEED_DATE_SHAPE = r"^[0-9]{8}\z"
FEED_DATETIME_PATTERN = "yyyyMMddHHmmss"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_date_sql(v: str) -> str:
    return f"substr({v}, 1, 4), '-', substr({v}, 5, 2), '-', substr({v}, 7, 2)"


def _iso_date(s: Column) -> tuple[Column, ...]:
    return F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"), F.substring(s, 7, 2)


def change_stamp(c) -> Column:
    """Parse a change stamp into TIMESTAMP_NTZ, truncated to microseconds.

    NULL when the text is NULL, not exactly 14 digits + '.' + 9 digits, or not
    a valid calendar date and time.  Never raises, even in ANSI mode.  The digits
    are put in ISO order and cast, which takes a fraction of the time of parsing by a pattern.
    """
    if isinstance(c, str):
        # One SQL expression instead of a tree of Column calls.
        v = "CAST(`" + c.replace("`", "``") + "` AS STRING)"
        shape = CHANGE_STAMP_SHAPE.replace("\\", "\\\\")
        parts = f"{_iso_date_sql(v)}, ' ', substr({v}, 9, 2), ':', substr({v}, 11, 2), ':', substr({v}, 13)"
        return F.expr(f"CASE WHEN {v} RLIKE '{shape}' THEN try_cast(concat({parts}) AS TIMESTAMP_NTZ) END")
    s = _as_col(c).cast("string")
    time = (F.lit(" "), F.substring(s, 9, 2), F.lit(":"), F.substring(s, 11, 2), F.lit(":"), F.substring(s, 13, 12))
    return F.when(s.rlike(CHANGE_STAMP_SHAPE), F.concat(*_iso_date(s), *time).try_cast("timestamp_ntz"))


def is_valid_change_stamp(c) -> Column:
    """True when the value decodes as a change stamp (NULL counts as invalid)."""
    return F.coalesce(change_stamp(c).isNotNull(), F.lit(False))


def feed_date(c) -> Column:
    """Parse a yyyyMMdd business date; '00000000', impossible dates and junk give NULL."""
    if isinstance(c, str):
        v = "CAST(`" + c.replace("`", "``") + "` AS STRING)"
        shape = FEED_DATE_SHAPE.replace("\\", "\\\\")
        return F.expr(f"CASE WHEN {v} RLIKE '{shape}' THEN try_cast(concat({_iso_date_sql(v)}) AS DATE) END")
    s = _as_col(c).cast("string")
    return F.when(s.rlike(FEED_DATE_SHAPE), F.concat(*_iso_date(s)).try_cast("date"))


def feed_datetime(date_col, time_col) -> Column:
    """Combine a yyyyMMdd date and an HHmmss time (left-padded, NULL = midnight)."""
    d = F.nullif(_as_col(date_col).cast("string"), F.lit("00000000"))
    t = F.lpad(F.coalesce(_as_col(time_col).cast("string"), F.lit("0")), 6, "0")
    s = F.concat(d, t)
    fmt = F.lit(FEED_DATETIME_PATTERN)
    ok = s.rlike(r"^[0-9]{14}$") & F.try_to_timestamp(s, fmt).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(s, fmt))


def ts_ntz(value: _dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on the session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: _dt.date | str) -> Column:
    """A DATE literal."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def stamp_text_before(c, day: _dt.date) -> Column:
    """True when the trimmed change stamp sorts before ``day`` as yyyyMMdd text.

    Used to cut a feed at a load boundary; NULL stamps never qualify.
    """
    return F.coalesce(F.trim(_as_col(c)) < F.lit(day.strftime("%Y%m%d")), F.lit(False))
