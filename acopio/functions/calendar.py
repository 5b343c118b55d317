"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_TIME_PATTERN = r"\A(?!0000)[0-9]{12}[0-5][0-9]\z"


def month_start(date: Column | str) -> Column:
    """Truncate a date to the start of its month, a cheaper grouping key than the month label."""
    return F.trunc(date, "month")


def month_label(moment: Column | str) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return F.substring(F.to_date(moment).cast("string"), 1, 7)


def hour_start(moment: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = F.to_date(moment).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(moment))


def epoch_seconds(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return (moment - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_compact_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyyMMddHHmmss`` format, returning null if invalid."""
    spans = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))
    parts = [
        F.substring(text, start, length).try_cast("int") for start, length in spans
    ]
    return F.when(text.rlike(_COMPACT_TIME_PATTERN), F.try_make_timestamp_ntz(*parts))
