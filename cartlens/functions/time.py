"""Timestamp parsing and arithmetic, independent of the session time zone.

Text is validated with a pattern first and then cast with ``try_cast``, so bad
values become null under ANSI mode too instead of failing the query. Every
parsed text is normalised to an ISO instant with an explicit zone before the
cast, which keeps the result the same whatever ``spark.sql.session.timeZone``
is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time to the second, a space or T between them, an optional
# fraction, and an optional zone: UTC, Z or a numeric offset.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?) ?(UTC|Z|[+-]\d{2}(?::?\d{2})?)?\z"
)
# The same split by zone: UTC, Z or none (the common case), or an offset.
UTC_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?) ?(?:UTC|Z)?\z"
OFFSET_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?) ?([+-]\d{2})(?::?(\d{2}))?\z"

# The export sink's layout: 2024-03-01T10:00:00.000Z, fraction optional.
EXPORT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Event time text to an instant, or null when it is not a real ISO time.

    A missing zone means UTC; an offset may be ``+hh:mm``, ``+hhmm`` or
    ``+hh``. Impossible dates such as 30 February, other
    layouts such as ``MM/DD/YYYY`` and words all give null. The common form
    costs one match and one rewrite; the offset form is tried only after it.
    """
    text = _col(text)
    utc = F.regexp_replace(text, UTC_TIME_PATTERN, "$1T$2Z")
    minutes = F.regexp_extract(text, OFFSET_TIME_PATTERN, 4)
    offset = F.concat(
        F.regexp_replace(text, OFFSET_TIME_PATTERN, "$1T$2$3:"),
        F.when(minutes == F.lit(""), F.lit("00")).otherwise(minutes),
    )
    return F.when(text.rlike(UTC_TIME_PATTERN), utc.try_cast("timestamp")).when(
        text.rlike(OFFSET_TIME_PATTERN), offset.try_cast("timestamp")
    )


def parse_export_time(text: Column | str) -> Column:
    """Export timestamp text (``YYYY-MM-DDTHH:MM:SS.fffZ``) to an instant, else null."""
    text = _col(text)
    return F.when(text.rlike(EXPORT_TIME_PATTERN), text.try_cast("timestamp"))


def second_of_minute(ts: Column | str) -> Column:
    """Second of the minute (0 to 59) in UTC, fractions dropped."""
    return F.pmod(F.unix_seconds(_col(ts)), F.lit(60)).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, fractions kept, as a double."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros.cast("double") / F.lit(1_000_000.0)


def window_end(window_start: Column | str, size_seconds: int) -> Column:
    """End of a tumbling window that starts at ``window_start``."""
    return F.timestamp_micros(F.unix_micros(_col(window_start)) + F.lit(size_seconds * 1_000_000))


def window_start_of(ts: Column | str, size_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``."""
    size = size_seconds * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def utc_day(ts: Column | str) -> Column:
    """The UTC date of ``ts``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86_400)).cast("int"))
