"""Column expressions for review timestamps, which are wall-clock values without a time zone.

``to_timestamp``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_STANDARD_TIME = rf"\A{_DATE} \d\d:\d\d:\d\d\z"

_LOCAL_DATETIME = _DATE + r"(?:\z|[T ]\d\d(?::\d\d){0,2})"
_FRACTION_OF_SECOND = r"(?<=:\d\d:\d\d)[.,]\d+"
_UTC_OFFSET = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_ISO_TIME = rf"\A({_LOCAL_DATETIME})(?:{_FRACTION_OF_SECOND})?(?:{_UTC_OFFSET})?\z"


def parse_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``, or return null if invalid."""
    return F.when(text.rlike(_STANDARD_TIME), text.try_cast("timestamp_ntz"))


def time_text(time: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def format_date(time: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM-dd``."""
    return time.cast("date").cast("string")


def format_month(time: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.substring_index(format_date(time), "-", 2)


def standardize_time_text(text: Column) -> Column:
    """Normalize ISO timestamp strings to ``yyyy-MM-dd HH:mm:ss`` and pass other text through.

    The wall-clock time is preserved: fractional seconds and UTC offsets are dropped, never applied.
    """
    local_time = F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    return F.coalesce(local_time.cast("string"), text)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Count whole 24-hour periods from ``start`` to ``end``; ``datediff`` would count calendar days."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY)
