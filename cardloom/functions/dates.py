"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    unix_seconds,
    weekday,
    when,
)

MICROS_PER_HOUR = 3_600_000_000

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(instant: Column) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    day = utc_day(instant)
    return date_sub(day, weekday(day))
