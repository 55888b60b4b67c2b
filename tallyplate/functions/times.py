"""Date and time arithmetic on timezone-naive timestamps (`timestamp_ntz`).

Spark's `timestampdiff` and `date_trunc` convert through the session time zone, which shifts
timestamps around daylight saving transitions. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, datediff, expr, floor, hour, lit, pmod, when

_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format, returning null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, truncated toward zero; negative if `end` is earlier."""
    return (end - start).cast("bigint")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp + expr("INTERVAL '1' SECOND") * seconds


def hour_of_day(timestamp: Column) -> Column:
    """Extract the hour of the day, from 0 to 23."""
    return hour(timestamp).cast("bigint")


def slot_start(timestamp: Column, hours: int = 1) -> Column:
    """Truncate a timestamp to the start of its `hours`-hour slot, aligned to midnight."""
    if hours < 1 or 24 % hours:
        raise ValueError(f"a day cannot be cut into slots of {hours} hours")
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return add_seconds(midnight, floor(hour(timestamp) / hours) * (hours * 3600))


def week_start(day: Column, anchor: date) -> Column:
    """Return the first day of the week containing `day`, with weeks aligned to `anchor`."""
    return date_sub(day, pmod(datediff(day, lit(anchor)), lit(7)))
