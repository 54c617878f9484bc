"""Date and time functions on epoch seconds. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def epoch_to_date(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a date, or null if the value is out of range."""
    return F.expr(
        f"date_from_unix_date(try_cast(floor(({epoch_seconds}) / {DAY}) AS INT))"
    )


def time_bucket(epoch_seconds: str, bucket_seconds: int) -> Column:
    """Floor epoch seconds to the start of an epoch-aligned bucket of size ``bucket_seconds``."""
    return F.expr(
        f"try_multiply(floor(({epoch_seconds}) / {bucket_seconds}), {bucket_seconds})"
    )


def hour_of_day(epoch_seconds: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.expr(f"CAST(pmod(floor(({epoch_seconds}) / {HOUR}), 24) AS INT)")


def weekday(date: str) -> Column:
    """Return the day of the week, from Sunday = 0 to Saturday = 6."""
    return F.expr(f"dayofweek({date}) - 1")


def calendar_parts(date: str) -> list[Column]:
    """Extract the day of the week (``dow``), year (``yr``) and month (``mon``) from a date."""
    return [
        weekday(date).alias("dow"),
        F.expr(f"year({date}) AS yr"),
        F.expr(f"month({date}) AS mon"),
    ]
