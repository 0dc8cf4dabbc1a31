"""Column expressions for live feed messages."""

from pyspark.sql import Column
from pyspark.sql.functions import col, unix_micros

from airside.functions.dates import MICROS_PER_HOUR

# Grace period: a message sent more than this long after its event time is late.
GRACE_MICROS = 2 * MICROS_PER_HOUR


def sending_lag() -> Column:
    """Return microseconds from event time to send time; negative if sent before the event."""
    return unix_micros("sent_at") - unix_micros("event_time")


def sent_late() -> Column:
    return sending_lag() > GRACE_MICROS


def is_kind(*event_kinds: str) -> Column:
    return col("event_kind").isin(*event_kinds)
