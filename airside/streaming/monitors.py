"""Streaming monitors over messages sent within two hours of their event time."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    unix_micros,
    when,
    window,
)
from pyspark.sql.types import DateType

from airside.distributed.skew import join_many_to_one
from airside.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    utc_date,
)
from airside.functions.feed import GRACE_MICROS, is_kind, sent_late
from airside.functions.lateness import DELAY_THRESHOLD, departure_delay
from airside.schema import (
    FLIGHT_KEY,
    FLIGHT_SORT_KEY,
    INSTANT,
    INT,
    LONG,
    MESSAGE_TYPES,
    TEXT,
    build_schema,
)
from airside.sources.stored_table import StoredTable
from airside.streaming.job import StreamJob
from airside.streaming.messages import MessageLog

_DEPARTURE_COLUMNS = [
    "event_kind",
    "event_time",
    "origin_airport_id",
    "crs_dep_time",
    "dep_time",
]


def _is_delayed_departure() -> Column:
    return is_kind("departed") & (departure_delay() >= DELAY_THRESHOLD)


def _list_partitions_since(table: StoredTable, start_micros: int) -> list[str]:
    """List the UTC date partitions that may contain timestamps at or after ``start_micros``."""
    start_date = date(1970, 1, 1) + timedelta(days=start_micros // MICROS_PER_DAY)
    return [name for name in table.partitions() if name >= start_date.isoformat()]


class AirportWindows(StreamJob):
    """Counts departures, cancellations and delays per airport in one-hour sliding windows.

    Windows slide every 15 minutes. Each is visible from its first message and is updated as more
    arrive. Messages sent too late go to the side table ``late``. The feed may arrive in any order.
    """

    WINDOW = ["origin_airport_id", "window_start"]
    COUNTS = ["departed_count", "cancelled_count", "delayed_count"]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.log = MessageLog(spark, f"{path}/messages", _DEPARTURE_COLUMNS)
        self._late_log = MessageLog(spark, f"{path}/late", list(MESSAGE_TYPES))
        self.late = self._late_log.table
        schema = build_schema(
            origin_airport_id=LONG,
            window_start=INSTANT,
            **dict.fromkeys(self.COUNTS, LONG),
            max_dep_delay=INT,
            window_date=DateType(),
        )
        self.windows = StoredTable(spark, f"{path}/windows", schema, "window_date")

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        self._late_log.admit(batch_df.filter(sent_late()), batch_name)
        counts_df = (
            self.log.admit(
                batch_df.filter(~sent_late() & is_kind("departed", "cancelled")),
                batch_name,
            )
            .groupBy(
                "origin_airport_id", window("event_time", "60 minutes", "15 minutes")
            )
            .agg(
                count_if(is_kind("departed")).alias("departed_count"),
                count_if(is_kind("cancelled")).alias("cancelled_count"),
                count_if(_is_delayed_departure()).alias("delayed_count"),
                F.max(when(is_kind("departed"), departure_delay())).alias(
                    "max_dep_delay"
                ),
            )
            .withColumn("window_start", col("window.start"))
            .withColumn("window_date", utc_date("window_start"))
            .drop("window")
        )
        self.windows.merge(counts_df, self._added, batch_name)

    def read(self) -> DataFrame:
        return self.windows.read().drop("window_date")

    def _added(self, existing_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self.COUNTS]
        # A day has at most 96 windows per airport, so each day fits in one task and one file.
        combined_df = existing_df.unionByName(counts_df).repartition("window_date")
        max_delay = F.max("max_dep_delay").alias("max_dep_delay")
        return combined_df.groupBy(*self.WINDOW, "window_date").agg(*sums, max_delay)


class DelayEpisodes(StreamJob):
    """Sessionizes each airport's cancellations and delayed departures with a 30-minute maximum gap.

    An episode (session) is visible while it is still open. A new incident may extend an episode or
    merge two, regardless of how late it arrives.
    """

    GAP_MICROS = 30 * MICROS_PER_MINUTE
    SUMS = ["incident_count", "cancelled_count", "delay_minutes"]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.log = MessageLog(spark, f"{path}/messages", _DEPARTURE_COLUMNS)
        schema = build_schema(
            origin_airport_id=LONG,
            first_event_time=INSTANT,
            last_event_time=INSTANT,
            **dict.fromkeys(self.SUMS, LONG),
            last_date=DateType(),
        )
        self.episodes = StoredTable(spark, f"{path}/episodes", schema, "last_date")

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        is_incident = ~sent_late() & (is_kind("cancelled") | _is_delayed_departure())
        incidents_df = self.log.admit(batch_df.filter(is_incident), batch_name)
        min_event_micros = incidents_df.agg(F.min(unix_micros("event_time"))).first()[0]
        if min_event_micros is None:
            return
        affected_partitions = _list_partitions_since(
            self.episodes, min_event_micros - self.GAP_MICROS
        )
        existing_df = self.episodes.read(affected_partitions).drop("last_date")
        merged_df = self._joined(existing_df.unionByName(self._spells(incidents_df)))
        self.episodes.replace(
            affected_partitions, merged_df.repartition("last_date"), batch_name
        )

    def read(self) -> DataFrame:
        return self.episodes.read().drop("last_date")

    def _spells(self, incidents_df: DataFrame) -> DataFrame:
        """Pre-aggregate incidents into 30-minute buckets per airport.

        Incidents in one bucket always share an episode, so even a hub needs at most two rows per hour.
        """
        time_bucket = floor(unix_micros("event_time") / self.GAP_MICROS).alias(
            "half_hour"
        )
        delay = when(is_kind("departed"), departure_delay()).otherwise(0)
        intervals_df = incidents_df.groupBy("origin_airport_id", time_bucket).agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            count("*").alias("incident_count"),
            count_if(is_kind("cancelled")).alias("cancelled_count"),
            F.sum(delay).alias("delay_minutes"),
        )
        return intervals_df.drop("half_hour")

    def _joined(self, intervals_df: DataFrame) -> DataFrame:
        interval_columns = ["first_event_time", "last_event_time"]
        start, end = map(unix_micros, interval_columns)
        airport_window = Window.partitionBy("origin_airport_id").orderBy(
            interval_columns
        )
        gap = start - F.max(end).over(
            airport_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn("after_gap", gap > self.GAP_MICROS)
            .withColumn("episode", count_if("after_gap").over(airport_window))
            .groupBy("origin_airport_id", "episode")
            .agg(
                F.min("first_event_time").alias("first_event_time"),
                F.max("last_event_time").alias("last_event_time"),
                *(F.sum(name).alias(name) for name in self.SUMS),
            )
            .withColumn("last_date", utc_date("last_event_time"))
        )


class MissingArrivals(StreamJob):
    """Emits alerts for departures with no matching arrival or diversion within twelve hours.

    The feed must arrive in send order. Each departure is evaluated once, when the watermark (the
    earlier of the latest event time and the latest send time) is more than two hours past its
    deadline, since any match after that would be late. At the end of a feed, ``close`` uses the
    latest event time alone as the watermark.
    """

    DEADLINE_MICROS = 12 * MICROS_PER_HOUR

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        columns = ["event_kind", "event_time", "sent_at", *FLIGHT_KEY, "tail_num"]
        self.log = MessageLog(spark, f"{path}/messages", columns)
        key_types = {name: MESSAGE_TYPES[name] for name in FLIGHT_KEY}
        schema = build_schema(
            message_id=LONG, **key_types, tail_num=TEXT, departed_at=INSTANT
        )
        self.alerts = StoredTable(spark, f"{path}/alerts", schema)

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        new_df = self.log.admit(batch_df.filter(~sent_late()), batch_name)
        if batch_name in self.alerts.inputs():
            return
        min_event_micros, max_event_micros, max_sent_micros = new_df.agg(
            F.min(unix_micros("event_time")),
            F.max(unix_micros("event_time")),
            F.max(unix_micros("sent_at")),
        ).first()
        if min_event_micros is None:
            return
        state = self.alerts.notes()
        progress = {
            "last_event": max(
                max_event_micros, state.get("last_event", max_event_micros)
            ),
            "last_sent": max(max_sent_micros, state.get("last_sent", max_sent_micros)),
        }
        self._judge(
            min(progress.values()), progress, batch_name, new_df, min_event_micros
        )

    def close(self) -> None:
        """Signal the end of the feed and run a final evaluation."""
        state = self.alerts.notes()
        if state:
            empty_df = self.log.table.read([])
            batch_name = f"close-{state['last_event']}"
            self._judge(
                state["last_event"], state, batch_name, empty_df, state["judged_until"]
            )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _judge(
        self,
        watermark: int,
        progress: dict,
        batch_name: str,
        new_df: DataFrame,
        min_event_micros: int,
    ) -> None:
        """Evaluate departures that have just timed out, and new ones that were already overdue."""
        end = watermark - GRACE_MICROS - self.DEADLINE_MICROS
        start = self.alerts.notes().get("judged_until", min(min_event_micros, end))
        recent_df = self.log.table.read(
            _list_partitions_since(self.log.table, min(start, min_event_micros))
        )
        event_micros = unix_micros("event_time")
        due_df = recent_df.filter((event_micros >= start) & (event_micros < end))
        departures_df = due_df.unionByName(new_df.filter(event_micros < start)).filter(
            is_kind("departed")
        )
        alerts_df = self._unanswered(
            departures_df, recent_df.filter(is_kind("arrived", "diverted"))
        )
        self.alerts.append(
            alerts_df, batch_name, notes={**progress, "judged_until": max(start, end)}
        )

    def _unanswered(
        self, departures_df: DataFrame, arrivals_df: DataFrame
    ) -> DataFrame:
        """Return departures with no matching arrival or diversion by the deadline.

        Time is split into buckets as long as the deadline, so each departure has only two candidate
        matches to check: the last one in its own bucket and the first one in the next.
        """
        event_micros = unix_micros("event_time")
        time_bucket = floor(event_micros / self.DEADLINE_MICROS)
        is_same_bucket = col("period") == time_bucket
        join_keys = [*FLIGHT_SORT_KEY, "period"]
        candidates_df = (
            arrivals_df.withColumn(
                "period", explode(array(time_bucket, time_bucket - 1))
            )
            .groupBy(join_keys)
            .agg(
                F.max(when(is_same_bucket, event_micros)).alias("last_of_own"),
                F.min(when(~is_same_bucket, event_micros)).alias("first_of_next"),
            )
        )
        has_match = (col("last_of_own") >= event_micros) | (
            col("first_of_next") <= event_micros + self.DEADLINE_MICROS
        )
        return (
            join_many_to_one(
                departures_df.withColumn("period", time_bucket),
                candidates_df,
                join_keys,
                "left",
            )
            .filter(~has_match.eqNullSafe(True))
            .withColumnRenamed("event_time", "departed_at")
        )
