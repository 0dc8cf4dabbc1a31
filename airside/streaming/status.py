"""Flight status and metrics from the feed, tolerant of late and out-of-order messages."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from airside.functions.dates import flight_day
from airside.functions.feed import is_kind
from airside.functions.lateness import is_late, lateness_counts
from airside.models.predictors import DELAY_RISK
from airside.operators.lookups import join_lookup
from airside.operators.punctuality import with_late_rate
from airside.schema import (
    DOUBLE,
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


class FlightStatus(StreamJob):
    """Tracks the latest message per flight by event time, breaking ties by highest message ID.

    Duplicates cannot change a maximum, so no deduplication state is needed. Each batch appends its
    latest record per flight, at a cost that depends only on the batch size. Reads select the
    latest of those records, and periodic compaction removes the superseded ones.
    """

    CURRENT = [
        "message_id",
        "event_kind",
        "event_time",
        "tail_num",
        "dep_time",
        "arr_time",
    ]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        column_types = {
            name: MESSAGE_TYPES[name] for name in [*FLIGHT_KEY, *self.CURRENT]
        }
        schema = build_schema(**column_types, first_event_time=INSTANT, flight_day=TEXT)
        self.table = StoredTable(spark, f"{path}/status", schema, "flight_day")

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        updates_df = batch_df.withColumns(
            {"first_event_time": col("event_time"), "flight_day": flight_day()}
        )
        self.table.append(self._by_day(updates_df), batch_name)
        self.table.compact(self._by_day)

    def read(self) -> DataFrame:
        return self._latest(self.table.read()).drop("flight_day")

    def _by_day(self, df: DataFrame) -> DataFrame:
        return self._latest(df).hint("rebalance", "flight_day")

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = max_by(struct(*self.CURRENT), struct("event_time", "message_id"))
        return (
            df.groupBy(*FLIGHT_SORT_KEY, "flight_day")
            .agg(
                latest.alias("current"),
                F.min("first_event_time").alias("first_event_time"),
            )
            .select(*FLIGHT_KEY, "current.*", "first_event_time", "flight_day")
        )


class WeekdayLateness(StreamJob):
    """Maintains running lateness totals for arrival messages, per airline and labelled weekday."""

    GROUP = ["airline_id", "day_of_week"]
    COUNTS = ["arrival_count", "judged_count", "late_count"]

    def __init__(self, spark: SparkSession, path: str, weekdays: DataFrame):
        super().__init__(spark, path)
        self.weekdays = weekdays
        self.log = MessageLog(
            spark, f"{path}/arrivals", [*self.GROUP, "crs_arr_time", "arr_time"]
        )
        count_types = dict.fromkeys(self.COUNTS, LONG)
        schema = build_schema(
            airline_id=LONG, day_of_week=INT, dow=TEXT, **count_types, late_rate=DOUBLE
        )
        self.totals = StoredTable(spark, f"{path}/totals", schema)

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        counts_df = (
            self.log.admit(batch_df.filter(is_kind("arrived")), batch_name)
            .withColumn("late", is_late())
            .groupBy(self.GROUP)
            .agg(count("*").alias("arrival_count"), *lateness_counts())
        )
        self.totals.merge(counts_df, self._added, batch_name)

    def read(self) -> DataFrame:
        return self.totals.read()

    def _added(self, existing_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        combined_df = existing_df.select(counts_df.columns).unionByName(counts_df)
        totals_df = combined_df.groupBy(self.GROUP).agg(
            *(F.sum(name).alias(name) for name in self.COUNTS)
        )
        return join_lookup(
            with_late_rate(totals_df), "day_of_week", self.weekdays, "dow"
        )


class DepartureRisk(StreamJob):
    """Scores each departure message with a saved ``DELAY_RISK`` model."""

    def __init__(self, spark: SparkSession, path: str, model_path: str):
        super().__init__(spark, path)
        self.model = PipelineModel.load(model_path)
        self.scores = MessageLog(
            spark, f"{path}/scores", FLIGHT_KEY, delay_probability=DOUBLE
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        departures_df = batch_df.filter(is_kind("departed"))
        self.scores.admit(
            DELAY_RISK.score(self.model, departures_df, "delay_probability"), batch_name
        )

    def read(self) -> DataFrame:
        return self.scores.table.read().drop("event_date")
