"""Deduplication of streaming messages, regardless of arrival order or lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import BooleanType, DataType, DateType

from airside.functions.dates import utc_date
from airside.functions.feed import sent_late
from airside.schema import MESSAGE_TYPES, build_schema
from airside.sources.stored_table import StoredTable
from airside.streaming.job import StreamJob


class MessageLog:
    """A table of messages, deduplicated by ID and partitioned by UTC event date.

    A redelivered message matches the original in every column. The duplicate check therefore
    scans only the batch's dates and ID range, and still detects arbitrarily late duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: list[str],
        **derived_types: DataType,
    ):
        column_types = {name: MESSAGE_TYPES[name] for name in ["message_id", *columns]}
        schema = build_schema(**column_types, event_date=DateType(), **derived_types)
        self.table = StoredTable(spark, path, schema, "event_date")

    def admit(self, batch_df: DataFrame, batch_name: str) -> DataFrame:
        """Deduplicate a batch against the log, then append and return the new messages."""
        if batch_name not in self.table.inputs():
            self.table.compact(lambda df: df.hint("rebalance", "event_date"))
            dated_df = batch_df.withColumn("event_date", utc_date("event_time"))
            deduped_df = dated_df.select(self.table.schema.names).dropDuplicates(
                ["message_id"]
            )
            new_df = deduped_df.join(
                self._nearby_ids(dated_df), "message_id", "left_anti"
            )
            self.table.append(new_df.hint("rebalance", "event_date"), batch_name)
        return self.table.read_inputs([batch_name])

    def _nearby_ids(self, messages_df: DataFrame) -> DataFrame:
        if not self.table.partitions():
            return self.table.read().select("message_id")
        event_dates, min_id, max_id = messages_df.agg(
            collect_set("event_date").cast("array<string>"),
            F.min("message_id"),
            F.max("message_id"),
        ).first()
        existing_ids_df = self.table.read(event_dates).select("message_id")
        return existing_ids_df.filter(col("message_id").between(min_id, max_id))


class FeedArchive(StreamJob):
    """Archives the deduplicated feed, flagging late messages in ``sent_late``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        columns = list(MESSAGE_TYPES)
        self.log = MessageLog(
            spark, f"{path}/messages", columns, sent_late=BooleanType()
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        self.log.admit(batch_df.withColumn("sent_late", sent_late()), batch_name)

    def read(self) -> DataFrame:
        return self.log.table.read()
