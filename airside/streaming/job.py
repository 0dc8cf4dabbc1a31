"""Base class for streaming jobs: checkpointing, catch-up runs and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airside.sources.batches import BATCH_COLUMN
from airside.sources.deliveries import MAX_FILE_AGE_OPTIONS
from airside.sources.filesystem import Folder
from airside.sources.stored_table import STREAM_BATCH_PREFIX


class StreamJob(ABC):
    """A job that writes each micro-batch to tables stored alongside its checkpoint.

    Spark delivers each batch at least once, with a stable batch ID. The job commits its writes
    under that ID, which gives exactly-once semantics. Permanent state is kept in the job's tables
    rather than in a state store that would grow unbounded, and hot keys are pre-aggregated or
    split as in any batch query.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Process one micro-batch. Idempotent for a given ``batch_name``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query, resuming from the checkpoint. ``trigger`` is passed on to Spark."""
        writer = stream_df.writeStream.foreachBatch(self._on_batch)
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def backfill(self, df: DataFrame) -> None:
        """Replay stored rows through the job, ordered by their ``batch`` numbers.

        Each job supports a single backfill. Later calls resume the first one and ignore ``df``.
        """
        schema = df.drop(BATCH_COLUMN).schema
        self._work_off(
            df.write.partitionBy(BATCH_COLUMN).parquet,
            lambda inbox_path: stream_parquet(self.spark, inbox_path, schema),
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, f"{STREAM_BATCH_PREFIX}{batch_id}")

    def _work_off(
        self,
        write_batches: Callable[[str], None],
        read_stream: Callable[[str], DataFrame],
    ) -> None:
        """Stage all batches in a backlog, then move each to the stream's inbox and process it."""
        backlog = Folder(
            self.spark,
            Folder(self.spark, self.path).publish_folder("backlog", write_batches),
        )
        inbox = Folder(self.spark, f"{self.path}/inbox")
        inbox.create()
        stream_df = read_stream(inbox.path)
        if inbox.entries():
            self.catch_up(stream_df)
        for batch_dir in sorted(
            backlog.entries(), key=lambda name: int(name.partition("=")[2])
        ):
            inbox.take(backlog, batch_dir)
            self.catch_up(stream_df)


def stream_parquet(
    spark: SparkSession, input_dir: str, schema: StructType, **options
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in a directory and its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.options(**MAX_FILE_AGE_OPTIONS, **options).parquet(input_dir)
