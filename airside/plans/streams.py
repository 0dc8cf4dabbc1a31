"""Backfills: each runs a streaming job over a stored table and returns the job's final result.

The table is replayed as files in several batches, and the job resumes from its checkpoint for each.
Rerunning a backfill with the same ``out_dir`` resumes it from where it stopped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from airside.models.predictors import PREDICTORS
from airside.operators.pairs import PAIR_KEY
from airside.schema import FLIGHT_KEY, ROUTE_KEY, SCHEDULED_TIMES
from airside.sources.batches import assign_batches_by_hash, assign_batches_by_range
from airside.sources.datasets import load
from airside.sources.filesystem import Folder
from airside.sources.scratch import new_scratch_path
from airside.streaming.flights import LivePairs, PreparedFiles
from airside.streaming.job import StreamJob
from airside.streaming.messages import FeedArchive
from airside.streaming.monitors import AirportWindows, DelayEpisodes, MissingArrivals
from airside.streaming.status import DepartureRisk, FlightStatus, WeekdayLateness

NUM_BATCHES = 3


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    feed = load(job.spark, data_dir, "flight_feed")
    job.backfill(assign_batches_by_range(feed, unix_micros("sent_at"), NUM_BATCHES))
    return job.read()


def stream_files_prep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Watch a directory for delivered CSV files and append their prepared flights to a table."""
    job = PreparedFiles(spark, out_dir or new_scratch_path(spark, "prepared-files"))
    job.backfill(
        assign_batches_by_hash(
            load(spark, data_dir, "flight_lines"), ["file_name"], NUM_BATCHES
        )
    )
    return job.read()


def stream_flight_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each flight pair once, when both of its flights have been received."""
    job = LivePairs(spark, out_dir or new_scratch_path(spark, "live-pairs"))
    columns = dict.fromkeys([*FLIGHT_KEY, *PAIR_KEY, *ROUTE_KEY, *SCHEDULED_TIMES])
    job.backfill(
        assign_batches_by_hash(
            load(spark, data_dir, "flights").select(*columns), FLIGHT_KEY, NUM_BATCHES
        )
    )
    return job.read()


def stream_feed_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the feed by event date, dropping duplicates and flagging late messages."""
    return _replay_feed(
        FeedArchive(spark, out_dir or new_scratch_path(spark, "archive")), data_dir
    )


def stream_flight_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the current status of every flight."""
    return _replay_feed(
        FlightStatus(spark, out_dir or new_scratch_path(spark, "status")), data_dir
    )


def stream_weekday_lateness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running lateness totals per airline and weekday name."""
    weekdays = load(spark, data_dir, "weekday_codes")
    job = WeekdayLateness(
        spark, out_dir or new_scratch_path(spark, "weekday-totals"), weekdays
    )
    return _replay_feed(job, data_dir)


def stream_airport_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each airport's departures, delays and cancellations in one-hour sliding windows."""
    job = AirportWindows(spark, out_dir or new_scratch_path(spark, "windows"))
    return _replay_feed(job, data_dir)


def stream_delay_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect episodes of delays and cancellations at each airport."""
    job = DelayEpisodes(spark, out_dir or new_scratch_path(spark, "episodes"))
    return _replay_feed(job, data_dir)


def stream_missing_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each departure without an arrival or diversion within twelve hours."""
    job = MissingArrivals(spark, out_dir or new_scratch_path(spark, "alerts"))
    _replay_feed(job, data_dir)
    job.close()
    return job.read()


def stream_late_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on historical flights, then score each live departure for arrival delay risk."""
    out_dir = out_dir or new_scratch_path(spark, "risk")
    train = partial(PREDICTORS["risk"].train, load(spark, data_dir, "flights"))
    model_path = Folder(spark, out_dir).publish_folder("model", train)
    return _replay_feed(DepartureRisk(spark, out_dir, model_path), data_dir)
