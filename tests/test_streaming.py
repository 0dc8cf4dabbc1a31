import os

import pytest
from pyspark.errors import StreamingQueryException

from airside.plans import streams
from airside.plans.flights import same_flight_pairs
from airside.sources import stored_table
from airside.sources.datasets import load
from airside.sources.deliveries import stream_lines
from airside.streaming.flights import LivePairs, PreparedFiles
from airside.streaming.job import stream_parquet
from airside.streaming.messages import FeedArchive
from airside.streaming.monitors import AirportWindows, DelayEpisodes, MissingArrivals
from airside.streaming.status import FlightStatus, WeekdayLateness
from tests.helpers import (
    HEADER,
    assert_matches_sql,
    feed_timestamp,
    to_csv_line,
    make_flight,
    make_dataframe,
    make_message,
    collect_sorted_rows,
    stopping_at_commit,
)

HOUR = 60


def process_batches(job, *batches: list[dict]) -> None:
    """Append each batch to the feed directory as Parquet and run the job on the new files."""
    feed_dir = f"{job.path}/feed"
    for batch in batches:
        messages = make_dataframe(job.spark, batch, "flight_feed")
        messages.write.mode("append").parquet(feed_dir)
        job.catch_up(stream_parquet(job.spark, feed_dir, messages.schema))


def run_with_crash_and_restart(
    make_job, first_batch, second_batch, inbox, stop_at: int
):
    """Process one batch, crash in the middle of the next, and resume with a new job instance."""
    stream = stream_parquet(first_batch.sparkSession, inbox, first_batch.schema)
    first_batch.write.parquet(f"{inbox}/1")
    make_job().catch_up(stream)
    second_batch.write.parquet(f"{inbox}/2")
    with pytest.raises(StreamingQueryException, match="stopped"), stopping_at_commit(
        stop_at
    ):
        make_job().catch_up(stream)
    job = make_job()
    job.catch_up(stream)
    return job


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return f"{tmp_path}/inbox"


@pytest.mark.parametrize(
    ("job_class", "statement", "last_commit"),
    [
        (FeedArchive, "stream_feed_archive", 1),
        (FlightStatus, "stream_flight_status", 1),
        (WeekdayLateness, "stream_weekday_lateness", 2),
        (AirportWindows, "stream_airport_windows", 3),
        (DelayEpisodes, "stream_delay_episodes", 2),
        (MissingArrivals, "stream_missing_arrivals", 2),
    ],
)
def test_feed_jobs_resume_and_ignore_redeliveries(
    spark, awkward_dir, tmp_path, inbox, job_class, statement, last_commit
):
    messages = load(spark, awkward_dir, "flight_feed")
    lookups = [load(spark, awkward_dir, "weekday_codes")] * (
        job_class is WeekdayLateness
    )
    first_batch = messages.filter(messages.sent_at < feed_timestamp(60 * HOUR))
    job = run_with_crash_and_restart(
        lambda: job_class(spark, f"{tmp_path}/job", *lookups),
        first_batch,
        messages,
        inbox,
        last_commit,
    )
    if job_class is MissingArrivals:
        job.close()
    assert_matches_sql(job.read(), statement, awkward_dir)


def test_pairing_job_resumes_after_crash(spark, awkward_dir, tmp_path, inbox):
    flights = load(spark, awkward_dir, "flights")
    first_batch = flights.filter("fl_date < '2024'")
    second_batch = flights.filter("fl_date >= '2024'")
    job = run_with_crash_and_restart(
        lambda: LivePairs(spark, f"{tmp_path}/job"), first_batch, second_batch, inbox, 2
    )
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        same_flight_pairs(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "unfinished",
    [["checkpoint/commits"], ["checkpoint/commits", "quarantine/_commits"]],
    ids=["stopped after both commits", "stopped between the two commits"],
)
def test_preparation_job_resumes_and_ingests_files_with_old_mtime(
    spark, tmp_path, inbox, unfinished
):
    def run_job():
        job = PreparedFiles(spark, f"{tmp_path}/job")
        job.catch_up(stream_lines(spark, inbox))
        return job

    (tmp_path / "inbox" / "2024-05_1.csv").write_text(
        to_csv_line(make_flight(arr_time=1001)) + "\n"
    )
    run_job()
    old_file = tmp_path / "inbox" / "2024-04_1.csv"
    old_file.write_text(f"{HEADER}\r\n{to_csv_line(make_flight())}\r\njunk\r\n")
    os.utime(old_file, (10**9, 10**9))
    run_job()
    for log_dir in unfinished:
        for commit_file in (tmp_path / "job" / log_dir).glob("*1*"):
            commit_file.unlink()
    job = run_job()
    assert collect_sorted_rows(job.read(), "file_name", "late") == [
        ("2024-04_1.csv", 0),
        ("2024-05_1.csv", 1),
    ]
    assert collect_sorted_rows(job.quarantined(), "file_name", "reason") == [
        ("2024-04_1.csv", "cell_count")
    ]


def test_backfill_resumes_after_crash(spark, awkward_dir, tmp_path):
    with pytest.raises(StreamingQueryException, match="stopped"), stopping_at_commit(2):
        streams.stream_delay_episodes(spark, awkward_dir, str(tmp_path))
    result = streams.stream_delay_episodes(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result, "stream_delay_episodes", awkward_dir)


@pytest.mark.parametrize(
    ("job_class", "places"), [(AirportWindows, 4), (DelayEpisodes, 1)]
)
def test_monitor_counts_out_of_order_message_exactly_once(
    spark, tmp_path, job_class, places
):
    job = job_class(spark, str(tmp_path))
    first, delayed, last = (
        make_message(n, "cancelled", n * 9 * HOUR) for n in (1, 2, 3)
    )
    process_batches(job, [first, last], [delayed, delayed, first], [delayed])
    assert collect_sorted_rows(job.read(), "cancelled_count") == [(1,)] * 3 * places


def test_small_status_batch_does_not_rewrite_existing_files(spark, tmp_path):
    job = FlightStatus(spark, str(tmp_path))
    process_batches(job, [make_message(n, "departed", 0, fl_num=n) for n in range(100)])
    initial_files = set(job.read().inputFiles())
    process_batches(job, [make_message(100, "arrived", 60, fl_num=7)])
    assert (
        initial_files < set(job.read().inputFiles()) and job.table.read().count() == 101
    )
    assert job.read().count() == 100
    assert collect_sorted_rows(
        job.read().filter("fl_num = 7"), "event_kind", "first_event_time"
    ) == [("arrived", feed_timestamp(0))]


@pytest.mark.parametrize(
    "job", [streams.stream_flight_status, streams.stream_feed_archive]
)
def test_compaction_preserves_results(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(stored_table, "COMPACT_FROM", 2)
    assert_matches_sql(job(spark, awkward_dir), job.__name__, awkward_dir)


def test_future_event_time_does_not_drop_other_messages(spark, tmp_path):
    job = AirportWindows(spark, str(tmp_path))
    late_message = make_message(3, "departed", 0, sent=121)
    process_batches(
        job,
        [make_message(1, "departed", 100 * HOUR, sent=0)],
        [make_message(2, "cancelled", 0, sent=120), late_message],
        [late_message],
    )
    counts = collect_sorted_rows(job.read(), "departed_count", "cancelled_count")
    assert counts == [(0, 1)] * 4 + [(1, 0)] * 4
    assert collect_sorted_rows(job.late.read(), "message_id") == [(3,)]


def test_incident_merges_two_episodes_across_midnight(spark, tmp_path):
    job = DelayEpisodes(spark, str(tmp_path))
    midnight = 24 * HOUR
    process_batches(
        job,
        [
            make_message(1, "cancelled", midnight - 20),
            make_message(2, "cancelled", midnight + 40),
        ],
        [
            make_message(3, "departed", midnight + 10, dep_time=915),
            make_message(4, "departed", midnight),
        ],
        [make_message(5, "cancelled", midnight + 70.001)],
    )
    assert collect_sorted_rows(job.read()) == [
        (1, feed_timestamp(midnight - 20), feed_timestamp(midnight + 40), 3, 2, 15),
        (
            1,
            feed_timestamp(midnight + 70.001),
            feed_timestamp(midnight + 70.001),
            1,
            1,
            0,
        ),
    ]


def test_missing_arrival_alert_waits_for_allowed_lateness(spark, tmp_path):
    job = MissingArrivals(spark, str(tmp_path))
    batches = [
        [
            make_message(1, "departed", 0, fl_num=1),
            make_message(2, "departed", 0, fl_num=2),
        ],
        [make_message(3, "departed", 40 * HOUR, sent=HOUR, fl_num=3)],
        [make_message(4, "arrived", 12 * HOUR, sent=14 * HOUR, fl_num=1)],
        [make_message(5, "departed", 15 * HOUR, fl_num=5)],
    ]
    process_batches(job, *batches[:3])
    assert job.read().isEmpty()
    process_batches(job, *batches)
    assert collect_sorted_rows(job.read(), "message_id") == [(2,)]
    job.close()
    job.close()
    assert collect_sorted_rows(job.read(), "message_id") == [(2,), (5,)]
