"""Subcommand handlers for ``airside``. Each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from airside import workflows
from airside.models.predictors import PREDICTORS
from airside.operators.amendments import get_flights_as_of
from airside.operators.inference import infer_file_schemas
from airside.operators.ingest import load_lines, parse_flights
from airside.operators.lookups import LABEL_LOOKUPS
from airside.operators.preparation import prepare
from airside.plans.catalog import JOBS, requires_out_dir, get_job_parameters
from airside.schema import TABLE_SCHEMAS
from airside.sources.csv_tables import read_lookup, write_csv
from airside.sources.datasets import load, register_temp_views
from airside.sources.deliveries import read_lines, read_numbered_lines, stream_lines
from airside.sources.scratch import new_scratch_path
from airside.stores.history import FlightHistory
from airside.stores.pairs import SavedPairs
from airside.streaming.flights import LivePairs, PreparedFiles
from airside.streaming.job import StreamJob, stream_parquet
from airside.streaming.messages import FeedArchive
from airside.streaming.monitors import AirportWindows, DelayEpisodes, MissingArrivals
from airside.streaming.status import DepartureRisk, FlightStatus, WeekdayLateness

# Maps each streaming job name to its class and the source table read from the watched folder.
STREAMS = {
    "files": (PreparedFiles, "flight_lines"),
    "pairs": (LivePairs, "flights"),
    "archive": (FeedArchive, "flight_feed"),
    "status": (FlightStatus, "flight_feed"),
    "weekdays": (WeekdayLateness, "flight_feed"),
    "windows": (AirportWindows, "flight_feed"),
    "episodes": (DelayEpisodes, "flight_feed"),
    "missing-arrivals": (MissingArrivals, "flight_feed"),
    "risk": (DepartureRisk, "flight_feed"),
}


class UsageError(Exception):
    """Raised when command-line arguments are invalid or incompatible."""


def pairs(spark: SparkSession, args: Namespace) -> None:
    """Build and save flight pairs from CSV files."""
    strict_boundary = not args.correct_one_oclock
    result = workflows.pair_files(
        spark, args.input, args.output, args.single_file, strict_boundary
    )
    if args.weekdays:
        labels = workflows.label_weekdays(result.prepared, args.weekdays)
        write_csv(labels, f"{args.output}/weekdays", single_file=args.single_file)
    delivery = result.delivery
    print(f"{delivery.flight_count} flights, {delivery.rejected_count} malformed lines")


def prepare_files(spark: SparkSession, args: Namespace) -> None:
    """Enrich flights from CSV files with hours, total times, lateness flags and labels."""
    lookup_files = dict(args.label)
    if unknown_columns := lookup_files.keys() - LABEL_LOOKUPS.keys():
        raise UsageError(f"not a coded column: {', '.join(sorted(unknown_columns))}")
    lines = read_lines(spark, args.input, args.month)
    prepared = prepare(load_lines(lines, new_scratch_path(spark, "lines")).flights)
    _output_result(workflows.label_from_files(prepared, lookup_files), args)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Quarantine malformed lines."""
    file_stats = workflows.audit_lines(
        read_numbered_lines(spark, args.input), args.output
    ).files
    file_stats.orderBy(file_stats.rejected_count.desc(), "file_name").show(
        truncate=False
    )


def infer(spark: SparkSession, args: Namespace) -> None:
    """Infer the column types of each file."""
    _output_result(infer_file_schemas(read_numbered_lines(spark, args.input)), args)


def unite(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files with inferred schemas and union them by column position."""
    _output_result(workflows.union_files(spark, args.input).rows, args)


def describe(spark: SparkSession, args: Namespace) -> None:
    """Summarise the hours, total times and flags of each delivered month."""
    _output_result(workflows.describe_delivery(read_lines(spark, args.input)), args)


def as_of(spark: SparkSession, args: Namespace) -> None:
    """Output a snapshot of the flights as of a given timestamp."""
    _output_result(
        get_flights_as_of(spark.read.parquet(args.versions), args.instant), args
    )


def append(spark: SparkSession, args: Namespace) -> None:
    """Append new files to the flight history."""
    malformed_counts = FlightHistory(spark, args.history).load(args.input)
    for month, count in malformed_counts.items():
        print(f"{month}: {count} malformed lines")
    if not malformed_counts:
        print("no new files")


def extend(spark: SparkSession, args: Namespace) -> None:
    """Incrementally add flight pairs from new files."""
    store = SavedPairs(spark, args.pairs)
    previous_inputs = store.pairs.inputs()
    store.extend_from_files(args.input)
    print(
        f"{store.pairs.read_inputs(store.pairs.inputs() - previous_inputs).count()} new pairs"
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Query flights and prepared_flights."""
    if args.files:
        parse_flights(read_lines(spark, args.files)).createOrReplaceTempView("flights")
    else:
        register_temp_views(spark, args.data)
    workflows.register_prepared_view(prepare(spark.table("flights")))
    for name, path in args.lookup:
        read_lookup(spark, path).createOrReplaceTempView(name)
    _output_result(spark.sql(args.query), args)


def list_jobs() -> None:
    """List the built-in jobs and their parameters."""
    for name, job in JOBS.items():
        defaults = [
            f"[{parameter}={value}]"
            for parameter, value in get_job_parameters(job).items()
        ]
        print(f"{name:33}", inspect.getdoc(job).splitlines()[0], *defaults)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job."""
    job = JOBS[args.job]
    defaults = get_job_parameters(job)
    try:
        options = {name: type(defaults[name])(value) for name, value in args.set}
    except (KeyError, ValueError) as error:
        raise UsageError(
            f"the parameters of {args.job} are {defaults}: {error}"
        ) from error
    if args.store:
        if not requires_out_dir(job):
            raise UsageError(f"{args.job} keeps no tables; use --output for its result")
        options["out_dir"] = args.store
    _output_result(job(spark, args.data, **options), args)


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a predictor on all flights in a dataset and save it."""
    PREDICTORS[args.predictor].train(load(spark, args.data, "flights"), args.model)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved predictor to the flights in a dataset."""
    flights = load(spark, args.data, "flights")
    _output_result(PREDICTORS[args.predictor].predict(flights, args.model), args)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a folder."""
    job = _stream_job(spark, args)
    _, table = STREAMS[args.job]
    if table == "flight_lines":
        stream = stream_lines(spark, args.input, args.max_files)
    else:
        schema = TABLE_SCHEMAS[table]
        stream = stream_parquet(
            spark, args.input, schema, maxFilesPerTrigger=args.max_files
        )
    if args.once:
        job.catch_up(stream)
    else:
        job.start(stream, processingTime=args.every).awaitTermination()


def _stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    def require_option(option: str) -> str:
        if not getattr(args, option):
            raise UsageError(f"the job {args.job} needs --{option}")
        return getattr(args, option)

    job_class, _ = STREAMS[args.job]
    if job_class is WeekdayLateness:
        return WeekdayLateness(
            spark, args.output, read_lookup(spark, require_option("weekdays"))
        )
    if job_class is DepartureRisk:
        return DepartureRisk(spark, args.output, require_option("model"))
    return job_class(spark, args.output)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if not args.output:
        result.printSchema()
        result.show(args.rows)
    elif args.csv:
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)
