"""End-to-end batch workflows, from input directories to output directories."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, substring

from airside.distributed.broadcast import broadcast_if_small
from airside.operators import inference, ingest, quality
from airside.operators.amendments import apply_amendments
from airside.operators.lookups import LABEL_LOOKUPS, join_lookup
from airside.operators.pairs import pair_flights, read_pairs
from airside.operators.preparation import DERIVED_COLUMNS, describe, prepare
from airside.operators.suppliers import with_repaired_tails
from airside.schema import FLIGHT_COLUMNS
from airside.sources.csv_tables import read_lookup, write_csv
from airside.sources.datasets import save, table_path, write_partitioned
from airside.sources.deliveries import read_first_line, read_lines
from airside.sources.filesystem import Folder
from airside.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Names of the temporary views that the workflows register in the session.
PREPARED_VIEW = "prepared_flights"
WEEKDAY_VIEW = "weekday_names"
UNITED_VIEW = "united_files"


@dataclass(frozen=True)
class PairingResult:
    delivery: ingest.LoadedDelivery
    prepared: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class UnionResult:
    rows: DataFrame
    columns: DataFrame


@dataclass(frozen=True)
class LineAudit:
    quarantine: DataFrame
    files: DataFrame


def pair_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    single_file: bool = False,
    strict_boundary: bool = True,
) -> PairingResult:
    """Load a directory of CSV files, prepare the flights and write the flight pairs as CSV.

    Creates ``output_dir`` with ``pairs`` and ``lines``; the latter holds the typed flights and the
    malformed lines. Pairing reads those typed flights, so the text is parsed only once.
    """
    _require_new_folder(spark, output_dir)
    delivery = ingest.load_lines(read_lines(spark, input_dir), f"{output_dir}/lines")
    prepared_df = prepare(delivery.flights.drop("file_name"), strict_boundary)
    write_csv(pair_flights(prepared_df), f"{output_dir}/pairs", single_file=single_file)
    return PairingResult(
        delivery, prepared_df, read_pairs(spark, f"{output_dir}/pairs")
    )


def union_files(spark: SparkSession, input_dir: str) -> UnionResult:
    """Union a directory of CSV files without a declared schema, and profile the columns.

    Types are inferred per file, and column names come from the first file. The result is
    registered as the temporary view ``united_files``, replacing any existing one.
    """
    header = inference.parse_header_names(read_first_line(spark, input_dir))
    union_df = inference.union_with_inferred_schema(
        read_lines(spark, input_dir), header
    )
    union_df.createOrReplaceTempView(UNITED_VIEW)
    view_df = spark.table(UNITED_VIEW)
    return UnionResult(view_df, inference.profile_columns(view_df, header))


def describe_delivery(lines_df: DataFrame) -> DataFrame:
    """Summarise the derived columns by the month in the file name, and across 'all' months."""
    delivery_month = substring("file_name", 1, len("yyyy-MM"))
    prepared_df = prepare(ingest.parse_flights(lines_df)).withColumn(
        "delivery", delivery_month
    )
    return describe(prepared_df, DERIVED_COLUMNS, by="delivery")


def register_prepared_view(prepared_df: DataFrame) -> DataFrame:
    """Create or replace the temporary view ``prepared_flights`` and return it as a DataFrame."""
    prepared_df.createOrReplaceTempView(PREPARED_VIEW)
    return prepared_df.sparkSession.table(PREPARED_VIEW)


def label_weekdays(prepared_df: DataFrame, lookup_path: str) -> DataFrame:
    """Return each flight's weekday code and name, registering the lookup as ``weekday_names``."""
    spark = prepared_df.sparkSession
    register_prepared_view(prepared_df)
    broadcast_if_small(read_lookup(spark, lookup_path)).createOrReplaceTempView(
        WEEKDAY_VIEW
    )
    return spark.sql(
        f"SELECT day_of_week, description AS dow"
        f" FROM {PREPARED_VIEW} LEFT JOIN {WEEKDAY_VIEW} ON code = day_of_week"
    )


def label_from_files(
    flights_df: DataFrame, lookup_files: Mapping[str, str]
) -> DataFrame:
    """Add labels for coded columns, given a lookup file for each; see ``lookups.LABEL_LOOKUPS``."""
    for code_column, path in lookup_files.items():
        _, label_column = LABEL_LOOKUPS[code_column]
        flights_df = join_lookup(
            flights_df,
            code_column,
            read_lookup(flights_df.sparkSession, path),
            label_column,
        )
    return flights_df


def audit_lines(lines_df: DataFrame, output_dir: str) -> LineAudit:
    """Audit numbered lines, writing rejects to ``quarantine`` and a reconciliation to ``files``."""
    _require_new_folder(lines_df.sparkSession, output_dir)
    line_key = ["file_name", "line_no"]
    classified_df = materialize(
        ingest.classify_lines(lines_df).select(
            *line_key, "kind", *ingest.REJECT_COLUMNS
        ),
        "verdicts",
    )
    quarantine_df = save(
        ingest.select_rejects(classified_df), f"{output_dir}/quarantine"
    )
    files_df = save(
        ingest.reconcile_files(lines_df, classified_df), f"{output_dir}/files"
    )
    rejected_count, unreconciled_count = files_df.agg(
        F.sum("rejected_count"), count_if(~col("adds_up"))
    ).first()
    if unreconciled_count:
        raise RuntimeError(
            f"the lines of {unreconciled_count} files do not add up; see {output_dir}/files"
        )
    log.info(
        "quarantined %d lines in %s; all files add up", rejected_count or 0, output_dir
    )
    return LineAudit(quarantine_df, files_df)


def validate(flights_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the tables ``verdict=clean`` and ``verdict=quarantine`` and report the violations."""
    _require_new_folder(flights_df.sparkSession, output_dir)
    return quality.count_violations_by_airline(
        _validate_and_write(flights_df, output_dir)
    )


def publish_clean(
    flights_df: DataFrame, amendments_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write a dataset with one valid record per flight, usable as input to any report.

    Amendments are applied first, since they may fix a record. Records that still fail validation
    go to ``quarantine``. The rest have their tail numbers repaired and are deduplicated.
    """
    _require_new_folder(flights_df.sparkSession, output_dir)
    scratch_dir = new_scratch_path(flights_df.sparkSession, "verdicts")
    validated_df = _validate_and_write(
        apply_amendments(flights_df, amendments_df), scratch_dir
    )
    is_valid = col("verdict") == quality.CLEAN
    save(validated_df.filter(~is_valid).drop("verdict"), f"{output_dir}/quarantine")
    deduped_df = quality.dedupe_flights(
        with_repaired_tails(validated_df.filter(is_valid))
    )
    return save(deduped_df.select(FLIGHT_COLUMNS), table_path(output_dir, "flights"))


def _validate_and_write(flights_df: DataFrame, output_dir: str) -> DataFrame:
    """Validate each flight once and write both partitions in one pass, even if one is empty."""
    spark = flights_df.sparkSession
    validated_df = quality.with_validation_results(flights_df)
    write_partitioned(validated_df, output_dir, "verdict")
    for partition in (f"verdict={quality.CLEAN}", f"verdict={quality.QUARANTINE}"):
        if not Folder(spark, output_dir).holds(partition):
            validated_df.drop("verdict").limit(0).write.parquet(
                f"{output_dir}/{partition}"
            )
    return spark.read.schema(validated_df.schema).parquet(output_dir)


def _require_new_folder(spark: SparkSession, output_dir: str) -> None:
    if Folder(spark, output_dir).exists():
        raise FileExistsError(f"the output folder {output_dir} already exists")
