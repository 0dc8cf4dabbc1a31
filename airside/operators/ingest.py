"""Parse raw lines into typed flight records and reject malformed lines with a reason."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from airside.functions import csv_lines
from airside.functions.columns import once
from airside.schema import FLIGHT_COLUMNS, TEXT, build_schema
from airside.sources.deliveries import IN_FIRST_SPLIT

log = logging.getLogger(__name__)

FLIGHT = "flight"
HEADER = "header"
REJECTED = "rejected"
HEADER_LIKE = "header_like"
REJECT_COLUMNS = ["reason", "bad_column", "line_text"]
REJECTED_SCHEMA = build_schema(file_name=TEXT, **dict.fromkeys(REJECT_COLUMNS, TEXT))

# Monotonically increasing within a file's first split, and null in later splits.
_LINE_ORDER_COLUMN = "line_order"
_RECORD_FIELDS = [f"_record.{name}" for name in FLIGHT_COLUMNS]


@dataclass(frozen=True)
class LoadedDelivery:
    """The result of a load: typed flights, rejected lines and line counts by kind."""

    flights: DataFrame
    rejected: DataFrame
    flight_count: int
    header_count: int
    rejected_count: int


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify each ``line_text`` independently. Other columns, like the file name, pass through.

    ``kind`` is 'flight', 'header' or 'rejected'. A flight has its 21 values, parsed by position. A
    rejected line keeps its text and gets a ``reason``: blank, stray_header, cell_count, or
    bad_number with the ``bad_column``. Headers are detected by their first cell, so files with and
    without one can be read together, but a header is only valid on a file's first line.

    Lines read directly from files have no ``line_no``. Header candidates among them are marked
    'header_like' for ``resolve_headers``, which avoids an extra pass to number every line.
    """
    content = col("_content")
    record = col("_record")
    if "line_no" in lines.columns:
        header_kind = when(col("line_no") == 1, HEADER).otherwise(REJECTED)
    else:
        line_order = when(col(IN_FIRST_SPLIT), monotonically_increasing_id())
        lines = lines.withColumn(_LINE_ORDER_COLUMN, line_order).drop(IN_FIRST_SPLIT)
        header_kind = lit(HEADER_LIKE)
    kind = (
        when(csv_lines.is_valid_flight_record(record), FLIGHT)
        .when(csv_lines.is_header(content), header_kind)
        .otherwise(REJECTED)
    )
    reason = (
        when(content == "", "blank")
        .when(csv_lines.is_header(content), "stray_header")
        .when(~csv_lines.has_all_cells(content), "cell_count")
        .otherwise("bad_number")
    )
    is_rejected = col("kind").isin(REJECTED, HEADER_LIKE)
    has_bad_number = col("reason") == "bad_number"
    return (
        _parse_lines(lines)
        .withColumn("kind", kind)
        .withColumn("reason", when(is_rejected, reason))
        .withColumn("_cells", when(has_bad_number, csv_lines.parse_text_cells(content)))
        .select(
            *lines.drop("line_text").columns,
            "kind",
            "reason",
            when(has_bad_number, csv_lines.first_invalid_column(col("_cells"))).alias(
                "bad_column"
            ),
            when(is_rejected, col("line_text")).alias("line_text"),
            *_RECORD_FIELDS,
        )
    )


def resolve_headers(classified: DataFrame) -> DataFrame:
    """Reclassify header candidates as headers or rejects. The input must be stored or cached."""
    return classified.filter(col("kind") != HEADER_LIKE).unionByName(
        _classify_header_candidates(classified)
    )


def select_flights(classified: DataFrame) -> DataFrame:
    return classified.filter(col("kind") == FLIGHT).drop(
        "kind", _LINE_ORDER_COLUMN, *REJECT_COLUMNS
    )


def select_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(col("kind") == REJECTED).drop(
        "kind", _LINE_ORDER_COLUMN, *FLIGHT_COLUMNS
    )


def parse_flights(lines: DataFrame) -> DataFrame:
    """Parse valid flights without deduplicating. Use ``load_lines`` to keep the other lines too."""
    flights = _parse_lines(lines).filter(
        csv_lines.is_valid_flight_record(col("_record"))
    )
    return flights.select(
        *lines.drop("line_text", IN_FIRST_SPLIT).columns, *_RECORD_FIELDS
    )


def load_lines(lines: DataFrame, path: str) -> LoadedDelivery:
    """Parse the lines once and write them to a new Parquet directory, partitioned by ``kind``."""
    classified = classify_lines(lines)
    classified.write.partitionBy("kind").parquet(path)
    reader = lines.sparkSession.read.schema(classified.schema)
    if _LINE_ORDER_COLUMN in classified.columns:
        _classify_header_candidates(reader.parquet(path)).write.partitionBy(
            "kind"
        ).mode("append").parquet(path)
    stored = reader.parquet(path)
    counts = stored.agg(*_kind_counts()).first()
    log.log(
        logging.WARNING if counts.rejected_count else logging.INFO,
        "loaded %d flights, skipped %d headers, set %d malformed lines aside in %s",
        *counts,
        path,
    )
    return LoadedDelivery(select_flights(stored), select_rejects(stored), *counts)


def reconcile_files(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Count each file's lines by kind and check that the total matches its source line count."""
    source_counts = lines.groupBy("file_name").agg(count("*").alias("line_count"))
    classified_counts = classified.groupBy("file_name").agg(*_kind_counts())
    classified_total = col("flight_count") + col("header_count") + col("rejected_count")
    return source_counts.join(classified_counts, "file_name", "full").withColumn(
        "adds_up", classified_total.eqNullSafe(col("line_count"))
    )


def _classify_header_candidates(classified: DataFrame) -> DataFrame:
    """Return the header candidates, marked 'header' if first in their file, else 'rejected'."""
    file_starts = classified.groupBy("file_name").agg(
        F.min(_LINE_ORDER_COLUMN).alias("start")
    )
    kind = when(col(_LINE_ORDER_COLUMN) == col("start"), HEADER).otherwise(REJECTED)
    candidates = classified.filter(col("kind") == HEADER_LIKE).join(
        file_starts, "file_name"
    )
    return candidates.withColumn("kind", kind).select(classified.columns)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``_content`` (the text without its line ending) and ``_record`` (its typed cells)."""
    stripped = lines.withColumn(
        "_content", csv_lines.strip_carriage_return("line_text")
    )
    return stripped.withColumn(
        "_record", once(csv_lines.parse_flight_record(col("_content")))
    )


def _kind_counts() -> list[Column]:
    kinds = (FLIGHT, HEADER, REJECTED)
    return [count_if(col("kind") == kind).alias(f"{kind}_count") for kind in kinds]
