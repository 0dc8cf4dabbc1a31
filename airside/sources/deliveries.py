"""Read delivered CSV files as raw text lines.

A delivery directory contains files such as ``2024-04_0001.csv``, prefixed with their delivery
month. Headers are optional. Files are read as text and each line is passed to Spark's CSV parser
(see ``operators.ingest``), because the CSV data source silently drops blank lines and treats the
first line as a header regardless of its content. Large files are still split across tasks.

Files restored from archived lines are stored as ordered parts under ``file_name=<name>/``
instead. The readers handle both layouts.
"""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lpad,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import BooleanType

from airside.distributed.broadcast import broadcast_if_small
from airside.distributed.skew import spread
from airside.functions.arithmetic import quotient
from airside.schema import TEXT, build_schema
from airside.sources.datasets import create_empty_dataframe
from airside.sources.filesystem import Folder
from airside.sources.scratch import materialize

# Flags the lines in a file's first input split. The first of them may be a header.
IN_FIRST_SPLIT = "in_first_split"
LINE_SCHEMA = build_schema(
    file_name=TEXT, line_text=TEXT, **{IN_FIRST_SPLIT: BooleanType()}
)

LINES_PER_PART = 250_000

# By default, a file stream ignores files more than a week older than the newest one.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_FILE_PARTITION_PREFIX = "file_name="
_PART_DIGITS = 15
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def list_files(spark: SparkSession, folder: str, month: str = "") -> dict[str, str]:
    """Map delivered file names to their paths, optionally filtered by ``month`` (yyyy-MM)."""
    files = {}
    for entry in Folder(spark, folder).entries():
        name = (
            unquote(entry.removeprefix(_FILE_PARTITION_PREFIX))
            if entry.startswith(_FILE_PARTITION_PREFIX)
            else entry
        )
        if name.startswith(month):
            files[name] = f"{folder}/{entry}"
    return files


def parse_delivery_month(file_name: str) -> str:
    return file_name[: len("yyyy-MM")]


def read_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the given files as one ``LINE_SCHEMA`` row per line."""
    patterns = _escape_glob_paths(paths)
    if not patterns:
        return create_empty_dataframe(spark, LINE_SCHEMA)
    return spark.read.options(**_TEXT_OPTIONS).text(patterns).select(_line_columns())


def read_lines(spark: SparkSession, folder: str, month: str = "") -> DataFrame:
    """Read the lines in a delivery directory. If ``month`` is given, open only that month's files."""
    return read_files(
        spark, list_files(spark, folder, month).values() if month else [folder]
    )


def read_first_line(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first line of the file whose name sorts first."""
    files = list_files(spark, folder)
    lines = read_files(spark, [files[name] for name in sorted(files)[:1]]).filter(
        IN_FIRST_SPLIT
    )
    return (
        lines.withColumn("order", monotonically_increasing_id())
        .orderBy("order")
        .limit(1)
    )


def stream_lines(spark: SparkSession, folder: str, max_files: int = 1_000) -> DataFrame:
    """Stream lines from files arriving in ``folder``, up to ``max_files`` files per micro-batch."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, **MAX_FILE_AGE_OPTIONS, maxFilesPerTrigger=max_files
    )
    return reader.text(folder).select(_line_columns())


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines like ``read_lines``, with a 1-based ``line_no`` within each file.

    Lines are numbered within each input split and then offset by the row counts of the preceding
    splits, so no file has to go through a single task. The initial row IDs are materialized because
    a second scan may produce different splits if the cluster gains or loses executors.
    """
    split_key = ["file_name", "path", "start"]
    lines = materialize(
        spark.read.options(**_TEXT_OPTIONS)
        .text(_escape_glob_paths([folder]))
        .select(
            *_line_columns(),
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("row_id"),
        ),
        "lines",
    )
    file_window = Window.partitionBy("file_name").orderBy("path", "start")
    offsets = (
        lines.groupBy(split_key)
        .agg(count("*").alias("size"), F.max("row_id").alias("last_id"))
        .select(
            *split_key,
            (F.sum("size").over(file_window) - col("last_id")).alias("offset"),
        )
    )
    return lines.join(
        broadcast_if_small(materialize(offsets, "line-offsets")), split_key
    ).select("file_name", (col("row_id") + col("offset")).alias("line_no"), "line_text")


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``line_text``) as files in a new directory.

    Any extra columns become leading partition columns.
    """
    part = lpad(quotient("line_no", LINES_PER_PART).cast("string"), _PART_DIGITS, "0")
    partition_columns = [
        *lines.drop("file_name", "line_no", "line_text").columns,
        "file_name",
        "part",
    ]
    (
        spread(lines.withColumn("part", part), partition_columns, lines.count())
        .sortWithinPartitions(*partition_columns, "line_no")
        .drop("line_no")
        .write.partitionBy(partition_columns)
        .text(folder, lineSep="\n")
    )


def _line_columns() -> list[Column]:
    path = col("_metadata.file_path")
    basename = col("_metadata.file_name")
    grandparent_dir = substring_index(substring_index(path, "/", -3), "/", 1)
    is_restored = grandparent_dir.startswith(_FILE_PARTITION_PREFIX)
    restored_name = substr(grandparent_dir, lit(len(_FILE_PARTITION_PREFIX) + 1))
    # A restored file's name is percent-encoded twice: as a partition value and as part of the path.
    decoded = when(
        is_restored, _percent_decode(_percent_decode(restored_name))
    ).otherwise(_percent_decode(basename))
    name = (
        when(path.contains("%"), decoded)
        .when(is_restored, restored_name)
        .otherwise(basename)
    )
    in_first_part = ~is_restored | path.contains(f"/part={0:0{_PART_DIGITS}}/")
    in_first_split = (col("_metadata.file_block_start") == 0) & in_first_part
    text = col("value").alias("line_text")
    return [name.alias("file_name"), text, in_first_split.alias(IN_FIRST_SPLIT)]


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters, since Spark interprets paths as glob patterns."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
