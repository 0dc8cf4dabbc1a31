"""Read and write results, exports and lookup tables with Spark's CSV data source."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from airside.functions.csv_lines import DOUBLED_QUOTES, INFERRED_TYPES, inferred_type
from airside.schema import LOOKUP_SCHEMA, TEXT

# Leading and trailing whitespace is part of the value.
_CSV_OPTIONS = {
    **DOUBLED_QUOTES,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 5_000_000
# Estimated bytes per field, including the delimiter. Flight fields average about five bytes.
_CELL_BYTES = 8


def write_csv(
    df: DataFrame,
    output_dir: str,
    header: bool = True,
    single_file: bool = False,
    **options,
) -> None:
    """Write CSV to a new directory. If it already exists, fail without modifying it.

    Files are at most roughly the session's input split size, unless field values are long.
    ``single_file`` writes the final rows in one task while upstream stages stay parallel. Use it
    for results that are small enough to share as one file.
    """
    writer = (df.repartition(1) if single_file else df).write.mode("errorifexists")
    max_rows = 0 if single_file else _estimate_rows_per_file(df)
    writer.options(
        **_CSV_OPTIONS, header=header, maxRecordsPerFile=max_rows, **options
    ).csv(output_dir)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV, failing the job on any malformed record. Empty fields are read as null.

    Without a ``schema``, an extra pass infers each column as int, bigint, double or string, and
    the columns of a headerless file are named ``_c0``, ``_c1`` and so on.

    ``line_breaks`` allows newlines in quoted fields. Each file is then read by a single task, and
    headerless files must use LF line endings, because the first newline could be inside a field.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, header=header, multiLine=line_breaks, mode="FAILFAST"
    )
    if line_breaks and not header:
        reader = reader.option("lineSep", "\n")
    if schema is not None:
        return reader.schema(schema).csv(path)
    # Spark's built-in schema inference would treat "9D" or "1e3" as numbers.
    raw_df = reader.csv(path)
    columns = [raw_df[i] for i in range(len(raw_df.columns))]
    type_indices = (
        raw_df.select([inferred_type(column) for column in columns]).first() or []
    )
    return raw_df.select(
        [column.cast(INFERRED_TYPES[i]) for column, i in zip(columns, type_indices)]
    )


def union_by_position(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates.

    Columns take their names from the first DataFrame and are cast to the widest type. Where the
    inferred types differ, a plain union would cast strings to numbers and fail.
    """
    names = dfs[0].columns
    dtypes = [
        _get_widest_type({dtype for _, dtype in column})
        for column in zip(*(df.dtypes for df in dfs), strict=True)
    ]
    casts = [col(f"`{name}`").cast(dtype) for name, dtype in zip(names, dtypes)]
    return reduce(DataFrame.union, (df.toDF(*names).select(casts) for df in dfs))


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace nulls with empty strings, for tables whose string columns are never null."""
    return df.fillna("", [field.name for field in df.schema if field.dataType == TEXT])


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV with a header and two columns, code and description.

    Duplicate codes raise ``ValueError``, because they would duplicate flights in a join.
    """
    lookup = fill_null_strings(read_csv(spark, path, LOOKUP_SCHEMA, line_breaks=True))
    duplicate = lookup.groupBy("code").count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(f"{path} lists code {duplicate.code} more than once")
    return lookup


def write_lookup(lookup: DataFrame, output_dir: str) -> None:
    """Export a lookup table in its published format: all fields quoted, CRLF line endings."""
    write_csv(
        lookup.select(LOOKUP_SCHEMA.names), output_dir, quoteAll=True, lineSep="\r\n"
    )


def _estimate_rows_per_file(df: DataFrame) -> int:
    """As many as fill ``spark.sql.files.maxPartitionBytes``, the share of one reading task."""
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(math.ceil(split_bytes / (_CELL_BYTES * len(df.columns))), ROWS_PER_FILE)


def _get_widest_type(dtypes: set[str]) -> str:
    if len(dtypes) == 1:
        return dtypes.pop()
    return (
        max(dtypes, key=INFERRED_TYPES.index)
        if dtypes.issubset(INFERRED_TYPES)
        else "string"
    )
