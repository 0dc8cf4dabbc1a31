"""Schema inference and merging for delivered files without a declared schema."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from airside.functions import csv_lines
from airside.functions.columns import once
from airside.functions.csv_lines import CELL_COUNT, CELL_NAMES, INFERRED_TYPES


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return the header name, narrowest type and merged type for each file and cell position.

    Only numbered lines with all 22 cells are used. A column with no values is inferred as string.
    """
    cells = _with_cells(lines)
    file_types = _infer_types_by_file(cells)
    headers = cells.filter(col("is_header") & (col("line_no") == 1)).select(
        "file_name", array("cells.*").alias("names")
    )
    type_names = lit(INFERRED_TYPES)
    return (
        file_types.join(
            broadcast(_get_widest_types(file_types)), "index"
        )  # one row per position
        .join(headers, "file_name", "left")
        .select(
            "file_name",
            (col("index") + 1).alias("cell_position"),
            get("names", "index").alias("header_name"),
            get(type_names, "type").alias("inferred_type"),
            get(type_names, "united").alias("united_type"),
        )
    )


def parse_header_names(first_line: DataFrame) -> list[str | None]:
    """Return the names in a file's first line if it is a full header. Missing names are None."""
    header = _with_cells(first_line).filter("is_header").select("cells.*").first()
    return list(header or [None] * CELL_COUNT)


def union_with_inferred_schema(lines: DataFrame, header: list[str | None]) -> DataFrame:
    """Union all files by position, casting each column to its widest type across files.

    Every non-header line with 22 cells becomes a row, and no value is cast to null. Columns whose
    name in ``header`` is missing or duplicated fall back to ``_c0``, ``_c1`` and so on.
    """
    cells = _with_cells(lines)
    widest_types = dict(_get_widest_types(_infer_types_by_file(cells)).collect())
    name_counts = Counter(name.lower() for name in header if name)
    name_counts.update(f"_c{index}" for index in range(CELL_COUNT))
    columns = [
        col("cells")[cell]
        .cast(INFERRED_TYPES[widest_types.get(index, -1)])
        .alias(name if name and name_counts[name.lower()] == 1 else f"_c{index}")
        for index, (cell, name) in enumerate(zip(CELL_NAMES, header))
    ]
    return cells.filter(~col("is_header")).select(columns)


def profile_columns(df: DataFrame, header: list[str | None]) -> DataFrame:
    """Return one row per column with its type, counts and, if numeric, min, max and mean."""
    profiles = []
    for position, (name, (_, dtype)) in enumerate(zip(header, df.dtypes), 1):
        values = col(f"cell_{position}")
        numeric_values = (lit(None) if dtype == "string" else values).cast("double")
        profiles.append(
            struct(
                lit(position).alias("cell_position"),
                lit(name).cast("string").alias("header_name"),
                lit(dtype).alias("column_type"),
                count("*").alias("row_count"),
                count(values).alias("value_count"),
                F.min(numeric_values).alias("min_value"),
                F.max(numeric_values).alias("max_value"),
                avg(numeric_values).alias("mean_value"),
            )
        )
    return df.toDF(*CELL_NAMES).agg(array(profiles).alias("all")).select(inline("all"))


def _with_cells(lines: DataFrame) -> DataFrame:
    """Parse lines into ``cells`` and add ``is_header``, dropping lines with a wrong cell count."""
    content = csv_lines.strip_carriage_return("line_text")
    cells = when(csv_lines.has_all_cells(content), csv_lines.parse_text_cells(content))
    return lines.select(
        *lines.drop("line_text").columns,
        csv_lines.is_header(content).alias("is_header"),
        once(cells).alias("cells"),
    ).filter(col("cells").isNotNull())


def _infer_types_by_file(cells: DataFrame) -> DataFrame:
    type_exprs = [csv_lines.inferred_type(col("cells")[name]) for name in CELL_NAMES]
    return (
        cells.filter(~col("is_header"))
        .groupBy("file_name")
        .agg(array(*type_exprs).alias("types"))
        .select("file_name", posexplode("types").alias("index", "type"))
    )


def _get_widest_types(file_types: DataFrame) -> DataFrame:
    return file_types.groupBy("index").agg(F.max("type").alias("united"))
