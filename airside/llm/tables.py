"""Helpers for loading corpus tables and passing user columns through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from airside.sources.datasets import table_path


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the following tables, including any extra columns.

    - ``documents``: ``doc_id``, ``text`` and, if known, ``lang``
    - ``labels``: ``doc_id`` and ``quality``, which is 1 for good and 0 for bad
    - ``embeddings``: ``vec_id``, ``embedding`` and ``label``
    - ``pages``: ``page_id``, ``url`` and ``html``
    """
    return spark.read.parquet(table_path(data_dir, table))


def set_aside(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting non-text columns in ``aside`` to avoid name collisions."""
    extra_columns = [_quoted_column(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", struct(extra_columns).alias("aside"))


def restore_columns(nested: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``set_aside(docs)``, returning ``nested`` with exactly the columns of ``docs``."""
    return nested.select("text", "aside.*").select(
        [_quoted_column(name) for name in docs.columns]
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
