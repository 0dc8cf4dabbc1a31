"""Read and write datasets: directories with one Parquet table per entry in ``TABLE_SCHEMAS``."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from airside.schema import TABLE_SCHEMAS
from airside.sources.filesystem import Folder

# Maximum concurrent output files per task. A task only sorts if it writes more partitions than this.
MAX_OPEN_FILES = 32
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_lookups(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Load the given lookup tables (all five by default), keyed by name."""
    table_names = table_names or [
        name for name in TABLE_SCHEMAS if name.endswith("_codes")
    ]
    return {name: load(spark, data_dir, name) for name in table_names}


def register_temp_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table present in the dataset as a temp view of the same name."""
    for table_name in TABLE_SCHEMAS:
        if Folder(spark, table_path(data_dir, table_name)).exists():
            load(spark, data_dir, table_name).createOrReplaceTempView(table_name)


def save(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new directory and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str | None) -> None:
    """Write Parquet to a new directory, partitioned by the ``partition_by`` column if given.

    By default, each task sorts all its uncompressed rows by the partition column before writing.
    This enables concurrent output writers to skip that sort, then restores the session config.
    """
    conf = df.sparkSession.conf
    original_limit = conf.get(_MAX_OPEN_FILES_KEY)
    conf.set(_MAX_OPEN_FILES_KEY, int(original_limit) or MAX_OPEN_FILES)
    try:
        df.write.parquet(path, partitionBy=partition_by)
    finally:
        conf.set(_MAX_OPEN_FILES_KEY, original_limit)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def create_dataframe_from_arrays(spark: SparkSession, **columns) -> DataFrame:
    """Create a small DataFrame from NumPy arrays via Arrow."""
    return spark.createDataFrame(pa.table(columns))
