"""A bucketed table that Spark can join and aggregate on its keys without a shuffle."""

import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airside.sources.filesystem import Folder
from airside.sources.stored_table import StoredTable


class BucketedTable(StoredTable):
    """A stored table whose data directories all share the same bucketing.

    The bucket count is fixed by the first writer's ``spark.sql.shuffle.partitions``. Spark only
    reads bucket metadata from its catalog, so each directory is temporarily registered as an
    external table. Dropping that table does not delete the files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: list[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = keys

    @cached_property
    def buckets(self) -> int:
        """The bucket count, persisted as the name of an empty directory."""
        metadata_dir = Folder(self.spark, f"{self.path}/_buckets")
        if not (metadata_dir.exists() and metadata_dir.entries()):
            num_partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
            Folder(self.spark, f"{metadata_dir.path}/{num_partitions}").create()
        return int(metadata_dir.entries()[0])

    def _write_files(self, rows: DataFrame, path: str) -> None:
        table_name = _generate_table_name()
        writer = rows.repartition(self.buckets, *self.keys).write.bucketBy(
            self.buckets, self.keys
        )
        writer.saveAsTable(
            table_name, format="parquet", path=Folder(self.spark, path).absolute()
        )
        rows.sparkSession.sql(f"DROP TABLE {table_name}")

    def _read_files(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.union, map(self._read_buckets, paths))

    def _read_buckets(self, path: str) -> DataFrame:
        table_name = _generate_table_name()
        location = (
            Folder(self.spark, path)
            .absolute()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet LOCATION '{location}'"
            f" CLUSTERED BY ({', '.join(self.keys)}) INTO {self.buckets} BUCKETS"
        )
        try:
            # Strip the table qualifiers from the columns, or a union will not preserve bucketing.
            return self.spark.table(table_name).toDF(*self.schema.names)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def _generate_table_name() -> str:
    return f"airside_{uuid.uuid4().hex}"
