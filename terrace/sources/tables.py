"""Reading the named input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet at ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def file_system(spark: SparkSession, location: str) -> tuple:
    """The file system that holds ``location``, and the location as one of its paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def complete_versions(spark: SparkSession, location: str) -> list[str]:
    """The folders of all complete versions of a stored table, oldest first."""
    files, root = file_system(spark, location)
    if not files.exists(root):
        return []
    folders = [status.getPath() for status in files.listStatus(root) if status.isDirectory()]
    return sorted(str(folder) for folder in folders if files.exists(file_system(spark, f"{folder}/_SUCCESS")[1]))


def latest_version(spark: SparkSession, location: str) -> str | None:
    """The folder of the newest complete version of a stored table, or None if there is none."""
    return max(complete_versions(spark, location), default=None)


def read_written(spark: SparkSession, location: str, schema: StructType | str) -> DataFrame:
    """Rows written to ``location`` so far, with the given schema; none if nothing was written yet."""
    files, root = file_system(spark, location)
    return spark.read.schema(schema).parquet(location) if files.exists(root) else spark.createDataFrame([], schema)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table over JDBC.

    With a numeric ``partition_column`` and its bounds, the read is split into ``num_partitions``
    range queries that run in parallel; filters and projections on the result are pushed into them.
    """
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
