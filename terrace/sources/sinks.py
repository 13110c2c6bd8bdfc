"""Writers: stored tables, partition-replacing history tables and topic publishing."""

from __future__ import annotations

import time
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame


def write_version(df: DataFrame, location: str) -> str:
    """Store ``df`` as the newest version of the table at ``location``; returns the version's folder.

    Earlier versions stay, so results read from them remain valid, and a failed write leaves the table
    as it was.
    """
    folder = f"{location}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(folder)
    return folder


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Make ``df`` the rows of one partition of a table, also when it is empty."""
    df.write.mode("overwrite").parquet(f"{path}/{column}={quote(value, safe='')}")


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` into a table partitioned by ``partition_by``, replacing only the partitions it
    holds rows for. Rewriting the same partition values is idempotent: a rerun replaces its own
    earlier rows and leaves every other partition untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table's rows over JDBC."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table over JDBC."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def publish_records(records: DataFrame, path: str | None = None, kafka_options: dict | None = None) -> None:
    """Publish (topic, key, value) records, each to the topic named in its row.

    With ``kafka_options`` (holding ``kafka.bootstrap.servers``) the records go to the broker in one
    write, routed by the ``topic`` column. Otherwise they are appended to a folder per topic under
    ``path``. Either way delivery is at least once.
    """
    if kafka_options:
        records.select("topic", "key", "value").write.format("kafka").options(**kafka_options).save()
        return
    if path is None:
        raise ValueError("publish_records needs a path or kafka_options")
    records.select("topic", "key", "value").write.mode("append").partitionBy("topic").parquet(path)
