"""Football competition files: one multi-line JSON document per season and league.

Files arrive either as rows of a table (``path``, ``body``, ``modified_at``) or as a folder tree
``<root>/<season>/<league>.json``. Both give the same frame, so every football operator works on
either. A multi-line document cannot be split, so read parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_match_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``, whole, as (path, body, modified_at).

    Paths are kept as Spark lists them; season and league are taken from the last two path parts.
    """
    files = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
