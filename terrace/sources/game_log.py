"""The basketball game log as a headered CSV with a fixed 23-column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.schemas import GAME_LOG_SCHEMA


def read_game_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read game-log CSV files, binding columns by position to the fixed schema.

    The header line is skipped but its names are not trusted (``enforceSchema``), so a file whose
    header spells a column differently still loads by position. Unparseable numbers become null.
    """
    return (spark.read.schema(GAME_LOG_SCHEMA)
            .option("header", True)
            .option("enforceSchema", True)
            .option("mode", "PERMISSIVE")
            .csv(path))
