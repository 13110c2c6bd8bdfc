"""Post sources: the message log (batch or stream) and CSV exports of posts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.schemas import POST_FIELDS, RECORD_SCHEMA
from terrace.sources.tables import file_system


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The message log in batch, with its fixed record schema (Kafka's columns)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stream_records(spark: SparkSession, path: str, topics: list[str] | None = None, pattern: str | None = None,
                   max_files_per_trigger: int | None = None, file_glob: str | None = None,
                   kafka_options: dict | None = None) -> DataFrame:
    """The message log as a stream.

    With ``kafka_options`` (which must hold ``kafka.bootstrap.servers``) it subscribes to a broker:
    to ``topics`` when given, else to the topics matching ``pattern`` (default: all). Without them it
    reads Parquet files carrying the same columns as they land in ``path`` (``file_glob`` picks
    file names); ``topics`` and ``pattern`` then filter the topic column. If ``path`` has a folder
    named ``file_glob`` when the stream starts, as Spark writes tables, the log is the files in it.
    """
    if kafka_options:
        reader = spark.readStream.format("kafka").options(**kafka_options)
        if topics is not None:
            reader = reader.option("subscribe", ",".join(topics))
        else:
            reader = reader.option("subscribePattern", pattern or ".*")
        return reader.load().select(*RECORD_SCHEMA.fieldNames())
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        files, named = file_system(spark, f"{path.rstrip('/')}/{file_glob}")
        if files.exists(named) and files.getFileStatus(named).isDirectory():
            path, file_glob = named.toString(), None
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    frame = reader.parquet(path)
    if topics is not None:
        frame = frame.filter(F.col("topic").isin(list(topics)))
    elif pattern:
        frame = frame.filter(F.col("topic").rlike(f"^(?:{pattern})$"))
    return frame


def read_post_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Concatenate headered UTF-8 CSV exports of posts; every value stays a string.

    Quoted fields may hold newlines and doubled quotes. Files whose headers differ are aligned by
    column name, with missing columns null; a path may also name a folder of files with the same header.
    Each row keeps its ``source_file`` and its number there, ``line_number``, from 1 for the first row.
    """
    if isinstance(paths, str):
        paths = [paths]
    frames = []
    for path in paths:
        frame = (spark.read.option("header", True).option("multiLine", True)
                 .option("escape", '"').option("encoding", "UTF-8").csv(path))
        frame = frame.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in frame.columns],
                             F.col("_metadata.file_path").alias("source_file"))
        frames.append(frame)
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    for name in POST_FIELDS:
        if name not in combined.columns:
            combined = combined.withColumn(name, F.lit(None).cast("string"))
    # A file whose fields may hold newlines is read by one task, in order.
    in_file = Window.partitionBy("source_file").orderBy("_read_order")
    return (combined.withColumn("_read_order", F.monotonically_increasing_id())
            .withColumn("line_number", F.row_number().over(in_file)).drop("_read_order"))
