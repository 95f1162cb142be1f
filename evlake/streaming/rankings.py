"""A model-popularity ranking kept current while registration rows stream in."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from evlake.operators.analytics import rank
from evlake.streaming.loads import ANY_FILE_AGE

_FINISHED = "version bigint, folder string"


def stream_model_counts(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    publish_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count registrations per model over Parquet files arriving in ``source_dir``.

    The running counts live in the state store (one entry per model, so state is
    bounded by the number of models, not rows); they are checkpointed with the
    source offsets, so a restart resumes without losing or recounting rows. No
    watermark is used: every row counts, however late. After each micro-batch
    the complete, updated ranking is published as a new version under
    ``publish_path``. Readers take the last one that is listed as finished.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(source_dir)
    counts = rows.groupBy("model").agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(f"{publish_path}/rankings/{folder}")
        # The version counts from here on; a repeated batch adds an equal one.
        finished = batch.sparkSession.createDataFrame([(batch_id, folder)], _FINISHED).coalesce(1)
        finished.write.mode("append").parquet(f"{publish_path}/finished")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def published_ranking(spark: SparkSession, publish_path: str) -> DataFrame:
    """The last published ranking, highest count first, ties by model."""
    last = spark.read.schema(_FINISHED).parquet(f"{publish_path}/finished").orderBy(F.desc("version")).first()
    ranking = spark.read.parquet(f"{publish_path}/rankings/{last['folder']}")
    return rank(ranking.select("model", "count"), ["count"], ["model"])
