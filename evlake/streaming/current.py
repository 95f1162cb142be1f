"""A stored table of current registrations, kept up to date while new versions arrive as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evlake.operators.casts import cast_numeric
from evlake.plans.current import merge_batch
from evlake.schemas import RAW_REGISTRATION_SCHEMA
from evlake.session import ensure_dir
from evlake.streaming.loads import ANY_FILE_AGE, start_stream


def keep_current(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge the Parquet files of registrations that arrive in ``source_dir`` into the table under ``root``.

    The stored table is the state: each micro-batch is merged by :func:`evlake.plans.current.merge_batch`,
    which keeps the newest version of each record, however late it arrives, and writes only the records
    that change. Of versions with equal times, the one in the later file counts. A micro-batch that is
    repeated after a failure finds its rows stored and changes nothing. Only records that changed are
    passed on, as the rows of :func:`evlake.plans.current.read_changes`. The longer the time between
    triggers, the fewer times the stored keys are compared.
    """
    ensure_dir(spark, source_dir)
    reader = spark.readStream.schema(RAW_REGISTRATION_SCHEMA).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(source_dir).withColumn("_arrived", F.col("_metadata.file_modification_time"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, root, cast_numeric(batch), then_by="_arrived", keep_changes=True)

    return start_stream(rows, merge, checkpoint, available_now)
