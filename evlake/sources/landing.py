"""Landing raw export documents as single-line JSON in a raw zone."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.sources.exports import read_variant_documents, rejected_files
from evlake.sources.sinks import read_text_files, write_files


def land_raw_json(
    spark: SparkSession, source_root: str, zone_root: str, options: Mapping[str, str] | None = None
) -> tuple[int, DataFrame]:
    """Rewrite each export file under ``source_root`` as one line of standard JSON in the zone.

    Files that parse as one document (any layout, unquoted keys allowed) are written
    under the same relative path in a new version of the zone, so a file that has left
    the source leaves the zone too. :func:`latest_landing` finds the last whole version. The document is carried as a variant, so
    every field survives and key quoting, spacing and escapes are normalized.
    Returns the number of files written and the rejected files, which are not one whole document.
    If none is good, the new version of the zone is empty.
    """
    docs = read_variant_documents(spark, source_root, options)
    good = docs.where(~F.col("_bad")).select("path", F.to_json("v").alias("content"))
    version = f"{time.time_ns():020d}"
    written = write_files(good, f"{zone_root}/landed={version}", "path", "content")
    # The version counts from here on: an unfinished run never becomes the latest.
    finished = spark.createDataFrame([(version, written)], "version string, files bigint")
    finished.write.mode("append").parquet(f"{zone_root}/_versions")
    return written, rejected_files(docs)


def latest_landing(spark: SparkSession, zone_root: str) -> str:
    """Folder of the last version of the zone that was landed as a whole."""
    last = spark.read.parquet(f"{zone_root}/_versions").agg(F.max("version")).first()[0]
    return f"{zone_root}/landed={last}"


def landed_lines(spark: SparkSession, zone_root: str) -> DataFrame:
    """Path and line of every document in the latest version of the zone."""
    last = spark.read.parquet(f"{zone_root}/_versions").orderBy(F.desc("version")).first()
    if not last["files"]:
        return spark.createDataFrame([], "path string, line string")
    return read_text_files(spark, latest_landing(spark, zone_root))
