"""Audit of landed export files before ingestion: readable, complete, new, and with a known header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.schemas import EXPORT_FIELD_NAMES, RECORD_FIELDS
from evlake.sources.exports import read_file_texts, variant_documents


def audit_exports(files: DataFrame) -> DataFrame:
    """One row per file with what an ingest of it would accept, reject and repeat.

    ``files`` has ``path``, ``exported_at`` and the content ``body``. A file is ``readable`` if it is
    one whole JSON document, by the test that the readers use. ``records`` counts the elements of
    its data, ``rejected_records`` those that are null or too short, ``long_records`` those with
    extra cells. ``header_fits`` tells whether the first header fields are the 28 of the schema in
    order, and ``added_columns`` names those after them. These five are null for unreadable files.
    ``copy_of`` is the path of the first file, by time and path, with the same bytes, and null for
    that file itself. Copies are found by digests, so no content is shuffled.
    """
    body = F.coalesce("body", F.lit(""))
    texts = files.select("path", "exported_at", F.sha2(body, 256).alias("digest"), body.alias("text"))
    docs = variant_documents(texts)
    fields = F.transform(
        F.try_variant_get("v", "$.meta.view.columns", "array<struct<fieldName:string>>"), lambda c: c["fieldName"]
    )
    cells = F.transform(
        F.try_variant_get("v", "$.data", "array<variant>"),
        lambda record: F.coalesce(F.size(F.try_variant_get(record, "$", "array<variant>")), F.lit(-1)),
    )
    none = F.array().cast("array<int>")
    wanted = F.array(*[F.lit(name) for name in EXPORT_FIELD_NAMES])
    size = len(RECORD_FIELDS)
    measured = docs.select(
        "path", "exported_at", "digest", (~F.col("_bad")).alias("readable"),
        F.coalesce(cells, none).alias("cells"), F.coalesce(fields, F.array().cast("array<string>")).alias("fields"),
    )
    whole = F.col("readable")
    audited = measured.select(
        "path", "exported_at", "digest", "readable",
        F.when(whole, F.size("cells")).alias("records"),
        F.when(whole, F.size(F.filter("cells", lambda n: n < size))).alias("rejected_records"),
        F.when(whole, F.size(F.filter("cells", lambda n: n > size))).alias("long_records"),
        F.when(whole, F.slice("fields", 1, size) == wanted).alias("header_fits"),
        F.when(whole, F.slice("fields", size + 1, 1 << 30)).alias("added_columns"),
    )
    first = files.groupBy(F.sha2(body, 256).alias("digest")).agg(
        F.min_by("path", F.struct("exported_at", "path")).alias("first_path")
    )
    return audited.join(first, "digest").select(
        "path", "readable", "records", "rejected_records", "long_records", "header_fits", "added_columns",
        F.when(F.col("first_path") != F.col("path"), F.col("first_path")).alias("copy_of"),
    )


def audit_folder(spark: SparkSession, root: str) -> DataFrame:
    """Audit all files under ``root``, empty ones too; of equal files, the first path is no copy."""
    files = read_file_texts(spark, root).select("path", F.lit(None).cast("timestamp").alias("exported_at"), "text")
    return audit_exports(files.withColumnRenamed("text", "body"))
