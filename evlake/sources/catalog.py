"""Layered catalog: databases per layer, managed and external tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from evlake.functions import quoted

# The four layers of the catalog: external files, raw loads, processed tables, analytics results.
LAYERS = ("external", "raw_ev", "processed", "analytics")


def ensure_layers(
    spark: SparkSession, layers: Sequence[str] = LAYERS, root: str | None = None
) -> None:
    """Create each layer's database if it is absent; existing layers are never dropped.

    With ``root``, a new layer's files live at ``<root>/<layer>.db``; otherwise in
    the session's warehouse.
    """
    for layer in layers:
        location = f" LOCATION '{root.rstrip('/')}/{layer}.db'" if root else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(layer)}{location}")


def save_as_table(df: DataFrame, table: str, layer_root: str | None = None) -> DataFrame:
    """Overwrite the catalog table ``layer.table`` with ``df`` and return the stored table."""
    spark = df.sparkSession
    layer = table.split(".")[0] if "." in table else None
    if layer:
        ensure_layers(spark, [layer], layer_root)
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


def register_external_table(
    spark: SparkSession,
    table: str,
    path: str,
    partition_cols: Sequence[str] = (),
    partition_types: dict[str, str] | None = None,
    layer_root: str | None = None,
) -> DataFrame:
    """Expose Parquet files at ``path`` as ``table`` in place, without copying data.

    The data columns' schema is discovered from the files; partition columns take
    ``partition_types`` (text by default, so ``"2020"`` and ``"01234"`` read back as
    written). All partition folders are registered, so filters on a partition
    column prune folders. Re-registering replaces only the catalog entry.
    Returns the table with its columns in the files' original order.
    """
    types = {c: "string" for c in partition_cols}
    types.update(partition_types or {})
    if "." in table:
        ensure_layers(spark, [table.split(".")[0]], layer_root)
    discovered = spark.read.parquet(path).schema
    data_fields = [f for f in discovered.fields if f.name not in types]
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in data_fields)
    parts = ", ".join(f"{quoted(c)} {types[c]}" for c in partition_cols)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {table}")
    ddl = f"CREATE TABLE {table} ({columns}{', ' + parts if parts else ''}) USING parquet"
    if partition_cols:
        ddl += " PARTITIONED BY (" + ", ".join(quoted(c) for c in partition_cols) + ")"
    ddl += f" LOCATION '{path}'"
    spark.sql(ddl)
    if partition_cols:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def table_in_order(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a catalog table with its columns in the order of ``schema``."""
    return spark.table(table).select(*[quoted(f.name) for f in schema.fields])
