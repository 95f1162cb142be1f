"""Parquet writers, their read-back, and per-file writers for raw zones."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlake.functions import quoted, relative_path
from evlake.session import arrow_uri, mark_finished, path_exists, qualified_uri


#: Stands for empty text in the folder names of a partition column.
EMPTY_TEXT = "__EMPTY_TEXT__"
#: Stands for null there.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Where a table of very many folders lists its files.
FILE_LIST = "_files"
#: Characters that folder names of partition values hold as ``%`` and two hexadecimal digits.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def partition_for_write(df: DataFrame, cols: Sequence[str], layout: str = "rebalance") -> DataFrame:
    """Shuffle rows before a write partitioned by ``cols``.

    Two layouts:

    - ``"rebalance"``: an AQE rebalance on the partition columns. AQE sizes the
      write tasks from the measured data and splits a skewed (hot) partition
      value over several tasks. Right for few partition values, such as years.
    - ``"hash"``: hash partitioning into three tasks for each core of the cluster.
      Right for very many small partition values (one folder per value, such as
      a timestamp), where the cost is per file and all tasks should write in
      parallel; each value lands in one task, so it gets one file. The number is given,
      or AQE would merge the tasks until each has enough bytes, however many files that is.

    The layout never depends on the data.
    """
    keys = [F.col(quoted(c)) for c in cols]
    if layout == "hash":
        return df.repartition(3 * df.sparkSession.sparkContext.defaultParallelism, *keys)
    if layout == "rebalance":
        return df.hint("rebalance", *cols)
    raise ValueError(f"unknown layout {layout!r}")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    layout: str = "rebalance",
) -> None:
    """Write ``df`` as Parquet in ``mode`` (``overwrite`` or ``append``), optionally partitioned.

    Partitioned writes first go through :func:`partition_for_write`. A folder name can't tell
    empty text from null, so it is written as ``EMPTY_TEXT``; :func:`read_parquet_as` can turn that back.
    Overwriting in the ``"hash"`` layout goes through :func:`_write_folders`.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    cols = list(partition_by or [])
    texts = [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]
    for c in texts:
        df = df.withColumn(c, F.when(F.col(quoted(c)) == "", F.lit(EMPTY_TEXT)).otherwise(F.col(quoted(c))))
    out = partition_for_write(df, cols, layout) if cols else df
    if cols and layout == "hash" and mode == "overwrite":
        _write_folders(out, path, cols)
        return
    writer = out.write.mode(mode)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def _escaped(text: str) -> str:
    return _ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", text)


def _folder_writer(root_uri: str, cols: Sequence[str], run: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write rows sorted by the texts of ``cols``, which come first, as a file for each of their values."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs
        from pyarrow import parquet

        filesystem, base = pafs.FileSystem.from_uri(arrow_uri(root_uri))
        name = f"part-{TaskContext.get().partitionId():05d}-{run}.parquet"
        unfinished = f".{name}.{uuid.uuid4().hex}.tmp"
        values, folder, writer = None, "", None

        def finish() -> None:
            if writer:
                writer.close()
                filesystem.move(f"{folder}/{unfinished}", f"{folder}/{name}")

        for batch in batches:
            rows = batch.select(batch.schema.names[len(cols) :])
            written, start = [], 0
            for key, same in groupby(zip(*(c.to_pylist() for c in batch.columns[: len(cols)]))):
                size = sum(1 for _ in same)
                # A value may go on in the next batch.
                if writer is None or key != values:
                    finish()
                    names = [f"{_escaped(c)}={NULL_FOLDER if v is None else _escaped(v)}" for c, v in zip(cols, key)]
                    values, folder = key, "/".join([base.rstrip("/"), *names])
                    written.append(("/".join([*names, name]), *key))
                    filesystem.create_dir(folder, recursive=True)
                    writer = parquet.ParquetWriter(f"{folder}/{unfinished}", rows.schema, filesystem=filesystem, store_schema=False)
                writer.write_batch(rows.slice(start, size))
                start += size
            if written:
                listed = [pa.array(c, pa.string()) for c in zip(*written)]
                yield pa.RecordBatch.from_arrays(listed, names=["file", *(f"_key{i}" for i in range(len(cols)))])
        finish()

    return write


def _write_folders(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Overwrite a table that has a folder for each of very many values of ``cols``.

    Spark's writer moves all files once more at the end, one after the other on the driver, which
    takes longer than writing them. Here each task puts its files in place itself. All rows of a
    value must be in one partition of ``df``, so that a repeated task replaces its own files.
    The files are listed in ``FILE_LIST``, which readers of the table pass over unless they are
    :func:`read_parquet_as`. The table is whole once it holds ``_SUCCESS``.
    """
    spark = df.sparkSession
    # Spark clears the folder.
    empty = df.limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    empty.partitionBy(*cols).parquet(path)
    keys = [F.col(quoted(c)).cast("string").alias(f"_key{i}") for i, c in enumerate(cols)]
    rows = df.select(*keys, *[quoted(c) for c in df.columns if c not in cols])
    rows = rows.sortWithinPartitions(*[f"_key{i}" for i in range(len(cols))])
    writer = _folder_writer(qualified_uri(spark, path), cols, uuid.uuid4().hex)
    files = rows.mapInArrow(writer, ", ".join(["file string", *(f"_key{i} string" for i in range(len(cols)))]))
    files.write.parquet(f"{path.rstrip('/')}/{FILE_LIST}")
    mark_finished(spark, path)


def _file_reader(root_uri: str, names: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of the listed files: the texts of their partition values, then the columns ``names``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs
        from pyarrow import parquet

        filesystem, base = pafs.FileSystem.from_uri(arrow_uri(root_uri))
        for batch in batches:
            small: list[pa.RecordBatch] = []
            for file, *key in zip(*(c.to_pylist() for c in batch.columns)):
                with filesystem.open_input_file(f"{base.rstrip('/')}/{file}") as source:
                    for rows in parquet.ParquetFile(source).iter_batches(columns=list(names), use_threads=False):
                        values = [pa.repeat(pa.scalar(v, pa.string()), len(rows)) for v in key]
                        columns = [*values, *(rows.column(n) for n in names)]
                        small.append(pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[1:], *names]))
                        if len(small) == 1000 or len(rows) > 1000:
                            yield from pa.Table.from_batches(small).combine_chunks().to_batches()
                            small = []
            if small:
                yield from pa.Table.from_batches(small).combine_chunks().to_batches()

    return read


def _read_folders(spark: SparkSession, path: str, schema: T.StructType, cols: Sequence[str]) -> DataFrame:
    """Read a table written by :func:`_write_folders` from its list of files, without listing its folders."""
    files = spark.read.parquet(f"{path.rstrip('/')}/{FILE_LIST}")
    files = files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    plain = [f for f in schema.fields if f.name not in cols]
    keys = [T.StructField(f"_key{i}", T.StringType()) for i in range(len(cols))]
    rows = files.mapInArrow(_file_reader(qualified_uri(spark, path), [f.name for f in plain]), T.StructType(keys + plain))
    return rows.select(
        *[F.col(f"_key{cols.index(f.name)}").cast(f.dataType).alias(f.name) if f.name in cols else quoted(f.name) for f in schema.fields]
    )


def read_parquet_as(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet written from a frame of ``schema``, restoring types and column order.

    Partition values come back as the text they were written with (``"01234"``
    stays text, ``"2020"`` is not turned into an integer) because the schema is
    given rather than inferred; partition columns return to their original place.
    Name them in ``partition_by`` to get empty text back as it was.
    """
    if partition_by and path_exists(spark, f"{path.rstrip('/')}/{FILE_LIST}"):
        df = _read_folders(spark, path, schema, list(partition_by))
    else:
        df = spark.read.schema(schema).parquet(path)

    def restored(field: T.StructField) -> Column:
        column = F.col(quoted(field.name))
        if field.name in partition_by and isinstance(field.dataType, T.StringType):
            return F.when(column == EMPTY_TEXT, F.lit("")).otherwise(column).alias(field.name)
        return column

    return df.select(*map(restored, schema.fields))


def write_with_rejects(rows: DataFrame, rejects: DataFrame, root: str) -> DataFrame:
    """Store ``rows`` at ``<root>/rows`` and ``rejects`` at ``<root>/rejects``; returns the stored rows."""
    spark = rows.sparkSession
    write_parquet(rejects, f"{root.rstrip('/')}/rejects")
    write_parquet(rows, f"{root.rstrip('/')}/rows")
    return spark.read.schema(rows.schema).parquet(f"{root.rstrip('/')}/rows")


def write_curated(df: DataFrame, root: str) -> str:
    """Overwrite the full curated table at ``<root>/data.parquet``; returns its path."""
    path = root.rstrip("/") + "/data.parquet"
    write_parquet(df, path, mode="overwrite")
    return path


def _file_writer(root_uri: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write whole files straight from Arrow's memory: a batch of them may be large, and is never copied."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(arrow_uri(root_uri))
        base = base.rstrip("/")
        made: set[str] = set()
        for batch in batches:
            sizes = []
            for rel, content in zip(batch.column("path"), batch.column("content")):
                target = f"{base}/{rel.as_py()}"
                folder, name = target.rsplit("/", 1)
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                data = content.as_buffer()
                tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as stream:
                    stream.write(data)
                filesystem.move(tmp, target)
                sizes.append(data.size)
            yield pa.RecordBatch.from_pydict({"files": [len(sizes)], "bytes": [sum(sizes)]})

    return write


def write_files(df: DataFrame, root: str, path_col: str = "path", content_col: str = "content") -> int:
    """Write each row's text as one file at ``<root>/<path>``, replacing any file there.

    Files are written by the executors in parallel (Arrow batches through
    ``mapInArrow``), each to a hidden temporary name and then moved into place,
    so a retried task rewrites the same file and readers never see half a file.
    Returns the number of files written.
    """
    spark = df.sparkSession
    root_uri = qualified_uri(spark, root)
    rows = df.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"))
    written = rows.mapInArrow(_file_writer(root_uri), "files long, bytes long")
    total = written.agg(F.sum("files").alias("n")).collect()[0]["n"]
    return int(total or 0)


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: path relative to ``root`` and line."""
    raw = spark.read.option("recursiveFileLookup", "true").text(root)
    return raw.select(
        relative_path(F.col("_metadata.file_path"), qualified_uri(spark, root)).alias("path"),
        F.col("value").alias("line"),
    )
