"""A stored table of current registrations, into which export batches are merged.

The table and the star fact are partitioned by month of creation. A merge writes only the records
that it adds or replaces, and the keys of the replaced ones, and then a list that names the valid
folders of every month. Readers leave out what later merges replaced. They follow the last list, so
they see both tables before or after a merge, never in between, and a merge that was interrupted
leaves no trace. A changed month with many folders is written anew as a whole. Folders stay until the
storage's retention rules remove them. Only one merge may run at a time.
"""

from __future__ import annotations

import datetime
import uuid
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlake.functions import created_month, quoted
from evlake.plans.star import CREATED_MONTH, STAR_TABLES, star_table
from evlake.schemas import TYPED_REGISTRATION_SCHEMA
from evlake.session import ensure_dir
from evlake.sources.sinks import partition_for_write

REGISTRATIONS, FACT, REPLACED = "registrations", "ev_registration", "replaced"
#: A changed month with so many folders is written anew, so that reading it stays cheap.
MOST_FOLDERS = 8
#: Records of one month that a task writes.
TASK_RECORDS = 500_000
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_LIST = "created_month date, folder string, records bigint, changes string"
_COLUMNS = [f.name for f in TYPED_REGISTRATION_SCHEMA.fields]


class Month(NamedTuple):
    """The folders that hold a month's records, and how many of these are current."""

    folders: tuple[str, ...]
    records: int


Months = dict[datetime.date | None, Month]


def _merges(spark: SparkSession, root: str) -> DataFrame:
    """The lists written so far: number of the merge, month, folder, current records and kept changes."""
    ensure_dir(spark, f"{root}/months")
    return spark.read.schema(f"{_LIST}, merge bigint").parquet(f"{root}/months")


def valid_months(spark: SparkSession, root: str) -> tuple[int, Months]:
    """Number of the last merge (0 if none) and the folders of every month that has records."""
    merges = _merges(spark, root.rstrip("/"))
    last = merges.agg(F.max("merge")).first()[0]
    rows = [] if last is None else merges.where(F.col("merge") == last).collect()
    months: Months = {}
    # A list without months would have no rows; it holds one without a folder.
    for r in sorted((r for r in rows if r["folder"]), key=lambda r: r["folder"]):
        known = months.get(r["created_month"], Month((), 0))
        months[r["created_month"]] = Month((*known.folders, r["folder"]), r["records"])
    return last or 0, months


def _number(folder: Column) -> Column:
    """The number of the merge that wrote a folder, as text of fixed length."""
    return F.substring(folder, 1, 8)


def _fields(table: str) -> list[T.StructField]:
    if table == REGISTRATIONS:
        return TYPED_REGISTRATION_SCHEMA.fields
    return [T.StructField(name, TYPED_REGISTRATION_SCHEMA[source].dataType) for name, source in STAR_TABLES[table]]


def _stored(spark: SparkSession, base: str, folders: list[str], fields: list[T.StructField]) -> DataFrame:
    """Rows of some folders under ``base``, with the name of the folder that the ``merge`` wrote."""
    schema = T.StructType([*fields, T.StructField("merge", T.StringType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", base).schema(schema).parquet(*[f"{base}/merge={f}" for f in folders])


def _read(spark: SparkSession, root: str, table: str, months: Months) -> DataFrame:
    """The current records of some months."""
    fields = [*_fields(table), T.StructField(CREATED_MONTH, T.DateType())]
    folders = [
        f"{f}/{CREATED_MONTH}={m.isoformat() if m else _NULL_FOLDER}" for m, month in months.items() for f in month.folders
    ]
    rows = _stored(spark, f"{root}/{table}", folders, fields)
    if folders:
        finished = _merges(spark, root).select("folder").distinct().where(_number(F.col("folder")) > min(folders)[:8])
        later = sorted({r["folder"].removesuffix("-rest") for r in finished.collect()})
        if later:
            replaced = _stored(spark, f"{root}/{REPLACED}", later, [T.StructField("sid", T.StringType())])
            replaced = replaced.groupBy(F.col("sid").alias("_sid")).agg(F.max(_number(F.col("merge"))).alias("_last"))
            rows = rows.join(replaced, (F.col("sid") == F.col("_sid")) & (_number(F.col("merge")) < F.col("_last")), "left_anti")
    return rows.select(*[quoted(f.name) for f in fields])


def read_current(spark: SparkSession, root: str, table: str = REGISTRATIONS) -> DataFrame:
    """The stored current registrations, or the star fact ``ev_registration``, with ``created_month``."""
    root = root.rstrip("/")
    return _read(spark, root, table, valid_months(spark, root)[1])


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The records that each merge added or replaced, as they were then, with the number of the ``merge``.

    Merges that did not keep their changes are left out.
    """
    root = root.rstrip("/")
    kept = _merges(spark, root).where("changes is not null").select("changes").distinct().collect()
    fields = [*TYPED_REGISTRATION_SCHEMA.fields, T.StructField(CREATED_MONTH, T.DateType())]
    rows = _stored(spark, f"{root}/{REGISTRATIONS}", sorted(r["changes"] for r in kept), fields)
    return rows.select(*_COLUMNS, _number(F.col("merge")).cast("bigint").alias("merge"))


def _versions(rows: DataFrame, *others: Column) -> DataFrame:
    """Key, time, month and content of each registration, without the row itself.

    The content is a hash of all values, which skips nulls, and a number that tells which these are.
    """
    nulls = reduce(add, [F.col(quoted(c)).isNull().cast("bigint") * F.lit(1 << i) for i, c in enumerate(_COLUMNS)])
    return rows.select(
        "sid", F.col("updated_at").try_cast("bigint").alias("time"), CREATED_MONTH,
        F.xxhash64(*map(quoted, _COLUMNS)).alias("hash"), nulls.alias("nulls"), *others,
    )


def _changes(incoming: DataFrame, stored: DataFrame, then_by: str | None) -> DataFrame:
    """The newest version of each incoming record, where it is new, newer, or differs at the same time."""
    then = F.col(quoted(then_by)) if then_by else F.lit(0)
    age = F.struct("time", "then", "hash", "nulls", CREATED_MONTH)
    newest = _versions(incoming, then.alias("then")).groupBy("sid").agg(F.max(age).alias("new")).select("sid", "new.*")
    old = _versions(stored).select("sid", *[F.col(c).alias(f"old_{c}") for c in ("time", "hash", "nulls")],
                                   F.col(CREATED_MONTH).alias("old_month"), F.lit(True).alias("known"))
    newer = F.coalesce(F.col("time") > F.col("old_time"), F.col("time").isNotNull() & F.col("old_time").isNull())
    differs = (F.col("hash") != F.col("old_hash")) | (F.col("nulls") != F.col("old_nulls"))
    changed = F.col("known").isNull() | newer | (F.col("time").eqNullSafe(F.col("old_time")) & differs)
    return newest.join(old, "sid", "left").where(changed).select(
        "sid", "hash", "nulls", CREATED_MONTH, "old_month", F.coalesce("known", F.lit(False)).alias("known")
    )


def _whole_rows(incoming: DataFrame, changed: DataFrame, records: dict[datetime.date | None, int]) -> DataFrame:
    """The incoming row of each changed version, by month; ``records`` are the changed ones of each month.

    Rows are shuffled once, to where they are written. The wanted versions go there too, and sorted
    before their rows, so that a row is taken if a wanted version stands right before it.
    """
    row = F.struct(*map(quoted, _COLUMNS))
    rows = _versions(incoming, F.lit(1).alias("kind"), row.alias("row"))
    wanted = changed.select("sid", CREATED_MONTH, "hash", "nulls", F.lit(0).alias("kind"))
    both = rows.drop("time").unionByName(wanted, allowMissingColumns=True)
    parts = {m: -(-n // TASK_RECORDS) for m, n in records.items() if m and n > TASK_RECORDS}
    several = F.lit(1)
    for month, n in parts.items():
        several = F.when(F.col(CREATED_MONTH) == F.lit(month), n).otherwise(several)
    both = both.withColumn("part", F.pmod(F.xxhash64("sid"), several)).repartition(CREATED_MONTH, "part")
    before = F.lag("kind").over(Window.partitionBy(CREATED_MONTH, "part", "sid", "hash", "nulls").orderBy("kind"))
    return both.withColumn("before", before).where("kind = 1 and before = 0").select("row.*", CREATED_MONTH)


def _store(rows: DataFrame, root: str, folder: str) -> None:
    """Write registrations, which lie together by month, and their rows of the star fact."""
    written = f"{root}/{REGISTRATIONS}/merge={folder}"
    rows.write.partitionBy(CREATED_MONTH).parquet(written)
    schema = T.StructType([*TYPED_REGISTRATION_SCHEMA.fields, T.StructField(CREATED_MONTH, T.DateType())])
    fact = star_table(rows.sparkSession.read.schema(schema).parquet(written), FACT)
    fact = fact.withColumn(CREATED_MONTH, created_month("created_at"))
    # Each file holds one month, so that reading them one by one gives as few files again.
    fact.write.partitionBy(CREATED_MONTH).parquet(f"{root}/{FACT}/merge={folder}")


def merge_batch(
    spark: SparkSession, root: str, batch: DataFrame, then_by: str | None = None, keep_changes: bool = False
) -> int:
    """Merge typed registrations into the table under ``root``; returns the number of changed records.

    A record stands as its version with the greatest ``updated_at``; of equal times, the batch's row
    wins. It replaces the whole row, and leaves its old month if it was created in another. Older
    versions and repeats change nothing, and merging a batch again writes nothing. Rows without a
    ``sid`` are left out. ``then_by`` names a column of the batch that decides between its rows of
    equal time. With ``keep_changes``, :func:`read_changes` returns the changed rows.

    The batch is read twice: for keys, times and hashes, and for the rows that these choose.
    """
    root = root.rstrip("/")
    last, months = valid_months(spark, root)
    incoming = batch.where(F.col("sid").isNotNull()).withColumn(CREATED_MONTH, created_month("created_at"))
    changed = _changes(incoming, _read(spark, root, REGISTRATIONS, months), then_by).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # At most a row for each pair of months.
        pairs = changed.groupBy(CREATED_MONTH, "old_month", "known").count().collect()
        if not pairs:
            return 0
        added: dict[datetime.date | None, int] = {}
        current = {m: month.records for m, month in months.items()}
        for r in pairs:
            added[r[CREATED_MONTH]] = added.get(r[CREATED_MONTH], 0) + r["count"]
            current[r[CREATED_MONTH]] = current.get(r[CREATED_MONTH], 0) + r["count"]
            if r["known"]:
                current[r["old_month"]] -= r["count"]
        folder = f"{last + 1:08d}-{uuid.uuid4().hex}"
        _store(_whole_rows(incoming, changed, added), root, folder)
        known = changed.where("known").select("sid")
        known.write.parquet(f"{root}/{REPLACED}/merge={folder}")
        folders = {m: month.folders for m, month in months.items()}
        crowded = {m: months[m] for m in added if len(folders.get(m, ())) >= MOST_FOLDERS}
        if crowded:
            rest = _read(spark, root, REGISTRATIONS, crowded).join(known, "sid", "left_anti").select(*_COLUMNS, CREATED_MONTH)
            _store(partition_for_write(rest, [CREATED_MONTH]), root, f"{folder}-rest")
            folders |= {m: (f"{folder}-rest",) if current[m] > added[m] else () for m in crowded}
        valid = [
            (m, f, n, folder if keep_changes else None)
            for m, n in current.items() if n for f in (*folders.get(m, ()), *([folder] if m in added else []))
        ]
        # The merge counts from here on.
        rows = spark.createDataFrame(valid or [(None, None, 0, None)], _LIST).coalesce(1)
        rows.write.mode("append").parquet(f"{root}/months/merge={last + 1}")
        return sum(r["count"] for r in pairs)
    finally:
        changed.unpersist()
