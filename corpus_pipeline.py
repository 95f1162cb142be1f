"""From raw documents to training batches, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a frame that is written as Parquet and
read again as the next stage's documents. All stages but the last return whole documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.llm import decontamination, packing, repeated_passages, similar_sets, toxicity
from evlake.session import fresh_work_dir


def toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with similar sets of 5-word shingles."""
    return similar_sets.keep_one_per_component(docs, shingle_words=5, similarity="0.8")


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out sequences of 35 words that occur more than once.

    A column ``n_chars`` is counted anew where a text changed; all others stay as they are.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    cut = repeated_passages.remove_repeats(docs.select("doc_id", "text", others.alias("others")))

    def column(name: str) -> Column:
        if name == "text":
            return F.col("text")
        value = F.col("others").getField(name)
        if name == "n_chars":
            value = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(value)
        return value.alias(name)

    return cut.select(*map(column, docs.columns))


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.without_leaks(docs, benchmark)


def batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign all words of the remaining documents to training batches."""
    return packing.pack_batches(docs, packing.count_words(F.col("text")))


STAGES = [
    ("toxic_documents", toxic_documents),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("benchmark_passages", benchmark_passages),
    ("batches", batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = fresh_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
