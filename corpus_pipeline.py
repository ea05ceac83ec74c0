"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept.  ``run`` writes every stage's result as Parquet under the shared
checkpoint folder and reads it back, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.line_dedup import drop_repeated_lines
from clickflow.llm.mixing import mix_sources
from clickflow.llm.near_join import near_documents
from clickflow.llm.packing import pack_documents
from clickflow.llm.quality import keep_good
from clickflow.llm.queries import MIX, domain_of, table
from clickflow.llm.text import unused
from clickflow.workspace import checkpointed, run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail the standard quality policy go."""
    return keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line go, and documents without any other."""
    cleaned = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near copies one row stays, of the smallest id.

    Ids may repeat, so rows get a key of their own, written out to hold it."""
    folder = run_dir(spark, "rows")
    row = unused(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    classes = near_documents(rows, doc_id=row).select(F.col("doc_id").alias(row), "class_id")
    first = F.min(F.struct("doc_id", row))
    kept = checkpointed(classes.join(rows.select(row, "doc_id"), row).groupBy("class_id").agg(first.alias("first")).select(f"first.{row}"))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def source_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources are cut or repeated to meet the weights of the mix."""
    return mix_sources(docs, MIX, domain=domain_of("source"), epochs=2).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What is left, packed into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near copies", near_copies),
    ("source weights", source_weights),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of ``data_dir``; gives the packed pieces."""
    docs, folder = table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
