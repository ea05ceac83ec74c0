"""The text operators applied to whole tables, with production parameters.

Each query takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import alignment, disclosure, html_text, line_dedup, mixing, near_join, packing, quality, simhash
from clickflow.llm import top_k as search

#: Token shares of the mix: twice as much curated text as crawled text, half of it English.
#: Any other language, and text without one, weighs as much as German.
MIX = {"domain": {"crawl": 1, "curated": 2}, "language": {"en": 3, "de": 1, "fr": 1, "es": 1, None: 1}}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def domain_of(source: str) -> Column:
    """``src0`` is the broad web crawl; all other sources are curated."""
    return F.when(F.col(source) == "src0", "crawl").otherwise("curated")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return search.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats an earlier line of the corpus, with that line."""
    return line_dedup.repeated_lines(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, places, and a digest of what
    the forms alone find."""
    found = disclosure.find_disclosures(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in disclosure.KINDS]
    return found.select("doc_id", *counts, F.sha2(disclosure.listed(base), 256).alias("base_sha256"), disclosure.listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality ledger of every document and the standard policy's verdict."""
    rows = quality.ledger(table(spark, data_dir, "documents").select("doc_id", "text"))
    measures = [F.col(f"quality_measures.{m}") for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return rows.select("doc_id", *measures, (~quality.passes(quality.BASE)).alias("base_failed"), quality.passes(quality.STANDARD).alias("kept"), F.col("quality_failed").alias("failed_rules"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents, in which epochs, make up a mix as large as the corpus."""
    docs = table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, MIX, domain=domain_of("source")).select("doc_id", "lang", "source", "epoch")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document and its number of links."""
    return near_join.near_documents(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages")
    found = html_text.extract_text(pages.select("page_id", "url", "html"), html_text.learn_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document: their groups, and how usual the
    token pairs are that end together."""
    aligned = alignment.align_tokens(table(spark, data_dir, "documents"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    scores = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_links", "n_best", "count_sum")]
    return aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", groups).join(alignment.score_links(aligned), "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *scores, "groups_sha256")


def near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest doc_id that near
    fingerprints lead to."""
    found = simhash.near_copies(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
