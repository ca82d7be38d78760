"""Corpus jobs over a folder of Parquet tables, each returning one DataFrame.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id and quality;
``pages`` has page_id and url; ``embeddings`` has vec_id, embedding and label.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.hard_negatives import hard_negatives
from tillcast.llm.mixing import plan_mix
from tillcast.llm.near_duplicates import near_duplicates
from tillcast.llm.packing import pack
from tillcast.llm.passage_quality import fit_quality, score_quality
from tillcast.llm.phrases import collocations
from tillcast.llm.quality_rules import judge_quality
from tillcast.llm.repeated_passages import cut_repeats
from tillcast.llm.seen_passages import cut_seen
from tillcast.llm.store import text_key
from tillcast.llm.token_counts import section_tokens
from tillcast.llm.url_rules import judge_urls, rule_table
from tillcast.llm.vector_search import top_scores
from tillcast.plans.common import table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def byte_bpe(folder: str | None = None) -> str:
    """Path of the byte-level BPE file in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a corpus mixed to 1 : 2 : 3 by source."""
    mixed = plan_mix(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def passage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out for measuring it."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it is kept."""
    judged = judge_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's url."""
    judged = judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document and their places in sequences of 2048 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pack(docs, byte_bpe())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 with the highest inner product."""
    vectors = table(spark, data_dir, "embeddings")
    return top_scores(vectors, F.col("vec_id") % 20 == 0)


def negatives_below_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh row counts with the label after its own."""
    vectors = table(spark, data_dir, "embeddings")
    relabelled = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(relabelled, F.col("vec_id") % 50 == 0)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return section_tokens(docs, byte_bpe()).drop("field")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 200 bytes or more that repeat are removed."""
    docs = table(spark, data_dir, "documents")
    cut = cut_repeats(docs).select("copy", "removed", "spans", F.sha2("kept", 256).alias("sha"))
    text = F.coalesce("text", F.lit(""))
    digests = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text_key("text").alias("copy"), F.sha2(text, 256).alias("whole"))
    none = F.lit(0).cast("long")
    return digests.join(cut, "copy", "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", none).alias("n_removed"), F.coalesce("spans", none).alias("n_spans"), F.coalesce("sha", "whole").alias("kept_sha256")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and number of near-duplicates of every document."""
    return near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "class_id", "links")


def words_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 13 words that earlier documents hold are removed."""
    cut = cut_seen(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(table(spark, data_dir, "documents"))
