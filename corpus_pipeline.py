"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.jobs import byte_bpe
from tillcast.llm.mixing import mix_sources
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.packing import pack
from tillcast.llm.quality_rules import judge_quality
from tillcast.llm.repeated_passages import drop_repeats
from tillcast.llm.store import stored
from tillcast.plans.common import table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the passages that they share; those with nothing left go."""
    return drop_repeats(docs).where("text != ''")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 2048 tokens."""
    return pack(docs.select("doc_id", "text"), byte_bpe())


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_of_each), ("repeated passages", cut_passages), ("source mix", mix), ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
