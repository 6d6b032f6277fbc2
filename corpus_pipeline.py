"""A training corpus from raw documents: filter, remove near copies, mix sources, pack into sequences.

Every stage takes (spark, docs, tables), where ``docs`` is what the stage
before kept and ``tables`` the folder of all tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellstream.llm import fertility, near_text, packing, source_mix, toxicity
from cellstream.llm.jobs import vocabulary
from cellstream.llm.shared import saved
from cellstream.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity classifier accepts; it learns from the labels table and the raw documents."""
    raw, labels = (spark.read.parquet(table_path(tables, name)) for name in ("documents", "labels"))
    return toxicity.accepted(docs, labels, texts=raw)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return fertility.passing(docs, vocabulary("piece_bpe_32k.model"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_text.one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often, and as much of them, as the mix of sources takes."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"), end_id=1)


STAGES = [("toxicity", drop_toxic), ("quality", drop_low_quality), ("near copies", drop_near_copies),
          ("mix", mix_sources), ("pack", pack_sequences)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read by the next stage."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), f"stage-{name.replace(' ', '-')}")
    return docs
