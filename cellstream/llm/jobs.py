"""Jobs over a folder of tables: each applies one operator to its whole table and returns a digest of the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.llm import (
    fertility,
    license_scan,
    near_text,
    packing,
    phrases,
    source_mix,
    token_files,
    toxicity,
    url_model,
    vector_codes,
    vector_graph,
    vector_search,
)
from cellstream.llm.shared import saved
from cellstream.session import new_work_dir, table_path


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents cut into power-of-two sequences of 2048 tokens at most: where each piece lies, and a checksum."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    pieces = packing.pack(docs, vocabulary("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written to token files and read back: each one's place, length and checksum."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(spark.read.parquet(table_path(tables, "documents")), folder,
                                  vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """All documents mixed at weights 3, 1, 2 to one and a half times their words: what is taken of each."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    sizes = saved(docs.select("doc_id", "source", source_mix.word_count().alias("size")), "sizes")
    return source_mix.mix(sizes).drop("spans", "row")


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return license_scan.scan(spark.read.parquet(table_path(tables, "documents")))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return url_model.judge(spark.read.parquet(table_path(tables, "pages")))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, by a classifier trained on four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score(docs, labels.where(~held_out), keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word rules and vocabulary fit of all documents."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return fertility.quality(docs, vocabulary("piece_bpe_32k.model"))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among all documents: each one's group, number of links, and whether it stays."""
    found = near_text.near_copies(spark.read.parquet(table_path(tables, "documents")))
    return found.select("doc_id", "group_id", "n_links", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))


def near_vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among all embeddings at a cosine of 0.9."""
    return vector_graph.near_vectors(spark.read.parquet(table_path(tables, "embeddings")))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product with all of them."""
    return vector_search.nearest(spark.read.parquet(table_path(tables, "embeddings")))


def standing_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases per language, of all documents, whose parts belong together most."""
    return phrases.top_phrases(spark.read.parquet(table_path(tables, "documents")))


def compact_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings as codes of 16 parts, with what the codes lose."""
    return vector_codes.encode_vectors(spark.read.parquet(table_path(tables, "embeddings")))
