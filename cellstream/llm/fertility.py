"""Quality rules: word statistics, and how well a public vocabulary fits a text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cellstream.llm.shared import WORD, WordCache, chosen, saved

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
# A band is never narrower than this on either side of the median.
LEAST_WIDTH = {"chars_per_token": 0.8, "byte_share": 0.1, "token_entropy": 0.15}
words_of = re.compile(WORD).findall
symbols_of = re.compile(r"[#*$%&|<>]").findall


class WordPieces(WordCache):
    """Maps a word to its token ids in a sentencepiece vocabulary (little-endian unsigned 32-bit), from a bounded cache."""

    def __init__(self, path: str, most: int = 600_000):
        super().__init__(most)
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])

    def __missing__(self, word: str) -> bytes:
        return self.keep(word, np.array(self.model.encode(word), "<u4").tobytes())


@lru_cache(maxsize=2)
def word_pieces(path: str) -> WordPieces:
    """The pieces of a vocabulary file, kept while the worker process lives."""
    return WordPieces(path)


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of three words found twice or more in ``words``."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    pairs = np.unique(codes[:-2] * len(numbers) + codes[1:-1], return_inverse=True)[1]
    _, which, count = np.unique(pairs * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    again = count[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:len(again) + k] |= again
    return int(covered.sum())


def measure(text: str, pieces: WordPieces) -> tuple:
    """The values of ``COUNTS`` and ``MEASURES`` for one text; measures are null without words."""
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)] if "\n" in text else []
    counts = (len(words), sum(map(len, words)), len(symbols_of(text)), len(lines) - len(set(lines)), repeated_words(words))
    ids = np.frombuffer(b"".join(map(pieces.__getitem__, words)), "<u4")
    if not len(ids):
        return *counts, None, None, None
    seen = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy = float(-(seen * np.log2(seen)).sum()) / max(1.0, float(np.log2(len(ids))))
    return *counts, counts[1] / len(ids), float(pieces.is_byte[ids].mean()), entropy


def measured_rows(docs: DataFrame, vocabulary: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` in a struct ``row``, its lang, the columns of ``COUNTS`` and ``MEASURES``, and base_failed."""
    kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(vocabulary).in_use()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                row = batch["row"].slice(at, 500)
                values = zip(*[measure(t.as_py() or "", pieces) for t in row.field("text")])
                yield pa.record_batch([chosen(row, keep), row.field("lang"), *map(pa.array, values, kinds)],
                                      ["row", "lang", *COUNTS, *MEASURES])

    schema = StructType([StructField("row", docs.select(*keep).schema), docs.schema["lang"], *[StructField(c, LongType()) for c in COUNTS],
                         *[StructField(m, DoubleType()) for m in MEASURES]])
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.select(F.struct(*docs.columns).alias("row")).mapInArrow(rows, schema).withColumn("base_failed", base)


def with_verdict(measured: DataFrame, widths: float) -> DataFrame:
    """Add column kept: whether a row passes the fixed rules and lies in its language's bands."""
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(f"of_{m}") for m in MEASURES]
    bands = measured.where("not base_failed").groupBy(F.col("lang").alias("of_lang")).agg(*quartiles)
    fits = F.lit(True)
    for m in MEASURES:
        low, middle, high = (F.col(f"of_{m}")[i] for i in range(3))
        fits &= F.abs(F.col(m) - middle) <= F.greatest(widths * (high - low), F.lit(LEAST_WIDTH[m]))
    # One row per language.
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False))))


def quality(docs: DataFrame, vocabulary: str, widths: float = 6.0) -> DataFrame:
    """Judge every document by its words and by a vocabulary's fit.

    Fixed rules come first (``base_failed``): under 50 words, or more than half
    of the words in repeated windows of three.  Then three measures of the
    vocabulary at path ``vocabulary`` (sentencepiece with byte fallback):
    characters per token, the share of tokens that are single bytes, and the
    entropy of tokens over its highest value at that length.  Text that is not
    in its stated language, encoded or machine-made falls outside the usual
    band of its language: the median plus or minus ``widths`` times the range
    between quartiles.  Bands come from all documents of a language that pass
    the fixed rules.

    ``docs`` has doc_id, text and lang; other columns are dropped.  A null text
    has no words and fails; documents without a language form a group of their
    own; repeated rows are each returned.  Returns doc_id, the columns of
    ``COUNTS``, base_failed, kept, and ``MEASURES``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", "lang")
    measured = saved(measured_rows(rows, vocabulary, ["doc_id"]), "measures")
    return with_verdict(measured, widths).select("row.doc_id", *COUNTS, "base_failed", "kept", *MEASURES)


def passing(docs: DataFrame, vocabulary: str, widths: float = 6.0) -> DataFrame:
    """The rows of ``docs`` that ``quality`` keeps, with their own columns."""
    return with_verdict(saved(measured_rows(docs, vocabulary, docs.columns), "measures"), widths).where("kept").select("row.*")
