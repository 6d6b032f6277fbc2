"""A small convolutional text classifier for toxic documents, trained and run with numpy."""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cellstream.llm.shared import chosen, saved

words_of = re.compile(r"\w+").findall
PREFIXES = (3, 4, 5, 6)
PARTS = 2 + len(PREFIXES)
WIDTHS = (1, 2, 3)
# Frequent function words that tell a text's language, to pick its threshold.
FUNCTION_WORDS = {"en": "the and of to in is that with", "de": "der die und den von zu mit ist",
                  "fr": "le les des et une du dans est", "es": "el los las que y del una por"}


class WordParts(dict):
    """Maps a word to the hash buckets of itself, its ending and its beginnings, from a bounded cache.

    The empty word stands for padding, whose bucket holds zeros.
    """

    def __init__(self, buckets: int, most: int = 800_000):
        super().__init__()
        self.buckets, self.most = buckets, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        parts = [word, "-" + word[-4:], *[f"{word[:n]}-{n}" for n in PREFIXES]]
        hashed = [zlib.crc32(p.encode("utf-8", "replace")) % self.buckets if word else self.buckets for p in parts]
        self[word] = out = array("i", hashed).tobytes()
        return out


def language(words: list[str]) -> int:
    """Index of the language whose function words the text uses most of; the number of languages if it uses none."""
    seen = set(words)
    hits = [sum(w in seen for w in known.split()) for known in FUNCTION_WORDS.values()]
    return int(np.argmax(hits)) if max(hits) else len(FUNCTION_WORDS)


def read(texts: list[str], parts: WordParts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word parts of all texts end to end, words per text (padding after each included), and each text's language."""
    end = parts[""] * (max(WIDTHS) - 1)
    data, sizes, languages = bytearray(), [], []
    for text in texts:  # one at a time, as words take many times the space of their parts
        words = words_of(text.lower())
        data += b"".join(map(parts.__getitem__, words)) + end
        sizes.append(len(words) + max(WIDTHS) - 1)
        languages.append(language(words))
    return np.frombuffer(data, np.int32).reshape(-1, PARTS), np.array(sizes), np.array(languages)


class Classifier:
    """Embeddings of hashed word parts, filters over 1 to 3 words, the largest response of each, and a linear layer."""

    def __init__(self, buckets: int = 1 << 18, size: int = 12, filters: int = 8, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.buckets, self.rng = buckets, rng
        self.embedding = rng.normal(0, 0.02, (buckets + 1, size)).astype(np.float32)
        self.embedding[buckets] = 0
        self.kernels = [rng.normal(0, 0.2, (w, size, filters)).astype(np.float32) for w in WIDTHS]
        self.out = np.full(len(WIDTHS) * filters, 0.1, np.float32)
        self.bias = np.zeros(1, np.float32)
        self.cuts = np.zeros(len(FUNCTION_WORDS) + 1, np.float32)

    def vectors(self, parts: np.ndarray) -> np.ndarray:
        total = self.embedding[parts[:, 0]]
        for k in range(1, PARTS):
            total += self.embedding[parts[:, k]]
        return total

    def responses(self, vectors: np.ndarray, padding: np.ndarray) -> Iterator[np.ndarray]:
        """Response of every filter at every word, for one width after the other."""
        for kernel in self.kernels:
            response = vectors @ kernel[0]
            for k in range(1, len(kernel)):
                response[:-k] += (vectors @ kernel[k])[k:]
            response[padding] = 0
            yield response

    def logits(self, parts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        starts = np.cumsum(sizes) - sizes
        pooled = [np.maximum.reduceat(r, starts) for r in self.responses(self.vectors(parts), parts[:, 0] == self.buckets)]
        return np.concatenate(pooled, 1) @ self.out + self.bias

    def margins(self, texts: list[str], parts: WordParts) -> tuple[np.ndarray, np.ndarray]:
        """How far each text lies above its language's first cut, and its language."""
        if not texts:
            return np.zeros(0), np.zeros(0, int)
        found, sizes, languages = read(texts, parts)
        return (self.logits(found, sizes) - self.cuts[languages]).clip(-30, 30).astype(float), languages

    def start_from_counts(self, parts: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, least: int = 4) -> None:
        """Let the first filter respond to the log-odds of word parts, so that training starts near the words that matter."""
        seen = np.zeros((2, self.buckets + 1))
        for part, label in zip(np.split(parts, np.cumsum(sizes)[:-1]), toxic):
            for k in range(PARTS):
                seen[label, np.unique(part[:, k])] += 1
        rate = toxic.mean()
        odds = np.log((seen[1] + 4 * rate) / (seen[0] + 4 * (1 - rate)) * (1 - rate) / rate)
        self.embedding[:, 0] = np.where(seen.sum(0) >= least, odds, 0) / PARTS
        self.embedding[self.buckets] = 0
        for kernel in self.kernels:
            kernel[:, 0, :] = 0
            kernel[0, 0, 0] = 1
        self.out[::self.kernels[0].shape[2]] = 0.5

    def train(self, parts: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, rounds: int = 4, batch: int = 64,
              rate: float = 0.02) -> None:
        """Fit by gradient steps scaled per weight (AdaGrad).  Only the places of largest response pass gradients on."""
        starts = np.cumsum(sizes) - sizes
        weights = [self.embedding, *self.kernels, self.out, self.bias]
        squares = [np.full(w.shape, 0.01, np.float32) for w in weights]
        filters = self.kernels[0].shape[2]
        for _ in range(rounds):
            order = self.rng.permutation(len(sizes))
            for i in range(0, len(order), batch):
                docs = order[i:i + batch]
                words = np.concatenate([np.arange(starts[d], starts[d] + sizes[d]) for d in docs])
                part, size = parts[words], sizes[docs]
                first, vectors = np.cumsum(size) - size, self.vectors(part)
                pooled, places = [], []
                for response in self.responses(vectors, part[:, 0] == self.buckets):
                    places.append(np.array([f + response[f:f + n].argmax(0) for f, n in zip(first, size)]))
                    pooled.append(np.take_along_axis(response, places[-1], 0))
                features = np.concatenate(pooled, 1)
                wrong = (1 / (1 + np.exp(-(features @ self.out + self.bias))) - toxic[docs]) / len(docs)
                towards = (wrong[:, None] * self.out).astype(np.float32)
                steps, touched, moved = [], [], []
                for k, kernel in enumerate(self.kernels):
                    back = towards[:, k * filters:(k + 1) * filters]
                    step = np.zeros_like(kernel)
                    for j in range(len(kernel)):
                        at = np.minimum(places[k] + j, len(vectors) - 1)
                        step[j] = np.einsum("dfs,df->sf", vectors[at], back)
                        touched.append(part[at].reshape(-1, PARTS))
                        moved.append((back[:, :, None] * kernel[j].T).reshape(-1, kernel.shape[1]))
                    steps.append(step)
                rows, which = np.unique(np.concatenate(touched), return_inverse=True)
                change = np.zeros((len(rows), self.embedding.shape[1]), np.float32)
                np.add.at(change, which.reshape(-1, PARTS), np.concatenate(moved)[:, None, :])
                squares[0][rows] += change ** 2
                self.embedding[rows] -= rate * change / np.sqrt(squares[0][rows])
                self.embedding[self.buckets] = 0
                for w, s, g in zip(weights[1:], squares[1:], [*steps, features.T @ wrong, wrong.sum(keepdims=True)]):
                    s += g ** 2
                    w -= rate * g / np.sqrt(s)

    def calibrate(self, parts: np.ndarray, sizes: np.ndarray, languages: np.ndarray, toxic: np.ndarray,
                  clean_weight: float, least: int = 8) -> None:
        """Set each language's cut where fewest documents fall on the wrong side; the common cut where few are toxic.

        ``clean_weight`` is how many clean documents each one given stands for.
        """
        logits = self.logits(parts, sizes)

        def cut(of: np.ndarray) -> float:
            order = np.argsort(logits[of])
            label, value = toxic[of][order], logits[of][order]
            wrong = np.concatenate([[0], np.cumsum(label)]) + np.concatenate(
                [np.cumsum(((1 - label) * clean_weight)[::-1])[::-1], [0]])
            best = np.flatnonzero(wrong == wrong.min())
            edges = np.concatenate([value[:1] - 1, (value[1:] + value[:-1]) / 2, value[-1:] + 1])
            return float(edges[best].mean())

        if 0 < toxic.sum() < len(toxic):
            everything = cut(np.arange(len(toxic)))
            for k in range(len(self.cuts)):
                of = np.flatnonzero(languages == k)
                self.cuts[k] = cut(of) if toxic[of].sum() >= least else everything


def fit(texts: list[str], toxic: np.ndarray, held: np.ndarray, clean_weight: float = 1.0) -> Classifier:
    """Train on the labelled texts that are not ``held``, and set first cuts on those that are."""
    model = Classifier()
    if len(set(toxic.tolist())) < 2 or len(set(toxic[~held].tolist())) < 2:
        model.out[:] = 0
        model.bias[:] = 4 if toxic.mean() > 0.5 else -4
        return model
    parts = WordParts(model.buckets)
    found, sizes, _ = read([t for t, h in zip(texts, held) if not h], parts)
    model.start_from_counts(found, sizes, toxic[~held])
    model.train(found, sizes, toxic[~held])
    if held.any():
        model.calibrate(*read([t for t, h in zip(texts, held) if h], parts), toxic[held], clean_weight)
    return model


def drawn(labels: DataFrame, most: int) -> tuple[DataFrame, float]:
    """Labelled ids (doc_id, toxic, held, drawn), about ``most`` per class drawn, and how many clean ones each drawn one stands for."""
    rows = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
            .withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30))
            .withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(4)) == 0))
    share = {r["toxic"]: min(1.0, most / r["count"]) for r in rows.groupBy("toxic").count().collect()}
    least = F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    return rows.withColumn("drawn", F.col("draw") < least).drop("draw"), share.get(1, 1.0) / share.get(0, 1.0)


def cut_between(bins: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """Where fewest documents fall on the wrong side, given their numbers per ascending bin."""
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    edges = np.concatenate([bins[:1], (bins[1:] + bins[:-1] + 1) / 2, bins[-1:] + 1])
    return float(edges[np.flatnonzero(wrong == wrong.min())].mean())


def scored_rows(docs: DataFrame, labels: DataFrame, most: int, texts: DataFrame | None, keep: list[str],
                longest: int = 200_000, bins: int = 16, least: int = 8) -> DataFrame:
    """Columns ``keep`` of ``docs`` in a struct ``row``, with columns score and predicted (see ``score``)."""
    known, clean_weight = drawn(labels, most)
    # About 2 * ``most`` ids; texts over ``longest`` characters are not learned from, which bounds what is fetched.
    sample = ((texts or docs).select("doc_id", "text").where(F.length("text") <= longest)
              .join(F.broadcast(known.where("drawn")), "doc_id").toArrow().to_pandas().drop_duplicates("doc_id"))
    sample = sample.sort_values("doc_id", key=lambda ids: [zlib.crc32(str(i).encode()) for i in ids])
    toxic, held = sample["toxic"].to_numpy(int), sample["held"].to_numpy(bool)
    model = docs.sparkSession.sparkContext.broadcast(  # 13 MB whatever the corpus
        fit(sample["text"].tolist(), toxic, held, clean_weight) if len(sample) else fit([], np.zeros(1, int), np.ones(1, bool)))

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = WordParts(model.value.buckets)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                row = batch["row"].slice(at, 200)
                margins, languages = model.value.margins([t.as_py() or "" for t in row.field("text")], parts)
                yield pa.record_batch([chosen(row, keep), row.field("doc_id"), pa.array(margins), pa.array(languages, pa.int32())],
                                      ["row", "id", "margin", "language"])

    schema = StructType([StructField("row", docs.select(*keep).schema), StructField("id", docs.schema["doc_id"].dataType),
                         StructField("margin", DoubleType()), StructField("language", IntegerType())])
    rows = saved(docs.select(F.struct(*docs.columns).alias("row")).mapInArrow(of_texts, schema), "margins")
    # All labelled documents that were not trained on set the cuts; only their numbers per bin reach the driver.
    fresh = known.where("held or not drawn").select(F.col("doc_id").alias("id"), "toxic")
    seen = (rows.select("id", "margin", "language").join(fresh, "id").groupBy("language", F.floor(F.col("margin") * bins).alias("bin"))
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).orderBy("bin").toPandas())
    cuts = np.zeros(len(FUNCTION_WORDS) + 1)
    everything = seen.groupby("bin")[["toxic", "clean"]].sum().reset_index()
    for language in range(len(cuts)):
        own = seen[seen["language"] == language]
        own = own if own["toxic"].sum() >= least and own["clean"].sum() >= least else everything
        if own["toxic"].sum() and own["clean"].sum():
            cuts[language] = cut_between(*(own[c].to_numpy(float) for c in ("bin", "toxic", "clean"))) / bins
    cut = F.array(*map(F.lit, cuts.tolist()))[F.col("language")]
    return (rows.withColumn("score", 1 / (1 + F.exp(F.greatest(F.least(cut - F.col("margin"), F.lit(30.0)), F.lit(-30.0)))))
            .select("row", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def score(docs: DataFrame, labels: DataFrame, most: int = 3000, texts: DataFrame | None = None,
          keep: list[str] | None = None) -> DataFrame:
    """Score every document for toxicity with a classifier trained on ``labels`` (doc_id, toxic 0 or 1).

    The classifier sees text only.  It learns from about ``most`` labelled
    documents per class at most, chosen by a hash of their ids.  Their texts
    are those of ``docs``, or of ``texts`` (doc_id, text) where given.  Cuts are
    set per language, which is told from the text's function words, on all
    labelled documents of ``docs`` that it did not learn from.  Without labels of
    both classes, every document gets the only label known, or counts as clean.

    ``docs`` has doc_id and text.  Columns ``keep`` are returned, all by default,
    but for those named score or predicted.  A null or empty text is scored as
    a text without words; repeated rows get equal scores.  Adds columns score
    (0 to 1) and predicted (1 from 0.5 on).
    """
    keep = [c for c in keep or docs.columns if c not in ("score", "predicted")]
    return scored_rows(docs, labels, most, texts, keep).select("row.*", "score", "predicted")


def accepted(docs: DataFrame, labels: DataFrame, most: int = 3000, texts: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that ``score`` predicts to be clean, with their own columns, whatever their names."""
    return scored_rows(docs, labels, most, texts, docs.columns).where("predicted = 0").select("row.*")
