"""Vector codes: every vector as the numbers of its parts' nearest codebook entries, found exactly with bit masks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Codebook:
    """Up to 64 entries (rows of integers), with their sorted coordinates and masks of the entries up to each."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        bits = np.left_shift(np.uint64(1), np.arange(len(entries), dtype=np.uint64))
        order = np.argsort(entries, 0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0).T.copy()
        self.masks = [np.concatenate([[np.uint64(0)], np.bitwise_or.accumulate(bits[o])]) for o in order.T]
        # About the usual distance to the nearest entry: a range this wide around a row rarely holds none.
        self.radius = max(1, int(np.ptp(entries, 0).max()) // 8)

    def within(self, rows: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask per row of the entries that differ by ``radius`` at most in every dimension."""
        found = np.full(len(rows), ~np.uint64(0))
        for values, masks, x in zip(self.sorted, self.masks, rows.T):
            found &= masks[np.searchsorted(values, x + radius, "right")] ^ masks[np.searchsorted(values, x - radius, "left")]
        return found

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's nearest entry (ties: the lowest) and its squared distance.

        An entry outside the range differs by more than the radius in some
        dimension.  So the nearest candidate is the nearest entry if it is
        closer than that; otherwise its distance gives the radius that settles
        the row.
        """
        number, distance = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        open_, radius = np.arange(len(rows)), np.full(len(rows), self.radius)
        while len(open_):
            masks = self.within(rows[open_], radius)
            row, entry = np.nonzero(np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            away = ((rows[open_[row]] - self.entries[entry]) ** 2).sum(1)
            some, first = np.unique(row, return_index=True)
            least = np.full(len(open_), -1)
            least[some] = np.minimum.reduceat(away, first) if len(some) else 0
            hit = np.flatnonzero(away == least[row])
            hit = hit[np.unique(row[hit], return_index=True)[1]]
            number[open_[some]], distance[open_[some]] = entry[hit], least[some]
            settled = (least >= 0) & (least < (radius + 1) ** 2)
            radius = np.where(least < 0, 2 * radius, [isqrt(max(int(x), 0)) for x in least])[~settled]
            open_ = open_[~settled]
        return number, distance


def integers(column: pa.Array, scale: int) -> np.ndarray:
    """Components of equally long vectors as integers, one row per vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(len(column), -1)


def cut(rows: np.ndarray, parts: int) -> np.ndarray:
    """Rows in equal consecutive parts (part, row, place); zeros fill up a length that ``parts`` doesn't divide."""
    width = -(-rows.shape[1] // parts)
    filled = np.pad(rows, ((0, 0), (0, width * parts - rows.shape[1])))
    return filled.reshape(len(rows), parts, width).transpose(1, 0, 2)


def encode_vectors(embeddings: DataFrame, parts: int = 16, entries: int = 64, scale: int = 256, rounds: int = 2) -> DataFrame:
    """Code every vector of ``embeddings`` (vec_id, embedding, label) by one codebook for each of its ``parts``.

    All arithmetic is in integers, floor(``scale`` * component), so results do
    not depend on how rows are spread.  Codebooks start as the parts of the
    vectors with the ``entries`` (64 at most) smallest ids.  Each round assigns
    all parts to their nearest entries and moves every used entry to the mean
    of its parts, rounded down.  A part's candidates come from the masks of
    ``Codebook``; the nearest entry is always among them.

    Dropped are vectors that are null or empty, hold null or non-finite
    components or ones so large that squared distances pass 64 bits, or are
    not as long as most.  Repeated rows are each returned, and count each in
    the means; of a repeated id the smallest vector starts a codebook.  Other
    columns are ignored.  Returns vec_id, code (two hex digits per part),
    error (squared distances to the entries), label_error (sum of error over
    rows of that label, nulls together) and codebooks_sha256.
    """
    values, spark = F.col("embedding"), embeddings.sparkSession
    most = F.sqrt(F.lit(2.0 ** 62) / F.greatest(F.size(values), F.lit(1))) / (2 * scale)
    sound = (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < most))
    kept = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label").where(F.coalesce(sound, F.lit(False)))
    usual = kept.groupBy(F.size(values).alias("n")).count().orderBy(F.desc("count"), "n").head()
    kept = kept.where(F.size(values) == (usual["n"] if usual else 0))

    order = F.col("vec_id").asc_nulls_last()
    smallest = kept.select(F.col("vec_id").alias("id")).distinct().orderBy(F.col("id").asc_nulls_last()).limit(entries)
    first = (kept.join(F.broadcast(smallest), F.col("vec_id").eqNullSafe(F.col("id")))  # ``entries`` ids at most
             .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy(order).toArrow())
    books = cut(integers(first["embedding"].combine_chunks(), scale), parts) if usual else np.zeros((parts, 0, 1), np.int64)

    def assigned(books: np.ndarray, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for entries_, rows in zip(books, cut(integers(column, scale), parts)):
            yield rows, *Codebook(entries_).nearest(rows)

    def means(books: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for part, (rows, number, _) in enumerate(assigned(books, batch["embedding"])) if batch.num_rows else ():
                    np.add.at(total[part], number, rows)
                    count[part] += np.bincount(number, minlength=books.shape[1])
            part, entry, place = (x.reshape(-1) for x in np.indices(books.shape))
            yield pa.record_batch([*map(pa.array, (part, entry, place, total.reshape(-1), count[part, entry]))],
                                  ["part", "entry", "place", "total", "n"])

        # One row per number in the codebooks.
        found = (kept.select("embedding").mapInArrow(sums, "part long, entry long, place long, total long, n long")
                 .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toArrow())
        part, entry, place, total, n = (found[c].to_numpy() for c in ("part", "entry", "place", "total", "n"))
        moved = books.copy()
        moved[part, entry, place] = total // n
        return moved

    for _ in range(rounds if usual else 0):
        books = means(books)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, numbers, errors = zip(*assigned(books, batch["embedding"]))
                code = [row.tobytes().hex() for row in np.stack(numbers, 1).astype(np.uint8)]
                yield pa.record_batch([batch["vec_id"], batch["label"], pa.array(code), pa.array(sum(errors))],
                                      ["vec_id", "label", "code", "error"])

    label = kept.schema["label"].dataType.simpleString()
    coded = kept.mapInArrow(codes, f"vec_id long, label {label}, code string, error long")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
