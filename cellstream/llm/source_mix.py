"""Mixing sources to target weights by apportioning equal blocks of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstream.llm.shared import WORD, saved

WITH_SPACE = "([^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]*)"


def word_count(text: str = "text") -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from every source, given ``sizes`` (source, source_size).

    ``share`` times all words are shared by weight.  A source gives at most
    ``most`` times its size; what it can't give goes to the others by weight.
    Sources fill up in the order of size over weight, which settles all limits
    in one pass.  There is one row per source, so one window holds them all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled, up_to = Window.orderBy("fill", "source_no"), Window.orderBy("fill", "source_no").rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    given = F.array(*[F.lit(float(w)) for w in weights])
    rows = (sizes.withColumn("source_no", F.row_number().over(by_name))
            .withColumn("weight", given[(F.col("source_no") - 1) % len(weights)])
            .withColumns({"cap": most * F.col("source_size"), "all": F.sum("source_size").over(everything) * share,
                          "weights": F.sum("weight").over(everything)})
            .withColumn("fill", F.col("cap") / F.col("weight")))
    left = F.col("all") - F.coalesce(F.sum("cap").over(up_to), F.lit(0.0))
    level = left / (F.col("weights") - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0)))
    rows = rows.withColumn("level", level)
    first_free = F.min(F.when(F.col("fill") > F.col("level"), F.struct("fill", "source_no", "level")))
    return (rows.withColumn("free", first_free.over(everything)["level"])
            .withColumn("target", F.least("cap", F.coalesce(F.col("free") * F.col("weight"), F.col("cap"))))
            .select(*sizes.columns, "source_no", "target", "all"))


def apportion(parts: DataFrame, group: str, part: str, weight: str, seats: str) -> DataFrame:
    """Sainte-Laguë: ``seats`` of every ``group`` go to its parts by the highest quotients weight / (2k - 1).

    A part is sure of the seats it gets at a divisor that can't give too many,
    and never gets more than at one that can't give too few.  Only the seats
    between, about two per part, compete.  Adds column quota.
    """
    of = Window.partitionBy(group)
    at = lambda n: F.floor(F.col(weight) * n / F.greatest("total", F.lit(1e-9)) + 0.5).cast("long")
    rows = (parts.withColumns({"count": F.count("*").over(of), "total": F.sum(weight).over(of)})
            .withColumns({"sure": F.greatest(at(F.col(seats) - F.col("count") / 2) - 1, F.lit(0)),
                          "likely": at(F.col(seats) + F.col("count") / 2) + 1})
            .withColumn("open", F.col(seats) - F.sum("sure").over(of))
            .withColumn("next", F.explode(F.sequence(F.col("sure") + 1, F.greatest("likely", F.col("sure") + 1))))
            .withColumn("place", F.row_number().over(
                of.orderBy((F.col(weight) / (2 * F.col("next") - 1)).desc(), part, "next"))))
    won = F.sum(F.when((F.col("place") <= F.col("open")) & (F.col(weight) > 0), 1).otherwise(0))
    return rows.groupBy(*parts.columns).agg((F.first("sure") + won).alias("quota"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
        block: int = 1, shards: int = 1024, shard_rows: int = 50_000, seed: int = 17) -> DataFrame:
    """Choose how many words of every document a mix takes, so that each source meets its target.

    The mix is counted in blocks of ``block`` words, whatever the size of the
    corpus; a source whose target is below half a block gives nothing.  They are
    apportioned to sources by target, then within a source to its shards by
    size, as whole quotas.  A shard's documents stand in seeded random order
    on a ring.  Its quota is taken from a seeded block onwards: whole rounds
    first, then a run of blocks.  A large source has many shards, of about
    ``shard_rows`` rows at most, so its rows are ordered in parallel.

    ``docs`` has doc_id, source and size (words, not null); weights go to
    sources in code point order, null last, over and over.  Other columns are
    kept inside the struct column ``row``.  Repeated rows count each.  Returns
    doc_id, source, size, source_size, target, taken, row, and ``spans``, the
    parts taken: an array of (skip, words) within the document.
    """
    rest = [F.col(c) for c in docs.columns if c not in ("doc_id", "source", "size")]
    rows = docs.select("doc_id", "source", "size", F.struct(F.lit(0).alias("_"), *rest).alias("row"))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), weights, share, most)
    step = F.lit(block).cast("long")
    sources = (sources.withColumns({"step": step, "one": F.lit(1), "seats": F.round(F.col("all") / step).cast("long"),
                                    "n_shards": F.greatest(F.ceil(shards * share * F.col("source_size") / F.greatest("all", F.lit(1.0))),
                                                           F.ceil(F.col("rows") / shard_rows), F.lit(1))}).drop("rows"))
    quotas = apportion(sources, "one", "source_no", "target", "seats")
    # A source's row count is unknown, but there is one row here per source.
    dealt = (rows.join(quotas.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size"))
             .withColumn("shard", F.pmod(F.shiftrightunsigned("place", 20), F.col("n_shards"))))
    sizes = (dealt.groupBy("source_no", "shard", "step", "quota").agg(F.sum("size").alias("words"))
             .withColumnRenamed("quota", "seats"))
    shares = apportion(sizes, "source_no", "shard", "words", "seats").select(
        "source_no", "shard", "words", F.least(F.col("quota") * F.col("step"), most * F.col("words")).alias("take"))
    ring = Window.partitionBy("source_no", "shard").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = dealt.withColumn("ends", F.sum("size").over(ring)).join(shares, ["source_no", "shard"])
    begin = F.col("step") * F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"),
                                   F.greatest(F.ceil(F.col("words") / F.col("step")), F.lit(1)))
    placed = placed.withColumns({"rounds": F.floor(F.col("take") / F.greatest("words", F.lit(1))), "from": begin,
                                 "at": F.col("ends") - F.col("size")})
    until = F.col("from") + F.col("take") - F.col("rounds") * F.col("words")
    skip = F.greatest(F.col("from") - F.col("at"), F.lit(0))
    run = F.greatest(F.least("ends", until) - F.greatest("at", "from"), F.lit(0))
    wrapped = F.greatest(F.least(F.col("ends"), until - F.col("words")) - F.col("at"), F.lit(0))
    span = lambda a, n: F.struct(a.cast("long").alias("skip"), n.cast("long").alias("words"))
    spans = F.concat(F.array_repeat(span(F.lit(0), F.col("size")), F.col("rounds").cast("int")),
                     F.array(span(skip, run), span(F.lit(0), wrapped)))
    return (placed.withColumn("spans", F.filter(spans, lambda s: s["words"] > 0))
            .withColumn("taken", F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["words"]))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "spans", "row"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` (doc_id, text, source and others) as ``mix`` takes them: a row per part taken, cut between words.

    Columns are those of ``docs``; n_chars, where there is one, follows the text.
    """
    # Texts stay out of the mix: it sees row numbers and sizes, and its spans are joined back once.
    numbered = saved(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("doc")), "numbered")
    sizes = saved(numbered.select("number", "doc.doc_id", "doc.source", word_count("doc.text").alias("size")), "sizes")
    taken = mix(sizes, **options).where("taken > 0").select("size", "row.number", "spans")
    parts = numbered.join(taken, "number").select("size", "doc", F.explode("spans").alias("span"))
    words = F.regexp_extract_all(F.col("doc.text"), F.lit(WITH_SPACE), F.lit(1))
    cut = F.array_join(F.slice(words, (F.col("span.skip") + 1).cast("int"), F.col("span.words").cast("int")), "")
    text = F.when(F.col("span.words") == F.col("size"), F.col("doc.text")).otherwise(cut)
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return parts.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
