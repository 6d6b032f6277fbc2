"""Judging URLs: fixed rules for known hosts and paths, character models learned from them for all others."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstream.llm.shared import saved

# Rules as host and start of path; the longest that fits decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without a scheme."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_for(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits a host or one of its parents, and the start of the path; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        of, slash, start = rule.partition("/")
        fits.append(F.when(((host == of) | host.endswith("." + of)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits)


def gram_scores(urls: DataFrame, order: int) -> DataFrame:
    """Log-likelihood ratio of every character after its ``order - 1`` predecessors, accepted over rejected.

    ``urls`` has grams (one string of ``order`` characters per position) and
    verdict.  Each class has its own model.  A context's estimate is smoothed
    towards that of the next shorter one by the number of times it was seen
    (down to an even spread over 256 characters), so long contexts count where
    they are known.
    """
    sides = {"allow": "yes", "block": "no"}
    tally = [F.sum(F.when(F.col("verdict") == v, 1).otherwise(0)).alias(c) for v, c in sides.items()]
    grams = saved(urls.select(F.explode("grams").alias("gram"), "verdict").groupBy("gram").agg(*tally), "grams")
    # Counts of shorter grams and of contexts follow from those of the full ones.
    ends = [F.struct(F.lit(2 * k).alias("kind"), F.expr(f"right(gram, {k})").alias("key")) for k in range(1, order + 1)]
    contexts = [F.struct(F.lit(2 * k + 1).alias("kind"), F.expr(f"substring(right(gram, {k}), 1, {k - 1})").alias("key"))
                for k in range(1, order + 1)]
    keyed = grams.select("gram", "yes", "no", F.explode(F.array(*ends, *contexts)).alias("part"))
    totals = keyed.groupBy("part").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    seen = {f"{c}_{kind}": F.sum(F.when(F.col("part.kind") == kind, F.col(f"total.{c}")))
            for c in sides.values() for kind in range(2, 2 * order + 2)}
    wide = (keyed.select("gram", "part").join(totals.select("part", F.struct("yes", "no").alias("total")), "part")
            .groupBy("gram").agg(*[v.alias(k) for k, v in seen.items()]))
    log = {}
    for c in sides.values():
        chance = F.lit(1 / 256)
        for k in range(1, order + 1):
            chance = (F.col(f"{c}_{2 * k}") + 4 * chance) / (F.col(f"{c}_{2 * k + 1}") + 4)
        log[c] = F.log(chance)
    return wide.select("gram", (log["yes"] - log["no"]).alias("ratio"))


def judge(pages: DataFrame, rules: Mapping[str, str] = RULES, order: int = 4, steps: int = 512) -> DataFrame:
    """Allow or block every page by its URL.

    URLs that a rule fits get its verdict.  They also train two smoothed
    character models, one per verdict.  Any other URL is scored by the mean
    log-likelihood ratio of its characters, and blocked below the cut that
    best separates the ruled URLs (by the mean of both classes' hit rates,
    over ``steps`` levels).  If the rules fit no URL of one class, there is
    nothing to compare and the rest is allowed.

    ``pages`` has page_id and url; a null URL has an empty host and path and
    is scored as an empty string, which is allowed.  Each distinct URL is
    learned once; repeated rows are each returned; other columns are dropped.
    Returns page_id, host, path, rule, verdict and score (null for an empty URL).
    """
    host, path = url_parts(F.col("url"))
    named = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(v)) for rule, v in rules.items()])
    text = F.concat(F.lit("^" * (order - 1)), "url")
    grams = F.transform(F.sequence(F.lit(1), F.length("url")), lambda i: F.substring(F.col("padded"), i, F.lit(order)))
    urls = (named.where("length(url) > 0").select("url", verdict.alias("verdict")).distinct()
            .withColumn("padded", text).select("url", "verdict", grams.alias("grams")))
    scores = saved(urls.select("url", "verdict", F.explode("grams").alias("gram"))
                   .join(gram_scores(urls, order), "gram")
                   .groupBy("url", "verdict").agg(F.avg("ratio").alias("score")), "url-scores")
    level = F.floor(F.greatest(F.least(F.col("score"), F.lit(4.0)), F.lit(-4.0)) * (steps / 8))
    up_to = Window.orderBy("level")
    ruled = (scores.where("verdict is not null").groupBy(level.alias("level"))
             .agg(F.count(F.when(F.col("verdict") == "allow", 1)).alias("yes"),
                  F.count(F.when(F.col("verdict") == "block", 1)).alias("no")))
    # At most ``steps`` + 1 levels.
    best = (ruled.withColumns({"yes_below": F.sum("yes").over(up_to), "no_below": F.sum("no").over(up_to),
                               "yes": F.sum("yes").over(Window.partitionBy()), "no": F.sum("no").over(Window.partitionBy())})
            .where("yes > 0 and no > 0").select((F.col("no_below") / F.col("no") - F.col("yes_below") / F.col("yes"))
                                                .alias("gain"), F.col("level"))
            .orderBy(F.desc("gain"), "level").head())
    cut = (best["level"] + 1) * 8 / steps if best else float("-inf")
    learned = F.when(F.col("score") < cut, "block").otherwise("allow")
    return (named.join(scores.select("url", "score"), "url", "left")
            .select("page_id", "host", "path", "rule", F.coalesce(verdict, learned).alias("verdict"), "score"))
