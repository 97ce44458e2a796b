"""URL filtering: hand-written allow and block rules first, a character
language model for every URL that no rule covers.

The model is a pair of variable-order Markov models, one learned from the
URLs that the rules accept and one from those they reject.  A character's
probability given its history interpolates all history lengths up to
``ORDER``: a longer history counts as much as it has been seen.  A URL's score
is the difference of its log-likelihoods under both models divided by its
length, and the cut-off is calibrated on the labelled URLs.

Characters are folded to a fixed alphabet of 34 symbols, so a model has at
most 34 ** (ORDER + 1) weights however many URLs it was learned from.  That
bound is what allows the weights to be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.workspace import run_folder

# Characters kept apart; digits fold to "0", anything else to "~".
LETTERS = "abcdefghijklmnopqrstuvwxyz"
MARKS = "0./-_~^"
ORDER = 3
# Pseudo-observations that a shorter history contributes to a longer one.
STRENGTH = 4.0
# The score scale is cut into this many bins to calibrate the cut-off.
BINS = 2000
SCORE_LIMIT = 10.0


@dataclass(frozen=True)
class Rule:
    """``target`` is a host followed by a path prefix, such as ``org/`` or
    ``example.org/en/1``; it covers the host and all its subdomains."""

    verdict: str
    target: str

    @property
    def host(self) -> str:
        return self.target.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.target.partition("/")[2]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z lower-cased; empty without ``://`` or for a null URL."""
    raw = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(raw, LETTERS.upper(), LETTERS)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``, as written."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``target`` and ``verdict``;
    null where none fits.  Among equally long rules the first one wins."""
    found = F.lit(None).cast("struct<target:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.target)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(
            path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.target).alias("target"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _folded(host: Column, path: Column) -> Column:
    """Host and path in the model's alphabet, ``^`` marking start and end."""
    text = F.lower(F.concat(host, path))
    text = F.regexp_replace(F.regexp_replace(text, "[0-9]", "0"), r"[^a-z0./_\-]", "~")
    return F.concat(F.lit("^" * ORDER), text, F.lit("^"))


def _grams(urls: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per character of ``folded``: the character with its history."""
    last = F.length("folded") - ORDER
    at = F.explode(F.sequence(F.lit(1), last)).alias("at")
    return urls.select(*keep, "folded", at).select(
        *keep, F.expr(f"substring(folded, at, {ORDER + 1})").alias("gram"))


def _weights(counts: DataFrame) -> DataFrame:
    """``gram`` with ``weight``, the log ratio of its last character's
    probabilities under the accepting and the rejecting model.

    ``counts`` has ``gram``, ``good`` and ``bad`` for histories of full
    length; shorter histories are sums of those.
    """
    size = float(len(LETTERS) + len(MARKS) + 1)
    out = counts.select("gram", "good", "bad")
    for side in ("good", "bad"):
        out = out.withColumn(f"p_{side}", F.lit(1.0 / size))
    for length in range(ORDER + 1):
        tail = F.expr(f"right(gram, {length + 1})")
        seen = counts.groupBy(tail.alias("tail")).agg(
            F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"))
        before = seen.groupBy(F.expr(f"left(tail, {length})").alias("history")).agg(
            F.sum("n_good").alias("h_good"), F.sum("n_bad").alias("h_bad"))
        out = out.withColumn("tail", tail).withColumn("history", F.expr(f"left(tail, {length})"))
        out = out.join(F.broadcast(seen), "tail").join(F.broadcast(before), "history")
        for side in ("good", "bad"):
            out = out.withColumn(f"p_{side}", (F.col(f"n_{side}") + STRENGTH * F.col(f"p_{side}"))
                                 / (F.col(f"h_{side}") + STRENGTH))
        out = out.select("gram", "good", "bad", "p_good", "p_bad")
    return out.select("gram", (F.log("p_good") - F.log("p_bad")).alias("weight"))


def _cutoff(labelled: DataFrame) -> float:
    """The score at which accepted and rejected URLs are told apart best, by
    the mean of both classes' shares of right verdicts.  Reads one row per
    score bin; 0 if a class has no URL."""
    width = 2 * SCORE_LIMIT / BINS
    bins = labelled.groupBy(F.floor((F.col("score") + SCORE_LIMIT) / width).alias("bin")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    rows = sorted(bins.collect())
    good, bad = sum(r.good for r in rows), sum(r.bad for r in rows)
    if not good or not bad:
        return 0.0
    best, cut, lost, right = -1.0, 0.0, 0, 0
    for before, row in zip([None, *rows], rows):
        gain = (good - lost) / good + right / bad
        if gain > best:
            # Half way between two occupied bins.
            edge = row.bin if before is None else (before.bin + 1 + row.bin) / 2
            best, cut = gain, edge * width - SCORE_LIMIT
        lost, right = lost + row.good, right + row.bad
    return cut


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``
    (columns of these names are replaced).

    ``verdict`` is that of the longest fitting rule, else ``allow`` where
    ``score`` reaches the calibrated cut-off and ``block`` where it doesn't.
    Every row of ``pages`` is kept, repeated rows too.  A null URL or one
    without ``://`` has an empty host and path and is judged by the model,
    whose history then is just an end.  If the rules accept nothing or reject
    nothing, scores compare one side with an even guess and the cut-off is 0.
    """
    spark = pages.sparkSession
    parts = pages.select(F.col(url).alias("url")).distinct()
    parts = parts.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    parts = parts.withColumn("folded", _folded(F.col("host"), F.col("path")))
    # URLs that differ only behind the path or in digits share one score.
    shapes = parts.groupBy("folded").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("good"),
        F.count_if(F.col("found.verdict") == "block").alias("bad"))
    folder = run_folder(spark, "url-model")
    shapes.write.parquet(f"{folder}/shapes")
    shapes = spark.read.parquet(f"{folder}/shapes")
    counts = _grams(shapes, ["good", "bad"]).groupBy("gram").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    counts.write.parquet(f"{folder}/counts")
    weights = _weights(spark.read.parquet(f"{folder}/counts"))
    scored = _grams(shapes, ["folded", "good", "bad"]).join(F.broadcast(weights), "gram").groupBy(
        "folded", "good", "bad").agg(F.avg("weight").alias("score"))
    limit = F.lit(SCORE_LIMIT - 1e-6)
    scored = scored.withColumn("score", F.greatest(-limit, F.least(limit, "score")))
    scored.write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    sides = [scores.filter(f"{side} > 0").select("score", F.lit(side == "good").alias("accepted"))
             for side in ("good", "bad")]
    cut = _cutoff(reduce(DataFrame.unionAll, sides))

    new = ("host", "path", "rule", "score", "verdict")
    kept = [c for c in pages.columns if c.lower() not in new]
    out = pages.select(*[F.col(f"`{c}`") for c in kept], host_of(F.col(url)).alias("host"),
                       path_of(F.col(url)).alias("path"))
    out = out.withColumn("__found", longest_rule(F.col("host"), F.col("path"), rules))
    out = out.withColumn("__folded", _folded(F.col("host"), F.col("path")))
    scores = scores.select(F.col("folded").alias("__folded"), "score")
    return out.join(scores, "__folded", "left").select(
        *[F.col(f"`{c}`") for c in kept], "host", "path", F.col("__found.target").alias("rule"), "score",
        F.coalesce("__found.verdict", F.when(F.col("score") >= cut, "allow").otherwise("block"))
        .alias("verdict"))
