"""Suggesting a likely group for unattributed incidents.

A back-off frequency model learned from attributed incidents: for each
level of descriptive keys, from specific to coarse (country, attack, weapon
and target type; then country and attack type; then country; then nothing),
the most frequent known group among incidents sharing those key values and
its share of them.  An unattributed incident gets the suggestion of the most
specific level whose matching incidents number at least ``min_support`` and
whose top group is clearly more frequent there than the overall top group is
overall (a binomial z-score of at least ``min_z``); the confidence is that group's share there, an empirical
probability.

All levels are fitted by one grouped count with map-side partial
aggregation, and the suggestions are equi-joins on the level keys, so
training and scoring scale with the rows; a hot key value (say, a country with a third of all
incidents) is absorbed by the partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage

LEVELS: tuple[tuple[str, ...], ...] = (
    ("country", "attacktype1", "weaptype1", "targtype1"),
    ("country", "attacktype1"),
    ("country",),
    (),
)


def split_by_id(df: DataFrame, key: str, holdout_pct: int = 20) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows, split by a hash of ``key`` so that all
    deliveries of one record fall on the same side."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(100))
    return df.filter(bucket >= holdout_pct), df.filter(bucket < holdout_pct)


def fit_levels(known: DataFrame, label: str, levels: Sequence[Sequence[str]] = LEVELS
               ) -> list[DataFrame]:
    """Per level: ``(*keys, __g<i>, __share<i>, __support<i>)`` -- the top
    label per key combination (ties to the smaller label), its share and the
    number of incidents behind it.

    All levels come from one aggregation: each row is stacked once per level
    (keys a level does not use are NULL), counted per (level, keys, label),
    and reduced to the top label per (level, keys); that table -- one row per
    key combination, far smaller than the rows -- is checkpointed once."""
    all_keys = sorted({k for keys in levels for k in keys})
    stacked = known.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("__level"),
                 *[(F.col(k) if k in keys else F.lit(None).cast(known.schema[k].dataType)).alias(k)
                   for k in all_keys],
                 F.col(label).alias("__label"))
        for i, keys in enumerate(levels)
    ])))
    counts = stacked.groupBy("__level", *all_keys, "__label").agg(F.count(F.lit(1)).alias("n"))
    # Checkpointed once: otherwise each level's filter would be pushed below
    # the aggregation and every level would re-read and re-stack the rows.
    top = cut_lineage(counts.groupBy("__level", *all_keys).agg(
        F.min_by(F.col("__label"), F.struct(-F.col("n"), F.col("__label"))).alias("__g"),
        F.max("n").alias("__top"),
        F.sum("n").alias("__support")))
    fitted = []
    for i, keys in enumerate(levels):
        part = top.filter(F.col("__level") == i)
        fitted.append(part.select(*keys, F.col("__g").alias(f"__g{i}"),
                                  (F.col("__top") / F.col("__support")).alias(f"__share{i}"),
                                  F.col("__support").alias(f"__support{i}")))
    return fitted


def apply_levels(rows: DataFrame, fitted: list[DataFrame], levels: Sequence[Sequence[str]] = LEVELS,
                 min_support: int = 30, min_z: float = 4.0) -> DataFrame:
    """``rows`` with ``suggested_group``, ``confidence`` and ``level`` (the
    index of the level used)."""
    out = rows
    for i, (keys, table) in enumerate(zip(levels, fitted)):
        if keys:
            out = out.join(table, list(keys), "left")
        else:
            # The coarsest level has exactly one row: the overall top label.
            top = table.first()
            out = out.withColumns({f"__g{i}": F.lit(top[0] if top else None).cast("string"),
                                   f"__share{i}": F.lit(top[1] if top else None).cast("double"),
                                   f"__support{i}": F.lit(top[2] if top else None).cast("bigint")})
    group = F.lit(None).cast("string")
    share = F.lit(None).cast("double")
    level = F.lit(None).cast("int")
    last = len(levels) - 1
    for i in reversed(range(len(levels))):
        # A specific level speaks only with enough incidents behind it and a
        # top group clearly more frequent there than the overall top group is
        # overall: a one-sided binomial z-score of at least ``min_z``.
        p0 = F.col(f"__share{last}")
        z = (F.col(f"__share{i}") - p0) * F.sqrt(F.col(f"__support{i}")) / F.sqrt(p0 * (1 - p0))
        ok = (F.col(f"__g{i}").isNotNull() if i == last else
              (F.col(f"__support{i}") >= min_support) & (z >= min_z))
        group = F.when(ok, F.col(f"__g{i}")).otherwise(group)
        share = F.when(ok, F.col(f"__share{i}")).otherwise(share)
        level = F.when(ok, F.lit(i)).otherwise(level)
    helper = [c for c in out.columns if c.startswith("__")]
    return out.withColumn("suggested_group", group).withColumn("confidence", share).withColumn(
        "level", level).drop(*helper)


def fit_attribution(records: DataFrame, key: str = "eventid", label: str = "gname",
                    unknown: str = "Unknown", holdout_pct: int = 20, min_support: int = 30):
    """Learn from attributed records (label present and not ``unknown``) and
    measure on held-out ones.  Returns ``(fitted_levels, holdout_accuracy,
    majority_accuracy)``: the fraction of held-out rows suggested right, and
    the fraction that always guessing the most frequent label gets right."""
    known = records.filter(F.col(label).isNotNull() & (F.col(label) != unknown))
    train, test = split_by_id(known, key, holdout_pct)
    fitted = fit_levels(train, label)
    scored = apply_levels(test, fitted, min_support=min_support)
    acc = scored.agg(F.avg((F.col("suggested_group") == F.col(label)).cast("double"))).first()[0]
    majority = fitted[-1].first()
    base = None
    if majority is not None:
        base = test.agg(F.avg((F.col(label) == F.lit(majority[0])).cast("double"))).first()[0]
    return fitted, acc, base


def suggest_groups(records: DataFrame, key: str = "eventid", label: str = "gname",
                   unknown: str = "Unknown", min_support: int = 30) -> DataFrame:
    """``(key, suggested_group, confidence, level)`` for every record whose
    label is ``unknown``, learned from all attributed records."""
    known = records.filter(F.col(label).isNotNull() & (F.col(label) != unknown))
    fitted = fit_levels(known, label)
    todo = records.filter(F.col(label) == unknown)
    scored = apply_levels(todo, fitted, min_support=min_support)
    return scored.select(key, "suggested_group", "confidence", "level")
