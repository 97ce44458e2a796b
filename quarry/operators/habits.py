"""Attributing incidents by the habits of known groups.

Each group has a profile: in which countries it acts, around which place, in
which years, and how often with each method.  An incident is compared with the
groups known in its country.  A group's score is the logarithm of its number of
incidents there times the chance that it acts at such a place, in such a year
and by such means; the shares of the scores give the confidence.

Places and years are bell curves around the median.  Their widths come from
quantiles, so that incidents far off don't count, and groups with few incidents
borrow the width that is usual.  A small constant chance for anywhere and any
time keeps one odd value from ruling a group out.  What an incident lacks counts
neither for nor against a group.

There are many more scores than incidents.  Groups therefore go by numbers while
they are compared: numbers are added up in place, while names would make Spark
sort all scores first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.rank import number_rows

METHODS = ("attacktype1", "targtype1", "weaptype1", "suicide")
# What is measured, and the chance for one unit anywhere.
MEASURES = {"latitude": 1 / 20, "longitude": 1 / 20, "iyear": 1 / 50}
ODD = 0.05
# So many incidents of usual width are added to a group's own.
BORROWED = 3.0
SMOOTHING = 0.5
# Added to a score for each place in the order of names, so that equal scores have a winner.
TIE = 1e-12


def _profiles(known: DataFrame, label: str, measures: Sequence[str], methods: Sequence[str]) -> DataFrame:
    """One row for each group: its incidents, the middle and width of each
    measure, and for each method a map of how often it was used."""
    middle = known.groupBy(label).agg(F.count("*").alias("n"), *[
        F.percentile_approx(m, [0.16, 0.5, 0.84], 1000).alias(m) for m in measures])
    middle = middle.select(label, "n", *[F.struct(
        F.get(m, 1).alias("middle"), ((F.get(m, 2) - F.get(m, 0)) / 2).alias("width")).alias(m) for m in measures])
    used = known.select(label, F.inline(F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(m).cast("string").alias("value")) for m in methods])))
    used = used.filter("value is not null").groupBy(label, "method", "value").count()
    # A group has few methods, whatever the number of its incidents.
    used = used.groupBy(label).agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws("=", "method", "value"), "count"))).alias("used"))
    return middle.join(used, label, "left")


def _near(value: Column, middle: Column, width: Column, anywhere: float) -> Column:
    bell = F.exp(-((value - middle) / width) ** 2 / 2) / (width * math.sqrt(2 * math.pi))
    return F.coalesce(F.log((1 - ODD) * bell + ODD * anywhere), F.lit(0.0))


def attribute_by_habits(
    known: DataFrame, asked: DataFrame, key: str, label: str, area: str = "country",
    measures: dict[str, float] = MEASURES, methods: Sequence[str] = METHODS,
) -> DataFrame:
    """``(key, suggested_group, confidence)`` for every ``key`` of ``asked``,
    learned from ``known``, whose ``label`` is never NULL.  Where no group is
    known in the incident's ``area``, the most frequent one is suggested, with
    its share of all incidents as confidence."""
    profiles = number_rows(_profiles(known, label, list(measures), methods), [F.col(label)], "place")
    usual = profiles.filter("n >= 10").agg(*[F.median(f"{m}.width").alias(m) for m in measures]).first()
    total, most = profiles.agg(F.sum("n"), F.max(F.struct("n", label))).first()
    if not total:
        raise ValueError("no incident with a known group to learn from")
    local = known.filter(F.col(area).isNotNull()).groupBy(area, label).agg(F.count("*").alias("here"))

    score = F.log("here")
    for m, anywhere in measures.items():
        floor = max(usual[m] or 0.0, 1e-3)
        width = F.sqrt((F.col("n") * F.coalesce(F.col(f"p.{m}.width"), F.lit(0.0)) ** 2 + BORROWED * floor ** 2)
                       / (F.col("n") + BORROWED))
        score = score + _near(F.col(f"a.{m}"), F.col(f"p.{m}.middle"), width, anywhere)
    for m in methods:
        method = F.concat(F.lit(f"{m}="), F.col(f"a.{m}").cast("string"))
        times = F.coalesce(F.try_element_at("used", method), F.lit(0))
        score = score + F.when(F.col(f"a.{m}").isNull(), 0.0).otherwise(
            F.log((times + SMOOTHING) / (F.col("n") + 10 * SMOOTHING)))
    rows = asked.alias("a").join(local.join(profiles, label).alias("p"), F.col(f"a.{area}") == F.col(f"p.{area}"))
    scored = rows.select(F.col(f"a.{key}").alias(key), "place", score.alias("score"))
    best = scored.groupBy(key).agg(
        F.max_by("place", F.col("score") + TIE * F.col("place")).alias("place"),
        F.max("score").alias("best"), F.sum(F.exp("score")).alias("all"))
    found = best.join(profiles.select("place", F.col(label).alias("group")), "place").select(
        key, "group", F.least(F.exp("best") / F.col("all"), F.lit(1.0)).alias("share"))
    return asked.select(key).distinct().join(found, key, "left").select(
        key, F.coalesce("group", F.lit(most[1])).alias("suggested_group"),
        F.coalesce("share", F.lit(most[0] / total)).alias("confidence"))
