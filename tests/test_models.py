"""Learned and iterative jobs, checked by held-out accuracy on small built
tables and by their invariants on the given tables."""

import os
import random

from pyspark.sql import functions as F

from quarry.operators.attribution import fit_attribution, suggest_groups
from quarry.operators.versions import pick_version
from tests.support import data_dir


def _incidents_with_signal(spark, n=4000, seed=3):
    # Made-up incidents in which each country has a dominant group.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        country = rng.randrange(20)
        r = rng.random()
        gname = f"G{country}" if r < 0.6 else ("Unknown" if r < 0.7 else f"G{rng.randrange(40)}")
        rows.append((i, country, country // 5, rng.randrange(3), rng.randrange(4), rng.randrange(3),
                     gname))
    return spark.createDataFrame(
        rows, "eventid long, country int, region int, attacktype1 int, targtype1 int, "
              "weaptype1 int, gname string")


def test_attribution_beats_majority_when_there_is_signal(spark):
    df = _incidents_with_signal(spark)
    _, acc, base = fit_attribution(df)
    assert acc > 0.5 > base


def test_attribution_scores_every_unknown_once(spark):
    df = _incidents_with_signal(spark)
    s = suggest_groups(df)
    assert s.count() == df.filter(F.col("gname") == "Unknown").count()
    assert s.select("eventid").distinct().count() == s.count()
    assert s.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_attribution_never_worse_than_majority_on_given_tables(spark):
    inc = pick_version(spark.read.parquet(os.path.join(data_dir("sf0.01"), "incidents.parquet")),
                       "eventid", "received_at")
    _, acc, base = fit_attribution(inc)
    assert acc >= base - 1e-9
