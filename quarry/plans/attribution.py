"""Suggest a likely attack group for incidents recorded as ``Unknown``,
learned from the attributed incidents (latest version of each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.attribution import LEVELS, suggest_groups
from quarry.operators.habits import attribute_by_habits
from quarry.operators.versions import pick_version
from quarry.plans.incidents import read_incidents, read_table


def group_attribution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(eventid, suggested_group, confidence, level)`` for every incident
    whose group is ``Unknown``; see ``quarry.operators.attribution``."""
    needed = dict.fromkeys(["eventid", "received_at", "gname", *(key for level in LEVELS for key in level)])
    latest = pick_version(read_incidents(spark, data_dir).select(*needed), "eventid", "received_at")
    return suggest_groups(latest)


def group_attribution_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far suggested groups can be trusted: suggestions for the fifth of the
    attributed incidents that the profiles were not learned from, beside the
    group that each is known to be of."""
    known = read_table(spark, data_dir, "group_incidents").filter(F.col("gname") != "Unknown")
    held_out = F.col("eventid") % 5 == 0
    asked = known.filter(held_out)
    suggested = attribute_by_habits(known.filter(~held_out), asked.drop("gname"), "eventid", "gname")
    actual = asked.groupBy("eventid").agg(F.min("gname").alias("actual_group"))
    return actual.join(suggested, "eventid")
