"""Multivariate views of the live table: correlations, the pair plot's
scatter points and its per-group density curves."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import analyze as A
from quarry.operators import stats as S
from quarry.plans.incidents import NUMERIC_CORE, load_live, with_live_sql


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric live columns."""
    return S.correlation_matrix(load_live(spark, data_dir), NUMERIC_CORE)


def _correlation_sql() -> str:
    parts = []
    for x in NUMERIC_CORE:
        for y in NUMERIC_CORE:
            a, b = sorted((x, y), key=NUMERIC_CORE.index)
            cond = f"regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0"
            val = "1.0" if x == y else f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))"
            parts.append(f"SELECT '{x}' AS column_x, '{y}' AS column_y, "
                         f"CASE WHEN {cond} THEN CAST({val} AS DOUBLE) END AS r FROM live")
    return with_live_sql(" UNION ALL ".join(parts))


CORRELATION_MATRIX_SQL = _correlation_sql()


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows with ``label``: the attack group for the seven most frequent
    groups, ``Other`` for the rest."""
    return A.lump_categories(load_live(spark, data_dir), "Attack_Group", 1, 7)


def pair_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year against deaths by leading group, as distinct points with counts."""
    return S.point_counts(_labelled(spark, data_dir), "label", "Year", "Number_of_Killed")


_LABELLED_SQL = (
    ", g AS (SELECT Attack_Group, row_number() OVER (ORDER BY n DESC, Attack_Group) AS r FROM "
    "(SELECT Attack_Group, count(*) AS n FROM live WHERE Attack_Group IS NOT NULL GROUP BY ALL)), "
    "labelled AS (SELECT live.*, CASE WHEN g.r <= 7 THEN live.Attack_Group ELSE 'Other' END AS label "
    "FROM live LEFT JOIN g ON g.Attack_Group = live.Attack_Group) "
)

PAIR_POINTS_SQL = with_live_sql(
    _LABELLED_SQL + "SELECT label, Year, Number_of_Killed, count(*) AS n FROM labelled "
    "WHERE Year IS NOT NULL AND Number_of_Killed IS NOT NULL GROUP BY ALL")


def killed_density_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves of Year and of deaths per leading group; both
    variables are stacked as rows and estimated in one pass."""
    labelled = _labelled(spark, data_dir)
    stacked = labelled.select("label", F.inline(F.array(
        F.struct(F.lit("Year").alias("variable"), F.col("Year").cast("double").alias("value")),
        F.struct(F.lit("Number_of_Killed").alias("variable"),
                 F.col("Number_of_Killed").cast("double").alias("value")),
    )))
    return S.group_density(stacked, "value", "label", by="variable")


def _density_sql(var: str) -> str:
    return (
        f"SELECT '{var}' AS variable, s.label, CAST(s.j AS INT) AS point, "
        f"s.lo + s.j * (s.hi - s.lo) / 199 AS x, "
        f"sum(exp(-pow((s.lo + s.j * (s.hi - s.lo) / 199 - v.v) / s.h, 2) / 2) / {math.sqrt(2 * math.pi)!r})"
        f" / ((SELECT count({var}) FROM labelled) * s.h) AS density "
        f"FROM (SELECT label, h, lo, hi, unnest(generate_series(0, 199)) AS j FROM "
        f"(SELECT label, h, min_v - 3 * h AS lo, max_v + 3 * h AS hi FROM (SELECT label, "
        f"stddev_samp({var}) * pow(count({var}), -0.2) AS h, min({var}) AS min_v, max({var}) AS max_v "
        f"FROM labelled WHERE {var} IS NOT NULL GROUP BY label "
        f"HAVING count({var}) >= 2 AND stddev_samp({var}) > 0))) s "
        f"JOIN (SELECT label, CAST({var} AS DOUBLE) AS v FROM labelled WHERE {var} IS NOT NULL) v "
        f"ON v.label = s.label GROUP BY s.label, s.j, s.lo, s.hi, s.h"
    )


KILLED_DENSITY_BY_GROUP_SQL = with_live_sql(
    _LABELLED_SQL + _density_sql("Year") + " UNION ALL " + _density_sql("Number_of_Killed"))
