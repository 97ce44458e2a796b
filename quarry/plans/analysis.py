"""Exploratory analysis of the live incident table: frequencies, shares,
rankings, crosstabs and trend tables -- the numbers behind every chart.

Each job reads the typed incidents from ``data_dir``, builds ``live`` lazily
and aggregates it; only aggregated rows are ever ranked or returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import analyze as A
from quarry.plans.incidents import load_live, with_live_sql

# --- shares -----------------------------------------------------------------


def attack_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attack type's percent of live incidents, ranked largest first."""
    return A.percent_share(load_live(spark, data_dir), "Attack_Type")


def _share_sql(key: str) -> str:
    return with_live_sql(
        f"SELECT CAST(row_number() OVER (ORDER BY n DESC, {key}) AS INT) AS rank, {key}, n, "
        f"CAST(100 * n AS DOUBLE) / (SELECT count(*) FROM live WHERE {key} IS NOT NULL) AS pct "
        f"FROM (SELECT {key}, count(*) AS n FROM live WHERE {key} IS NOT NULL GROUP BY {key})"
    )


ATTACK_TYPE_SHARES_SQL = _share_sql("Attack_Type")


def target_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target type's percent of live incidents (target types are not
    case-fixed, so values compare exactly as typed)."""
    return A.percent_share(load_live(spark, data_dir), "Target_Type")


TARGET_TYPE_SHARES_SQL = _share_sql("Target_Type")


def top_weapon_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most used weapon types and their share of all weapons."""
    return A.top_k_share(load_live(spark, data_dir), "Weapon", 5)


TOP_WEAPON_SHARES_SQL = f"SELECT * FROM ({_share_sql('Weapon')}) WHERE rank <= 5"


def flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of each value of the Success and Suicide flags."""
    return A.flag_rates(load_live(spark, data_dir), ["Success", "Suicide"])


FLAG_RATES_SQL = with_live_sql(
    "SELECT flag, value, n, CAST(100 * n AS DOUBLE) / sum(n) OVER (PARTITION BY flag) AS pct "
    "FROM (SELECT 'Success' AS flag, Success AS value, count(*) AS n FROM live "
    "WHERE Success IS NOT NULL GROUP BY Success UNION ALL "
    "SELECT 'Suicide', Suicide, count(*) FROM live WHERE Suicide IS NOT NULL GROUP BY Suicide)"
)

# --- counts -----------------------------------------------------------------


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live incidents per observed year."""
    return A.count_by_key(load_live(spark, data_dir), "Year").orderBy("Year")


YEARLY_COUNTS_SQL = with_live_sql(
    "SELECT Year, count(*) AS n FROM live WHERE Year IS NOT NULL GROUP BY Year")


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live incidents per ``yyyyMM`` month key; impossible dates left out."""
    return A.count_by_key(load_live(spark, data_dir), "Month_of_Year")


MONTHLY_COUNTS_SQL = with_live_sql(
    "SELECT Month_of_Year, count(*) AS n FROM live WHERE Month_of_Year IS NOT NULL "
    "GROUP BY Month_of_Year")


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live incidents for every country: the choropleth data, no cut."""
    return A.count_by_key(load_live(spark, data_dir), "Country")


COUNTRY_COUNTS_SQL = with_live_sql(
    "SELECT Country, count(*) AS n FROM live WHERE Country IS NOT NULL GROUP BY Country")


def year_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form pair counts behind the trend and breakdown charts: year by
    region, region by weapon and group by weapon."""
    pairs = [("year_region", "Year", "Region"), ("region_weapon", "Region", "Weapon"),
             ("group_weapon", "Attack_Group", "Weapon")]
    return A.pair_counts(load_live(spark, data_dir), pairs)


YEAR_REGION_COUNTS_SQL = with_live_sql(
    "SELECT 'year_region' AS pair, CAST(Year AS VARCHAR) AS a, Region AS b, count(*) AS n "
    "FROM live WHERE Year IS NOT NULL AND Region IS NOT NULL GROUP BY Year, Region UNION ALL "
    "SELECT 'region_weapon', Region, Weapon, count(*) FROM live "
    "WHERE Region IS NOT NULL AND Weapon IS NOT NULL GROUP BY Region, Weapon UNION ALL "
    "SELECT 'group_weapon', Attack_Group, Weapon, count(*) FROM live "
    "WHERE Attack_Group IS NOT NULL AND Weapon IS NOT NULL GROUP BY Attack_Group, Weapon"
)


def total_killed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total confirmed deaths over the live table."""
    return A.grand_total(load_live(spark, data_dir), "Number_of_Killed", "total_killed")


TOTAL_KILLED_SQL = with_live_sql(
    "SELECT CAST(sum(Number_of_Killed) AS BIGINT) AS total_killed FROM live")

def deaths_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live incidents and total confirmed deaths per observed year: the
    lethality trend that goes with the yearly incident counts."""
    live = load_live(spark, data_dir).filter(F.col("Year").isNotNull())
    return live.groupBy("Year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.sum("Number_of_Killed"), F.lit(0)).cast("bigint").alias("total_killed"),
    )


DEATHS_BY_YEAR_SQL = with_live_sql(
    "SELECT Year, count(*) AS incidents, CAST(coalesce(sum(Number_of_Killed), 0) AS BIGINT) "
    "AS total_killed FROM live WHERE Year IS NOT NULL GROUP BY Year")

# --- rankings ---------------------------------------------------------------


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most live incidents."""
    return A.top_k_counts(load_live(spark, data_dir), "Country", 10)


def _top_sql(key: str, k: int, skip: int = 0) -> str:
    return with_live_sql(
        f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, {key}) AS INT) AS rank, "
        f"{key}, n FROM (SELECT {key}, count(*) AS n FROM live WHERE {key} IS NOT NULL "
        f"GROUP BY {key})) WHERE rank > {skip} AND rank <= {skip + k}"
    )


TOP_COUNTRIES_SQL = _top_sql("Country", 10)


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten regions with the most live incidents."""
    return A.top_k_counts(load_live(spark, data_dir), "Region", 10)


TOP_REGIONS_SQL = _top_sql("Region", 10)


def top_cities_after_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities ranked 2 to 11 by incidents; rank 1 (expected to be the
    placeholder ``Unknown``) is skipped whatever it holds."""
    return A.top_k_counts(load_live(spark, data_dir), "City", 10, skip=1)


TOP_CITIES_AFTER_FIRST_SQL = _top_sql("City", 10, 1)


def top_groups_after_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack groups ranked 2 to 11 by incidents, rank 1 skipped."""
    return A.top_k_counts(load_live(spark, data_dir), "Attack_Group", 10, skip=1)


TOP_GROUPS_AFTER_FIRST_SQL = _top_sql("Attack_Group", 10, 1)


def _deadliest_select(key: str, k: int | None, exclude_unknown: bool) -> str:
    where = f"{key} IS NOT NULL" + (f" AND {key} <> 'Unknown'" if exclude_unknown else "")
    cut = f" WHERE rank <= {k}" if k else ""
    return (
        f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_killed DESC, {key}) AS INT)"
        f" AS rank, {key}, total_killed FROM (SELECT {key}, "
        f"CAST(coalesce(sum(Number_of_Killed), 0) AS BIGINT) AS total_killed FROM live "
        f"WHERE {where} GROUP BY {key})){cut}"
    )


def _deadliest_sql(key: str, k: int | None, exclude_unknown: bool) -> str:
    return with_live_sql(_deadliest_select(key, k, exclude_unknown))


def deadliest_known_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 identified groups (``Unknown`` left out) with the most deaths."""
    return A.ranked_sums(load_live(spark, data_dir), "Attack_Group", "Number_of_Killed", 20,
                         exclude=["Unknown"], out="total_killed")


DEADLIEST_KNOWN_GROUPS_SQL = _deadliest_sql("Attack_Group", 20, True)


def deadliest_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 regions with the most deaths."""
    return A.ranked_sums(load_live(spark, data_dir), "Region", "Number_of_Killed", 20,
                         out="total_killed")


DEADLIEST_REGIONS_SQL = _deadliest_sql("Region", 20, False)


def deadliest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 countries with the most deaths."""
    return A.ranked_sums(load_live(spark, data_dir), "Country", "Number_of_Killed", 20,
                         out="total_killed")


DEADLIEST_COUNTRIES_SQL = _deadliest_sql("Country", 20, False)


def deaths_by_attack_type_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per attack type, ``Unknown`` left out, every type ranked."""
    return A.ranked_sums(load_live(spark, data_dir), "Attack_Type", "Number_of_Killed",
                         exclude=["Unknown"], out="total_killed")


DEATHS_BY_ATTACK_TYPE_KNOWN_SQL = _deadliest_sql("Attack_Type", None, True)


def death_shares_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treemap weights for identified groups, regions and countries: each
    top-20 death total and its share of the top-20 sum.

    One pass: every live row is stacked as (dimension, value, deaths) for
    the three dimensions, summed per (dimension, value), and cut to the top
    20 per dimension by a window rank filter, which Spark applies per
    partition before the shuffle.
    """
    live = load_live(spark, data_dir)
    stacked = live.select(F.inline(F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(dim).alias("value"),
                 F.col("Number_of_Killed").alias("killed"))
        for dim in ("Attack_Group", "Region", "Country")
    ])))
    kept = stacked.filter(F.col("value").isNotNull() & ~(
        (F.col("dimension") == "Attack_Group") & (F.col("value") == "Unknown")))
    sums = kept.groupBy("dimension", "value").agg(
        F.coalesce(F.sum("killed"), F.lit(0)).cast("bigint").alias("total_killed"))
    order = Window.partitionBy("dimension").orderBy(F.col("total_killed").desc(),
                                                    F.col("value").asc())
    top = sums.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= 20)
    # At most 20 rows per dimension reach this window.
    denom = F.sum("total_killed").over(Window.partitionBy("dimension"))
    return top.select("dimension", "rank", "value", "total_killed",
                      F.try_divide(F.col("total_killed").cast("double"), denom.cast("double"))
                      .alias("share"))


DEATH_SHARES_TOP20_SQL = with_live_sql(" UNION ALL ".join(
    f"SELECT '{dim}' AS dimension, rank, {dim} AS value, total_killed, "
    f"CASE WHEN sum(total_killed) OVER () = 0 THEN NULL ELSE "
    f"CAST(total_killed AS DOUBLE) / sum(total_killed) OVER () END AS share FROM ("
    f"{_deadliest_select(dim, 20, dim == 'Attack_Group')})"
    for dim in ("Attack_Group", "Region", "Country")
))

# --- lumping and crosstabs --------------------------------------------------


def lumped_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack groups outside frequency ranks 2..11 relabelled ``Other``, with
    rows per resulting label."""
    lumped = A.lump_categories(load_live(spark, data_dir), "Attack_Group", 2, 11)
    return lumped.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


_GROUP_RANKS_SQL = (
    "group_ranks AS (SELECT Attack_Group, row_number() OVER (ORDER BY n DESC, Attack_Group) AS r "
    "FROM (SELECT Attack_Group, count(*) AS n FROM live WHERE Attack_Group IS NOT NULL "
    "GROUP BY Attack_Group))"
)


def _lumped_sql(first: int, last: int) -> str:
    return (
        f"lumped AS (SELECT live.*, CASE WHEN g.r BETWEEN {first} AND {last} THEN live.Attack_Group "
        "ELSE 'Other' END AS label FROM live LEFT JOIN group_ranks g "
        "ON live.Attack_Group = g.Attack_Group)"
    )


LUMPED_GROUP_COUNTS_SQL = with_live_sql(
    f", {_GROUP_RANKS_SQL}, {_lumped_sql(2, 11)} SELECT label, count(*) AS n FROM lumped "
    "GROUP BY label")


def region_weapon_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled region-by-weapon counts, regions ranked by ascending total
    (the stacking order of the chart)."""
    return A.crosstab_long(load_live(spark, data_dir), "Region", "Weapon",
                           total_out="region_total", rank_out="region_rank", ascending=True)


REGION_WEAPON_CROSSTAB_SQL = with_live_sql(
    ", cells AS (SELECT Region, Weapon, count(*) AS n FROM live WHERE Region IS NOT NULL "
    "AND Weapon IS NOT NULL GROUP BY Region, Weapon), "
    "totals AS (SELECT Region, sum(n) AS region_total FROM cells GROUP BY Region), "
    "ranked AS (SELECT Region, region_total, CAST(row_number() OVER (ORDER BY region_total, Region) "
    "AS INT) AS region_rank FROM totals), "
    "grid AS (SELECT *, unnest((SELECT list(DISTINCT Weapon) FROM cells)) AS Weapon FROM ranked) "
    "SELECT g.Region, g.Weapon, CAST(coalesce(c.n, 0) AS BIGINT) AS n, "
    "CAST(g.region_total AS BIGINT) AS region_total, g.region_rank FROM grid g "
    "LEFT JOIN cells c ON c.Region = g.Region AND c.Weapon = g.Weapon"
)


def group_weapon_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weapon counts for attack groups ranked 2..11 (the rest lumped as
    ``Other``), labels ranked by total descending, with the largest label
    dropped as the stacked chart does."""
    live = load_live(spark, data_dir)
    lumped = A.lump_categories(live, "Attack_Group", 2, 11)
    cells = A.crosstab_long(lumped, "label", "Weapon", total_out="group_total",
                            rank_out="group_rank", ascending=False)
    return cells.filter(F.col("group_rank") > 1)


GROUP_WEAPON_CROSSTAB_SQL = with_live_sql(
    f", {_GROUP_RANKS_SQL}, {_lumped_sql(2, 11)}, "
    "cells AS (SELECT label, Weapon, count(*) AS n FROM lumped WHERE Weapon IS NOT NULL "
    "GROUP BY label, Weapon), totals AS (SELECT label, sum(n) AS group_total FROM cells GROUP BY label), "
    "ranked AS (SELECT label, group_total, CAST(row_number() OVER (ORDER BY group_total DESC, label) "
    "AS INT) AS group_rank FROM totals), "
    "grid AS (SELECT *, unnest((SELECT list(DISTINCT Weapon) FROM cells)) AS Weapon FROM ranked) "
    "SELECT g.label, g.Weapon, CAST(coalesce(c.n, 0) AS BIGINT) AS n, "
    "CAST(g.group_total AS BIGINT) AS group_total, g.group_rank FROM grid g "
    "LEFT JOIN cells c ON c.label = g.label AND c.Weapon = g.Weapon WHERE g.group_rank > 1"
)

# --- per-entity summaries ---------------------------------------------------


def group_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attack group (``Unknown`` included): first and last active year,
    active years, incidents and deaths."""
    live = load_live(spark, data_dir).filter(F.col("Attack_Group").isNotNull())
    return live.groupBy("Attack_Group").agg(
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count_distinct("Year").alias("active_years"),
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.sum("Number_of_Killed"), F.lit(0)).cast("bigint").alias("total_killed"),
    )


GROUP_ACTIVITY_SPAN_SQL = with_live_sql(
    "SELECT Attack_Group, min(Year) AS first_year, max(Year) AS last_year, "
    "count(DISTINCT Year) AS active_years, count(*) AS incidents, "
    "CAST(coalesce(sum(Number_of_Killed), 0) AS BIGINT) AS total_killed FROM live "
    "WHERE Attack_Group IS NOT NULL GROUP BY Attack_Group")


def success_rate_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of successful attacks for each attack type."""
    live = load_live(spark, data_dir).filter(
        F.col("Attack_Type").isNotNull() & F.col("Success").isNotNull())
    agg = live.groupBy("Attack_Type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("Success") == 1).alias("successes"),
    )
    return agg.withColumn("success_rate", F.col("successes") / F.col("incidents"))


SUCCESS_RATE_BY_ATTACK_TYPE_SQL = with_live_sql(
    "SELECT Attack_Type, count(*) AS incidents, CAST(count_if(Success = 1) AS BIGINT) AS successes, "
    "CAST(count_if(Success = 1) AS DOUBLE) / count(*) AS success_rate FROM live "
    "WHERE Attack_Type IS NOT NULL AND Success IS NOT NULL GROUP BY Attack_Type")


def suicide_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths in suicide and other attacks for each attack type."""
    live = load_live(spark, data_dir).filter(
        F.col("Attack_Type").isNotNull() & F.col("Suicide").isNotNull())
    agg = live.groupBy("Attack_Type", "Suicide").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count("Number_of_Killed").alias("killed_known"),
        F.coalesce(F.sum("Number_of_Killed"), F.lit(0)).cast("bigint").alias("total_killed"),
    )
    return agg.withColumn("mean_killed",
                          F.try_divide(F.col("total_killed").cast("double"), F.col("killed_known")))


SUICIDE_LETHALITY_SQL = with_live_sql(
    "SELECT Attack_Type, Suicide, count(*) AS incidents, count(Number_of_Killed) AS killed_known, "
    "CAST(coalesce(sum(Number_of_Killed), 0) AS BIGINT) AS total_killed, "
    "CASE WHEN count(Number_of_Killed) = 0 THEN NULL ELSE "
    "CAST(coalesce(sum(Number_of_Killed), 0) AS DOUBLE) / count(Number_of_Killed) END AS mean_killed "
    "FROM live WHERE Attack_Type IS NOT NULL AND Suicide IS NOT NULL GROUP BY Attack_Type, Suicide")


def country_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, deaths and suicide attacks per country and year."""
    live = load_live(spark, data_dir).filter(F.col("Country").isNotNull())
    return live.groupBy("Country", "Year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.sum("Number_of_Killed"), F.lit(0)).cast("bigint").alias("total_killed"),
        F.count_if(F.col("Suicide") == 1).alias("suicide_attacks"),
    )


COUNTRY_YEAR_SUMMARY_SQL = with_live_sql(
    "SELECT Country, Year, count(*) AS incidents, "
    "CAST(coalesce(sum(Number_of_Killed), 0) AS BIGINT) AS total_killed, "
    "CAST(count_if(Suicide = 1) AS BIGINT) AS suicide_attacks FROM live "
    "WHERE Country IS NOT NULL GROUP BY Country, Year")


def group_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each identified group operates."""
    live = load_live(spark, data_dir).filter(
        F.col("Attack_Group").isNotNull() & (F.col("Attack_Group") != "Unknown"))
    return live.groupBy("Attack_Group").agg(
        F.count_distinct("Country").alias("countries"),
        F.count_distinct("Region").alias("regions"),
        F.count(F.lit(1)).alias("incidents"),
    )


GROUP_COUNTRY_REACH_SQL = with_live_sql(
    "SELECT Attack_Group, count(DISTINCT Country) AS countries, count(DISTINCT Region) AS regions, "
    "count(*) AS incidents FROM live WHERE Attack_Group IS NOT NULL AND Attack_Group <> 'Unknown' "
    "GROUP BY Attack_Group")


def top_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent named cities in each country.

    The rank filter sits on a window over (country, city) counts, which Spark
    turns into a per-partition group limit before the shuffle, so a country
    with a huge number of cities still ships only three per task.
    """
    live = load_live(spark, data_dir).filter(
        F.col("Country").isNotNull() & (F.col("City") != "Unknown"))
    counts = live.groupBy("Country", "City").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("Country").orderBy(F.col("n").desc(), F.col("City").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 3)
    return ranked.select("Country", "rank", "City", "n")


TOP_CITIES_PER_COUNTRY_SQL = with_live_sql(
    "SELECT Country, rank, City, n FROM (SELECT Country, City, n, CAST(row_number() OVER "
    "(PARTITION BY Country ORDER BY n DESC, City) AS INT) AS rank FROM (SELECT Country, City, "
    "count(*) AS n FROM live WHERE Country IS NOT NULL AND City <> 'Unknown' "
    "GROUP BY Country, City)) WHERE rank <= 3")


def region_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per region and year with the change from the previous
    calendar year (not the previous observed year)."""
    counts = A.count_by_keys(load_live(spark, data_dir), ["Region", "Year"])
    prev = counts.select("Region", (F.col("Year") + 1).alias("Year"), F.col("n").alias("prev_n"))
    joined = counts.join(prev, ["Region", "Year"], "left")
    return joined.select(
        "Region", "Year", "n", "prev_n",
        (F.lit(100.0) * (F.col("n") - F.col("prev_n")) / F.col("prev_n")).alias("change_pct"),
    )


REGION_YEAR_TREND_SQL = with_live_sql(
    ", c AS (SELECT Region, Year, count(*) AS n FROM live WHERE Region IS NOT NULL AND Year IS NOT NULL "
    "GROUP BY Region, Year) SELECT c.Region, c.Year, c.n, p.n AS prev_n, "
    "CAST(100 * (c.n - p.n) AS DOUBLE) / p.n AS change_pct FROM c LEFT JOIN c p "
    "ON p.Region = c.Region AND p.Year = c.Year - 1"
)


def rolling_12_month_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incidents per region over one shared month range, zero-filled,
    with a trailing twelve-month total.

    The month range comes from a one-row scalar subquery; each region's
    months are generated with ``sequence`` and the trailing sum is a window
    per region over its months (at most one row per month).
    """
    live = load_live(spark, data_dir).filter(
        F.col("Datetime").isNotNull() & F.col("Region").isNotNull())
    monthly = live.groupBy("Region", F.trunc("Datetime", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    lo = monthly.agg(F.min("month")).scalar()
    hi = monthly.agg(F.max("month")).scalar()
    regions = monthly.select("Region").distinct()
    grid = regions.select(
        "Region", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = grid.join(monthly, ["Region", "month"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("Region").orderBy("month").rowsBetween(-11, 0)
    return filled.withColumn("trailing_12", F.sum("n").over(w).cast("bigint"))


ROLLING_12_MONTH_REGION_COUNTS_SQL = with_live_sql(
    ", m AS (SELECT Region, CAST(date_trunc('month', Datetime) AS DATE) AS month, count(*) AS n "
    "FROM live WHERE Datetime IS NOT NULL AND Region IS NOT NULL GROUP BY ALL), "
    "grid AS (SELECT Region, CAST(unnest(generate_series((SELECT min(month) FROM m), "
    "(SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month "
    "FROM (SELECT DISTINCT Region FROM m)), "
    "f AS (SELECT grid.Region, grid.month, CAST(coalesce(m.n, 0) AS BIGINT) AS n "
    "FROM grid LEFT JOIN m ON m.Region = grid.Region AND m.month = grid.month) "
    "SELECT Region, month, n, CAST(sum(n) OVER (PARTITION BY Region ORDER BY month "
    "ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_12 FROM f"
)


def approx_killed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of deaths per incident
    for each region, from mergeable quantile sketches (relative rank error
    1/1000, well inside a 1% rank tolerance)."""
    live = load_live(spark, data_dir).filter(
        F.col("Region").isNotNull() & F.col("Number_of_Killed").isNotNull())
    agg = live.groupBy("Region").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Number_of_Killed", [0.5, 0.9, 0.99], 1000).alias("q"))
    return agg.select("Region", "n", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))



CAMPAIGN_PAUSE_DAYS = 90


def group_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified group's incidents in a country, split into campaigns
    wherever more than 90 days pass without one.  Incidents are added up by
    date first, so a window holds at most one row for each day."""
    live = load_live(spark, data_dir).filter(F.col("Datetime").isNotNull() & (F.col("Attack_Group") != "Unknown"))
    place = ["Attack_Group", "Country"]
    days = live.groupBy(*place, "Datetime").agg(F.count("*").alias("n"), F.sum("Number_of_Killed").alias("killed"))
    in_order = Window.partitionBy(*place).orderBy("Datetime")
    pause = F.datediff("Datetime", F.lag("Datetime").over(in_order)) > CAMPAIGN_PAUSE_DAYS
    days = days.withColumn("starts", F.coalesce(pause, F.lit(True)).cast("int"))
    days = days.withColumn("campaign", F.sum("starts").over(in_order).cast("int"))
    return days.groupBy(*place, "campaign").agg(
        F.min("Datetime").alias("first_date"), F.max("Datetime").alias("last_date"),
        F.sum("n").alias("incidents"), F.sum("killed").alias("total_killed"))


GROUP_CAMPAIGNS_SQL = with_live_sql(
    "SELECT Attack_Group, Country, CAST(campaign AS INT) AS campaign, min(Datetime) AS first_date, "
    "max(Datetime) AS last_date, count(*) AS incidents, CAST(sum(Number_of_Killed) AS BIGINT) AS total_killed FROM "
    "(SELECT *, 1 + sum(CASE WHEN Datetime - earlier > 90 THEN 1 ELSE 0 END) OVER (PARTITION BY Attack_Group, Country "
    "ORDER BY Datetime) AS campaign FROM (SELECT *, lag(Datetime) OVER (PARTITION BY Attack_Group, Country "
    "ORDER BY Datetime) AS earlier FROM live WHERE Datetime IS NOT NULL AND Attack_Group <> 'Unknown')) "
    "GROUP BY ALL")
