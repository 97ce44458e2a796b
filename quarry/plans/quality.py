"""Data-quality jobs over the typed incident table, organized by dimension:
accuracy (rules, quarantine, ranges), completeness (missing cells), validity
(profiles, distinct values, case variants), uniqueness (duplicates),
consistency (days per month, codes against labels, impossible dates),
timeliness (daily series and calendar gaps, lateness) and traceability
(saving and re-reading the cleaned tables).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import date_from_parts, is_missing, last_possible_day
from quarry.functions.dates import seconds_since_midnight_of
from quarry.operators import analyze as A
from quarry.operators import profile as P
from quarry.operators.clean import all_true, any_true, fill_missing
from quarry.plans.incidents import (
    CASE_FIXED,
    CORE_COLUMNS,
    CORE_INCIDENTS_SQL,
    CORE_NAMES,
    LIVE_NAMES,
    NUMERIC_CORE,
    QUARANTINED_INCIDENTS_SQL,
    REPAIRED_INCIDENTS_SQL,
    VALID_INCIDENTS_SQL,
    core_incidents,
    live_from_valid,
    load_live,
    quarantined_incidents,
    read_incidents,
    read_table,
    repaired_core_columns,
    valid_incidents,
    validity_requirements,
    violation_rules,
    with_live_sql,
)
from quarry.sources.tables import row_count, schema_report, table_overwrite
from quarry.workspace import cut_lineage, run_folder

log = logging.getLogger(__name__)

# --- accuracy ---------------------------------------------------------------


def live_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality job end to end: rename the core columns, quarantine rows
    breaking an accuracy rule (saved, replacing the quarantine table), keep
    valid rows, fill and case-fix them, deduplicate, derive the dates, save
    the live table (replacing it), read it back and count it."""
    core = core_incidents(read_incidents(spark, data_dir))
    folder = run_folder(spark, "live_incidents")
    table_overwrite(quarantined_incidents(core), "quarantine_incidents", f"{folder}/quarantine")
    live = table_overwrite(live_from_valid(valid_incidents(core)), "live_incidents",
                           f"{folder}/live")
    log.info("live table saved with %d rows", row_count(live))
    return live


LIVE_INCIDENTS_SQL = with_live_sql("SELECT * FROM live")


def quarantine_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core rows breaking at least one accuracy rule, renamed but unrepaired,
    saved as the quarantine table (replacing it) and read back."""
    core = core_incidents(read_incidents(spark, data_dir))
    folder = run_folder(spark, "quarantine_incidents")
    return table_overwrite(quarantined_incidents(core), "quarantine_incidents",
                           f"{folder}/quarantine")


QUARANTINE_INCIDENTS_SQL = QUARANTINED_INCIDENTS_SQL


def quality_split_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, quarantined and neither rows in one pass; they add up to the
    input because a row is counted under exactly one of the three."""
    core = core_incidents(read_incidents(spark, data_dir))
    valid = F.coalesce(all_true(validity_requirements()), F.lit(False))
    quarantined = F.coalesce(any_true(list(violation_rules().values())), F.lit(False))
    return core.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(quarantined).alias("quarantined_rows"),
        F.count_if(~valid & ~quarantined).alias("neither_rows"),
    )


QUALITY_SPLIT_RECONCILIATION_SQL = (
    f"SELECT (SELECT count(*) FROM incidents) AS input_rows, "
    f"(SELECT count(*) FROM ({VALID_INCIDENTS_SQL})) AS valid_rows, "
    f"(SELECT count(*) FROM ({QUARANTINED_INCIDENTS_SQL})) AS quarantined_rows, "
    f"(SELECT count(*) FROM incidents) - (SELECT count(*) FROM ({VALID_INCIDENTS_SQL})) "
    f"- (SELECT count(*) FROM ({QUARANTINED_INCIDENTS_SQL})) AS neither_rows"
)


def violation_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each accuracy rule (a row may break several)."""
    core = core_incidents(read_incidents(spark, data_dir))
    rules = violation_rules()
    one = core.agg(*[F.count_if(pred).alias(name) for name, pred in rules.items()])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("rows")) for name in rules
    ])))


VIOLATION_COUNTS_BY_RULE_SQL = (
    "SELECT 'killed_negative' AS rule, CAST(count_if(nkill < 0) AS BIGINT) AS rows FROM incidents "
    "UNION ALL SELECT 'success_above_1', CAST(count_if(success > 1) AS BIGINT) FROM incidents "
    "UNION ALL SELECT 'suicide_above_1', CAST(count_if(suicide > 1) AS BIGINT) FROM incidents "
    "UNION ALL SELECT 'month_zero', CAST(count_if(imonth = 0) AS BIGINT) FROM incidents "
    "UNION ALL SELECT 'day_zero', CAST(count_if(iday = 0) AS BIGINT) FROM incidents"
)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range statistics of the numeric core columns for every row ('core')
    and for rows passing the accuracy rules ('valid').

    One aggregation serves both stages: the statistics of
    ``when(valid, column)`` are those of the valid rows, since NULLs are
    skipped."""
    core = core_incidents(read_incidents(spark, data_dir))
    valid_flag = F.coalesce(all_true(validity_requirements()), F.lit(False))
    both = core.select(*NUMERIC_CORE, *[F.when(valid_flag, F.col(c)).alias(f"valid__{c}")
                                        for c in NUMERIC_CORE])
    stats = P.summary_stats(both)
    return stats.select(F.inline(F.array(
        F.struct(F.lit("core").alias("stage"), F.col("summary"),
                 *[F.col(c).alias(c) for c in NUMERIC_CORE]),
        F.struct(F.lit("valid").alias("stage"), F.col("summary"),
                 *[F.col(f"valid__{c}").alias(c) for c in NUMERIC_CORE]),
    )))


def _summary_stats_sql(stage: str, source: str) -> str:
    parts = []
    for stat, fn in (("count", "count"), ("mean", "avg"), ("stddev", "stddev_samp"),
                     ("min", "min"), ("max", "max")):
        cols = ", ".join(f"CAST({fn}({c}) AS DOUBLE) AS {c}" for c in NUMERIC_CORE)
        parts.append(f"SELECT '{stage}' AS stage, '{stat}' AS summary, {cols} FROM ({source})")
    return " UNION ALL ".join(parts)


SUMMARY_STATS_SQL = (_summary_stats_sql("core", CORE_INCIDENTS_SQL) + " UNION ALL "
                     + _summary_stats_sql("valid", VALID_INCIDENTS_SQL))


def summary_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range statistics transposed: one row per core column, typed."""
    return P.summary_by_column(core_incidents(read_incidents(spark, data_dir)))


def _summary_by_column_sql() -> str:
    parts = []
    for c in CORE_NAMES:
        numeric = c in NUMERIC_CORE
        mean = f"CAST(avg({c}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
        std = f"CAST(stddev_samp({c}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({c}) AS count, {mean} AS mean, {std} AS stddev, "
            f"CAST(min({c}) AS VARCHAR) AS min, CAST(max({c}) AS VARCHAR) AS max "
            f"FROM ({CORE_INCIDENTS_SQL})")
    return " UNION ALL ".join(parts)


SUMMARY_BY_COLUMN_SQL = _summary_by_column_sql()

# --- completeness -----------------------------------------------------------


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per incidents column, plus ``City_filled``: NULL cities
    left among valid rows after the fill (0 when the fill works).  One
    aggregation over the incidents."""
    incidents = read_incidents(spark, data_dir)
    # Spark ignores case in names, so the delivered columns need names of their
    # own beside the renamed ones: ``country`` and ``Country`` are different data.
    renamed = incidents.select(*[F.col(c).alias(f"raw__{c}") for c in incidents.columns],
                               *[F.col(k).alias(v) for k, v in CORE_COLUMNS.items()])
    valid_flag = F.coalesce(all_true(validity_requirements()), F.lit(False))
    filled_city = F.coalesce(F.col("raw__city"), F.lit("Unknown"))
    types = {f.name: f.dataType for f in incidents.schema.fields}
    names = incidents.columns
    one = renamed.agg(
        *[F.count_if(is_missing(F.col(f"raw__{c}"), types[c])).alias(f"m__{c}") for c in names],
        F.count_if(valid_flag & filled_city.isNull()).alias("m__City_filled"))
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m__{c}").alias("missing"))
        for c in names + ["City_filled"]
    ])))


def _missing_counts_sql() -> str:
    float_cols = {"latitude", "longitude"}
    names = ["eventid", "iyear", "imonth", "iday", "extended", "country", "country_txt", "region",
             "region_txt", "provstate", "city", "latitude", "longitude", "success", "suicide",
             "attacktype1", "attacktype1_txt", "targtype1", "targtype1_txt", "targsubtype1_txt",
             "gname", "weaptype1", "weaptype1_txt", "nkill", "nwound", "summary", "received_at"]
    parts = [
        f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL"
        + (f" OR isnan({c})" if c in float_cols else "") + ") AS BIGINT) AS missing FROM incidents"
        for c in names
    ]
    parts.append(f"SELECT 'City_filled', CAST(count_if(coalesce(City, 'Unknown') IS NULL) AS BIGINT) "
                 f"FROM ({VALID_INCIDENTS_SQL})")
    return " UNION ALL ".join(parts)


MISSING_COUNTS_SQL = _missing_counts_sql()

# --- validity ---------------------------------------------------------------


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live column: type, exact distinct values and percent missing."""
    return P.column_profile(load_live(spark, data_dir))


def _column_profile_sql() -> str:
    types = {c: "int" for c in NUMERIC_CORE}
    types.update({"Datetime": "date"})
    parts = []
    for c in LIVE_NAMES:
        t = types.get(c, "string")
        parts.append(
            f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(DISTINCT {c}) AS distinct_values, "
            f"CASE WHEN count(*) = 0 THEN NULL ELSE CAST(floor((count_if({c} IS NULL) * 20000 + count(*))"
            f" / (count(*) * 2)) AS DOUBLE) / 100 END AS missing_pct FROM live")
    return with_live_sql(" UNION ALL ".join(parts))


COLUMN_PROFILE_SQL = _column_profile_sql()


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct value of each live column in sorted order, NULL last."""
    return P.distinct_values(load_live(spark, data_dir))


def _distinct_values_sql() -> str:
    parts = []
    for c in LIVE_NAMES:
        text = f"strftime({c}, '%Y-%m-%d')" if c == "Datetime" else f"CAST({c} AS VARCHAR)"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY {c} ASC NULLS LAST) AS INT)"
            f" AS rank, {text} AS value FROM (SELECT DISTINCT {c} FROM live)")
    return with_live_sql(" UNION ALL ".join(parts))


DISTINCT_VALUES_SQL = _distinct_values_sql()


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and attack-type names written in more than one casing among
    valid rows after the City fill and before the case fix."""
    valid = valid_incidents(core_incidents(read_incidents(spark, data_dir)))
    return P.case_variants(fill_missing(valid, {"City": "Unknown"}), CASE_FIXED)


def _case_variants_sql() -> str:
    stacked = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, " + ("coalesce(City, 'Unknown')" if c == "City" else c)
        + f" AS value FROM ({VALID_INCIDENTS_SQL})" for c in CASE_FIXED)
    return (
        f"SELECT column_name, lower_value, variant, rows FROM (SELECT column_name, lower(value) AS "
        f"lower_value, value AS variant, count(*) AS rows, count(*) OVER (PARTITION BY column_name, "
        f"lower(value)) AS spellings FROM ({stacked}) WHERE value IS NOT NULL "
        f"GROUP BY column_name, value) WHERE spellings > 1"
    )


CASE_VARIANTS_SQL = _case_variants_sql()

# --- uniqueness -------------------------------------------------------------


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated 14-column rows among valid rows, before ('valid') and after
    ('valid_fixed') the fill and case fix that create more of them.

    One scan: each valid row is stacked once per stage, and a single
    aggregation by (stage, row) counts both stages."""
    valid = valid_incidents(core_incidents(read_incidents(spark, data_dir)))
    stages = valid.select(F.inline(F.array(
        F.struct(F.lit("valid").alias("stage"), *[F.col(c) for c in CORE_NAMES]),
        F.struct(F.lit("valid_fixed").alias("stage"),
                 *[e.alias(c) for c, e in repaired_core_columns().items()]),
    )))
    groups = stages.groupBy("stage", *CORE_NAMES).agg(F.count(F.lit(1)).alias("__c"))
    out = groups.groupBy("stage").agg(F.sum("__c").cast("bigint").alias("rows"),
                                      F.count(F.lit(1)).alias("distinct_rows"))
    return out.withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))


DUPLICATE_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM "
    f"({src}))) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({src}))) "
    f"AS duplicates FROM ({src})"
    for stage, src in (("valid", VALID_INCIDENTS_SQL), ("valid_fixed", REPAIRED_INCIDENTS_SQL))
)


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident records delivered more than once as identical rows.

    Rows equal in (eventid, received_at) are identical, so grouping by that
    pair -- instead of all 27 columns -- finds the same groups with a far
    smaller shuffle key."""
    incidents = read_incidents(spark, data_dir)
    groups = incidents.groupBy("eventid", "received_at").agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") > 1)


DUPLICATE_ROW_GROUPS_SQL = (
    "SELECT eventid, received_at, count(*) AS copies FROM incidents GROUP BY ALL HAVING count(*) > 1")

# --- consistency ------------------------------------------------------------


def day_max_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest day seen in each month, over all live rows (dated false) and
    over rows with a real date (dated true)."""
    live = load_live(spark, data_dir)
    both = live.select(F.explode(F.array(
        F.struct(F.lit(False).alias("dated"), F.col("Month"), F.col("Day")),
        F.when(F.col("Datetime").isNotNull(),
               F.struct(F.lit(True).alias("dated"), F.col("Month"), F.col("Day"))),
    )).alias("s")).filter(F.col("s").isNotNull()).select("s.*")
    return P.group_max(both, ["dated", "Month"], "Day", "max_day")


DAY_MAX_PER_MONTH_SQL = with_live_sql(
    "SELECT false AS dated, Month, max(Day) AS max_day FROM live GROUP BY Month UNION ALL "
    "SELECT true, Month, max(Day) FROM live WHERE Datetime IS NOT NULL GROUP BY Month")


def impossible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose given month and day form no calendar date with the
    year (31 April, 29 February outside leap years, month 13, ...)."""
    incidents = read_incidents(spark, data_dir).select("eventid", "iyear", "imonth", "iday")
    bad = incidents.filter(
        (F.col("imonth") != 0) & (F.col("iday") != 0)
        & date_from_parts("iyear", "imonth", "iday").isNull())
    return bad.dropDuplicates(["eventid"])


IMPOSSIBLE_DATES_SQL = (
    "SELECT DISTINCT eventid, iyear, imonth, iday FROM incidents WHERE imonth <> 0 AND iday <> 0 "
    "AND try_cast(concat(iyear, '-', imonth, '-', iday) AS DATE) IS NULL")


def code_label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded fields whose typed label differs from the codebook label."""
    incidents = read_incidents(spark, data_dir)
    fields = ["attacktype1", "targtype1", "weaptype1"]
    seen = incidents.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("code"), F.col(f"{f}_txt").alias("label_seen"))
        for f in fields
    ]))).groupBy("field", "code", "label_seen").agg(F.count(F.lit(1)).alias("rows"))
    book = read_table(spark, data_dir, "code_labels").select(
        "field", "code", F.col("label").alias("canonical_label")).dropDuplicates(["field", "code"])
    joined = seen.join(book, ["field", "code"], "left")
    return joined.filter(~F.col("label_seen").eqNullSafe(F.col("canonical_label"))).select(
        "field", "code", "label_seen", "canonical_label", "rows")


CODE_LABEL_MISMATCHES_SQL = (
    "WITH seen AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS field, {f} AS code, {f}_txt AS label_seen FROM incidents"
        for f in ("attacktype1", "targtype1", "weaptype1"))
    + ") SELECT s.field, s.code, s.label_seen, b.label AS canonical_label, count(*) AS rows "
    "FROM seen s LEFT JOIN code_labels b ON b.field = s.field AND b.code = s.code "
    "WHERE s.label_seen IS DISTINCT FROM b.label GROUP BY ALL"
)


def country_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and region names typed differently from the country code list."""
    incidents = read_incidents(spark, data_dir)
    seen = incidents.select(F.inline(F.array(
        F.struct(F.lit("country").alias("kind"), F.col("country").alias("code"),
                 F.col("country_txt").alias("name_seen")),
        F.struct(F.lit("region").alias("kind"), F.col("region").alias("code"),
                 F.col("region_txt").alias("name_seen")),
    ))).groupBy("kind", "code", "name_seen").agg(F.count(F.lit(1)).alias("rows"))
    countries = read_table(spark, data_dir, "countries")
    regions = countries.groupBy(F.col("region").alias("code")).agg(
        F.min("region_txt").alias("canonical")).select(F.lit("region").alias("kind"), "code",
                                                       "canonical")
    canon = countries.select(F.lit("country").alias("kind"), F.col("country").alias("code"),
                             F.col("country_txt").alias("canonical")).unionByName(regions)
    joined = seen.join(canon, ["kind", "code"], "left")
    return joined.filter(~F.col("name_seen").eqNullSafe(F.col("canonical"))).select(
        "kind", "code", "name_seen", "canonical", "rows")


COUNTRY_NAME_MISMATCHES_SQL = (
    "WITH seen AS (SELECT 'country' AS kind, country AS code, country_txt AS name_seen FROM incidents "
    "UNION ALL SELECT 'region', region, region_txt FROM incidents), canon AS ("
    "SELECT 'country' AS kind, country AS code, country_txt AS canonical FROM countries UNION ALL "
    "SELECT 'region', region, min(region_txt) FROM countries GROUP BY region) "
    "SELECT s.kind, s.code, s.name_seen, c.canonical, count(*) AS rows FROM seen s LEFT JOIN canon c "
    "ON c.kind = s.kind AND c.code = s.code WHERE s.name_seen IS DISTINCT FROM c.canonical GROUP BY ALL"
)

# --- timeliness -------------------------------------------------------------


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live incidents on each observed date."""
    return A.count_by_key(load_live(spark, data_dir), "Datetime")


DAILY_COUNTS_SQL = with_live_sql(
    "SELECT Datetime, count(*) AS n FROM live WHERE Datetime IS NOT NULL GROUP BY Datetime")


def year_slice_row_counts(spark: SparkSession, data_dir: str, year: int = 1994) -> DataFrame:
    """Complete live rows of one year counted per distinct row; empty output
    means the year has no complete data."""
    return P.slice_row_counts(load_live(spark, data_dir), "Year", year)


YEAR_SLICE_ROW_COUNTS_SQL = with_live_sql(
    "SELECT *, count(*) AS n FROM live WHERE Year = 1994 AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in LIVE_NAMES) + " GROUP BY ALL")


def calendar_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between the first and last live date with no incidents."""
    return P.calendar_gaps(load_live(spark, data_dir), "Datetime", "day", "missing_date")


CALENDAR_GAP_DAYS_SQL = with_live_sql(
    ", b AS (SELECT min(Datetime) AS lo, max(Datetime) AS hi FROM live) "
    "SELECT CAST(d AS DATE) AS missing_date FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))"
    " AS d FROM b WHERE lo IS NOT NULL) WHERE CAST(d AS DATE) NOT IN "
    "(SELECT Datetime FROM live WHERE Datetime IS NOT NULL)")


def calendar_gap_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years between the first and last live year with no incidents at all."""
    return P.calendar_gaps(load_live(spark, data_dir), "Year", "year", "missing_year")


CALENDAR_GAP_YEARS_SQL = with_live_sql(
    ", b AS (SELECT min(Year) AS lo, max(Year) AS hi FROM live) "
    "SELECT CAST(y AS INT) AS missing_year FROM (SELECT unnest(generate_series(lo, hi)) AS y FROM b "
    "WHERE lo IS NOT NULL) WHERE y NOT IN (SELECT Year FROM live)")


def _lag_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(iyear, received_at, last_day, lag_days)`` per incidents row, where
    ``last_day`` is midnight of the incident's last possible day.  Both are
    local timestamps without a zone, and the lag is computed from calendar
    fields, so it does not depend on the session time zone."""
    incidents = read_incidents(spark, data_dir).select("iyear", "imonth", "iday", "received_at")
    day = last_possible_day("iyear", "imonth", "iday")
    lag = (seconds_since_midnight_of(day, "received_at") / 86400).cast("double")
    return incidents.select("iyear", "received_at", day.cast("timestamp_ntz").alias("last_day"),
                            lag.alias("lag_days"))


def late_rows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident year, rows delivered more than 366 days after midnight
    of the incident's last possible day (compared exactly, as timestamps)."""
    lags = _lag_frame(spark, data_dir)
    late = F.col("received_at") > F.col("last_day") + F.expr("INTERVAL 366 DAYS")
    agg = lags.groupBy("iyear").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_if(late).alias("late_rows"))
    return agg.withColumn("late_pct", F.col("late_rows") * F.lit(100.0) / F.col("rows"))


_LAST_DAY_SQL = (
    "CASE WHEN imonth NOT BETWEEN 1 AND 12 THEN make_date(iyear, 12, 31) "
    "WHEN try_cast(concat(iyear, '-', imonth, '-', iday) AS DATE) IS NOT NULL "
    "THEN try_cast(concat(iyear, '-', imonth, '-', iday) AS DATE) "
    "ELSE last_day(make_date(iyear, imonth, 1)) END"
)

LATE_ROWS_BY_YEAR_SQL = (
    "SELECT iyear, count(*) AS rows, CAST(count_if(received_at > CAST(" + _LAST_DAY_SQL
    + " AS TIMESTAMP) + INTERVAL 366 DAY) AS BIGINT) AS late_rows, "
    "CAST(100 * count_if(received_at > CAST(" + _LAST_DAY_SQL
    + " AS TIMESTAMP) + INTERVAL 366 DAY) AS DOUBLE) / count(*) AS late_pct FROM incidents GROUP BY iyear"
)


def report_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of reporting delay in days per
    incident year, from mergeable quantile sketches."""
    lags = _lag_frame(spark, data_dir)
    agg = lags.groupBy("iyear").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag_days", [0.5, 0.9], 1000).alias("q"))
    return agg.select("iyear", "rows", F.col("q")[0].alias("p50_days"),
                      F.col("q")[1].alias("p90_days"))


def incidents_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of every incidents column, as checked after
    each load; only the table's schema is read."""
    return schema_report(read_incidents(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of every incidents column.

    Cells are stacked as ``(column_name, value)`` and one HyperLogLog++
    sketch per column (relative standard error 1%) is built with map-side
    partial aggregation, so only one small sketch per column and task is
    shuffled.  Columns estimated below 200 values are then counted exactly
    by a second aggregation over those columns only, whose shuffle is
    bounded by their few distinct values.
    """
    incidents = read_incidents(spark, data_dir)
    stacked = P._stacked_text(incidents, incidents.columns)
    estimates = cut_lineage(stacked.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.approx_count_distinct("value", 0.01).alias("approx_distinct")))
    small = [r[0] for r in estimates.filter(F.col("approx_distinct") < 200).select("column_name")
             .collect()]
    if not small:
        return estimates
    exact = (stacked.filter(F.col("column_name").isin(*small) & F.col("value").isNotNull())
             .distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("exact")))
    out = estimates.join(exact, "column_name", "left")
    return out.select("column_name", "non_null",
                      F.coalesce("exact", "approx_distinct").cast("bigint").alias("approx_distinct"))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One figure per quality dimension for a run, to compare runs and alert
    on: the accuracy split, NULL cities before the fill, case variants,
    duplicates removed, live rows, impossible dates and calendar gaps.

    Three passes over the incidents: one aggregation for the split and the
    NULL cities, one for the case variants, and the live table, which is
    checkpointed once and then measured.  Duplicates removed are the valid
    rows less the live rows, since live holds each repaired valid row once.
    """
    incidents = read_incidents(spark, data_dir)
    core = core_incidents(incidents)
    valid_flag = F.coalesce(all_true(validity_requirements()), F.lit(False))
    quarantined = F.coalesce(any_true(list(violation_rules().values())), F.lit(False))
    split = core.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(valid_flag).alias("valid_rows"),
        F.count_if(quarantined).alias("quarantined_rows"),
        F.count_if(~valid_flag & ~quarantined).alias("neither_rows"),
        F.count_if(valid_flag & F.col("City").isNull()).alias("city_nulls_valid"),
    )
    valid = valid_incidents(core)
    variants = P.case_variants(fill_missing(valid, {"City": "Unknown"}), CASE_FIXED).agg(
        F.count(F.lit(1)).alias("case_variant_values"))
    live = cut_lineage(live_from_valid(valid).select("Year", "Datetime"))
    live_stats = live.agg(F.count(F.lit(1)).alias("live_rows"),
                          F.count_if(F.col("Datetime").isNull()).alias("live_null_dates"))
    days = P.calendar_gaps(live, "Datetime", "day", "d").agg(F.count(F.lit(1)).alias("missing_days"))
    years = P.calendar_gaps(live, "Year", "year", "y").agg(F.count(F.lit(1)).alias("missing_years"))
    dups = split.select((F.col("valid_rows") - live_stats.select("live_rows").scalar()).alias(
        "duplicates_removed"))
    parts = []
    for frame in (split, variants, dups, live_stats, days, years):
        parts.append(frame.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value"))
            for c in frame.columns
        ]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUALITY_SCORECARD_SQL = (
    f"WITH split AS (SELECT * FROM ({QUALITY_SPLIT_RECONCILIATION_SQL})), "
    f"live AS ({with_live_sql('SELECT * FROM live')}) "
    "SELECT 'input_rows' AS metric, CAST(input_rows AS BIGINT) AS value FROM split UNION ALL "
    "SELECT 'valid_rows', valid_rows FROM split UNION ALL "
    "SELECT 'quarantined_rows', quarantined_rows FROM split UNION ALL "
    "SELECT 'neither_rows', neither_rows FROM split UNION ALL "
    f"SELECT 'city_nulls_valid', count_if(City IS NULL) FROM ({VALID_INCIDENTS_SQL}) UNION ALL "
    f"SELECT 'case_variant_values', count(*) FROM ({CASE_VARIANTS_SQL}) UNION ALL "
    "SELECT 'duplicates_removed', duplicates FROM (" + DUPLICATE_COUNT_SQL
    + ") WHERE stage = 'valid_fixed' UNION ALL "
    "SELECT 'live_rows', count(*) FROM live UNION ALL "
    "SELECT 'live_null_dates', count_if(Datetime IS NULL) FROM live UNION ALL "
    f"SELECT 'missing_days', count(*) FROM ({CALENDAR_GAP_DAYS_SQL}) UNION ALL "
    f"SELECT 'missing_years', count(*) FROM ({CALENDAR_GAP_YEARS_SQL})"
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the typed incidents and of the live table, the check
    made after each load and save."""
    tables = {"typed": read_incidents(spark, data_dir), "live": load_live(spark, data_dir)}
    typed, live = (P.table_shape(df).select(F.lit(name).alias("table_name"), "n_rows", "n_columns")
                   for name, df in tables.items())
    return typed.unionAll(live)
