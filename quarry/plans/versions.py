"""Re-delivered incident records: keep the latest version of each incident,
and find incidents recorded twice under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.versions import changed_values, counts_as_of, match_groups, merge_latest, upsert_latest
from quarry.plans.incidents import (
    CORE_COLUMNS,
    capitalize_words_sql,
    read_incidents,
    repaired_core_columns,
    validity_requirements,
    violation_rules,
)
from quarry.workspace import run_folder


def id_year(eventid: str = "eventid"):
    """The recorded year encoded in the first four of the id's 17 digits:
    a function of the id alone, so every version of an incident shares it,
    and recent deliveries touch few years."""
    return F.expr(f"`{eventid}` div {10**13}").cast("int")


def merge_deliveries(deliveries: DataFrame, path: str) -> DataFrame:
    """Upsert incident deliveries into the latest-version table at ``path``
    (latest received_at wins), rewriting only the id years they touch."""
    return upsert_latest(deliveries, path, "eventid", "received_at", "id_year", id_year())


def live_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per incident id, the latest delivery winning: the
    deliveries merged into a table, read back without its partition column."""
    incidents = read_incidents(spark, data_dir)
    return merge_deliveries(incidents, f"{run_folder(spark, 'live_latest_version')}/table").select(*incidents.columns)


LIVE_LATEST_VERSION_SQL = (
    "SELECT DISTINCT * FROM incidents WHERE (eventid, received_at) IN "
    "(SELECT (eventid, max(received_at)) FROM incidents GROUP BY eventid)")


def possible_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents recorded under different ids but equal in all 14 core
    fields, each with the smallest id of its group and the group's size."""
    incidents = read_incidents(spark, data_dir).select(*dict.fromkeys(["eventid", *CORE_COLUMNS, "received_at"]))
    latest = merge_latest(None, incidents, "eventid", "received_at")
    return match_groups(latest, list(CORE_COLUMNS), "eventid")


POSSIBLE_DUPLICATE_EVENTS_SQL = (
    "WITH latest AS (SELECT DISTINCT * FROM incidents WHERE (eventid, received_at) IN "
    "(SELECT (eventid, max(received_at)) FROM incidents GROUP BY eventid)), "
    "g AS (SELECT " + ", ".join(CORE_COLUMNS) + ", min(eventid) AS first_eventid, "
    "count(DISTINCT eventid) AS group_size FROM latest GROUP BY ALL HAVING count(DISTINCT eventid) >= 2) "
    "SELECT l.eventid, g.first_eventid, g.group_size FROM latest l JOIN g ON "
    + " AND ".join(f"l.{c} IS NOT DISTINCT FROM g.{c}" for c in CORE_COLUMNS)
)


def record_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a later delivery of an incident record changed, with
    both values as text and both delivery times."""
    return changed_values(read_incidents(spark, data_dir), "eventid", "received_at")


_CHANGEABLE = [
    "iyear", "imonth", "iday", "extended", "country", "country_txt", "region", "region_txt", "provstate", "city",
    "latitude", "longitude", "success", "suicide", "attacktype1", "attacktype1_txt", "targtype1", "targtype1_txt",
    "targsubtype1_txt", "gname", "weaptype1", "weaptype1_txt", "nkill", "nwound", "summary",
]
RECORD_CHANGE_LOG_SQL = (
    "WITH v AS (SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY received_at) AS n FROM "
    "(SELECT DISTINCT * FROM incidents)) " + " UNION ALL ".join(
        f"SELECT b.eventid, b.received_at, '{c}' AS column_name, a.received_at AS previous_received_at, "
        f"CAST(a.{c} AS VARCHAR) AS old_value, CAST(b.{c} AS VARCHAR) AS new_value FROM v a JOIN v b "
        f"ON a.eventid IS NOT DISTINCT FROM b.eventid AND b.n = a.n + 1 WHERE a.{c} IS DISTINCT FROM b.{c}"
        for c in _CHANGEABLE)
)


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every delivered incident record went: the live row it became or
    shares, named by the first record behind it, or the rules that kept it out."""
    delivered = read_incidents(spark, data_dir).select(
        "eventid", "received_at", *[F.col(c).alias(name) for c, name in CORE_COLUMNS.items()]
    ).dropDuplicates(["eventid", "received_at"])
    passes = F.lit(True)
    for requirement in validity_requirements():
        passes = passes & F.coalesce(requirement, F.lit(False))
    broken = F.concat_ws(",", *[F.when(fault, F.lit(name)) for name, fault in violation_rules().items()])
    traced = delivered.select(
        "eventid", "received_at", F.when(passes, "live").when(broken != "", "quarantined").otherwise("neither").alias("outcome"),
        F.when(broken != "", broken).alias("broken_rules"),
        # Only live records have a row to share.
        F.when(passes, F.struct(*[e.alias(c) for c, e in repaired_core_columns().items()])).alias("row"))
    shared = traced.filter("row is not null").groupBy("row").agg(
        F.min(F.struct("eventid", "received_at")).alias("first"), F.count("*").alias("sharing"))
    return traced.join(shared, "row", "left").select(
        "eventid", "received_at", "outcome", "broken_rules", F.col("first.eventid").alias("live_eventid"),
        F.col("first.received_at").alias("live_received_at"), "sharing")


_RULES_SQL = {"killed_negative": "nkill < 0", "success_above_1": "success > 1", "suicide_above_1": "suicide > 1",
              "month_zero": "imonth = 0", "day_zero": "iday = 0"}
_LIVE_ROW_SQL = ", ".join(
    capitalize_words_sql("coalesce(city, 'Unknown')" if c == "city" else c) + f" AS r_{c}"
    if c in ("country_txt", "region_txt", "city", "attacktype1_txt") else f"{c} AS r_{c}" for c in CORE_COLUMNS)
RECORD_LINEAGE_SQL = (
    f"WITH d AS (SELECT eventid, received_at, {_LIVE_ROW_SQL}, "
    "coalesce(nkill >= 0 AND success <= 1 AND suicide <= 1 AND imonth > 0 AND iday > 0, false) AS live, "
    "nullif(concat_ws(',', " + ", ".join(f"CASE WHEN {rule} THEN '{name}' END" for name, rule in _RULES_SQL.items())
    + "), '') AS broken_rules FROM (SELECT DISTINCT * FROM incidents)), "
    "s AS (SELECT *, first_value(eventid) OVER w AS e, first_value(received_at) OVER w AS t, count(*) OVER w AS n FROM d "
    "WINDOW w AS (PARTITION BY live, " + ", ".join(f"r_{c}" for c in CORE_COLUMNS)
    + " ORDER BY eventid, received_at ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) "
    "SELECT eventid, received_at, CASE WHEN live THEN 'live' WHEN broken_rules IS NULL THEN 'neither' "
    "ELSE 'quarantined' END AS outcome, broken_rules, CASE WHEN live THEN e END AS live_eventid, "
    "CASE WHEN live THEN t END AS live_received_at, CASE WHEN live THEN n END AS sharing FROM s"
)


def count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's incidents, deaths and unattributed attacks as they were known
    at the end of every year since deliveries began."""
    return counts_as_of(read_incidents(spark, data_dir), "eventid", "received_at", "iyear", {
        "total_killed": F.when(F.col("nkill") > 0, F.col("nkill")).otherwise(0),
        "unattributed": F.coalesce(F.col("gname") == "Unknown", F.lit(True)),
    }).withColumnRenamed("n", "incidents")


COUNT_REVISIONS_SQL = (
    "WITH y AS (SELECT unnest(generate_series(min(year(received_at)), max(year(received_at)))) AS as_of_year FROM incidents), "
    "k AS (SELECT as_of_year, i.*, row_number() OVER (PARTITION BY as_of_year, eventid ORDER BY received_at DESC) AS r "
    "FROM (SELECT DISTINCT * FROM incidents) i JOIN y ON year(received_at) <= as_of_year) "
    "SELECT CAST(as_of_year AS INT) AS as_of_year, iyear, count(*) AS incidents, "
    "CAST(coalesce(sum(nkill) FILTER (nkill > 0), 0) AS BIGINT) AS total_killed, "
    "count(*) FILTER (gname IS NULL OR gname = 'Unknown') AS unattributed FROM k WHERE r = 1 GROUP BY ALL"
)
