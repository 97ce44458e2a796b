"""The incident record model: source tables, the 14 core columns under
readable names, the five accuracy rules, and the cleaned ``live`` table.

Stages, each a lazy DataFrame over the typed ``incidents`` table:

* ``core``  -- the 14 core columns, renamed;
* ``valid`` -- core rows passing all five accuracy rules (NULL fails);
* ``quarantine`` -- core rows breaking at least one rule (NULL is not a break);
* ``live``  -- valid rows with NULL City filled, place and attack-type names
  capitalized, repeated rows removed, and the date columns derived.

``live`` costs one shuffle (the deduplication); everything else is pipelined
into the Parquet scan, which reads only the 14 core columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import capitalize_words
from quarry.operators.clean import (
    add_date_columns,
    drop_duplicate_rows,
    fill_missing,
    keep_valid_rows,
    normalize_case,
    quarantine_rows,
    rename_columns,
)

# Source column -> readable name, in table order.
CORE_COLUMNS: dict[str, str] = {
    "iyear": "Year",
    "imonth": "Month",
    "iday": "Day",
    "extended": "Extended",
    "country_txt": "Country",
    "region_txt": "Region",
    "city": "City",
    "success": "Success",
    "suicide": "Suicide",
    "attacktype1_txt": "Attack_Type",
    "targtype1_txt": "Target_Type",
    "gname": "Attack_Group",
    "weaptype1_txt": "Weapon",
    "nkill": "Number_of_Killed",
}
CORE_NAMES: list[str] = list(CORE_COLUMNS.values())
NUMERIC_CORE: list[str] = ["Year", "Month", "Day", "Extended", "Success", "Suicide",
                           "Number_of_Killed"]
# Text columns whose words are capitalized by the case fix.
CASE_FIXED: list[str] = ["Country", "Region", "City", "Attack_Type"]
LIVE_NAMES: list[str] = CORE_NAMES + ["Datetime", "Month_of_Year"]


def violation_rules() -> dict[str, Column]:
    """Named accuracy faults over core columns; each is NULL (not true) when
    its column is NULL."""
    return {
        "killed_negative": F.col("Number_of_Killed") < 0,
        "success_above_1": F.col("Success") > 1,
        "suicide_above_1": F.col("Suicide") > 1,
        "month_zero": F.col("Month") == 0,
        "day_zero": F.col("Day") == 0,
    }


def validity_requirements() -> list[Column]:
    """What a valid row satisfies; deliberately not the negation of the
    faults: a NULL or a negative month satisfies neither."""
    return [
        F.col("Number_of_Killed") >= 0,
        F.col("Success") <= 1,
        F.col("Suicide") <= 1,
        F.col("Month") > 0,
        F.col("Day") > 0,
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def core_incidents(incidents: DataFrame) -> DataFrame:
    renamed = rename_columns(incidents.select(*CORE_COLUMNS), CORE_COLUMNS)
    return renamed.select(*CORE_NAMES)


def valid_incidents(core: DataFrame) -> DataFrame:
    return keep_valid_rows(core, validity_requirements())


def quarantined_incidents(core: DataFrame) -> DataFrame:
    return quarantine_rows(core, list(violation_rules().values()))


def repair_incidents(valid: DataFrame) -> DataFrame:
    """Fill NULL City with ``Unknown``, then capitalize the place and
    attack-type names (the fill comes first, as it feeds the case fix)."""
    return normalize_case(fill_missing(valid, {"City": "Unknown"}), CASE_FIXED)


def repaired_core_columns() -> dict[str, Column]:
    """The 14 core columns as ``repair_incidents`` leaves them, written as
    expressions over the unrepaired columns (for use inside one projection)."""
    exprs = {}
    for c in CORE_NAMES:
        e = F.col(c)
        if c == "City":
            e = F.coalesce(e, F.lit("Unknown"))
        if c in CASE_FIXED:
            e = capitalize_words(e)
        exprs[c] = e
    return exprs


def live_from_valid(valid: DataFrame) -> DataFrame:
    deduplicated = drop_duplicate_rows(repair_incidents(valid), CORE_NAMES)
    return add_date_columns(deduplicated, "Year", "Month", "Day", "Datetime", "Month_of_Year")


def live_from_incidents(incidents: DataFrame) -> DataFrame:
    return live_from_valid(valid_incidents(core_incidents(incidents)))


def load_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table as a lazy plan over the typed incidents in ``data_dir``."""
    return live_from_incidents(read_incidents(spark, data_dir))


# --- Reference SQL -----------------------------------------------------------
# The same stages in plain SQL (DuckDB dialect) over a view named incidents.


def capitalize_words_sql(x: str) -> str:
    """SQL form of the word capitalization: split at spaces, upper-case the
    first character of each piece, lower-case the rest, join with spaces."""
    return (f"array_to_string(list_transform(string_split(lower({x}), ' '), "
            f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")


CORE_INCIDENTS_SQL = (
    "SELECT iyear AS Year, imonth AS Month, iday AS Day, extended AS Extended, "
    "country_txt AS Country, region_txt AS Region, city AS City, success AS Success, "
    "suicide AS Suicide, attacktype1_txt AS Attack_Type, targtype1_txt AS Target_Type, "
    "gname AS Attack_Group, weaptype1_txt AS Weapon, nkill AS Number_of_Killed FROM incidents"
)

VALID_INCIDENTS_SQL = (
    f"SELECT * FROM ({CORE_INCIDENTS_SQL}) WHERE Number_of_Killed >= 0 AND Success <= 1 "
    "AND Suicide <= 1 AND Month > 0 AND Day > 0"
)

QUARANTINED_INCIDENTS_SQL = (
    f"SELECT * FROM ({CORE_INCIDENTS_SQL}) WHERE Number_of_Killed < 0 OR Success > 1 "
    "OR Suicide > 1 OR Month = 0 OR Day = 0"
)

_FILLED_CITY = "coalesce(City, 'Unknown')"

REPAIRED_INCIDENTS_SQL = (
    f"SELECT Year, Month, Day, Extended, {capitalize_words_sql('Country')} AS Country, "
    f"{capitalize_words_sql('Region')} AS Region, "
    f"{capitalize_words_sql(_FILLED_CITY)} AS City, Success, Suicide, "
    f"{capitalize_words_sql('Attack_Type')} AS Attack_Type, Target_Type, Attack_Group, "
    f"Weapon, Number_of_Killed FROM ({VALID_INCIDENTS_SQL})"
)

LIVE_INCIDENTS_SQL = (
    "SELECT *, strftime(Datetime, '%Y%m') AS Month_of_Year FROM ("
    "SELECT *, try_cast(concat(Year, '-', Month, '-', Day) AS DATE) AS Datetime "
    f"FROM (SELECT DISTINCT * FROM ({REPAIRED_INCIDENTS_SQL})))"
)


def with_live_sql(select: str) -> str:
    """Reference SQL that reads the live stage as ``live``."""
    return f"WITH live AS ({LIVE_INCIDENTS_SQL}) {select}"
