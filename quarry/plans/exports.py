"""Loading raw incident export files: rebuild CSV records from physical
lines, audit each delivery, detect resent files, infer column types and
save the typed table.

The export files arrive as the table ``incident_export_lines`` (one row per
physical line).  Every job here works on records rebuilt from it by
``quarry.sources.exports``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quarry.operators.inference import collect_types, infer_types, recast, type_evidence
from quarry.operators.versions import merge_report
from quarry.plans.incidents import CORE_COLUMNS, LIVE_INCIDENTS_SQL, read_incidents, read_table
from quarry.plans.pipelines import publish_quality
from quarry.sources import exports as X
from quarry.sources.csv import csv_scan_permissive, headers_promote, infer_lines
from quarry.sources.tables import row_count, schema_report, table_create
from quarry.workspace import cut_lineage, run_folder, unique_table_name

# The columns every export file's header names, in file order.
log = logging.getLogger(__name__)

EXPORT_COLUMNS = [
    "eventid", "iyear", "imonth", "iday", "incident_date", "extended", "country_txt",
    "region_txt", "provstate", "city", "latitude", "longitude", "success", "suicide",
    "attacktype1_txt", "targtype1_txt", "gname", "weaptype1_txt", "nkill", "nwound", "claimed",
    "summary",
]
# An integer, or a decimal number with an exponent or without.
NUMBER_PATTERN = r"^[+-]?([0-9]+|([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
RECORD_KEY = ["file_name", "line_no", "received_at"]

# The typed table's column types, fixed in advance for continuous loading.
EXPORT_TYPES = {
    "eventid": "bigint", "iyear": "int", "imonth": "int", "iday": "int", "incident_date": "date",
    "extended": "int", "country_txt": "string", "region_txt": "string", "provstate": "string",
    "city": "string", "latitude": "string", "longitude": "double", "success": "int",
    "suicide": "int", "attacktype1_txt": "string", "targtype1_txt": "string", "gname": "string",
    "weaptype1_txt": "string", "nkill": "double", "nwound": "int", "claimed": "boolean",
    "summary": "string",
}


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_export_lines")


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data records of every export file, fields as text, plus raw text."""
    lines = read_export_lines(spark, data_dir)
    return X.export_records(lines, X.header_names(lines))


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data record of every export file, with where it starts, its
    field count, and the header's columns as text."""
    records = load_records(spark, data_dir)
    return records.select(*RECORD_KEY[:2], "received_at", "n_fields", *EXPORT_COLUMNS)


# Records rebuilt in SQL: a line break lies inside a record when the quotes
# before it in the file are odd in number.  This holds for files in which every
# quote opens, closes or is doubled, all with one header.
_RECORDS_SQL = (
    "WITH l AS (SELECT *, length(line) - length(replace(line, '\"', '')) AS q "
    "FROM incident_export_lines), "
    "p AS (SELECT *, (sum(q) OVER (PARTITION BY file_name ORDER BY line_no) - q) % 2 = 1 AS inside FROM l), "
    "s AS (SELECT *, CASE WHEN NOT inside AND line <> '' THEN line_no END AS start FROM p), "
    "r AS (SELECT *, max(start) OVER (PARTITION BY file_name ORDER BY line_no) AS rec FROM s), "
    "recs AS (SELECT file_name, CAST(rec AS INT) AS line_no, min(received_at) AS received_at, "
    "string_agg(line, chr(10) ORDER BY line_no) AS record FROM r WHERE inside OR start IS NOT NULL "
    "GROUP BY file_name, rec), "
    "f AS (SELECT *, list_transform(regexp_extract_all(',' || record, "
    "',(\"[^\"]*(?:\"\"[^\"]*)*\"|[^,]*)', 1), lambda x: CASE WHEN x = '' THEN NULL WHEN length(x) >= 2 AND starts_with(x, '\"') "
    "AND ends_with(x, '\"') THEN nullif(replace(substr(x, 2, length(x) - 2), '\"\"', '\"'), '') ELSE x END) "
    "AS fields FROM recs WHERE line_no > 1) "
)

EXPORT_RECORDS_SQL = (
    _RECORDS_SQL + "SELECT file_name, line_no, received_at, CAST(len(fields) AS INT) AS n_fields, "
    + ", ".join(f"fields[{i + 1}] AS {c}" for i, c in enumerate(EXPORT_COLUMNS)) + " FROM f"
)


def malformed_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("n_fields") != F.col("n_columns")).select(
        "file_name", "line_no", "n_fields", "record")


def export_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose field count differs from the header's, with their raw
    text, written to a quarantine folder and read back."""
    bad = malformed_records(load_records(spark, data_dir))
    folder = run_folder(spark, "export_malformed_records")
    bad.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


EXPORT_MALFORMED_RECORDS_SQL = (
    _RECORDS_SQL + "SELECT file_name, line_no, CAST(len(fields) AS INT) AS n_fields, record FROM f "
    f"WHERE len(fields) <> {len(EXPORT_COLUMNS)}"
)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, empty lines, records and malformed records."""
    lines = read_export_lines(spark, data_dir)
    per_file = lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("physical_lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
    )
    records = X.export_records(lines, EXPORT_COLUMNS)
    per_rec = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("n_fields") != F.col("n_columns")).alias("malformed_records"),
    )
    joined = per_file.join(per_rec, "file_name", "left")
    return joined.select(
        "file_name", "received_at", "physical_lines", "empty_lines",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("malformed_records", F.lit(0)).cast("bigint").alias("malformed_records"),
    )


EXPORT_FILE_AUDIT_SQL = (
    _RECORDS_SQL + ", pf AS (SELECT file_name, min(received_at) AS received_at, count(*) AS physical_lines, "
    "CAST(count_if(line = '') AS BIGINT) AS empty_lines FROM incident_export_lines GROUP BY file_name), "
    f"pr AS (SELECT file_name, count(*) AS records, CAST(count_if(len(fields) <> {len(EXPORT_COLUMNS)}) "
    "AS BIGINT) AS malformed_records FROM f GROUP BY file_name) "
    "SELECT pf.file_name, pf.received_at, pf.physical_lines, pf.empty_lines, "
    "CAST(coalesce(pr.records, 0) AS BIGINT) AS records, "
    "CAST(coalesce(pr.malformed_records, 0) AS BIGINT) AS malformed_records "
    "FROM pf LEFT JOIN pr ON pr.file_name = pf.file_name"
)


def resent_files(lines: DataFrame) -> DataFrame:
    """``(file_name, received_at, original_file, original_received_at)`` for
    each file whose exact content was delivered earlier.

    Files are grouped by an exact content fingerprint; each file is compared
    line by line with only the earliest file of its group (never with every
    other member), which confirms identity exactly.
    """
    fps = X.file_fingerprints(lines)
    sig = ["n_lines", "fp1", "fp2"]
    earliest = Window.partitionBy(*sig).orderBy("received_at", "file_name")
    ranked = fps.withColumn("__r", F.row_number().over(earliest)).withColumn(
        "original_file", F.first("file_name").over(earliest)).withColumn(
        "original_received_at", F.first("received_at").over(earliest))
    candidates = cut_lineage(ranked.filter(F.col("__r") > 1).select(
        "file_name", "received_at", "n_lines", "original_file", "original_received_at"))
    # Only the candidate files and their originals are compared line by line.
    pairs = candidates.select("file_name", "original_file")
    both = pairs.select("file_name").union(pairs.select("original_file")).distinct()
    involved = lines.join(both, "file_name", "left_semi")
    mine = involved.select("file_name", "line_no", "line").join(pairs, "file_name")
    originals = pairs.select(F.col("original_file").alias("file_name")).distinct()
    theirs = involved.join(originals, "file_name", "left_semi").select(
        F.col("file_name").alias("original_file"), "line_no", F.col("line").alias("original_line"))
    same = mine.join(theirs, ["original_file", "line_no"]).filter(
        F.col("line") == F.col("original_line")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("__same"))
    confirmed = candidates.join(same, "file_name").filter(F.col("__same") == F.col("n_lines"))
    return confirmed.select("file_name", "received_at", "original_file", "original_received_at")


def resent_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files delivered again with identical content."""
    return resent_files(read_export_lines(spark, data_dir))


RESENT_EXPORT_FILES_SQL = (
    "WITH files AS (SELECT file_name, min(received_at) AS received_at, "
    "string_agg(line, chr(10) ORDER BY line_no) AS content, count(*) AS n FROM incident_export_lines "
    "GROUP BY file_name), ranked AS (SELECT *, row_number() OVER (PARTITION BY content, n "
    "ORDER BY received_at, file_name) AS r, first(file_name) OVER (PARTITION BY content, n "
    "ORDER BY received_at, file_name) AS original_file, first(received_at) OVER (PARTITION BY content, n "
    "ORDER BY received_at, file_name) AS original_received_at FROM files) "
    "SELECT file_name, received_at, original_file, original_received_at FROM ranked WHERE r > 1"
)


def column_type_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export column, how many non-null cells look like integers,
    numbers, decimals, dates or booleans."""
    ev = type_evidence(load_records(spark, data_dir), EXPORT_COLUMNS)
    return ev.select("position", "column_name", "non_null", "integer_cells", "numeric_cells",
                     "decimal_cells", "date_cells", "boolean_cells")


_INT_RX = r"^[+-]?[0-9]+$"
_DEC_RX = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE_SQL = (
    "coalesce(CASE WHEN regexp_matches(v, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') "
    "THEN try_strptime(v, '%Y-%m-%d') END, CASE WHEN regexp_matches(v, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
    "THEN try_strptime(v, '%m/%d/%Y') END, CASE WHEN regexp_matches(v, '^(January|February|March|April|"
    "May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}$') "
    "THEN try_strptime(v, '%B %d, %Y') END)"
)
_CELLS_SQL = (
    _RECORDS_SQL + ", cells AS (SELECT received_at, file_name, line_no, unnest(range(1, "
    f"{len(EXPORT_COLUMNS) + 1})) AS position, unnest(fields[1:{len(EXPORT_COLUMNS)}]) AS v FROM f), "
    "named AS (SELECT * FROM (VALUES " + ", ".join(
        f"({i + 1}, '{c}')" for i, c in enumerate(EXPORT_COLUMNS)) + ") t(position, column_name)), "
    "ev AS (SELECT position, count(v) AS non_null, "
    f"count_if(regexp_matches(v, '{_INT_RX}')) AS integer_cells, "
    f"count_if(regexp_matches(v, '{_INT_RX}') AND try_cast(v AS INTEGER) IS NOT NULL) AS int32_cells, "
    f"count_if(regexp_matches(v, '{_INT_RX}') AND try_cast(v AS BIGINT) IS NOT NULL) AS int64_cells, "
    f"count_if(regexp_matches(v, '{_INT_RX}') OR regexp_matches(v, '{_DEC_RX}')) AS numeric_cells, "
    f"count_if((regexp_matches(v, '{_INT_RX}') OR regexp_matches(v, '{_DEC_RX}')) AND contains(v, '.')) "
    "AS decimal_cells, "
    f"count_if({_DATE_SQL} IS NOT NULL) AS date_cells, count_if(v IN ('True', 'False')) AS boolean_cells "
    "FROM cells GROUP BY position) "
)

COLUMN_TYPE_EVIDENCE_SQL = (
    _CELLS_SQL + "SELECT CAST(n.position AS INT) AS position, n.column_name, "
    + ", ".join(f"CAST(coalesce(ev.{c}, 0) AS BIGINT) AS {c}" for c in (
        "non_null", "integer_cells", "numeric_cells", "decimal_cells", "date_cells", "boolean_cells"))
    + " FROM named n LEFT JOIN ev ON ev.position = n.position"
)


def column_type_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """A type per export column by the rule over all values, and by the
    first non-null value in delivery order."""
    records = load_records(spark, data_dir)
    return infer_types(records, EXPORT_COLUMNS, order=["received_at", "file_name", "line_no"])


COLUMN_TYPE_INFER_SQL = (
    _CELLS_SQL + ", firsts AS (SELECT position, arg_min(v, (received_at, file_name, line_no)) AS fv "
    "FROM cells WHERE v IS NOT NULL GROUP BY position) "
    "SELECT CAST(n.position AS INT) AS position, n.column_name, CASE WHEN coalesce(ev.non_null, 0) = 0 "
    "THEN 'string' WHEN ev.int32_cells = ev.non_null THEN 'int' WHEN ev.int64_cells = ev.non_null THEN 'bigint' "
    "WHEN ev.numeric_cells = ev.non_null THEN 'double' WHEN ev.date_cells = ev.non_null THEN 'date' "
    "WHEN ev.boolean_cells = ev.non_null THEN 'boolean' ELSE 'string' END AS inferred_type, "
    f"CASE WHEN fv IS NULL THEN 'string' WHEN regexp_matches(fv, '{_INT_RX}') THEN 'int' "
    f"WHEN regexp_matches(fv, '{_DEC_RX}') THEN 'float' "
    f"WHEN {_DATE_SQL.replace('v,', 'fv,').replace('(v ', '(fv ')} IS NOT NULL THEN 'date' "
    "WHEN fv IN ('True', 'False') THEN 'boolean' ELSE 'string' END AS first_value_type "
    "FROM named n LEFT JOIN ev ON ev.position = n.position LEFT JOIN firsts ON firsts.position = n.position"
)


def typed_records(records: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """The records' columns converted to the types inferred over all of
    their values, and those types."""
    types = collect_types(infer_types(records, columns))
    return recast(records.select(*columns), types), types


def ingest_export_files(spark: SparkSession, lines: DataFrame, table: str, path: str
                        ) -> tuple[DataFrame, DataFrame]:
    """Parse every export file, promote its header, type each column from
    all values, and save a new Parquet table (failing if it exists).
    Returns the saved table and its schema report."""
    names = X.header_names(lines)
    # Parse once: type inference and the conversion both read the persisted
    # records instead of re-assembling them from lines.  A lost block is
    # rebuilt from the lines, deterministically; the records are released
    # once the table is saved.
    records = X.export_records(lines, names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed, _ = typed_records(records, names)
        saved = table_create(typed, table, path)
    finally:
        records.unpersist()
    return saved, schema_report(saved)


def ingest_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw export file loaded into one typed table, read back."""
    folder = run_folder(spark, "ingest_typed_table")
    saved, schema = ingest_export_files(spark, read_export_lines(spark, data_dir),
                                        unique_table_name("incidents_typed"), f"{folder}/table")
    for row in schema.collect():
        log.info("typed table column %d %s %s", row["position"], row["column_name"],
                 row["data_type"])
    return saved


def ingest_raw_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export files saved untouched as a raw archive table, typed by
    Spark's CSV reader (header row, schema inference), with the file's name in
    the last column."""
    raw = infer_lines(read_export_lines(spark, data_dir), keep=["file_name"])
    return table_create(raw.select(*raw.columns[1:], "file_name"), unique_table_name("incidents_raw"), f"{run_folder(spark, 'ingest_raw_inferred')}/table")


def export_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export files as plain text columns, every physical line a record:
    the raw view before typing.  Short lines are padded with NULL, fields past
    the last column dropped; empty lines and headers are left out.

    The lines are written as text files, each behind its file's name and its
    number, and read with the permissive CSV reader; then each file's first line
    names its columns."""
    lines = read_export_lines(spark, data_dir).filter((F.col("line_no") == 1) | (F.col("line") != ""))
    folder = run_folder(spark, "export_text_scan")
    name = F.replace("file_name", F.lit('"'), F.lit('""'))
    lines.select(F.concat(F.lit('"'), name, F.lit('",'), "line_no", F.lit(","), "line")).write.text(folder)
    texts = csv_scan_permissive(spark, folder, len(X.header_names(lines)) + 2, escape='"', lineSep="\n")
    texts = texts.drop("file_path", "row_in_file").withColumn("_c1", F.col("_c1").cast("int"))
    promoted = headers_promote(texts, "_c0", "_c1")
    return promoted.select(*[c if c in promoted.columns else F.lit(None).cast("string").alias(c) for c in EXPORT_COLUMNS])


def exports_to_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered export files taken all the way to the cleaned live table:
    parsed, typed and saved, then cleaned like the typed incidents, with the
    rows that break a rule in a quarantine table."""
    saved, folder = ingest_typed_table(spark, data_dir), run_folder(spark, "exports_to_live")
    # A column of a small delivery may look like another type.
    core = saved.select(*[F.col(c).try_cast(EXPORT_TYPES[c]).alias(c) for c in CORE_COLUMNS])
    live, _ = publish_quality(core, "exports_live", f"{folder}/live", "exports_quarantine", f"{folder}/quarantine")
    log.info("live table saved with %d rows", row_count(live))
    return live


def _export_field_sql(column: str) -> str:
    field = f"fields[{EXPORT_COLUMNS.index(column) + 1}]"
    return field if EXPORT_TYPES[column] == "string" else f"try_cast({field} AS {EXPORT_TYPES[column]})"


EXPORTS_TO_LIVE_SQL = (
    _RECORDS_SQL + ", incidents AS (SELECT " + ", ".join(f"{_export_field_sql(c)} AS {c}" for c in CORE_COLUMNS)
    + f" FROM f) SELECT * FROM ({LIVE_INCIDENTS_SQL})"
)


def export_incident_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record of the load files, whether the typed incidents hold its
    id, and whether any stored version agrees with it in all core fields.

    Both sides are reduced to the same text form, in which equal values are
    equal.  Records then meet at most one row of each: a stored id, and a stored
    version."""
    lines, incidents = read_table(spark, data_dir, "incident_load_lines"), read_incidents(spark, data_dir)
    numbers = [c for c in CORE_COLUMNS if EXPORT_TYPES[c] != "string"]

    def number(text: Column) -> Column:
        value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        whole = (value == F.floor(value)) & (F.abs(value) < 1e15)
        return F.when(text.isNull(), "").when(whole, value.try_cast("bigint").cast("string")).otherwise("no integer")

    def core(of_number) -> Column:
        return F.array(*[of_number(F.col(c)) if c in numbers else F.coalesce(F.col(c), F.lit("")) for c in CORE_COLUMNS])

    event = F.when(F.col("eventid").rlike(r"^[+-]?[0-9]+\z"), F.col("eventid").try_cast("bigint"))
    records = X.export_records(lines, EXPORT_COLUMNS).select(
        "file_name", "line_no", event.alias("eventid"), core(number).alias("core"))
    versions = incidents.select("eventid", core(lambda c: F.coalesce(c.cast("string"), F.lit(""))).alias("core")).distinct()
    ids = incidents.select("eventid").distinct().withColumn("held", F.lit(True))
    found = records.join(versions.withColumn("agrees", F.lit(True)), ["eventid", "core"], "left").join(ids, "eventid", "left")
    return found.select("file_name", "line_no", "eventid", F.coalesce("held", F.lit(False)).alias("held"),
                        F.coalesce("agrees", F.lit(False)).alias("core_fields_agree"))


EXPORT_INCIDENT_RECONCILIATION_SQL = (
    _RECORDS_SQL.replace("incident_export_lines", "incident_load_lines")
    + ", r2 AS (SELECT file_name, line_no, try_cast(fields[1] AS BIGINT) AS eventid, fields FROM f) "
    "SELECT file_name, line_no, eventid, EXISTS (SELECT 1 FROM incidents i WHERE i.eventid = r2.eventid) AS held, "
    "EXISTS (SELECT 1 FROM incidents i WHERE i.eventid = r2.eventid AND " + " AND ".join(
        f"(nullif(i.{c}, '') IS NOT DISTINCT FROM fields[{EXPORT_COLUMNS.index(c) + 1}])"
        if EXPORT_TYPES[c] == "string" else
        f"(i.{c} IS NOT DISTINCT FROM try_cast(fields[{EXPORT_COLUMNS.index(c) + 1}] AS DOUBLE) "
        f"AND (i.{c} IS NULL) = (fields[{EXPORT_COLUMNS.index(c) + 1}] IS NULL))" for c in CORE_COLUMNS)
    + ") AS core_fields_agree FROM r2"
)


# Columns that export files and the typed incidents share.
_SHARED = [c for c in EXPORT_COLUMNS if c not in ("incident_date", "claimed")]
_WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"


def typed_cell(name: str, kind: str) -> Column:
    """A text cell as ``kind``, NULL where it doesn't fit.  Whole numbers may
    end in a point and zeros; ids are never rounded."""
    cell = F.col(name)
    if kind == "string":
        return cell
    if kind == "double":
        return F.when(cell.rlike(NUMBER_PATTERN), cell.try_cast("double"))
    return F.when(cell.rlike(_WHOLE_PATTERN), F.regexp_replace(cell, r"\..*", "").try_cast(kind))


def merge_export_files(incidents: DataFrame, lines: DataFrame, table: str, path: str, quarantine: str) -> DataFrame:
    """Merges the export files' records into the stored incidents, the latest
    delivery winning, and saves the result with each incident's ``change`` as
    ``table``.  Records with missing or extra fields, without an id, or with a
    cell that doesn't fit its column go to ``quarantine`` with their raw text.
    Merging the same files again changes no value."""
    stored = incidents.select(*_SHARED, "received_at")
    kinds = dict(stored.dtypes)
    typed = {c: typed_cell(c, kinds[c]) for c in _SHARED}
    sound = (F.col("n_fields") == len(EXPORT_COLUMNS)) & F.col("eventid").isNotNull()
    for c, value in typed.items():
        sound = sound & (F.col(c).isNull() | value.isNotNull())
    records = X.export_records(lines, EXPORT_COLUMNS)
    # Read by both the merge and the quarantine.
    judged = cut_lineage(records.select(
        "file_name", "line_no", "received_at", "n_fields", sound.alias("sound"), F.when(~sound, F.col("record")).alias("record"),
        *[value.alias(c) for c, value in typed.items()]))
    judged.filter("not sound").select("file_name", "line_no", "received_at", "n_fields", "record").write.parquet(quarantine)
    merged = merge_report(stored, judged.filter("sound"), "eventid", "received_at", ["file_name", "line_no"])
    return table_create(merged, table, path)


def export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly delivered export files merged into the stored incidents: every
    incident's latest version, and whether the load added or changed it."""
    folder = run_folder(spark, "export_merge")
    return merge_export_files(
        read_incidents(spark, data_dir), read_table(spark, data_dir, "incident_load_lines"),
        unique_table_name("incidents_merged"), f"{folder}/table", f"{folder}/quarantine")


_STORED_TYPES = {**EXPORT_TYPES, "latitude": "double", "nkill": "int"}


def _typed_cell_sql(column: str) -> str:
    field, kind = f"fields[{EXPORT_COLUMNS.index(column) + 1}]", _STORED_TYPES[column]
    if kind == "string":
        return field
    if kind == "double":
        return f"try_cast({field} AS DOUBLE)"
    return (f"CASE WHEN regexp_matches({field}, '^[+-]?[0-9]+(\\.0*)?$') "
            f"THEN try_cast(split_part({field}, '.', 1) AS {kind}) END")


EXPORT_MERGE_SQL = (
    _RECORDS_SQL.replace("incident_export_lines", "incident_load_lines")
    + ", t AS (SELECT file_name, line_no, received_at, fields, " + ", ".join(f"{_typed_cell_sql(c)} AS {c}" for c in _SHARED)
    + f" FROM f WHERE len(fields) = {len(EXPORT_COLUMNS)}), "
    "u AS (SELECT 1 AS new, file_name, line_no, received_at, " + ", ".join(_SHARED) + " FROM t WHERE eventid IS NOT NULL AND "
    + " AND ".join(f"(fields[{EXPORT_COLUMNS.index(c) + 1}] IS NULL OR {c} IS NOT NULL)" for c in _SHARED)
    + " UNION ALL SELECT DISTINCT 0, '', 0, received_at, " + ", ".join(_SHARED) + " FROM incidents), "
    "w AS (SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY received_at DESC, new DESC, file_name DESC, line_no DESC) AS r, "
    "row_number() OVER (PARTITION BY eventid, new ORDER BY received_at DESC) AS s FROM u) "
    "SELECT " + ", ".join(f"a.{c}" for c in _SHARED) + ", a.received_at, CASE WHEN b.eventid IS NULL THEN 'inserted' WHEN "
    + " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _SHARED)
    + " THEN 'unchanged' ELSE 'updated' END AS change FROM w a LEFT JOIN w b ON a.eventid = b.eventid AND b.new = 0 AND b.s = 1 "
    "WHERE a.r = 1"
)
