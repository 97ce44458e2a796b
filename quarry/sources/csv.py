"""Reading CSV files from storage with Spark's CSV reader.

Options pass straight through to ``spark.read.csv``.  The reader splits a large
file over tasks only if no record holds a line break.  So where quoted fields may,
``csv_scan_inferred`` first puts the records together from lines that many tasks
read, and hands the reader whole records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import exports as X
from quarry.workspace import run_folder

# One of these, whichever no record holds, ends the records given to the reader.
RECORD_ENDS = ("\x1e", "\x1d", "\x1c", "\x1f", "\x02", "\x03", "\x04")
# Options that change what a record or a field is.
_OTHER_FORMAT = {"sep", "delimiter", "quote", "linesep", "encoding", "charset", "comment", "header"}


def _text_columns(first: int, last: int) -> str:
    return ", ".join(f"_c{i} string" for i in range(first, last))


def _in_quotes(text: Column) -> Column:
    """A field's text as it stands in a CSV record; NULL is empty."""
    return F.coalesce(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))


def infer_lines(lines: DataFrame, keep: Sequence[str] = (), **options) -> DataFrame:
    """CSV files given as numbered lines (see ``quarry.sources.exports``), with
    column types as Spark's CSV reader infers them over all records.  Columns
    ``keep`` of the lines' files, for example ``file_name``, come first.

    Each file's own header tells where its columns are.  Records are written
    once, parted by a character that none of them holds, so that the reader may
    start at any of them and a file of any size is read by many tasks.
    """
    spark, names = lines.sparkSession, X.header_names(lines)
    held = lines.agg(*[F.max(F.contains("line", F.lit(c))) for c in RECORD_ENDS]).first()
    end = next((c for c, found in zip(RECORD_ENDS, held) if not found), None)
    if end is None:
        raise ValueError("every character that could part records occurs in them")
    records = X.assemble_records(lines, usual_header=",".join(names)).filter("line_no > 1")
    fields = X.split_fields(F.col("record"))
    own = F.transform(F.array(*map(F.lit, names)), lambda name: F.get(
        fields, F.array_position(X.split_fields(F.col("header")), name).cast("int") - 1))
    # The reader takes the number of columns from the first record it meets.
    short = F.size(fields) < len(names)
    padded = F.concat(F.array_join(F.transform(fields, _in_quotes), ","), F.repeat(F.lit(","), len(names) - F.size(fields)))
    record = F.when(F.col("header").isNotNull(), F.array_join(F.transform(own, _in_quotes), ",")).when(
        short, padded).otherwise(F.col("record"))
    folder = run_folder(spark, "csv-records")
    records.select(F.concat(*[F.concat(_in_quotes(F.col(k).cast("string")), F.lit(",")) for k in keep], record)).write.text(
        folder, lineSep=end)
    read = spark.read.options(**{"inferSchema": True, "escape": '"', **options, "lineSep": end}).csv(folder)
    columns = [*keep, *names]
    if not read.columns:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    kinds = dict(lines.dtypes)
    return read.select(*[F.col(c).cast(kinds[n]).alias(n) if i < len(keep) else F.col(c).alias(n)
                         for i, (c, n) in enumerate(zip(read.columns, columns))])


def csv_scan_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV files with a header row, column types inferred by the reader.

    With ``multiLine=True`` and ``escape='"'``, quoted fields may hold line breaks
    and doubled quotes, and files are still split over tasks.  Options that change
    the format itself leave it to the reader, which then takes a task for each file.
    """
    opts = {"header": True, "inferSchema": True, **options}
    if options.get("multiLine") and options.get("escape") == '"' and not _OTHER_FORMAT & {o.lower() for o in options}:
        others = {k: v for k, v in options.items() if k not in ("multiLine", "escape")}
        return infer_lines(X.read_line_files(spark, path), **others)
    return spark.read.options(**opts).csv(path)


def csv_scan_permissive(spark: SparkSession, path: str, columns: int | None = None, **options) -> DataFrame:
    """CSV files as all-string columns ``_c0 .. _cN`` with no header handling;
    short records are padded with NULL and long ones cut.  Their number is that of
    the first record met, unless ``columns`` says it.  Adds
    ``file_path`` and ``row_in_file`` (the row's position in its file, from
    the reader's own order) so that "first row" is well defined."""
    opts = {"header": False, "inferSchema": False, "mode": "PERMISSIVE", **options}
    reader = spark.read.options(**opts)
    df = (reader.schema(_text_columns(0, columns)) if columns else reader).csv(path)
    return df.select("*", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("__block"),
                     F.monotonically_increasing_id().alias("__pos")).withColumn(
        "row_in_file", F.struct("__block", "__pos")).drop("__block", "__pos")


def headers_promote(df: DataFrame, file: str, order: str) -> DataFrame:
    """Text columns under the names that each file's first row gives them, without
    those rows.  ``file`` tells the files apart and ``order`` the rows of each; both
    are dropped.  A column that a file lacks is NULL there, and a file whose first
    row is empty has its columns where the first file has them.

    Different headers are few, and only they reach the driver.
    """
    cells = F.array(*[F.col(f"`{c}`") for c in df.columns if c not in (file, order)])
    heads = df.groupBy(F.col(file).alias("__file")).agg(
        F.min_by(cells, order).alias("__names"), F.min(order).alias("__first"))
    found = heads.groupBy("__names").agg(F.min("__file").alias("file")).orderBy("file").collect()
    layouts = [r["__names"] for r in found if any(n is not None for n in r["__names"])]
    if not layouts:
        raise ValueError("no header row")
    usual = F.array(*[F.lit(n).cast("string") for n in layouts[0]])
    heads = heads.withColumn("__names", F.when(F.exists("__names", F.isnotnull), F.col("__names")).otherwise(usual))
    rows = df.join(heads, F.col(file) == F.col("__file")).filter(F.col(order) != F.col("__first"))
    names = dict.fromkeys(n for layout in layouts for n in layout if n is not None)
    return rows.select(*[F.get(cells, F.array_position("__names", F.lit(n)).cast("int") - 1).alias(n) for n in names])


def header_promote(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """The first row in ``order_by`` order supplies the column names and is
    removed from the data (by position, not by value).  The ``order_by``
    columns are dropped.  Only the header row reaches the driver; the
    position of the first row is a scalar subquery.

    This promotes one header.  For several files that each start with one, use
    ``headers_promote``."""
    data_cols = [c for c in df.columns if c not in order_by]
    key = F.struct(*[F.col(c) for c in order_by])
    first = df.agg(F.min_by(F.struct(*[F.col(c) for c in data_cols]), key).alias("h")).first()
    if first is None or first["h"] is None:
        raise ValueError("no header row")
    names = [str(v) if v is not None else f"_c{i}" for i, v in enumerate(first["h"])]
    first_key = df.agg(F.min(key)).scalar()
    rest = df.filter(~key.eqNullSafe(first_key))
    return rest.select(*[F.col(c).alias(n) for c, n in zip(data_cols, names)])
