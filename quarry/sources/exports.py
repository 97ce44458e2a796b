"""Raw CSV export files delivered as one row per physical line
``(file_name, line_no, received_at, line)``.

Records are rebuilt with the CSV rules: comma-separated fields; a field that
starts with a double quote may hold commas, line breaks and doubled quotes.  A
quote elsewhere in a field is text.  Whether a line ends inside quotes depends
on whether it starts inside them, so both cases are worked out for each line and
chained through the file, chunk by chunk.  Each record's lines are then gathered
-- a record is a handful of lines -- and split into fields with one regular
expression, all as JVM expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.operators.scan import DEFAULT_CHUNK

# What stands inside quotes.  The loop is unrolled and its repeats never give
# back what they took, so that long fields and many doubled quotes need no stack.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
# A quoted field, with the text that may follow its closing quote.
_QUOTED = rf'"{_INSIDE}"(?:[^",][^,]*+)?+'
# One field after its separating comma.  Quotes that are never closed hold the
# rest of the file.
FIELD_PATTERN = rf',({_QUOTED}|"{_INSIDE}\z|[^,]*+)'
# A line that starts outside quotes and ends inside them.
OPEN_PATTERN = rf'^(?:(?:{_QUOTED}|[^",][^,]*+|),)*+"{_INSIDE}\z'


def _chain(df: DataFrame, window: WindowSpec, ends: tuple[Column, Column]) -> DataFrame:
    """``df`` with ``__flips`` and ``__set``, from which ``_inside`` tells
    whether a row starts inside quotes.  ``ends``: whether the row ends inside
    them if it starts outside, and if it starts inside."""
    earlier = window.rowsBetween(Window.unboundedPreceding, -1)
    outside, inside = ends
    flip = (outside & ~inside).cast("bigint")
    df = df.withColumn("__flips", F.coalesce(F.sum(flip).over(earlier), F.lit(0)) % 2)
    # A row that ends the same way in both cases settles all that follow.
    settled = F.when(outside == inside, (outside.cast("bigint") + F.col("__flips")) % 2)
    return df.withColumn("__settled", settled).withColumn(
        "__set", F.last("__settled", ignorenulls=True).over(earlier))


def _inside(start: Column | int) -> Column:
    """Whether a row of ``_chain`` starts inside quotes, if its window's first
    row does (``start`` is 1) or doesn't (0)."""
    start = F.lit(start) if isinstance(start, int) else start
    return (F.coalesce("__set", start) + F.col("__flips")) % 2 == 1


def assemble_records(lines: DataFrame, chunk: int = DEFAULT_CHUNK, usual_header: str = "") -> DataFrame:
    """``(file_name, line_no, received_at, record, n_lines, header)``: one row
    per CSV record of every file, the header (line 1) included; ``line_no`` is
    the record's first physical line and ``record`` its lines joined by line
    breaks.  Empty lines outside quotes are not records.  ``header`` is line 1
    of the file, or NULL where that is ``usual_header``.

    Lines are cut into chunks of ``chunk`` lines per file.  One windowed pass
    per chunk computes, for both possible states at the chunk's start
    (outside or inside quotes), which lines start a record and the running
    latest start.  The small per-chunk table then settles each chunk's real
    starting state and the last record start before it; joined back, every line
    knows its record.  Two large shuffles in all: by (file, chunk) and by record.
    """
    keys = ["file_name", "__chunk"]
    # What the quotes do and the empty-line flag are taken before any shuffle,
    # so the per-chunk branch below never needs to move the line text.
    # A line without quotes ends as it starts.
    quoted = F.contains("line", F.lit('"'))
    x = lines.withColumns({
        "__out": F.when(quoted, F.col("line").rlike(OPEN_PATTERN)).otherwise(False),
        "__in": F.when(quoted, F.concat(F.lit('"'), "line").rlike(OPEN_PATTERN)).otherwise(True),
        "__nonempty": F.col("line") != "",
        "__header": F.when((F.col("line_no") == 1) & ~F.col("line").isin("", usual_header), F.col("line")),
        "__chunk": F.floor(F.col("line_no") / chunk).cast("bigint")})
    in_order = Window.partitionBy(*keys).orderBy("line_no")
    run = in_order.rowsBetween(Window.unboundedPreceding, 0)
    x = _chain(x, in_order, (F.col("__out"), F.col("__in")))
    for c in (0, 1):
        x = x.withColumn(f"__s{c}", F.when(~_inside(c) & F.col("__nonempty"), F.col("line_no")))
        x = x.withColumn(f"__m{c}", F.max(f"__s{c}").over(run))
        x = x.withColumn(f"__e{c}", F.when(_inside(c), F.col("__in")).otherwise(F.col("__out")))

    per_chunk = x.groupBy(*keys).agg(
        *[F.max_by(f"__e{c}", "line_no").alias(f"__end{c}") for c in (0, 1)],
        *[F.max(f"__s{c}").alias(f"__l{c}") for c in (0, 1)], F.max("__header").alias("header"))
    chunks = Window.partitionBy("file_name").orderBy("__chunk")
    earlier = chunks.rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = _chain(per_chunk, chunks, (F.col("__end0"), F.col("__end1"))).withColumn("__cin", _inside(0))
    per_chunk = per_chunk.withColumn("__last", F.when(F.col("__cin"), F.col("__l1")).otherwise(F.col("__l0")))
    per_chunk = per_chunk.select(*keys, "__cin", F.max("__last").over(earlier).alias("__carry"),
                                 F.max("header").over(Window.partitionBy("file_name")).alias("header"))

    j = x.drop("__header").join(per_chunk, keys)
    inside = F.when(F.col("__cin"), _inside(1)).otherwise(_inside(0))
    start = F.when(F.col("__cin"), F.col("__s1")).otherwise(F.col("__s0"))
    rec = F.greatest(F.when(F.col("__cin"), F.col("__m1")).otherwise(F.col("__m0")), F.col("__carry"))
    kept = j.filter(inside | start.isNotNull()).select(
        "file_name", "line_no", "received_at", "line", "header", rec.cast("int").alias("__rec"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return kept.groupBy("file_name", F.col("__rec").alias("line_no")).agg(
        F.first("received_at").alias("received_at"),
        F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("record"),
        F.count(F.lit(1)).alias("n_lines"),
        F.first("header").alias("header"),
    )


def split_fields(record: Column) -> Column:
    """The record's fields as an array of strings, quotes removed and
    doubled quotes made single; an empty field (quoted or not) is NULL.  The
    array's size is the record's field count."""
    raw = F.when(record.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)).otherwise(
        F.split(record, ","))

    def value(f: Column) -> Column:
        quoted = F.regexp_extract(f, f'^"({_INSIDE})', 1)
        after = F.substr(f, F.length(quoted) + 3)
        text = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), after)
        return F.nullif(F.when(f.startswith('"'), text).otherwise(f), F.lit(""))

    return F.transform(raw, value)


def header_names(lines: DataFrame) -> list[str]:
    """All column names in the files' headers, those of the earliest-delivered
    file first.  Only different headers reach the driver; the filter on
    ``line_no`` reaches the scan."""
    headers = lines.filter((F.col("line_no") == 1) & (F.col("line") != "")).groupBy("line").agg(
        F.min(F.struct("received_at", "file_name")).alias("first"))
    rows = headers.orderBy("first").select(split_fields(F.col("line")).alias("f")).collect()
    if not rows:
        raise ValueError("no export file has a header line")
    return list(dict.fromkeys(str(name) for row in rows for name in row["f"]))


def export_records(lines: DataFrame, names: Sequence[str] | None = None,
                   chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per data record: ``file_name, line_no, received_at, n_fields,
    n_columns``, the columns ``names`` as text, and ``record``, the raw text.

    Each file's own header tells where its columns are and how many it has
    (``n_columns``).  A column is NULL where its field is empty or missing, or
    the file lacks it; extra fields are dropped."""
    cols = list(names) if names is not None else header_names(lines)
    records = assemble_records(lines, chunk, ",".join(cols))
    data = records.filter(F.col("line_no") > 1).withColumns({
        "__f": split_fields(F.col("record")),
        "__own": F.when(F.col("header").isNotNull(), split_fields(F.col("header")))})
    placed = F.transform(F.array(*map(F.lit, cols)), lambda name: F.get(
        "__f", F.array_position("__own", name).cast("int") - 1))
    return data.withColumn("__cells", F.when(F.col("__own").isNull(), F.col("__f")).otherwise(placed)).select(
        "file_name", "line_no", "received_at",
        F.size("__f").cast("int").alias("n_fields"),
        F.when(F.col("__own").isNull(), len(cols)).otherwise(F.size("__own")).alias("n_columns"),
        *[F.get("__cells", i).alias(c) for i, c in enumerate(cols)],
        "record",
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """``(file_name, received_at, n_lines, fp1, fp2)``: an order-independent
    content fingerprint per file from two independent 64-bit hashes of
    ``(line_no, line)``, summed exactly as decimals."""
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("fingerprint"), F.col("line"), F.col("line_no")).cast("decimal(38,0)")
    return lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1).alias("fp1"),
        F.sum(h2).alias("fp2"),
    )


def line_rows(text: DataFrame) -> DataFrame:
    """``(file_name, __split, received_at, line)`` from a line-by-line text
    read (``spark.read.text`` or a text stream): each line with its file,
    the byte offset of the split that read it, and the file's modification
    time as delivery time."""
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("line"),
    )


def number_lines(rows: DataFrame) -> DataFrame:
    """``(file_name, line_no, received_at, line)`` from ``line_rows`` of a
    batch read, numbering the lines of each file without reading any file
    in one task.

    A text read splits large files into byte ranges; every line belongs to
    the range it starts in, and a range's lines arrive in order inside one
    partition, where ``monotonically_increasing_id`` numbers rows
    consecutively.  A line's number is therefore its offset inside its range
    plus the lines of the file's earlier ranges -- a prefix sum over one row
    per range.  ``rows`` must come straight from the scan (no shuffle in
    between), so that partitions are the read splits.
    """
    x = rows.withColumn("__id", F.monotonically_increasing_id())
    splits = x.groupBy("file_name", "__split").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    earlier = Window.partitionBy("file_name").orderBy("__split").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "__split", "__first",
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    joined = x.join(offsets, ["file_name", "__split"])
    line_no = F.col("__before") + F.col("__id") - F.col("__first") + 1
    return joined.select("file_name", line_no.cast("int").alias("line_no"), "received_at", "line")


def read_line_files(spark, path: str) -> DataFrame:
    """Numbered lines of every text file under ``path`` (recursively)."""
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    return number_lines(line_rows(text))
