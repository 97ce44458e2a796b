"""Analytical aggregations: counts, shares, ranked sums, lumping, crosstabs.

Conventions shared by every operator here:

* a NULL key is not a category -- rows with a NULL key are left out of
  counts and of share denominators;
* ties in a ranking are broken by the key ascending (binary, i.e. Unicode
  code point order), so a ranking is a total order;
* a sum over a group whose values are all NULL is 0.

Grouped counts and sums use Spark's partial aggregation, which absorbs hot
keys (a category holding a third of all rows) before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.rank import number_rows, top_rows
from quarry.workspace import cut_lineage


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """``(key, n)`` for every non-null key value."""
    return df.filter(_q(key).isNotNull()).groupBy(_q(key)).agg(F.count(F.lit(1)).alias("n"))


def count_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, n)`` for every observed combination with no NULL part."""
    kept = df
    for k in keys:
        kept = kept.filter(_q(k).isNotNull())
    return kept.groupBy(*[_q(k) for k in keys]).agg(F.count(F.lit(1)).alias("n"))


def frequency_order(key: str, measure: str = "n") -> list[Column]:
    return [F.col(measure).desc(), _q(key).asc()]


def percent_share(df: DataFrame, key: str) -> DataFrame:
    """``(rank, key, n, pct)`` over every non-null key value; pct sums to 100.

    The denominator is a scalar subquery over the counts, computed once and
    inlined.
    """
    counts = count_by_key(df, key)
    # The total is the sum of the counts, so the subquery reuses their
    # aggregation instead of reading the input again.
    total = counts.agg(F.sum("n")).scalar()
    shares = counts.withColumn("pct", F.col("n") * F.lit(100.0) / total)
    ranked = number_rows(shares, frequency_order(key))
    return ranked.select("rank", _q(key), "n", "pct")


def top_k_share(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values with their percent of all non-null rows
    (the denominator is taken before the cut)."""
    counts = count_by_key(df, key)
    total = counts.agg(F.sum("n")).scalar()
    top = top_rows(counts, frequency_order(key), k)
    return top.select("rank", _q(key), "n", (F.col("n") * F.lit(100.0) / total).alias("pct"))


def top_k_counts(df: DataFrame, key: str, k: int = 10, skip: int = 0) -> DataFrame:
    """``(rank, key, n)`` for frequency ranks ``skip + 1`` to ``skip + k``.

    ``skip`` drops the leading ranks whatever values they hold; the ranks of
    the kept rows still count the skipped ones.
    """
    counts = count_by_key(df, key)
    return top_rows(counts, frequency_order(key), k, skip).select("rank", _q(key), "n")


def sum_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """``(key, out)``: the sum of non-null ``value`` per non-null key, 0 when
    all of a group's values are NULL."""
    return (
        df.filter(_q(key).isNotNull())
        .groupBy(_q(key))
        .agg(F.coalesce(F.sum(_q(value)), F.lit(0)).cast("bigint").alias(out))
    )


def _exclude(df: DataFrame, key: str, exclude: Sequence[str]) -> DataFrame:
    return df.filter(~_q(key).isin(*exclude)) if exclude else df


def ranked_sums(
    df: DataFrame,
    key: str,
    value: str,
    k: int | None = None,
    exclude: Sequence[str] = (),
    out: str = "total",
) -> DataFrame:
    """``(rank, key, out)``: per-key sums ranked largest first, after removing
    the ``exclude`` labels (an absent label is simply not there).  With ``k``
    only ranks 1 to ``k``; without, every key."""
    sums = sum_by_key(_exclude(df, key, exclude), key, value, out)
    order = frequency_order(key, out)
    ranked = top_rows(sums, order, k) if k is not None else number_rows(sums, order)
    return ranked.select("rank", _q(key), out)


def top_k_sum_shares(
    df: DataFrame, key: str, value: str, k: int = 20, exclude: Sequence[str] = (),
    out: str = "total",
) -> DataFrame:
    """Treemap weights: the top-``k`` sums and each one's share of the top-k
    total (the denominator is taken after the cut; NULL when it is 0).  The
    window runs over at most ``k`` rows."""
    top = ranked_sums(df, key, value, k, exclude, out)
    denom = F.sum(out).over(Window.partitionBy(F.lit(1)))
    return top.withColumn("share", F.try_divide(F.col(out).cast("double"), denom.cast("double")))


def rank_lookup(df: DataFrame, key: str, first: int, last: int) -> DataFrame:
    """Keys whose frequency rank lies in ``first..last`` (at most
    ``last - first + 1`` rows)."""
    counts = count_by_key(df, key)
    return top_rows(counts, frequency_order(key), last - first + 1, first - 1).select(
        _q(key).alias("__quarry_kept")
    )


def lump_categories(
    df: DataFrame, key: str, first: int, last: int, out: str = "label", other: str = "Other"
) -> DataFrame:
    """Add ``out``: ``key`` when its frequency rank is in ``first..last``,
    otherwise ``other`` (NULL keys and skipped ranks included).

    The kept set has at most ``last - first + 1`` rows, a bound fixed by the
    arguments, so it is broadcast.
    """
    kept = rank_lookup(df, key, first, last)
    joined = df.join(F.broadcast(kept), _q(key) == F.col("__quarry_kept"), "left")
    labelled = joined.withColumn(
        out, F.when(F.col("__quarry_kept").isNotNull(), _q(key)).otherwise(F.lit(other))
    )
    return labelled.drop("__quarry_kept")


# Labels that a row of a crosstab meets in one task.
LABELS_AT_A_TIME = 10_000


def crosstab_long(
    df: DataFrame, row: str, column: str, total_out: str = "row_total",
    rank_out: str = "row_rank", ascending: bool = True,
) -> DataFrame:
    """Zero-filled crosstab in long form: one row per observed ``row`` value
    and observed ``column`` value, with ``n`` (0 allowed), the row's total and
    its rank by total (ascending or descending, ties by row value).

    The input is read once: its counts per pair are checkpointed, and labels,
    totals and cells all come from that small table.
    """
    kept = df.filter(_q(row).isNotNull() & _q(column).isNotNull())
    cells = cut_lineage(kept.groupBy(_q(row), _q(column)).agg(F.count(F.lit(1)).alias("n")))
    totals = cells.groupBy(_q(row)).agg(F.sum("n").alias(total_out))
    order = [F.col(total_out).asc() if ascending else F.col(total_out).desc(), _q(row).asc()]
    ranked_rows = number_rows(totals, order, rank_out)
    # Every row has a cell for every label: labels are dealt into parts of
    # bounded size, and a copy of each row goes to every part.
    labels = cells.select(_q(column)).distinct()
    parts = max(1, -(-labels.count() // LABELS_AT_A_TIME))
    dealt = labels.groupBy(F.pmod(F.xxhash64(_q(column)), F.lit(parts)).alias("__part")).agg(
        F.collect_list(_q(column)).alias("__labels"))
    copies = ranked_rows.withColumn("__part", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    grid = copies.join(dealt, "__part").withColumn(column, F.explode("__labels")).drop("__part", "__labels")
    filled = grid.join(cells, [row, column], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    return filled.select(_q(row), _q(column), "n", total_out, rank_out)


def pair_counts(df: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Long-form counts for several column pairs: ``(pair, a, b, n)`` with the
    pair values as text, for observed combinations with both parts non-null.

    The pairs are stacked with one ``explode`` so the input is read once.
    """
    structs = [
        F.struct(F.lit(name).alias("pair"), _q(a).cast("string").alias("a"),
                 _q(b).cast("string").alias("b"))
        for name, a, b in pairs
    ]
    stacked = df.select(F.explode(F.array(*structs)).alias("p")).select("p.*")
    kept = stacked.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    return kept.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("n"))


def flag_rates(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """``(flag, value, n, pct)``: count and percent of each non-null value of
    each flag column; percents sum to 100 within a flag."""
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("flag"), _q(f).cast("int").alias("value")) for f in flags
        ])).alias("p")
    ).select("p.*").filter(F.col("value").isNotNull())
    counts = stacked.groupBy("flag", "value").agg(F.count(F.lit(1)).alias("n"))
    # At most (number of flags) x (distinct flag values) rows reach the window.
    per_flag = F.sum("n").over(Window.partitionBy("flag"))
    return counts.withColumn("pct", F.col("n") * F.lit(100.0) / per_flag)


def grand_total(df: DataFrame, value: str, out: str = "total") -> DataFrame:
    """One row: the sum of non-null ``value`` (NULL when there is none)."""
    return df.agg(F.sum(_q(value)).cast("bigint").alias(out))


def top_k_crosstab(
    df: DataFrame, row: str, column: str, first: int = 2, last: int = 11,
    other: str = "Other",
) -> DataFrame:
    """Long-form crosstab of ``column`` counts for ``row`` values ranked
    ``first..last`` by frequency, the rest lumped as ``other``; labels ranked
    by total descending and the largest label dropped, as a stacked chart of
    the leading categories shows them."""
    lumped = lump_categories(df, row, first, last, "label", other)
    cells = crosstab_long(lumped, "label", column, total_out="label_total",
                          rank_out="label_rank", ascending=False)
    return cells.filter(F.col("label_rank") > 1)
