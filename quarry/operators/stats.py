"""Statistics: Pearson correlation matrices, scatter points with
multiplicity and Gaussian kernel densities per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage

GRID_POINTS = 200


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_x, column_y, r)`` for every ordered pair, diagonal included.

    r is Pearson's correlation over rows where both values are non-null, NULL when
    either column is constant on those rows or fewer than two exist.  Each
    unordered pair is computed once, so r(x, y) = r(y, x) exactly, and the
    diagonal is exactly 1 where defined.

    Each row is read as it is, once for the columns' means and once for the
    sums of products of what deviates from them: a task keeps one set of sums,
    and only these leave it.  Pairs of columns without NULLs share most sums.
    """
    # A column that varies is told by its extremes: in sums of squares, rounding
    # leaves a trace of a constant.
    rows = cut_lineage(df.select(*[_q(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)]))
    known = rows.selectExpr("count(*) AS n", *[
        f"{total}(v{i}) AS {total}{i}" for i in range(len(columns)) for total in ("count", "avg")]).first()
    off = [f"(v{i} - {known[f'avg{i}'] or 0.0!r}D)" for i in range(len(columns))]
    sums: dict[str, str] = {}

    def seen(total: str, value: str, i: int, j: int) -> str:
        """The name of a total over the rows where columns ``i`` and ``j`` are there."""
        value = f"CASE WHEN v{j} IS NOT NULL THEN {value} END" if known[f"count{j}"] < known["n"] else value
        return sums.setdefault(f"{total}({value})", f"s{len(sums)}")

    def spread(i: int, j: int) -> tuple[str, str, str]:
        """Whether column ``i`` varies where ``j`` is there, its sum of deviations
        and the sum of squares around its mean there."""
        total, n = seen("sum", off[i], i, j), seen("count", off[i], i, j)
        varies = f"{seen('min', off[i], i, j)} < {seen('max', off[i], i, j)}"
        return varies, total, f"({seen('sum', f'{off[i]} * {off[i]}', i, j)} - {total} * {total} / {n})"

    cells = []
    for i in range(len(columns)):
        for j in range(i, len(columns)):
            (x_varies, sum_x, sxx), (y_varies, sum_y, syy) = spread(i, j), spread(j, i)
            n, products = seen("count", off[i], i, j), seen("sum", f"{off[i]} * {off[j]}", i, i)
            r = "1D" if i == j else f"({products} - {sum_x} * {sum_y} / {n}) / sqrt({sxx} * {syy})"
            r = f"CASE WHEN {x_varies} AND {y_varies} THEN {r} END"
            cells += [f"struct({a} AS x, {b} AS y, {r} AS r)" for a, b in {(i, j), (j, i)}]
    found = rows.selectExpr(*[f"{total} AS {name}" for total, name in sums.items()]).selectExpr(f"inline(array({', '.join(cells)}))")
    names = F.array(*map(F.lit, columns))
    return found.select(F.get(names, "x").alias("column_x"), F.get(names, "y").alias("column_y"), "r")


def point_counts(df: DataFrame, hue: str, x: str, y: str) -> DataFrame:
    """Distinct ``(hue, x, y)`` points with their multiplicity ``n``; rows
    with a NULL ``x`` or ``y`` are left out."""
    kept = df.filter(_q(x).isNotNull() & _q(y).isNotNull())
    return kept.groupBy(_q(hue), _q(x), _q(y)).agg(F.count(F.lit(1)).alias("n"))


def group_density(
    df: DataFrame, value: str, hue: str, grid: int = GRID_POINTS, variable: str | None = None,
    by: str | None = None,
) -> DataFrame:
    """Gaussian kernel density of ``value`` per ``hue`` group on ``grid``
    points, as a pair plot draws on its diagonal.

    For a group with n >= 2 values and sample standard deviation s > 0:
    bandwidth h = s * n^(-1/5) (Scott), grid from min - 3h to max + 3h, and
    each curve scaled by the group's share n / N of all non-null values.
    With ``by``, several variables stacked as rows are handled in one pass:
    ``by`` names the variable of each row, groups are (``by``, ``hue``) and N
    counts the values of each variable; the output's ``variable`` column is
    then ``by``.

    Values are first reduced to distinct (group, value) pairs with counts, the
    bins over which each point's density sums; the work is then distinct values
    times grid points, independent of the row count.  A bin meets only its own
    group's bandwidth and range, one row, and adds to the group's points before
    anything is shuffled, so there may be any number of groups.
    """
    keys = [by] if by else []
    vals = df.filter(_q(value).isNotNull()).select(
        *[_q(k) for k in keys], _q(hue).alias("label"), _q(value).cast("double").alias("v"))
    counted = vals.groupBy(*keys, "label", "v").agg(F.count(F.lit(1)).alias("w"))
    # Every statistic below is computed from ``counted`` (distinct values
    # with multiplicities), so the input rows are aggregated once; the
    # deviation from the mean is summed in a second pass over that small
    # table, which keeps the standard deviation numerically stable.
    group = [*keys, "label"]
    first = counted.groupBy(*group).agg(
        F.sum("w").alias("n"),
        F.min("v").alias("lo_v"),
        F.max("v").alias("hi_v"),
        (F.sum(F.col("w") * F.col("v")) / F.sum("w")).alias("__mean"),
    )
    spread = counted.join(first.select(*group, "__mean"), group).groupBy(*group).agg(
        F.sum(F.col("w") * F.pow(F.col("v") - F.col("__mean"), 2)).alias("__ss"))
    stats = first.join(spread, group).withColumn(
        "s", F.when(F.col("n") >= 2, F.sqrt(F.col("__ss") / (F.col("n") - 1))))
    totals = counted.groupBy(*keys).agg(F.sum("w").alias("__total"))
    curves = stats.filter((F.col("n") >= 2) & (F.col("s") > 0) & (F.col("lo_v") < F.col("hi_v")))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    curves = curves.withColumn("h", h).withColumn("lo", F.col("lo_v") - 3 * F.col("h")).withColumn(
        "hi", F.col("hi_v") + 3 * F.col("h"))
    curves = curves.join(totals, keys) if keys else curves.withColumn(
        "__total", totals.select("__total").scalar())
    bins = counted.join(curves.select(*group, "h", "lo", "hi", "__total"), group)
    points = bins.select("*", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point")).withColumn(
        "x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (grid - 1))
    kernel = F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / 2) / math.sqrt(2 * math.pi)
    dens = points.groupBy(*group, "point", "x", "h", "__total").agg(F.sum(F.col("w") * kernel).alias("k"))
    name = F.col(by) if by else F.lit(variable or value)
    return dens.select(
        name.alias("variable"), "label", "point", "x",
        (F.col("k") / (F.col("__total").cast("double") * F.col("h"))).alias("density"),
    )
