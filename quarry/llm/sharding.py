"""Shards of nearly equal weight by histogram sort.

Every row gets a place in one total order.  The driver proposes cell
boundaries in the key space, one aggregation counts the exact weight in every
cell, and only cells in which a shard would have to be cut are divided again,
until every cut lies within a tolerance of its target or the cell holds a
single key.  Then the rows move once, each to its final part.

The driver sees weights of cells, never rows: at most ``2 ** STEP`` cells at
first and as many again for each cut.  The same bound holds for the cell table
that is broadcast to find a row's part.
"""

from __future__ import annotations


from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import run_folder

STEP = 6
FIRST_STEP = 12
MAX_PARTS = 16384
PART_BYTES = 256 << 20
WORD = 1 << 64




@dataclass(frozen=True)
class _Level:
    """Cells that share the leading bits of (key, tie)."""

    key_bits: int
    tie_bits: int = 64

    def cell(self) -> list[Column]:
        """Both 64-bit halves without the bits below this level."""
        tie = F.lit(0).cast("long") if self.tie_bits == 64 else F.shiftrightunsigned("__tie", self.tie_bits)
        return [F.shiftrightunsigned("__key", self.key_bits).alias("__a"), tie.alias("__b")]

    def below(self) -> _Level | None:
        if self.key_bits:
            return _Level(max(0, self.key_bits - STEP))
        return _Level(0, max(0, self.tie_bits - STEP)) if self.tie_bits else None


def _flipped(key: Column | str) -> Column:
    """A bigint with its sign bit flipped: turns signed into unsigned order
    and back."""
    key = F.col(key) if isinstance(key, str) else key
    return key.bitwiseXOR(F.lit(-(1 << 63)))


def _cuts(weights: DataFrame, parts: int, group: int, tolerance: float) -> list[tuple[_Level, list[list]]]:
    """For each level its cells as [a, b, part, rows before that part in its
    group of parts]; part is null for a cell that the next level divides."""
    low, high, total = weights.agg(F.min(_flipped("__key")), F.max(_flipped("__key")), F.sum("__weight")).first()
    if low is None:
        return []
    total = total or 1.0
    level: _Level | None = _Level(max(0, ((low ^ high) % WORD).bit_length() - FIRST_STEP))
    out: list[tuple[_Level, list[list]]] = []
    open_cells: dict[tuple, float] | None = None
    last = None
    leaves: list[tuple] = []
    while level is not None:
        rows = weights
        if open_cells is not None:
            chosen = weights.sparkSession.createDataFrame([k for k in open_cells], "__pa long, __pb long")
            parent = [c.alias(n) for c, n in zip(last.cell(), ("__pa", "__pb"))]
            rows = weights.select("*", *parent).join(F.broadcast(chosen), ["__pa", "__pb"])
        counted = rows.groupBy(*level.cell(), *(["__pa", "__pb"] if open_cells is not None else [])).agg(
            F.sum("__weight").alias("w"), F.count(F.lit(1)).alias("n")).collect()
        counted.sort(key=lambda r: (r["__a"] % WORD, r["__b"] % WORD))
        reached = {None: 0.0} if open_cells is None else dict(open_cells)
        cells, divided = [], {}
        deeper = level.below()
        for r in counted:
            parent_key = None if open_cells is None else (r["__pa"], r["__pb"])
            start = reached[parent_key]
            reached[parent_key] = start + r.w
            # The first target beyond the cell's start, in weight.
            target = (int(start * parts / total) + 1) * total / parts
            room = min(target - start, start + r.w - target)
            if deeper is not None and r.n > 1 and (room > tolerance * total / parts or r.w > total / parts):
                divided[(r["__a"], r["__b"])] = start
                cells.append([r["__a"], r["__b"], None, None])
            else:
                part = min(parts - 1, int((start + r.w / 2) * parts / total))
                cells.append([r["__a"], r["__b"], part, None])
                leaves.append((start, len(out), len(cells) - 1, part, r.n))
        out.append((level, cells))
        if not divided:
            break
        open_cells, last, level = divided, level, deeper
    before: dict[int, int] = {}
    for _, at, cell, part, n in sorted(leaves):
        before[part] = before.get(part, 0) + n
    rows_before, so_far, last_group = {}, 0, None
    for part in sorted(before):
        if last_group != part // group:
            last_group, so_far = part // group, 0
        rows_before[part], so_far = so_far, so_far + before[part]
    for _, cells in out:
        for cell in cells:
            cell[3] = rows_before.get(cell[2])
    return out


def split_by_order(
    df: DataFrame, key: Column, weight: Column, parts: int, tie: Column | None = None,
    group: int | None = None, tolerance: float = 0.002,
) -> DataFrame:
    """``df`` with ``__part`` (0 to ``parts - 1``): consecutive ranges of the
    order of (``key``, ``tie``) with nearly equal sums of ``weight``.
    ``__before`` counts the rows in earlier parts of the same group of
    ``group`` consecutive parts (all parts by default), and ``__key`` and
    ``__tie`` hold the order within a part.

    ``key`` is any integral column; null comes first.  ``tie`` parts rows with
    equal keys and defaults to a hash of the whole row, so that even a key with
    a third of the rows is divided.  Rows equal in every column stay together.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    tie = F.xxhash64(*columns) if tie is None else tie
    smallest = F.lit(-(1 << 63))
    keyed = df.select(*columns, _flipped(F.coalesce(key.cast("long"), smallest)).alias("__key"),
                      tie.cast("long").alias("__tie"), weight.cast("double").alias("__weight"))
    folder = run_folder(df.sparkSession, "key-weights")
    keyed.select("__key", "__tie", "__weight").write.parquet(folder)
    levels = _cuts(df.sparkSession.read.parquet(folder), parts, group or parts, tolerance)
    part, before = F.lit(None).cast("int"), F.lit(None).cast("long")
    for i, (level, cells) in enumerate(levels):
        table = df.sparkSession.createDataFrame(
            [tuple(c) for c in cells], f"__a{i} long, __b{i} long, __part{i} int, __before{i} long")
        a, b = level.cell()
        keyed = keyed.join(F.broadcast(table), (a == F.col(f"__a{i}")) & (b == F.col(f"__b{i}")), "left")
        part, before = F.coalesce(part, f"__part{i}"), F.coalesce(before, f"__before{i}")
    return keyed.select(*columns, _flipped("__key").alias("__key"), "__tie",
                        F.coalesce(part, F.lit(0)).alias("__part"),
                        F.coalesce(before, F.lit(0).cast("long")).alias("__before"))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns an operator is about to add."""
    return df.drop(*[f"`{c}`" if "." in c else c for c in df.columns if c.lower() in names])


def shard(df: DataFrame, key: str, weight: Column, shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot``, the row's
    gapless position in its shard from 0 (columns of these names are
    replaced).  Shards follow the order of ``key`` and have nearly equal sums
    of ``weight``, which must not be negative.

    A shard is made of as many parts as keep one near ``PART_BYTES``, so no
    task sorts a whole shard of a large table.  An empty table stays empty; a
    single row heavier than a shard may leave others short or empty.
    """
    df = without(df, "shard", "slot")
    total = df.agg(F.sum(weight)).first()[0] or 0
    each = max(1, min(MAX_PARTS // shards, round(total / shards / PART_BYTES)))
    placed = split_by_order(df, F.col(f"`{key}`"), weight, shards * each, group=each)
    order = Window.partitionBy("__part").orderBy("__key", "__tie")
    return placed.select(
        *[F.col(f"`{c}`") for c in df.columns], F.floor(F.col("__part") / each).cast("int").alias("shard"),
        (F.row_number().over(order) - 1 + F.col("__before")).alias("slot"))
