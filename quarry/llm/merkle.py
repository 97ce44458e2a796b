"""A Merkle manifest of a table: one root digest for all rows, and for each row
the proof that it belongs under that root.

Rows are leaves.  The leaves of a group stand in a fixed order; every
``FAN_OUT`` neighbours become one node, level by level, until one is left, the
group's subroot.  Subroots, in the order of their groups, become the root in the
same way.

Leaves are appended to a tree in order.  It keeps the open subtrees only, and
every leaf starts with an empty witness.  When a subtree's last sibling
arrives, their parent is made, and the witnesses of all leaves below it grow by
the siblings.  A group of any size is spread over tasks in blocks whose bounds
are those of subtrees: each block is such a tree, and the blocks' roots are
appended to a further tree, whose witnesses continue those of the leaves.

A witness is a list of texts, two for each level from the leaf up: the digests
to the left and those to the right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.rank import number_rows
from quarry.workspace import run_folder

FAN_OUT = 3
# A block's tree has this many levels above its leaves: 6,561 leaves.
BLOCK_LEVELS = 8


class AppendTree:
    """An append-only tree.  ``witnesses`` grow while leaves are appended."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        # For each level its open subtrees, as digest and leaves.
        self.open: list[list[tuple[str, list[int]]]] = [[]]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, [len(self.witnesses) - 1])

    def _add(self, level: int, digest: str, leaves: list[int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, leaves))
        if len(self.open[level]) == FAN_OUT:
            self._join(level)

    def _join(self, level: int) -> None:
        siblings, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in siblings]
        for i, (_, leaves) in enumerate(siblings):
            left, right = "".join(digests[:i]), "".join(digests[i + 1:])
            for leaf in leaves:
                self.witnesses[leaf] += (left, right)
        parent = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, parent, [leaf for _, leaves in siblings for leaf in leaves])

    def close(self, levels: int = 0) -> str:
        """The root, ``levels`` above the leaves or where one node is left.
        Nothing can be appended afterwards."""
        level = 0
        while level < levels or len(self.open[level]) > 1 or any(self.open[level + 1:]):
            if self.open[level]:
                self._join(level)
            level += 1
        return self.open[level][0][0]


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values: each as its length in UTF-8 bytes, a colon
    and the value, or as ``-`` if null, so that no two rows read the same."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its witness."""
    levels = F.when(F.size(witness) > 0, F.sequence(F.lit(0), F.size(witness) - 2, F.lit(2))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(levels, leaf, lambda digest, i: F.sha2(
        F.concat(F.get(witness, i), digest, F.get(witness, i + 1)), 256))


def _append_blocks(nodes: DataFrame, group: str) -> DataFrame:
    """``nodes`` with their witnesses within their blocks.  Each block's last
    row has its root as ``top``."""
    rows = nodes.withColumn("__block", F.floor(F.col("__at") / FAN_OUT ** BLOCK_LEVELS).cast("bigint"))
    columns = rows.columns
    where = [columns.index(c) for c in (group, "__block", "__digest")]

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held, current = AppendTree(), [], None

        def finished() -> pa.RecordBatch:
            root = tree.close(BLOCK_LEVELS if current[1] else 0)
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            ends = np.cumsum([0, *map(len, tree.witnesses)], dtype=np.int32)
            above = pa.ListArray.from_arrays(pa.array(ends), pa.array([d for w in tree.witnesses for d in w], pa.string()))
            top = pa.array([None] * (len(rows) - 1) + [root], pa.string())
            return pa.RecordBatch.from_arrays([*rows.columns, above, top], [*columns, "__above", "__top"])

        for batch in batches:
            names, blocks, digests = (batch.column(i).to_pylist() for i in where)
            first = 0
            for i, block in enumerate(zip(names, blocks)):
                if block != current:
                    if i > first:
                        held.append(batch[first:i])
                    if held:
                        yield finished()
                    tree, held, current, first = AppendTree(), [], block, i
                tree.append(digests[i])
            if len(batch) > first:
                held.append(batch[first:])
        if held:
            yield finished()

    schema = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes) + ", __above array<string>, __top string"
    placed = rows.repartition(F.col(f"`{group}`"), "__block").sortWithinPartitions(F.col(f"`{group}`"), "__at")
    folder = run_folder(nodes.sparkSession, "tree-blocks")
    placed.mapInArrow(append, schema).write.parquet(folder)
    return nodes.sparkSession.read.parquet(folder)


def _grow(nodes: DataFrame, group: str, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (``group``, ``__at`` from 0 within it, ``__digest``, and any
    others) with ``__above``, their witnesses up to the last tree, and what
    ``finish`` adds to each group's root."""
    grown = _append_blocks(nodes, group)
    roots = grown.filter("__top is not null").select(
        F.col(f"`{group}`"), F.col("__block").alias("__at"), F.col("__top").alias("__digest"))
    upper = _grow(roots, group, finish) if roots.filter("__at > 0").take(1) else finish(roots)
    added = [c for c in upper.columns if c not in (group, "__at", "__digest", "__above")]
    upper = upper.select(F.col(f"`{group}`").alias("__group"), F.col("__at").alias("__upper"),
                         F.col("__above").alias("__further"), *added)
    same = F.col(f"`{group}`").eqNullSafe(F.col("__group")) & (F.col("__block") == F.col("__upper"))
    return grown.join(upper, same).select(
        *[F.col(f"`{c}`") for c in nodes.columns], F.concat("__above", "__further").alias("__above"), *added)


def _over_groups(subroots: DataFrame, group: str) -> DataFrame:
    """The tree over all groups' subroots, in the order of the groups."""
    def one_root(roots: DataFrame) -> DataFrame:
        return roots.select("*", F.array().cast("array<string>").alias("__above"), F.col("__digest").alias("root"))

    placed = number_rows(subroots.drop("__at"), [F.col(f"`{group}`")], "__at", as_type="bigint")
    placed = placed.withColumn("__at", F.col("__at") - 1).withColumn("__all", F.lit(True))
    grown = _grow(placed, "__all", one_root)
    return grown.select(F.col(f"`{group}`"), F.lit(0).cast("bigint").alias("__at"), "__digest", "__above",
                        F.col("__digest").alias("subroot"), "root")


def merkle_manifest(df: DataFrame, digest: str, group: str, order: Sequence[str]) -> DataFrame:
    """``df`` with each row's ``witness``, its group's ``subroot`` and the
    ``root`` (columns of these names are replaced).

    ``digest`` names the column with the rows' leaf digests, as hexadecimal
    text.  Leaves of a ``group`` stand in ascending ``order``, then by digest, so
    equal rows may swap places without changing any root.  Null comes first, in
    the order of rows and of groups; rows without a group form one.  A lone row
    is its group's subroot.  An empty table has no rows and no root.
    """
    own = [c for c in df.columns if c.lower() not in ("witness", "subroot", "root")]
    folder = run_folder(df.sparkSession, "tree-leaves")
    # Written first: sorting reads its input twice, and digests are costly.
    df.select(*[F.col(f"`{c}`") for c in own]).write.parquet(folder)
    leaves = df.sparkSession.read.parquet(folder)
    placed = number_rows(leaves, [F.col(f"`{c}`") for c in (group, *order, digest)], "__at", [group], "bigint")
    nodes = placed.select(*[F.col(f"`{c}`") for c in own], (F.col("__at") - 1).alias("__at"),
                          F.col(f"`{digest}`").alias("__digest"))
    return _grow(nodes, group, lambda roots: _over_groups(roots, group)).select(
        *[F.col(f"`{c}`") for c in own], F.col("__above").alias("witness"), "subroot", "root")
