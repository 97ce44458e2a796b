"""Homomorphic document fingerprints: sums of wide vectors, one for each
paragraph, modulo powers of two.

A text's fingerprint is the sum of its paragraphs' vectors, so it doesn't
depend on their order, and a paragraph is inserted or deleted by adding or
subtracting its vector (``combine``).  A paragraph's vector has two parts:

- 4 lanes of the paragraph's own hash, for equality;
- 64 lanes that count, over the paragraph's phrases, in how many phrase
  hashes each bit is set, and one lane with the number of phrases.  Sums of
  such counts keep how much two texts have in common: ``likeness`` compares
  them lane by lane.

All lanes are unsigned 32-bit sums.  A phrase ends at a space after
punctuation or after a word that ends in a, r or s, about four words on
average; where it ends depends on nothing beyond its own words, so an edit
changes only the phrases it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.sharding import MAX_PARTS, split_by_order

PARAGRAPH = r"\n"
PHRASE_END = r"(?<=[.,;:!?ars]) |\n"
# Lanes are summed in pairs, one pair in each bigint.
PAIR = "4294967297L"

RANGE_BYTES = 8 << 20


def fingerprint(text: Column) -> Column:
    """The fingerprint as an array of 35 bigints of two 32-bit lanes each.
    A null text counts as an empty one, which is one empty paragraph."""
    text = F.coalesce(text, F.lit(""))
    own = F.transform(F.split(text, PARAGRAPH), lambda p: F.xxhash64(p))
    phrases = F.transform(F.split(text, PHRASE_END), lambda p: F.xxhash64(p))

    def lanes(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(31)), lambda k: F.aggregate(
            hashes, F.lit(0).cast("long"),
            lambda total, h: total + F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.expr(PAIR))))

    def equality(hashes: Column) -> Column:
        # Halves of two different mixes of the hash, each below 2 ** 32.
        mixes = [hashes, F.transform(hashes, lambda h: F.xxhash64(h))]
        low = F.lit(0xFFFFFFFF)
        return F.array(*[_pair(
            F.aggregate(m, F.lit(0).cast("long"), lambda a, h: (a + F.shiftrightunsigned(h, 32)).bitwiseAND(low)),
            F.aggregate(m, F.lit(0).cast("long"), lambda a, h: (a + h.bitwiseAND(low)).bitwiseAND(low)))
            for m in mixes])

    # Binding the hashes to a lambda's argument computes them once.
    first = F.transform(F.array(own), equality)[0]
    rest = F.transform(F.array(phrases), lambda h: F.concat(F.array(F.size(h).cast("long")), lanes(h)))[0]
    return F.concat(first, rest)


def _pair(high: Column, low: Column) -> Column:
    return F.shiftleft(high, 32).bitwiseOR(low)


def _high(x: Column) -> Column:
    return F.shiftrightunsigned(x, 32)


def _low(x: Column) -> Column:
    return x.bitwiseAND(F.lit(0xFFFFFFFF))


def combine(a: Column, b: Column, subtract: bool = False) -> Column:
    """The fingerprint of both texts' paragraphs together, or of those of
    ``a`` without those of ``b``."""
    size, mask = F.lit(1 << 32), F.lit(0xFFFFFFFF)

    def lane(x: Column, y: Column) -> Column:
        return (x - y + size if subtract else x + y).bitwiseAND(mask)

    return F.zip_with(a, b, lambda x, y: _pair(lane(_high(x), _high(y)), lane(_low(x), _low(y))))


def as_text(vector: Column) -> Column:
    """The fingerprint as lowercase hex, 16 digits for two lanes."""
    return F.array_join(F.transform(vector, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """How much two texts share, from 0 to 1: twice their common phrases over
    all their phrases, estimated from 64 lanes (standard error about 0.12 for
    texts that share nothing, 0 for equal ones).

    With n phrases, twice a lane's count less n is a sum of n random signs;
    the product of two such sums has the number of common phrases as mean.
    """
    def signs(v: Column) -> Column:
        n = v[2].cast("double")
        return F.flatten(F.transform(F.slice(v, 4, 32), lambda x: F.array(2 * _high(x) - n, 2 * _low(x) - n)))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    def ratio(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        norm = dot(x, x) + dot(y, y)
        return F.when(norm == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), 2 * dot(x, y) / norm))

    both = F.array(F.struct(signs(a).alias("x"), signs(b).alias("y")))
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.transform(both, ratio)[0]))


def with_next(docs: DataFrame, key: str, text: str, values: dict[str, Column]) -> DataFrame:
    """``docs`` with the columns ``values`` and, for each, ``next_<name>``:
    that of the next row in ascending ``key`` order, and the first row's for
    the last.  Rows with equal keys follow the hash of their ``text``.

    Rows are moved once, into consecutive ranges of ``key`` of bounded size;
    the first row of each range also goes to the range before it.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 64
    total = docs.agg(F.sum(size)).first()[0] or 0
    parts = max(1, min(MAX_PARTS, round(total / RANGE_BYTES)))
    placed = split_by_order(docs, F.col(key), size, parts, tie=F.xxhash64(text)).drop("__before")
    heads = placed.groupBy("__part").agg(F.min(F.struct("__key", "__tie")).alias("first")).orderBy("__part").collect()
    guests = docs.sparkSession.createDataFrame(
        [(r["first"][0], r["first"][1], heads[i - 1]["__part"]) for i, r in enumerate(heads)],
        "__key long, __tie long, __to int")
    sent = placed.join(F.broadcast(guests), ["__key", "__tie"]).dropDuplicates(["__key", "__tie"])
    sent = sent.withColumn("__part", F.col("__to")).drop("__to").withColumn("__guest", F.lit(1))
    rows = placed.withColumn("__guest", F.lit(0)).unionByName(sent).withColumns(values)
    order = Window.partitionBy("__part").orderBy("__guest", "__key", "__tie")
    out = rows.select("*", *[F.lead(v).over(order).alias(f"next_{v}") for v in values])
    return out.filter("__guest = 0").drop("__part", "__guest", "__key", "__tie")


def half_replaced(text: Column, following: Column) -> Column:
    """``text`` with its last half (rounded down) replaced by as many code
    points from the start of ``following``, or all of it."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))
