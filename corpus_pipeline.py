"""From raw documents to packed training sequences.

    import corpus_pipeline
    packed = corpus_pipeline.run(spark, "/path/to/tables")

Five stages, each on what the one before kept: toxic documents go, repeated
passages go, one document of each near-duplicate group stays, documents that
hold benchmark passages go, and the rest is packed into sequences of 2048
tokens.  The folder holds the tables ``documents``, ``labels`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, jobs, lines, packing, simhash, toxicity
from quarry.workspace import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.learn_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).filter(F.col("toxicity") < jobs.REJECTED_FROM).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; a document that
    held nothing else goes.  One that would keep less than half of its text
    stays whole for now: cut to scraps, a near-duplicate isn't recognised."""
    return _without_passages(docs, 0.5)


def _without_passages(docs: DataFrame, least: float) -> DataFrame:
    """``docs`` freed of repeated passages, except where a share below
    ``least`` but above 0 would be left.  ``n_chars`` follows the text."""
    short = lines.drop_repeated_lines(docs.withColumn("__whole", F.col("text")))
    scraps = (F.trim("text") != "") & (F.length("text") < least * F.length("__whole"))
    short = short.withColumn("text", F.when(scraps, F.col("__whole")).otherwise(F.col("text")))
    same = F.col("text").eqNullSafe(F.col("__whole"))
    return short.filter(same | (F.trim("text") != "")).withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(
        F.length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def _first_of_each(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that name their component in ``found``.  Joined and
    grouped by the same columns, which are never null, texts are moved once."""
    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), F.lit(0))).withColumn(
            "__null", F.isnull("doc_id"))

    kept = keyed(found.filter(F.col("doc_id").eqNullSafe(F.col("component")))).select("__id", "__null").distinct()
    rows = keyed(docs).join(kept, ["__id", "__null"], "left_semi")
    # A row delivered twice is a group too.
    return rows.withColumn("__text", F.xxhash64("text")).dropDuplicates(["__id", "__null", "__text"]).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every near-duplicate group the document with the smallest doc_id,
    without the repeated passages that were left until now."""
    folder = run_folder(spark, "one-of-each")
    _first_of_each(docs, simhash.near_duplicates(docs)).write.parquet(folder)
    return _without_passages(spark.read.parquet(folder), 0)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    keyed = docs.withColumn("__key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    rows, hits = decontaminate.find_benchmark_passages(
        keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="__key")
    hit = rows.join(hits.select("row").distinct(), "row").select(F.col("__key").alias("__hit"))
    same = F.col("doc_id").eqNullSafe(F.col("__hit.doc_id")) & (F.xxhash64("text") == F.col("__hit.text"))
    return docs.join(hit, same, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048."""
    return packing.pack_texts(docs, jobs.tokenizer_path("byte_bpe_50k.json"), jobs.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; what each keeps is written to the shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
