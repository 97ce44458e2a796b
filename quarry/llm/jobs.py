"""The operators applied to whole tables.  Each job takes the session and the
folder that holds the tables as Parquet, and returns one row for each
document, page or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import (
    decontaminate, fingerprints, lines, merkle, packing, records, scoring, search, sharding, simhash, toxicity, urls, warc,
)
from quarry.workspace import run_folder

SHARDS = 24
END_ID = 1
REJECTED_FROM = 0.3
URL_RULES = (
    urls.Rule("allow", "org/"),
    urls.Rule("block", "example.org/es/"),
    urls.Rule("block", "example.org/en/1"),
    urls.Rule("allow", "com/fr/"),
    urls.Rule("block", "com/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of the same text with its last half
    replaced by the start of the next document, and how alike they are."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next(docs, "doc_id", "text", {
        "body": F.col("text"), "vector": fingerprints.fingerprint(F.col("text"))})
    edited = rows.select("*", fingerprints.half_replaced(F.col("body"), F.col("next_body")).alias("edited"))
    edited = edited.select(
        "doc_id", F.length("body").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "vector", "next_vector", fingerprints.fingerprint(F.col("edited")).alias("edited_vector"))
    return edited.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("vector")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_vector")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        fingerprints.likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes, in doc_id
    order."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    placed = sharding.shard(docs, "doc_id", size, SHARDS)
    return placed.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page: by the longest rule for its URL, else by
    the URL language model."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    rows, hits = decontaminate.find_benchmark_passages(docs, _table(spark, data_dir, "benchmark"))
    items = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    both = rows.join(decontaminate.count_hit_words(hits), "row", "left").join(items, "row", "left")
    n_hit, ids = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return both.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return lines.drop_repeated_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "lines", "removed_lines")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's token ids to record files and reads them back:
    where each document's ids lie in all of them, and their checksum."""
    folder = run_folder(spark, "token-files")
    records.write_records(_table(spark, data_dir, "documents").select("doc_id", "text"), folder,
                          tokenizer_path("word_bpe_49k.json"), END_ID)
    read = spark.read.parquet(f"{folder}/index").select(
        "file", "offset", F.col("key").alias("doc_id"), F.col("n_ids").alias("n_tokens"), "ids_crc32")
    # One row for each file, in the order of what they hold.
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    earlier = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return read.join(files, "file").select(
        "doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens."""
    pieces = packing.pack_texts(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                tokenizer_path("byte_bpe_50k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def learn_from_labels(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model, from the labelled documents of three folds in four;
    documents of the fourth stay unseen."""
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.learn_toxicity(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                   labels.filter(fold("doc_id", 4) != 2))


def fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return search.search_texts(docs, _table(spark, data_dir, "benchmark")).withColumnRenamed("item", "item_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to web archives and reads them back: how it is stored,
    and its content's size and digest."""
    folder = run_folder(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        warc.page_key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_key("refers_to").alias("refers_to"), "problem")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle tree over all documents by source, with each document's proof.
    To show what a proof is worth, every second document (by its checksum) is
    checked without its line breaks: its proof fails if it had any."""
    docs = _table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    shown = F.when(fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", merkle.leaf_digest(*fields, "text").alias("leaf"),
                         merkle.leaf_digest(*fields, shown).alias("shown"))
    proven = merkle.merkle_manifest(leaves, "leaf", "source", ["doc_id"])
    folded = merkle.fold(F.col("shown"), F.col("witness"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("witness", ""), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it reaches 0.3."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, learn_from_labels(spark, data_dir))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= REJECTED_FROM).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability under a word model that learned from
    nine folds in ten."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 10) == 0
    return scoring.score_documents(docs, ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
