"""Ready-made jobs over a folder of tables: ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.llm import bpe, decontaminate, html_text, line_chunks, ngram_join, pii, quality_forest, shards, simhash_anchors, token_files
from audiencelab.session import new_work_dir

SHARDS = 40


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have: ``doc_id``, ``text`` and line counts."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return line_chunks.drop_repeated_chunks(docs)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = html_text.extract_main_text(table(spark, source_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    codec = bpe.Codec(spark, tokenizer_file or tokenizer_path())
    both = table(spark, source_dir, "documents").select("doc_id", codec.round_trip("text").alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule counts of every document and whether it is good enough to keep."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    model = quality_forest.fit_quality(docs, table(spark, source_dir, "labels"))
    return quality_forest.judge_quality(docs, model).select("doc_id", "verdict.*")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes; a stored map of virtual slots decides."""
    path = new_work_dir(spark, "slot-map")
    placed = shards.assign_shards(table(spark, source_dir, "documents"), path, SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_spans(docs))
    by_rule = F.filter("spans", lambda s: s["by_rule"])
    counts = [F.expr(f"CAST(size(filter(by_rule, s -> s.kind = '{k}')) AS long) AS n_{k}") for k in pii.KINDS]
    return found.select("doc_id", "spans", by_rule.alias("by_rule")).select(
        "doc_id", *counts, F.sha2(pii.listed(F.col("by_rule")), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans")
    )


def tokenized_files(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all token ids to files, and read back where each document lies and a checksum of its ids."""
    path = f"{new_work_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(table(spark, source_dir, "documents"), path, tokenizer_file or tokenizer_path())
    rows = token_files.read_token_files(spark, path)
    return rows.select("doc_id", "start", "n_tokens", token_files.ids_crc32("token_ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return ngram_join.similarity_groups(table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "leaks.*").select(
        "doc_id",
        "n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("starts") > 0).alias("contaminated"),
    )


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash_anchors.near_copies(table(spark, source_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
