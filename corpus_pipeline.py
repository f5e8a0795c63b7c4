"""From raw documents to token ids: clean, deduplicate, decontaminate, encode.

Each stage is a function of (spark, docs, source_dir). It works on all that
the stage before it kept, which is stored in between, and returns the columns
of ``documents``; the last stage adds the token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.llm import bpe, decontaminate, jobs, line_chunks, ngram_join, quality_forest
from audiencelab.session import materialize, new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality_forest.fit_quality(docs, jobs.table(spark, source_dir, "labels"))
    return quality_forest.judge_quality(docs, model, out="_verdict").where("_verdict.kept").drop("_verdict")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without passages that earlier documents have; documents of which nothing is left go."""
    own = {name: f"_own_{name}" for name in ("n_lines", "n_removed_lines") if name in docs.columns}
    out = line_chunks.drop_repeated_chunks(docs.withColumnsRenamed(own))
    out = out.where("n_removed_lines = 0 OR text RLIKE '[^ \\\\t\\\\r\\\\n]'").drop("n_lines", "n_removed_lines")
    out = out.withColumnsRenamed({renamed: name for name, renamed in own.items()})
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of similar documents, the one with the smallest id; of rows that repeat in id and text, one.

    Rows without an id stay.
    """
    groups = ngram_join.similarity_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    groups, repeated = materialize(groups), materialize(repeated)
    # Such ids are few, so only the rows that may have one are shuffled.
    listed, others = ngram_join.split_by_id(docs, groups.unionByName(repeated), "doc_id")
    kept = listed.join(groups, "doc_id", "left_anti")
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    kept = kept.join(repeated, "doc_id", "left_anti").unionByName(again)
    return others.unionByName(kept.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = decontaminate.find_leaks(docs, jobs.table(spark, source_dir, "benchmark"), out="_leaks")
    return found.where("size(_leaks.starts) = 0").drop("_leaks")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode_documents(docs, jobs.tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below ``spark.checkpoint.dir`` and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = jobs.table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
