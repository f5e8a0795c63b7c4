"""The corpus pipeline stage by stage."""

import corpus_pipeline
from audiencelab.llm import jobs, ngram_join


def test_each_stage_keeps_the_columns_and_drops_only_what_it_must(spark, sf0001):
    docs = jobs.table(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == [*columns, "token_ids"]
    assert 0 < out.count() < before
    assert out.select("doc_id").distinct().count() == out.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        again = stage(spark, docs, sf0001)
        assert again.columns == columns
        assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_stages_take_odd_rows(spark, sf0001):
    # Made-up texts: missing, blank, long and repeated ones, with columns named like those of the operators.
    prose = " ".join(f"word{i}" for i in range(80)) + "."
    texts = [None, "", " \n", prose, prose, prose + " more", "x y " * 5000, "".join(f"line {i} of a list\n" for i in range(60))]
    rows = [(i, t, 7, "own", 1) for i, t in enumerate(texts)] + [(3, prose, 7, "own", 1), (None, "no id", 7, "own", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, component_id string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns
        kept = out.collect()
        assert all(r.n_lines == 7 and r.component_id == "own" for r in kept)
        if name == "near-duplicate join":
            assert sorted((r.doc_id for r in kept), key=str) == sorted([0, 1, 2, 3, 6, 7, None], key=str)


def test_texts_without_copies_are_not_shuffled(spark):
    rows = [(i, f"made up text number {i} of the test") for i in range(200)] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = spark.createDataFrame([(3,), (150,), (999,)], "other long")
    listed, others = ngram_join.split_by_id(docs, ids, "doc_id")
    assert sorted([*listed.collect(), *others.collect()], key=str) == sorted(docs.collect(), key=str)
    assert {3, 150} <= {r.doc_id for r in listed.collect()} and others.count() > 190

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and out.count() == len(rows)
