"""Hash trees against a plain recomputation. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from audiencelab.llm import merkle_manifest as merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k : k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0]


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("height", [2, 10])
def test_proofs_and_versions_match_a_recomputation(spark, height):
    rows = [(i, None if i % 5 == 0 else "é" if i % 9 == 0 else "de", f"tëxt {i}" if i % 4 else None) for i in range(150)]
    rows += [(None, "de", "x"), (7, "fr", "lone"), (3, "de", "again"), (3, "de", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    columns = ["doc_id", "lang", "text"]
    changed = F.when(F.col("doc_id") % 7 == 0, merkle.leaf_hash("doc_id", "lang", F.lit("new")))
    leaves = docs.select("doc_id", "lang", merkle.leaf_hash(*columns).alias("leaf"), changed.alias("changed_leaf"), F.lit(0).alias("place"), F.lit(0).alias("root"))
    out = merkle.build_manifest(leaves, height=height)
    out = out.withColumn("folded", merkle.fold(F.col("leaf"), F.col("siblings"), F.col("turns"))).collect()

    groups = {}
    for row in sorted(rows, key=lambda r: ((r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    subroots = {lang: root_of([leaf(r) for r in own]) for lang, own in groups.items()}
    root = root_of(list(subroots.values()))
    assert sorted((r.leaf, r.lang or "", r.subroot) for r in out) == sorted((leaf(r), r[1] or "", subroots[r[1]]) for r in rows)
    assert {r.root for r in out} == {r.folded for r in out} == {root}
    for r in out:
        if r.doc_id is None or r.doc_id % 7:
            assert r.version is None
            continue
        new = leaf((r.doc_id, r.lang, "new"))
        nodes = {lang: [leaf(x) for x in own] for lang, own in groups.items()}
        nodes[r.lang][nodes[r.lang].index(r.leaf)] = new
        assert r.version[0] == new and r.version[-1] == root_of([root_of(n) for n in nodes.values()])
        assert len(r.version) == len(r.siblings) + 1


def test_empty_and_single(spark):
    rows = spark.createDataFrame([(1, None, "ab", None)], "doc_id int, lang string, leaf string, changed_leaf string")
    only = merkle.build_manifest(rows).first()
    assert (only.leaf, only.subroot, only.root, only.siblings) == ("ab", "ab", "ab", [])
    assert merkle.build_manifest(rows.limit(0)).collect() == []
