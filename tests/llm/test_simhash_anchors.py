"""Near copies by fingerprints against all pairs. All texts are made up for the tests."""

import itertools
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from audiencelab.llm import simhash_anchors

ODD_TEXTS = [None, "", " \n\t", "one", "One", "a b c", "Ünï code É é", "x y " * 3000, "z" * 5000]


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = [words[i : i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(w).encode(), 42) for w in windows]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, max_bits=4):
    group = {i: i for i in prints}
    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def found(docs):
    return {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_anchors.near_copies(docs).collect()}


def test_near_copies_match_all_pairs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", F.lit(1).alias("fingerprint"), F.lit("x").alias("id"))
    odd = spark.createDataFrame([(10**6 + i, t, 1, "x") for i, t in enumerate(ODD_TEXTS)], docs.schema)
    docs = docs.unionByName(odd)
    prints = {r.doc_id: fingerprint_by_hand(r.text) for r in docs.collect()}
    group = components(prints)
    assert found(docs) == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group)
    assert found(docs.limit(0)) == {}


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(2, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (None, "other words")], "doc_id int, text string")
    rows = [(r.doc_id, r.component_id) for r in simhash_anchors.near_copies(docs).collect()]
    assert sorted(rows, key=str) == sorted([(2, 2), (2, 2), (None, 2), (None, None)], key=str)


def test_close_values_share_an_anchor():
    rng = np.random.default_rng(5)
    left = rng.integers(-(2**63), 2**63, 300, dtype=np.int64)
    right = left.copy()
    for k in range(len(right)):
        for bit in rng.choice(64, k % 5, replace=False):
            right[k] ^= np.array(1 << int(bit), np.uint64).view(np.int64)
    near = [{(int(o), int(a)) for o, a in zip(*simhash_anchors.anchors_near(side, 2))} for side in (left, right)]
    assert {o for o, _ in near[0] & near[1]} == set(range(300))


@pytest.mark.parametrize("few", [0, 3, 32])
def test_crowded_anchors_are_compared_in_blocks(spark, monkeypatch, few):
    # One made-up text with a word replaced here and there: many fingerprints lie close together.
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join([*words[:k], "new", *words[k + 1 :]]) for k in range(0, 120, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    group = components({i: fingerprint_by_hand(t) for i, t in enumerate(texts)})
    assert len(set(group.values())) < 40
    monkeypatch.setattr(simhash_anchors, "BLOCK", 8)
    monkeypatch.setattr(simhash_anchors, "FEW", few)
    prints = simhash_anchors.near_copies(docs).select("fingerprint").distinct()
    sent = list(prints.toPandas()["fingerprint"])
    owners, anchors = simhash_anchors.anchors_near(np.array(sent), 2)
    order = np.argsort(anchors, kind="stable")
    import pyarrow as pa

    batches = [pa.RecordBatch.from_arrays([pa.array(anchors[order][k : k + 50]), pa.array(np.array(sent)[owners][order][k : k + 50])], ["a", "f"]) for k in range(0, len(order), 50)]
    met = pa.Table.from_batches(simhash_anchors._compare(4)(iter(batches)))
    crowd = met.filter(pa.compute.is_valid(met["anchor"])).to_pylist()
    assert crowd and max(r["block"] for r in crowd) > 0
    frame = spark.createDataFrame([(r["a"], r["b"], r["anchor"], r["block"]) for r in met.to_pylist()], "a long, b long, anchor long, block int")
    links = frame.where("anchor is null").select("a", "b").unionByName(simhash_anchors._compare_crowds(frame, 4)).collect()
    root = {p: p for p in sent}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {p: low if r == high else r for p, r in root.items()}
    assert len(set(root.values())) == len(set(group.values()))
