"""Groups of documents whose word shingles overlap, found without comparing all pairs.

Every document's shingle set gets signatures such that similar sets share at
least one (see ``part_enum``). Many unrelated sets share one as well, so those
that do are first compared by short profiles, which give a lower bound of how
many shingles two sets differ in. Only what is left is gathered into clusters,
and the sets of each cluster are compared exactly. The result has every link:
signatures and profiles only rule out pairs that cannot be similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencelab.llm.components import connected_components
from audiencelab.llm.part_enum import PartEnum
from audiencelab.llm.shingles import mix, shingle_set
from audiencelab.session import new_work_dir

#: Shingles are common if one in so many documents has them, and three at least.
COMMON_ONE_IN = 100
#: Sets with one signature that one task compares with as many others, by their profiles.
BLOCK_PROFILES = 10_000
#: Shingles of a cluster that one task compares with as many others.
BLOCK_SHINGLES = 1_000_000
#: Different hashes of ids that are sent to all tasks at most.
ID_HASHES = 1 << 20
#: Bytes of a signature sent within its bucket: so many that unrelated sets hardly ever meet by chance.
SENT_BYTES = 6


def similarity_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, words: int = 5
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id reachable by links. NULL and empty texts have no shingles and
    no links. Repeated ids keep a row each. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    folder = new_work_dir(spark, "ngram-join")
    schema = T.StructType(
        [
            T.StructField("id", rows.schema["id"].dataType),
            T.StructField("node", T.LongType()),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("profile", T.BinaryType()),
            T.StructField("often", T.MapType(T.LongType(), T.LongType())),
        ]
    )
    rows.mapInArrow(_measure(words), schema).write.parquet(f"{folder}/members")
    members = spark.read.schema(schema).parquet(f"{folder}/members")
    known = members.groupBy("node").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n"), F.first("profile").alias("profile"))

    common = spark.sparkContext.broadcast(_common_shingles(members))
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    signed = rows.mapInArrow(_sign(common, percent, words, buckets), "bucket int, left binary, right binary")
    met = signed.groupBy("bucket").applyInArrow(_meet, "root long, nodes array<long>")
    met = met.select("root", F.ceil(F.size("nodes") / F.lit(BLOCK_PROFILES)).cast("int").alias("blocks"), F.explode("nodes").alias("node"))
    # Sets that share many signatures meet as often, and are compared once.
    met = met.repartition("node").dropDuplicates(["node", "root"]).join(known.select("node", "n", "profile"), "node")
    pairs = "a long, b long"
    # Most groups are tiny, so a task's call gets many of them; large ones have calls of their own.
    shared = F.when(F.col("blocks") == 1, F.pmod("root", F.lit(16 * buckets))).otherwise(F.xxhash64("root", "low", "high"))
    met = _in_blocks(met, "root", "node", "n", "profile", "blocks").withColumn("call", shared).drop("blocks")
    near = met.groupBy("call").applyInArrow(_compare_profiles(percent), pairs)
    clustered = connected_components(near).join(known.drop("profile"), "node")

    blocks = clustered.groupBy("root").agg(F.ceil(F.sum("n") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = _in_blocks(clustered.join(blocks, "root"), "root", "node", F.col("id").alias("of"))
    texts = split_by_id(rows, placed.select("of"), "id")[0].join(placed, F.col("id").eqNullSafe(F.col("of")))
    links = texts.select("root", "low", "high", "node", "text").groupBy("root", "low", "high").applyInArrow(
        _compare(percent, words), pairs
    )
    linked = connected_components(links)

    found = members.join(linked, "node", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("group")
    )
    smallest = found.where("group is not null").groupBy("group").agg(F.min("id").alias("smallest"))
    return found.join(smallest, "group", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("smallest", "id").alias("component_id")
    )


def split_by_id(rows: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows that may have one of ``ids`` (a single column), and those that surely have none.

    Only hashes of the ids are compared, of which there are ``ID_HASHES`` at most, so no row
    is shuffled. A few other rows are among the first by chance, more of them the more ids there are.
    """
    hashed = lambda column: F.pmod(F.xxhash64(column), F.lit(ID_HASHES)).cast("int")
    listed = F.broadcast(ids.select(hashed(ids.columns[0]).alias("_listed")).distinct())
    same = hashed(rows[id_col]) == F.col("_listed")
    return rows.join(listed, same, "left_semi"), rows.join(listed, same, "left_anti")


def _in_blocks(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Each row once for every pair of its group's ``blocks`` (``low`` and ``high``) that its own block is in."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = rows.select(*columns, own, other)
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other")


def _common_shingles(members: DataFrame) -> np.ndarray:
    """Shingles that very many documents have, counted over all of them.

    Sets that have little else in common then do not meet. Each batch of documents
    has left out what is rare in it, so a count may be too low by half of what is asked for.
    """
    least = max(3, members.count() / COMMON_ONE_IN)
    counted = members.select(F.explode("often").alias("shingle", "n")).groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r[0] for r in counted.where(F.col("n") >= least).collect()], np.int64).view(np.uint64))


def _node(shingles: np.ndarray) -> int:
    """The identity of a set, the same for all documents that have it."""
    return int(mix(np.array([np.sum(mix(shingles + np.uint64(11)), dtype=np.uint64)]))[0].view(np.int64))


def _profile(shingles: np.ndarray) -> bytes:
    """How many shingles lie in each of 2**k equal ranges of the hashes, up to 255; larger sets have more ranges."""
    bits = max(5, len(shingles).bit_length() - 3)
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _measure(words: int) -> Callable:
    """What is known of each set; the first of a batch also gets the counts of shingles that occur often in the batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch.column(1).to_pylist()]
            if not sets:
                continue
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(2, len(sets) / (2 * COMMON_ONE_IN))
            ends = pa.array([0] + [np.count_nonzero(often)] * len(sets), pa.int32())
            columns = [
                batch.column(0),
                pa.array([_node(s) for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_profile(s) for s in sets], pa.binary()),
                pa.MapArray.from_arrays(ends, pa.array(shingles[often].view(np.int64)), pa.array(counts[often], pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "node", "n_shingles", "profile", "often"])

    return run


def _sign(common, percent: int, words: int, buckets: int) -> Callable:
    """The signatures of each batch by bucket (``left``), and the nodes that have them (``right``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheme = PartEnum(percent, common.value)
        for batch in batches:
            signatures = {}
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, words)
                node = _node(shingles)
                if len(shingles) and node not in signatures:
                    signatures[node] = np.unique(scheme.signatures(shingles))
            if not signatures:
                continue
            values = np.concatenate(list(signatures.values()))
            owners = np.repeat(np.array(list(signatures), np.int64), [len(s) for s in signatures.values()])
            order = np.argsort(values)
            values, owners = values[order], owners[order]
            bucket = (values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            filled = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
            low = _low_bytes(values)
            columns = [
                pa.array(filled, pa.int32()),
                pa.array([low[cuts[b] : cuts[b + 1]].tobytes() for b in filled], pa.binary()),
                pa.array([owners[cuts[b] : cuts[b + 1]].tobytes() for b in filled], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "left", "right"])

    return run


def _low_bytes(signatures: np.ndarray) -> np.ndarray:
    """The bytes of each signature that are sent, one row for each."""
    return signatures.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]


def _pairs(nodes: np.ndarray, edges: list[tuple[int, int]]) -> pa.Table:
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(nodes[a], pa.int64()), "b": pa.array(nodes[b], pa.int64())})


def _meet(table: pa.Table) -> pa.Table:
    """The different groups of nodes that share a signature within one bucket, and a hash of each."""
    sent = np.frombuffer(b"".join(table.column("left").to_pylist()), np.uint8).reshape(-1, SENT_BYTES)
    signatures = np.zeros((len(sent), 8), np.uint8)
    signatures[:, :SENT_BYTES] = sent
    signatures = signatures.view("<u8")[:, 0]
    nodes = np.frombuffer(b"".join(table.column("right").to_pylist()), np.int64)
    order = np.lexsort((nodes, signatures))
    signatures, nodes = signatures[order], nodes[order]
    # Copies of a text in several batches have sent the same.
    new = np.ones(len(nodes), bool)
    new[1:] = (signatures[1:] != signatures[:-1]) | (nodes[1:] != nodes[:-1])
    signatures, nodes = signatures[new], nodes[new]
    starts = np.flatnonzero(np.concatenate(([True], signatures[1:] != signatures[:-1])))
    sizes = np.diff(np.append(starts, len(nodes)))
    hashes = np.add.reduceat(mix(nodes.view(np.uint64) + np.uint64(29)), starts)
    starts, sizes, hashes = starts[sizes > 1], sizes[sizes > 1], hashes[sizes > 1]
    hashes, first = np.unique(hashes, return_index=True)
    ends = np.cumsum(sizes[first])
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[first] - ends + sizes[first], sizes[first])
    groups = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(nodes[at], pa.int64()))
    return pa.table({"root": pa.array(hashes.view(np.int64)), "nodes": groups})


def _compare_profiles(percent: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        """Edges that join all sets of each group whose profiles do not rule out that they are similar."""
        table = table.sort_by([("root", "ascending"), ("low", "ascending"), ("high", "ascending")])
        keys = np.stack([table.column(name).to_numpy() for name in ("root", "low", "high")])
        starts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(0))))
        nodes, sizes = table.column("node").to_numpy(), table.column("n").to_numpy()
        profiles = [np.frombuffer(p, np.uint8) for p in table.column("profile").to_pylist()]
        edges = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(nodes)]):
            found = _spanning_edges(end - start, _near_profiles(profiles[start:end], sizes[start:end], percent))
            edges += [(start + a, start + b) for a, b in found]
        return _pairs(nodes, edges)

    return run


def _near_profiles(profiles: list[np.ndarray], sizes: np.ndarray, percent: int) -> Callable[[int], np.ndarray]:
    ranges = min(map(len, profiles))
    counts = np.stack([p.reshape(ranges, -1).sum(1, dtype=np.int32) for p in profiles])

    def similar(at: int) -> np.ndarray:
        apart = np.abs(counts - counts[at]).sum(1)
        return np.flatnonzero((100 + percent) * apart <= (100 - percent) * (sizes + sizes[at]))

    return similar


def _compare(percent: int, words: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        """Edges that join all similar sets of these blocks; pairs that earlier edges already join are skipped."""
        sets = {}
        for node, text in zip(table.column("node").to_pylist(), table.column("text").to_pylist()):
            if node not in sets:
                shingles = shingle_set(text, words)
                if _node(shingles) == node:  # else another row with the same id
                    sets[node] = shingles
        nodes = np.array(list(sets), np.int64)
        return _pairs(nodes, link_sets(list(sets.values()), percent))

    return run


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges between similar sets that give the same components as all links."""
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    holders, starts = owner[order], np.searchsorted(column[order], np.arange(len(values) + 1))
    ends = np.concatenate(([0], np.cumsum(sizes)))

    def similar(at: int) -> np.ndarray:
        own = column[ends[at] : ends[at + 1]]
        shared = np.bincount(np.concatenate([holders[starts[c] : starts[c + 1]] for c in own]), minlength=len(sets))
        return np.flatnonzero(100 * shared >= percent * (sizes + sizes[at] - shared))

    return _spanning_edges(len(sets), similar)


def _spanning_edges(count: int, similar: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that give the same components as all of ``similar``, which tells the neighbours of one of ``count`` sets."""
    group = np.arange(count)
    edges = []
    # Two sets of the largest group need no comparison, so its members come last.
    waiting = set(range(count))
    while waiting:
        labels, counts = np.unique(group, return_counts=True)
        largest = labels[np.argmax(counts)]
        at = next((i for i in waiting if group[i] != largest), None) if counts.max() > 1 else next(iter(waiting))
        if at is None:
            break
        waiting.discard(at)
        for other in similar(at):
            if group[other] != group[at]:
                edges.append((at, int(other)))
                group[group == group[other]] = group[at]
    return edges
