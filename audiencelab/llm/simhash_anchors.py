"""Near copies by SimHash fingerprints, compared only around shared anchors.

The anchors are the words of a covering code: every 64-bit value has one within
the code's covering radius. Two fingerprints that differ in at most ``max_bits``
bits have a value halfway between them, and the anchor of that value lies near
both. So each fingerprint is sent to every anchor within the covering radius
plus half of ``max_bits``, rounded up, and those that meet there are compared.
No pair is missed, and unrelated fingerprints rarely meet.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencelab.llm.components import connected_components
from audiencelab.session import materialize

#: Length, generator polynomial and covering radius of the codes whose words, side by side, are the
#: anchors: two Golay codes and a Hamming code. The last 3 of the 64 bits are compared, but choose no anchor.
CODES = ((23, 0b110001110101, 3), (23, 0b110001110101, 3), (15, 0b10011, 1))
#: Fingerprints around one anchor that a task compares with as many others.
BLOCK = 1 << 15
#: Up to so many fingerprints around an anchor are compared by all pairs at once.
FEW = 32
#: Bytes of a text that are split into words at a time.
PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = 4, words: int = 4
) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` for each row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable by links, the row's own
    included. NULL and blank texts have the fingerprint 0, which links like any
    other. Repeated rows keep a row each; a row without an id takes the smallest
    id of its group, NULL if there is none. Other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = materialize(rows.select("id", simhash(words)("text").alias("fingerprint")))
    first = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("id")))

    # Each value becomes about 150 rows, so even small files are dealt to all tasks first.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = first.select("fingerprint").repartition(parts, "fingerprint").mapInArrow(_send(max_bits), "anchor long, fingerprint long")
    around = sent.repartition("anchor").sortWithinPartitions("anchor")
    met = materialize(around.mapInArrow(_compare(max_bits), "a long, b long, anchor long, block int"))
    links = met.where("anchor is null").select("a", "b").unionByName(_compare_crowds(met, max_bits))

    grouped = first.join(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    # Stored, so that adaptive execution can split a fingerprint that very many rows share.
    labels = materialize(grouped.join(smallest, "root").select("fingerprint", "component_id"))
    return marked.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


# --- fingerprints --------------------------------------------------------------


def fingerprint(text: str | None, words: int = 4) -> int:
    """A bit is set if more than half of the XXH64 hashes (seed 42) of the word shingles have it.

    A-Z count as lower case, words stand between ASCII white space, and
    repeated shingles count each time. A shorter text is one shingle.
    """
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    ones, total, before, at = np.zeros(64, np.int64), 0, [], 0
    while at < len(raw):
        space = _SPACE.search(raw, at + PIECE_BYTES)
        end = space.start() if space else len(raw)
        tokens = before + raw[at:end].split()
        at = end
        width = len(tokens) if at == len(raw) and not total and len(tokens) < words else words
        hashes = _shingle_hashes(tokens, width)
        total += len(hashes)
        for k in range(0, len(hashes), 4096):
            bits = np.unpackbits(hashes[k : k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        before = tokens[max(len(tokens) - words + 1, 0) :]
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _shingle_hashes(tokens: list[bytes], width: int) -> np.ndarray:
    if not tokens or len(tokens) < width:
        return np.zeros(0, "<u8")
    joined = b" ".join(tokens)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")).tolist()
    starts, ends = [0, *(at + 1 for at in spaces)], [*spaces, len(joined)]
    shingles = map(joined.__getitem__, map(slice, starts, ends[width - 1 :]))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")


def simhash(words: int = 4) -> Callable:
    """``fingerprint`` as a function of a column."""

    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return of


# --- anchors -------------------------------------------------------------------


class PerfectCode:
    """A perfect cyclic code: which of its words lie within ``radius`` + ``spare`` bits of a value."""

    def __init__(self, length: int, generator: int, radius: int, spare: int):
        checks = generator.bit_length() - 1
        value = 1
        self.syndromes = np.zeros(1, np.uint16)
        for _ in range(length):
            self.syndromes = np.concatenate((self.syndromes, self.syndromes ^ np.uint16(value)))
            value <<= 1
            if value >> checks:
                value ^= generator
        # Values with equal syndromes differ from the words around them by the same patterns.
        layers = [np.zeros(1, np.int64)]
        for _ in range(min(radius + spare, length)):
            layers.append(np.concatenate([layers[-1][layers[-1] < 1 << bit] | 1 << bit for bit in range(length)]))
        pattern = np.concatenate(layers)
        spent = np.maximum(np.repeat(np.arange(len(layers)), [len(x) for x in layers]) - radius, 0)
        order = np.lexsort((spent, self.syndromes[pattern]))
        spent, pattern = spent[order], pattern[order]
        syndrome = self.syndromes[pattern]
        self.spent, self.patterns = spent, pattern
        self.starts = np.searchsorted(syndrome, np.arange(1 << checks))
        self.counts = np.array([np.bincount(syndrome[spent <= left], minlength=1 << checks) for left in range(spare + 1)])


@cache
def _codes(spare: int) -> list[PerfectCode]:
    return [PerfectCode(*code, spare) for code in CODES]


def anchors_near(prints: np.ndarray, spare: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors whose distances beyond the radii of their codes add up to ``spare`` at most.

    Returns the position of a fingerprint and an anchor, once for each such pair.
    """
    owners, anchors, left, shift = np.arange(len(prints)), prints.astype(np.int64), np.full(len(prints), spare), 0
    for code, (length, _, _) in zip(_codes(spare), CODES):
        syndromes = code.syndromes[(anchors >> shift) & ((1 << length) - 1)]
        counts = code.counts[left, syndromes]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        chosen = np.repeat(code.starts[syndromes], counts) + within
        owners, anchors, left = (np.repeat(x, counts) for x in (owners, anchors, left))
        anchors, left = anchors ^ (code.patterns[chosen] << shift), left - code.spent[chosen]
        shift += length
    return owners, anchors & ((1 << shift) - 1)


def _send(max_bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for k in range(0, len(prints), 1000):
                owners, anchors = anchors_near(prints[k : k + 1000], (max_bits + 1) // 2)
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(prints[k : k + 1000][owners])], ["anchor", "fingerprint"])

    return run


# --- comparison ----------------------------------------------------------------


def _far(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same fingerprints as all links do; each one found is not compared again."""
    links, waiting, left = [], [], prints
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
        at = waiting.pop()
        close = _far(left, at) <= max_bits
        if close.any():
            found, left = left[close], left[~close]
            links.append((np.full(len(found), at), found))
            waiting.extend(found)
    return links


def links_around(anchors: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal anchors; rows are sorted by anchor."""
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    sizes = np.diff(np.append(starts, len(anchors)))
    links = [(prints[:0], prints[:0])]
    for k in np.flatnonzero(sizes > FEW):
        links += spanning_links(prints[starts[k] : starts[k] + sizes[k]], max_bits)
    few = sizes <= FEW
    at, ends = np.arange(len(anchors))[np.repeat(few, sizes)], np.repeat((starts + sizes)[few], sizes[few])
    for step in range(1, FEW):
        inside = at + step < ends
        at, ends = at[inside], ends[inside]
        close = at[_far(prints[at], prints[at + step]) <= max_bits]
        links.append((prints[close], prints[close + step]))
    a, b = (np.concatenate(side) for side in zip(*links))
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def _found(a: np.ndarray, b: np.ndarray | None = None, anchor: int | None = None, block: int | None = None) -> pa.RecordBatch:
    n = len(a)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(a, pa.int64()),
            pa.nulls(n, pa.int64()) if b is None else pa.array(b, pa.int64()),
            pa.array([anchor] * n, pa.int64()),
            pa.array([block] * n, pa.int32()),
        ],
        ["a", "b", "anchor", "block"],
    )


def _compare(max_bits: int) -> Callable:
    """Links around each anchor of a sorted stream, as ``a`` and ``b``.

    At most ``BLOCK`` fingerprints of an anchor are held. Where there are more,
    each is returned as ``a`` with its ``anchor`` and ``block``, to be compared by many tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, prints, crowded, blocks = np.zeros(0, np.int64), np.zeros(0, np.int64), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = np.concatenate((anchors, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy()))
            if crowded is not None and anchors[-1] != crowded:
                end = np.searchsorted(anchors, crowded, "right")
                yield _found(prints[:end], None, crowded, blocks)
                anchors, prints, crowded = anchors[end:], prints[end:], None
            open_from = np.searchsorted(anchors, anchors[-1])
            if open_from:
                yield _found(*links_around(anchors[:open_from], prints[:open_from], max_bits))
                anchors, prints = anchors[open_from:], prints[open_from:]
            while len(anchors) > BLOCK:
                if crowded is None:
                    crowded, blocks = int(anchors[0]), 0
                yield _found(prints[:BLOCK], None, crowded, blocks)
                anchors, prints, blocks = anchors[BLOCK:], prints[BLOCK:], blocks + 1
        if crowded is not None:
            yield _found(prints, None, crowded, blocks)
        elif len(anchors):
            yield _found(*links_around(anchors, prints, max_bits))

    return run


def _compare_crowds(met: DataFrame, max_bits: int) -> DataFrame:
    """Links around anchors with very many fingerprints: each pair of blocks is a task of its own."""

    def link(table: pa.Table) -> pa.Table:
        links = spanning_links(np.unique(table.column("a").to_numpy()), max_bits)
        a, b = (np.concatenate(side) for side in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
        return pa.table({"a": a, "b": b})

    crowd = met.where("anchor is not null").select("a", "anchor", "block")
    last = materialize(crowd.groupBy("anchor").agg(F.max("block").alias("last")))
    other = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    pairs = crowd.join(last, "anchor").select("a", "anchor", "block", other)
    pairs = pairs.select("a", "anchor", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return pairs.groupBy("anchor", "low", "high").applyInArrow(link, "a long, b long")
