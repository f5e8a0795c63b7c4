"""Benchmark texts that occur in documents, found with Wu-Manber search over words.

All windows of ten benchmark words are searched for at once. A table tells for
each pair of words how far the search may jump ahead, as no window has that
pair nearer to its end. Where it may not jump, the pair is the end of some
windows; those are compared with the text word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencelab.session import new_work_dir

WINDOW = 10
#: Benchmark text that is searched for in one pass over the documents; more text takes more passes.
#: A worker's tables take about 120 times as much.
PASS_BYTES = 2 << 20
_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))

LEAKS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("starts", T.ArrayType(T.IntegerType())),
        T.StructField("ends", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowSearch:
    """Finds the windows of many items; items shorter than a window are searched for whole."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)]
            length = min(window, len(words))
            for at in range(len(words) - length + 1 if words else 0):
                owners[tuple(words[at : at + length])].add(item)
        by_length: dict[int, list[tuple[int, ...]]] = defaultdict(list)
        for pattern in owners:
            by_length[len(pattern)].append(pattern)
        self.owners = dict(owners)
        self.tables = [(length, *self._tables(length, patterns)) for length, patterns in by_length.items()]

    @staticmethod
    def _tables(length: int, patterns: list[tuple[int, ...]]) -> tuple[dict[int, int], dict[int, set]]:
        shift: dict[int, int] = {}
        ending = defaultdict(set)
        for pattern in patterns:
            for at in range(min(1, length - 1), length):
                block = (pattern[at - 1] << 32 if length > 1 else 0) | pattern[at]
                shift[block] = min(shift.get(block, length), length - 1 - at)
            ending[block].add(pattern)
        return shift, dict(ending)

    def find(self, text: str | None) -> tuple[int, list[int], list[int], list[str]]:
        """The number of words, the word ranges that are hit (sorted, apart), and the items found."""
        number_of = self.numbers.get
        words = [number_of(w, -1) for w in words_of(text)]
        found, items = [], set()
        for length, shift, ending in self.tables:
            at, count, jump = length - 1, len(words), max(1, length - 1)
            shift_of = shift.get
            while at < count:
                word = words[at]
                if word < 0:
                    at += length
                    continue
                block = words[at - 1] << 32 | word if length > 1 else word
                step = shift_of(block, jump)
                if step:
                    at += step
                    continue
                window = tuple(words[at - length + 1 : at + 1])
                if window in ending[block]:
                    found.append((at - length + 1, at + 1))
                    items |= self.owners[window]
                at += 1
        starts, ends = merge_ranges(found)
        return len(words), starts, ends, sorted(i for i in items if i is not None)


def merge_ranges(ranges: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    starts, ends = [], []
    for start, end in sorted(ranges):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    out: str = "leaks",
) -> DataFrame:
    """``docs`` with the struct column ``out``: ``n_words``, hit word ranges (``starts``, ``ends``) and ``items``.

    A column of that name is replaced. NULL and empty texts have no words and
    no hits; neither do documents if the benchmark is empty. Repeated items
    count once. An item without an id still marks words as hit.
    """
    blocks = _blocks(benchmark.select(F.col(item_col).cast("string"), item_text_col))
    folder = None
    for number, block in enumerate(blocks):
        if number:
            # Passes are kept apart, so that a worker holds the tables of one block only.
            folder = folder or new_work_dir(docs.sparkSession, "leaks")
            docs.write.parquet(f"{folder}/{number}")
            docs = docs.sparkSession.read.parquet(f"{folder}/{number}")
        search = _search(docs.sparkSession.sparkContext.broadcast(block), window)
        found = search(F.col(text_col), F.col(out) if number else F.lit(None).cast(LEAKS))
        docs = docs.withColumn(out, found)
    return docs


def hit_words(starts: str = "starts", ends: str = "ends") -> Column:
    """The number of words in the ranges of a leaks column."""
    lengths = F.zip_with(starts, ends, lambda a, b: (b - a).cast("long"))
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    block, size, sent = [], 0, False
    for item, text in items.toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= PASS_BYTES:
            yield block
            block, size, sent = [], 0, True
    if block or not sent:
        yield block


#: The search of this worker, with the block it was built from.
_searches: dict[tuple[int, int], tuple[list, WindowSearch]] = {}


def _search(block, window: int):
    @F.arrow_udf(LEAKS)
    def run(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        key = id(block.value)
        if (key, window) not in _searches:
            _searches.clear()
            _searches[key, window] = block.value, WindowSearch(block.value, window)
        search, rows = _searches[key, window][1], []
        for text, old in zip(texts.to_pylist(), earlier.to_pylist()):
            count, starts, ends, items = search.find(text)
            if old and old["starts"]:
                starts, ends = merge_ranges([*zip(starts, ends), *zip(old["starts"], old["ends"])])
            rows.append((count, starts, ends, sorted({*items, *(old["items"] if old else ())})))
        columns = list(zip(*rows)) if rows else [[]] * 4
        types = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.string())]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], LEAKS.names)

    return run.asNondeterministic()
