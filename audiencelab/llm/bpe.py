"""Byte-level BPE: encoding by merge ranks, and decoding.

``Vocabulary`` reads a tokenizer file in the JSON format of the ``tokenizers``
library (byte-level BPE, no normaliser). Ids travel as packed binary, four
little-endian bytes each, which is a quarter of the cost of an array column;
``unpack_ids`` gives the array.
"""

from __future__ import annotations

import heapq
import json
import string
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the byte-level pre-tokenizer splits text. Its white space leaves out the separators 1C to 1F.
SPACE = r"[\t-\r \x85\p{Z}]"
VISIBLE = r"[^\t-\r \x85\p{Z}]"
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\t-\r \x85\p{Z}\p{L}\p{N}]+"
    rf"|{SPACE}+(?!{VISIBLE})|{SPACE}+"
)
#: Memory of a worker for texts and their ids, each time it is asked for a kind of them.
REMEMBERED_BYTES = 120 << 20
#: What an entry takes besides its characters and ids.
ENTRY_BYTES = 200


class Vocabulary:
    def __init__(self, spec: str) -> None:
        model = json.loads(spec)
        to_byte = byte_symbols()
        self.ids = model["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.bytes = [b""] * (max([*self.ids.values(), *self.added.values()]) + 1)
        for token, number in (self.ids | self.added).items():
            self.bytes[number] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        of_byte = {b: c for c, b in to_byte.items()}
        self.first = [self.ids[of_byte[b]] for b in range(256)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.ranks = {self.ids[a] << 32 | self.ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [self.ids[a + b] for a, b in merges]
        self.splits_at = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")

    def merge(self, word: bytes) -> list[int]:
        """The ids of one pre-token.

        Symbols form a doubly linked list. The queue holds neighbours that can
        merge, lowest rank and then leftmost first; an entry is stale, and
        skipped, when one of its symbols has changed since.
        """
        symbols = [self.first[b] for b in word]
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        rank_of, queue = self.ranks.get, []
        for at in range(count - 1):
            if (rank := rank_of(symbols[at] << 32 | symbols[at + 1])) is not None:
                queue.append((rank, at))
        heapq.heapify(queue)
        while queue:
            rank, at = heapq.heappop(queue)
            follower = after[at]
            if follower >= count or symbols[at] < 0 or rank_of(symbols[at] << 32 | symbols[follower]) != rank:
                continue
            merged = symbols[at] = self.merged[rank]
            symbols[follower] = -1
            after[at] = beyond = after[follower]
            if beyond < count:
                before[beyond] = at
                if (rank := rank_of(merged << 32 | symbols[beyond])) is not None:
                    heapq.heappush(queue, (rank, at))
            previous = before[at]
            if previous >= 0 and (rank := rank_of(symbols[previous] << 32 | merged)) is not None:
                heapq.heappush(queue, (rank, previous))
        return [s for s in symbols if s >= 0]

    def encode_pre_token(self, word: str) -> bytes:
        return struct.pack(f"<{len(ids := self.merge(word.encode()))}I", *ids)

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Remembered(dict):
    """Packed ids by text, computed when first asked for.

    It starts afresh when it holds about ``REMEMBERED_BYTES``; very long texts are not kept.
    """

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode, self.left = encode, REMEMBERED_BYTES

    def __missing__(self, key: str) -> bytes:
        found = self.encode(key)
        self.keep(key, found)
        return found

    def keep(self, key: str, found: bytes) -> None:
        size = ENTRY_BYTES + 2 * len(key) + len(found)
        if size > REMEMBERED_BYTES // 1000:
            return
        if size > self.left:
            self.clear()
            self.left = REMEMBERED_BYTES
        self.left -= size
        self[key] = found


class SpacedOut(Exception):
    """White space beside a space, which belongs to one pre-token."""


class WordCache(Remembered):
    """Packed ids of words with the space before them.

    A space between visible characters always starts a new pre-token, so such
    words can be encoded apart from their text.
    """

    def __init__(self, encode_pre_token: Callable[[str], bytes]) -> None:
        super().__init__(self._encode_word)
        self.words = Remembered(encode_pre_token)

    def encode_piece(self, text: str) -> bytes:
        if text.isalpha():
            return self.words[text]
        # Letters after a space are remembered here, as words are, and everything else in the other cache.
        return b"".join(
            [self[p[1:]] if p[0] == " " and p[1:].isalpha() else self.words[p] for p in SPLIT.findall(text)]
        )

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            found = self.words.encode(" " + word)
            self.keep(word, found)
            return found
        # Letters are one pre-token, and so are the marks after them. Put together from both, such words take no memory.
        letters = word.rstrip(string.punctuation)
        if letters.isalpha():
            return self[letters] + self.words[word[len(letters) :]]
        # The last word of a line and the first of the next seldom meet again.
        last, line_end, following = word.partition("\n")
        if last and following and not (last[-1].isspace() or following[0].isspace() or following[-1].isspace()):
            return self[last] + self.words[line_end] + self.encode_piece(following)
        return super().__missing__(word)

    def _encode_word(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise SpacedOut
        return self.encode_piece(" " + word)

    def encode_text(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            if first[-1:].isspace():
                raise SpacedOut
            return (self.encode_piece(first) if first else b"") + b"".join(map(self.__getitem__, words))
        except SpacedOut:
            return self.encode_piece(text)


def encode_with(cache: WordCache, splits_at: regex.Pattern, added: dict[str, int], text: str) -> bytes:
    """Packed ids of a whole text; the strings of added tokens become those tokens."""
    parts, at = [], 0
    for found in splits_at.finditer(text):
        parts += [cache.encode_text(text[at : found.start()]), added[found.group()].to_bytes(4, "little")]
        at = found.end()
    return b"".join(parts) + cache.encode_text(text[at:]) if parts else cache.encode_text(text)


class Codec:
    """Encoding and decoding columns for one tokenizer file, which the driver reads and sends to the workers."""

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            self.spec = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """Packed ids of each whole text; NULL counts as an empty text, which has none."""
        spec = self.spec

        @F.arrow_udf(T.BinaryType())
        def run(texts: pa.Array) -> pa.Array:
            vocabulary, cache = _worker(spec)
            return pa.array(
                [encode_with(cache, vocabulary.splits_at, vocabulary.added, t or "") for t in texts.to_pylist()],
                pa.binary(),
            )

        return run.asNondeterministic()(text)

    def round_trip(self, text: Column | str) -> Column:
        """``ids`` and the ``text`` decoded from them, by workers that hold the vocabulary once."""
        spec = self.spec
        both = pa.struct([("ids", pa.binary()), ("text", pa.string())])

        @F.arrow_udf(T.StructType().add("ids", "binary").add("text", "string"))
        def run(texts: pa.Array) -> pa.Array:
            vocabulary, cache = _worker(spec)
            packed = [encode_with(cache, vocabulary.splits_at, vocabulary.added, t.as_py() or "") for t in texts]
            back = [vocabulary.decode(np.frombuffer(p, "<u4").tolist()) for p in packed]
            return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(back, pa.string())], fields=list(both))

        return run.asNondeterministic()(text)

    def decode(self, packed: Column | str) -> Column:
        """The text of packed ids; bytes that are no valid UTF-8 become replacement characters."""
        spec = self.spec

        @F.arrow_udf(T.StringType())
        def run(column: pa.Array) -> pa.Array:
            vocabulary, _ = _worker(spec)
            return pa.array(
                [vocabulary.decode(np.frombuffer(p or b"", "<u4").tolist()) for p in column.to_pylist()], pa.string()
            )

        return run.asNondeterministic()(packed)


_workers: dict[int, tuple[Vocabulary, WordCache]] = {}


def _worker(spec) -> tuple[Vocabulary, WordCache]:
    """Built once in each Python worker."""
    key = hash(spec.value)
    if key not in _workers:
        vocabulary = Vocabulary(spec.value)
        _workers.clear()
        _workers[key] = vocabulary, WordCache(vocabulary.encode_pre_token)
    return _workers[key]


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def unpack_ids(column: pa.Array) -> pa.Array:
    """Packed ids as an array column."""
    packed = [p or b"" for p in column.to_pylist()]
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode_documents(docs: DataFrame, tokenizer_file: str, text_col: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the array column ``out`` of token ids; a column of that name is replaced."""
    return docs.withColumn(out, unpack_ids(Codec(docs.sparkSession, tokenizer_file).encode(text_col)))
