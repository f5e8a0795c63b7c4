"""Token ids of a corpus in Parquet files that can be read in part.

Each row holds one document: its id, its place in the corpus and its token ids
as a list column. The ids are dictionary-encoded, so each takes about as many
bits as the vocabulary needs; the other columns are delta-encoded. Rows are
sorted by document id. Small row groups and pages, with their statistics and
the page index, let a reader fetch a range of documents, or only the lengths,
without the rest of a file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from audiencelab.llm.bpe import byte_symbols

ROW_GROUP_BYTES, PAGE_BYTES = 32 << 20, 1 << 20
#: Distinct words that the library gets as one text.
WORDS_A_CALL = 3000


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``id_col``.

    NULL and empty texts have the end id alone. Rows without an id come first;
    rows with equal ids are ordered by their text. Columns: the id, ``part``
    and ``start_in_part`` (ids before it in the same part), ``n_tokens``,
    ``token_ids``. Other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType(
        [
            T.StructField("id", rows.schema["id"].dataType),
            T.StructField("part", T.IntegerType()),
            T.StructField("start_in_part", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(spec), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, ends = encoder.encode(batch.column("text"), end_id)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array(before + ends[:-1]), pa.array(np.diff(ends)), lists],
                schema.names,
            )
            before += int(ends[-1])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sorting comes before encoding: finding the range borders reads the texts once more, but encodes nothing twice.
    ordered = rows.repartitionByRange(parts, "id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    ordered = ordered.withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(encode, schema).withColumnRenamed("id", id_col).write.options(
        **{
            "parquet.block.size": row_group_bytes,
            "parquet.page.size": PAGE_BYTES,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#token_ids.list.element": "true",
            f"parquet.enable.dictionary#{id_col}": "false",
            "parquet.enable.dictionary#start_in_part": "false",
            "parquet.enable.dictionary#n_tokens": "false",
        }
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``write_token_files`` with ``start``: how many ids stand before the document in the corpus.

    Selecting other columns than ``token_ids`` does not read the ids, and a
    filter on the id column skips row groups and pages.
    """
    rows = spark.read.parquet(path)
    # One row for each part file; a running sum of these few totals gives every part its offset.
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.expr("sum(total) over (order by part rows between unbounded preceding and 1 preceding)")
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("start_in_part")).drop("offset")


@F.arrow_udf(T.LongType())
def ids_crc32(column: pa.Array) -> pa.Array:
    """CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""
    ids, ends = column.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), column.offsets.to_numpy()
    return pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


class BatchEncoder:
    """The ``tokenizers`` library for many texts at once: it encodes each distinct word of them once.

    A space before a visible character always starts a new pre-token, so texts
    are cut there, and their ids put together from those of their words. Texts
    with other spaces, or with the string of an added token, are encoded whole.
    """

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        space = next(symbol for symbol, number in byte_symbols().items() if number == ord(" "))
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[number for token, number in vocabulary.items() if token.startswith(space)]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<i4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text begins and the last one ends."""
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, " ")
        words, bounds = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        distinct, first = words.dictionary.to_numpy(zero_copy_only=False), bounds[:-1]
        cut_wrongly = np.array([not w or w[0].isspace() for w in distinct], bool)
        wrong = cut_wrongly[entries := words.indices.to_numpy().astype(np.int64)]
        wrong[first] = False
        whole = np.logical_or.reduceat(wrong, first)
        for content in self.added:
            whole |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)

        # One entry for each distinct word, then for the beginning of each text, the end id, and nothing.
        plain = distinct[~cut_wrongly].tolist()
        joined = [" " + " ".join(plain[k : k + WORDS_A_CALL]) for k in range(0, len(plain), WORDS_A_CALL)]
        of_words = np.concatenate([np.empty(0, "<i4"), *self._ids(joined)])
        sizes = np.zeros(len(distinct), np.int64)
        sizes[~cut_wrongly] = np.diff(np.flatnonzero(self.starts_word[of_words]), append=len(of_words))
        beginnings = distinct[entries[first]]
        beginnings[whole] = texts.filter(pa.array(whole)).to_numpy(zero_copy_only=False)
        beginnings = self._ids(beginnings.tolist())
        ids = np.concatenate([of_words, *beginnings, np.array([end_id], "<i4")])
        places = np.cumsum([0, *sizes, *map(len, beginnings), 1, 0]) * 4
        table = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(ids)])

        end = len(distinct) + len(texts)
        entries[np.repeat(whole, np.diff(bounds))] = end + 1
        entries[first] = np.arange(len(distinct), end)
        taken = table.take(pa.array(np.insert(entries, bounds[1:], end)))
        _, ends, packed = taken.buffers()
        ends = np.frombuffer(ends, np.int64)[bounds + np.arange(len(bounds))] // 4
        return np.frombuffer(packed, "<i4", ends[-1]), ends


_workers: dict[int, BatchEncoder] = {}


def _encoder(spec) -> BatchEncoder:
    """Built once in each Python worker."""
    key = hash(spec.value)
    if key not in _workers:
        _workers.clear()
        _workers[key] = BatchEncoder(spec.value)
    return _workers[key]
