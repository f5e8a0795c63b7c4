"""Removes passages of several lines that other documents have, too.

A passage is found wherever it stands, as its chunks are defined by content
alone: at each line one chunk starts and one ends, and each grows line by line
until it holds ``MIN_CHARS`` characters, however short the lines are. A
rolling hash over the hashes of its lines identifies a chunk. Chunks whose
hash occurs more than once are compared byte by byte, and all but the first
are removed. Chunks overlap, so a repeated passage goes with its first and
last line, and lines pasted over and over in one text stay once. Blank lines
neither start nor end a chunk.

All steps are DataFrame operations. Only hashes are shuffled to find
repetitions; counts are summed up before the shuffle, and joins on common
chunks can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.session import new_work_dir

#: Shorter passages, such as licence lines and headings, are left alone.
MIN_CHARS = 160

#: Most chunks hold enough characters within so many lines; only the others look at more.
_FEW_LINES = 8
_WIDTH = """
aggregate({lines}.n, struct(0L AS n, 0 AS w),
  (a, n) -> IF(a.n >= {chars}, a, struct(a.n + n AS n, a.w + 1 AS w)), a -> IF(a.n >= {chars}, a.w, NULL))
"""
_CHUNKS = """
filter(flatten(transform(sequence(1, size(lines)), i -> array(
  struct(i AS first, {forward} AS w),
  transform(array({backward}), w -> struct(i - w + 1 AS first, w AS w))[0]))), c -> c.w IS NOT NULL)
"""
#: The lines of overlapping spans, each once. Sorted by first line, spans are in the order of their last lines, too.
_COVERED = """
flatten(transform(_spans, (s, i) -> CASE
  WHEN i = 0 OR s.first > _spans[i - 1].last THEN sequence(s.first, s.last)
  WHEN s.last > _spans[i - 1].last THEN sequence(_spans[i - 1].last + 1, s.last)
  ELSE slice(array(s.last), 1, 0) END))
"""


def _chunks(min_chars: int) -> str:
    """``first`` and ``w``, the number of lines, of each chunk of ``lines``.

    No line is empty, so ``min_chars`` lines are always enough.
    """

    def width(lines: str) -> str:
        tries = (_WIDTH.format(lines=lines.format(most=most), chars=min_chars) for most in (_FEW_LINES, max(min_chars, 1)))
        return f"coalesce({', '.join(tries)})"

    return _CHUNKS.format(
        forward=width("slice(lines, i, {most})"),
        backward=width("reverse(slice(lines, greatest(i - {most} + 1, 1), least(i, {most})))"),
    )


def drop_repeated_chunks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS
) -> DataFrame:
    """``docs`` without repeated passages in ``text_col``, with ``n_lines`` and ``n_removed_lines``.

    The first occurrence, by id and then by line, stays. A text of which
    nothing is left is empty; NULL stays NULL. Rows that are alike in id and
    text count as one. All columns are kept; those two names are replaced.
    """
    docs = docs.drop("n_lines", "n_removed_lines").withColumn("_row", F.xxhash64(id_col, text_col))
    spans = repeated_spans(docs, id_col, text_col, min_chars)
    gone = spans.groupBy(F.col("id").alias("_id"), F.col("row").alias("_of")).agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_spans")
    )
    gone = gone.select("_id", "_of", F.expr(_COVERED).alias("_gone"))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_row") == F.col("_of"))
    joined = docs.join(gone, same, "left").drop("_row", "_id", "_of")
    split = joined.withColumn("_lines", F.split(text_col, "\n"))
    # ``_lines`` is used more than once, so Spark does not split the text again for each line.
    kept = "transform(array_except(sequence(0, size(_lines) - 1), _gone), i -> _lines[i])"
    return split.withColumns(
        {
            text_col: F.expr(f"IF(_gone IS NULL, `{text_col}`, array_join({kept}, '\n'))"),
            "n_lines": F.expr("CAST(IF(_lines IS NULL, 0, size(_lines)) AS long)"),
            "n_removed_lines": F.expr("CAST(IF(_gone IS NULL, 0, size(_gone)) AS long)"),
        }
    ).drop("_gone", "_lines")


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """``id``, ``row``, ``first`` and ``last`` line (from 0) of each repeated chunk but the first of its kind.

    ``docs`` has a column ``_row``, the hash of id and text, which is ``row`` in
    the result. The hashes of all chunks are stored below ``spark.checkpoint.dir``.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.col("_row").alias("row"), F.split(text_col, "\n").alias("raw"))
    lines = lines.select(
        "id",
        "row",
        F.expr(
            "filter(transform(raw, (l, i) -> struct(i AS at, xxhash64(l) AS h, CAST(length(l) AS long) AS n, "
            "length(trim(BOTH ' \t\r' FROM l)) > 0 AS seen)), l -> l.seen)"
        ).alias("lines"),
    ).where("size(lines) > 0")
    found = lines.withColumn("chunks", F.expr(_chunks(min_chars))).select(
        "id",
        "row",
        F.explode(
            F.expr(
                "array_distinct(transform(chunks, c -> struct(xxhash64(c.w, slice(lines, c.first, c.w).h) AS hash, "
                "lines[c.first - 1].at AS first, lines[c.first + c.w - 2].at AS last)))"
            )
        ).alias("c"),
    ).select("id", "row", "c.*")
    path = f"{new_work_dir(docs.sparkSession, 'line-chunks')}/chunks"
    found.write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    place = F.struct("id", "row", "first")
    repeated = found.groupBy("hash").agg(F.min(place).alias("origin"), F.max(place).alias("other")).where("origin <> other")
    candidates = found.join(repeated.select("hash", "origin"), "hash")
    differing = _differing_chunks(docs, id_col, text_col, candidates)
    again = candidates.where(~F.struct("id", "row", "first").eqNullSafe(F.col("origin")))
    return again.join(differing, "hash", "left_anti").select("id", "row", "first", "last")


def _differing_chunks(docs: DataFrame, id_col: str, text_col: str, candidates: DataFrame) -> DataFrame:
    """Hashes that stand for more than one text: those chunks are not repeated after all."""
    wanted = candidates.groupBy(F.col("id").alias("_id"), F.col("row").alias("_of")).agg(
        F.collect_list(F.struct("hash", "first", "last")).alias("wanted")
    )
    # The same columns and keys as in the last join, so that the texts are shuffled once for both.
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_row") == F.col("_of"))
    texts = docs.join(wanted, same).select(F.split(text_col, "\n").alias("raw"), "wanted", F.size("wanted").alias("n"))
    cut = "transform(wanted, c -> struct(c.hash AS hash, array_join(slice(raw, c.first + 1, c.last - c.first + 1), '\n') AS text))"
    chunks = texts.select(F.explode(F.expr(cut)).alias("c")).select("c.*")
    blank = F.regexp_replace("text", r"\n[ \t\r]*(?=\n)", "")
    return chunks.select("hash", blank.alias("text")).groupBy("hash").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b").select("hash")
