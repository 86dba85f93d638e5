"""Removal of passages that occur more than once in a corpus, by relative Lempel-Ziv parsing.

Every text is parsed into reference blocks at anchors: of the short phrases in a window of words, the
one with the smallest hash. Equal windows have equal anchors, so the anchors index all places where a
passage can occur again. A block that is found elsewhere as a whole extends the current factor of its
text. Where a factor ends within a block, its windows are compared one by one. The factors of at least
one window are the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from gridlytics.llm.common import join_small, materialise
from gridlytics.llm.words import Words, span_hashes, text_slices, windows

#: Words in an anchor phrase.
ANCHOR = 6

SPAN = pa.struct([("start", pa.int64()), ("windows", pa.int64())])
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("windows", LongType())]))


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest value in each stretch of ``width`` values."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        size += step
    return at


def _blocks(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Columns text, start, windows, anchor and block of all blocks of some texts."""
    words = Words(data, offsets)
    starts = windows(words.first, width)
    if not len(starts):
        return [np.zeros(0, np.int64)] * 5
    hashes = words.hashes()
    phrase = np.arange(len(hashes) - ANCHOR + 1)
    phrases = span_hashes(hashes, phrase, phrase + ANCHOR)
    anchor = _leftmost_least(phrases, width - ANCHOR + 1)[starts]
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1))))
    count = np.diff(np.append(new, len(starts)))
    begin = starts[new]
    text = np.searchsorted(words.first, begin, "right") - 1
    block = span_hashes(hashes, begin, begin + count - 1 + width)
    return [text, begin - words.first[text], count, phrases[anchor[new]].view(np.int64), block.view(np.int64)]


@F.arrow_udf(SPANS)
def merge_spans(spans: pa.Array) -> pa.Array:
    """Join the (start, windows) spans of each row that touch or overlap."""
    owner = np.repeat(np.arange(len(spans)), np.diff(np.asarray(spans.offsets)))
    flat = spans.flatten()
    start, count = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], (start + count)[order]
    shift = owner * (int(end.max(initial=0)) + 2)  # keeps the rows apart in one running maximum
    reach = np.maximum.accumulate(end + shift)
    new = np.flatnonzero(np.concatenate(([True], start[1:] + shift[1:] > reach[:-1])))[: len(start)]
    last = np.append(new[1:], len(start)) - 1
    merged = pa.StructArray.from_arrays([pa.array(start[new]), pa.array(reach[last] - shift[last] - start[new])], fields=list(SPAN)) if len(start) else flat
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[new], np.arange(len(spans) + 1)).astype(np.int32)), merged)


def _row() -> Column:
    """Tells documents apart, also those with the same id or the same text."""
    return F.xxhash64(F.struct("doc_id", "text"))


def find_repeats(docs: DataFrame, width: int) -> DataFrame:
    """The spans of repeated windows of ``docs`` (doc_id, text) as (row, spans), one row per document
    that has any. ``row`` is a hash of id and text (:func:`_row`)."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, data, offsets in text_slices(batch.column(1)):
                text, *columns = _blocks(data, offsets, width)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text + i)), *map(pa.array, columns)],
                                                 ["row", "start", "windows", "anchor", "block"])

    texts = docs.select(_row().alias("row"), "text")
    # The joins below would each add a filter of their own; with all of them here, they share shuffles.
    blocks = texts.mapInArrow(parse, "row bigint, start bigint, windows bigint, anchor bigint, block bigint").where(
        "anchor IS NOT NULL AND block IS NOT NULL")

    # Where blocks with one anchor differ, a factor may end inside: one text of each has its windows compared.
    known = blocks.groupBy("anchor", "block").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    # Reading the same columns as the join below lets both share one shuffle.
    partly = known.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"), F.min("first").alias("any")).where(
        "kinds > 1 and least = 1 and any is not null")
    index = known.join(partly.select("anchor", F.lit(True).alias("partly")), "anchor", "left").where("n > 1 or partly")
    found = blocks.join(index, ["anchor", "block"])
    compare = F.col("partly") & (F.col("row") == F.col("first"))
    factors = found.groupBy("row").agg(
        F.collect_list(F.when(F.col("n") > 1, F.struct("start", "windows"))).alias("whole"),
        F.collect_list(F.when(compare, F.struct("start", "windows"))).alias("compare"))
    factors = materialise(factors.select(
        F.col("row").alias("__row"), merge_spans("whole").alias("whole"), merge_spans("compare").alias("compare")))

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Two hashes of every window in the given spans: of its first half and of all its words."""
        for batch in batches:
            ranges = batch.column(2)
            for i, j, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets)
                part = ranges.slice(i, j - i)
                row = np.repeat(np.arange(j - i), np.diff(np.asarray(part.offsets)))
                flat = part.flatten()
                start, count = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                row, begin = np.repeat(row, count), np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                at, hashes = words.first[row] + begin, words.hashes()
                halves = [span_hashes(hashes, at, at + n).view(np.int64) for n in (width // 2, width)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + i)), pa.array(begin), *map(pa.array, halves)],
                                                 ["row", "start", "half", "window"])

    open_ends = factors.where(F.size("compare") > 0).select("__row", "compare")
    compared = join_small(texts, open_ends, F.col("row") == F.col("__row"), items="compare").select("row", "text", "compare").mapInArrow(
        compare_windows, "row bigint, start bigint, half bigint, window bigint")
    compared = materialise(compared)
    again = compared.groupBy("half", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ends = compared.join(again, ["half", "window"]).select("row", "start", F.lit(1).cast("long").alias("windows"))
    whole = factors.select(F.col("__row").alias("row"), F.inline("whole"))
    return whole.unionByName(ends).groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("spans")).select(
        "row", merge_spans("spans").alias("spans"))


def _cut(text: bytes, spans: list[tuple[int, int]], words: Words, first: int, begin: int) -> bytes:
    """The text without the given ranges of words; the white space before a removed word goes with it."""
    kept, at = [], 0
    for a, b in spans:
        kept.append(text[at : words.ends[first + a - 1] - begin if a else 0])
        at = words.ends[first + b - 1] - begin
    return b"".join(kept) + text[at:]


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove from the texts of ``docs`` (doc_id, text, ...) every passage of ``width`` or more words
    that also starts elsewhere, in another document or the same.

    All places of a passage are removed, judged on the texts as given. Added are ``n_words`` and
    ``n_removed``; they replace columns of the same name. Other texts stay as they are; a null text
    has no words and stays null. Repeated rows count as separate documents.
    """
    spans = materialise(find_repeats(docs, width)).select(F.col("row").alias("__row"), F.col("spans").alias("__spans"))
    cleaned = join_small(docs, spans, _row() == F.col("__row"), "left", items="__spans").withColumn(
        "__clean", _clean(width)("text", "__spans"))
    added = {name: F.col(f"__clean.{name}") for name in ("n_words", "n_removed")}
    return cleaned.select(*[F.col("__clean.text").alias(c) if c == "text" else F.col(c) for c in docs.columns if c not in added],
                          *[c.alias(name) for name, c in added.items()])


def _clean(width: int):
    @F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]))
    def clean(text: pa.Array, spans: pa.Array) -> pa.Array:
        out, n_words, n_removed = [], [], []
        for i, j, data, offsets in text_slices(text):
            words = Words(data, offsets)
            n_words += np.diff(words.first).tolist()
            raw = data.tobytes()
            for k, found in enumerate(spans.slice(i, j - i).to_pylist()):
                own = raw[offsets[k] : offsets[k + 1]]
                ranges: list[list[int]] = []
                for s in found or []:
                    a, b = s["start"], s["start"] + s["windows"] - 1 + width
                    if ranges and a <= ranges[-1][1]:
                        ranges[-1][1] = max(b, ranges[-1][1])
                    else:
                        ranges.append([a, b])
                n_removed.append(sum(b - a for a, b in ranges))
                out.append(_cut(own, ranges, words, words.first[k], offsets[k]) if ranges else own)
        texts = pa.array([t if v else None for t, v in zip(out, text.is_valid().to_pylist())], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([texts, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["text", "n_words", "n_removed"])

    return clean
