"""Document quality rules with thresholds that follow the data.

Every document gets a few counts over its whole text. The share of symbols, repeated lines and
repeated wording, and the mean word length, differ between languages and sources, so a fixed cutoff
suits none of them. Here each language and source has its own limits, read from quantile sketches of
all its documents. The sketches merge: a source with few documents borrows those of its language.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridlytics.llm.common import join_small, materialise
from gridlytics.llm.words import SPACE, Words, mix, span_hashes, text_slices, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: The number of lines with words is measured too, for the share of repeated ones.
MEASURED = [*COUNTS, "n_lines"]
REPEAT_WIDTH = 5

#: Ratio -> distance above the median of its group that is always accepted.
RATIOS = {"symbol_share": 0.05, "dup_line_share": 0.3, "repeat_share": 0.1, "word_length": 4.0}
#: Beyond that distance, a ratio may exceed the median by so many interquartile ranges.
SPREAD = 4.0
#: A group with fewer documents uses the sketch of its language, and a language that of all documents.
MIN_GROUP = 200


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values with owners: number of owners' values each key occurs with, and its first index."""
    key = mix(hashes ^ mix(owner.astype(np.uint64)))
    _, first, inverse, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse], first


def _slice_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words, n = Words(data, offsets), len(offsets) - 1
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    code_points = (data & 0xC0) != 0x80

    owner = np.repeat(np.arange(n), np.diff(words.first))
    starts = windows(words.first, REPEAT_WIDTH)
    repeated = np.zeros(len(owner) + 1, np.int64)
    if len(starts):
        hashes = words.hashes()
        found, _ = _repeats(owner[starts], span_hashes(hashes, starts, starts + REPEAT_WIDTH))
        twice = starts[found > 1]
        np.add.at(repeated, twice, 1)
        np.add.at(repeated, twice + REPEAT_WIDTH, -1)
    covered = np.cumsum(repeated[:-1]) > 0

    # A line is what stands between line feeds or the ends of its text.
    feeds = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate((offsets[:-1], feeds + 1)))
    line_owner = np.sort(np.concatenate((np.arange(n), np.searchsorted(offsets, feeds, "right") - 1)))
    line_ends = np.sort(np.concatenate((feeds, offsets[1:])))
    wordy = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_owner = line_owner[wordy]
    hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), line_starts[wordy], line_ends[wordy])
    _, first = _repeats(line_owner, hashes)
    dup_lines = np.bincount(line_owner, minlength=n) - np.bincount(line_owner[first], minlength=n)

    return np.stack([
        np.diff(words.first), per_text(code_points & ~SPACE[data]), per_text(SYMBOLS[data]), dup_lines,
        np.bincount(owner[covered], minlength=n), np.bincount(line_owner, minlength=n),
    ])


@F.arrow_udf(StructType([StructField(c, LongType()) for c in MEASURED]))
def text_counts(text: pa.Array) -> pa.Array:
    parts = [_slice_counts(data, offsets) for _, _, data, offsets in text_slices(text)]
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURED), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(row.astype(np.int64)) for row in table], MEASURED)


def _ratios(counts: str) -> dict[str, Column]:
    part = lambda name: F.col(f"{counts}.{name}")
    return {
        "symbol_share": F.try_divide(part("n_symbols"), part("word_chars")),
        "dup_line_share": F.try_divide(part("n_dup_lines"), part("n_lines")),
        "repeat_share": F.try_divide(part("n_repeat_words"), part("n_words")),
        "word_length": F.try_divide(part("word_chars"), part("n_words")),
    }


def limits(docs: DataFrame) -> DataFrame:
    """Highest accepted value of each ratio for every language and source of ``docs``.

    Returns (lang, source, one column per ratio). Documents without words have no ratios and don't
    count; if no document has words, the result is empty.
    """
    measured = docs.select("lang", "source", text_counts("text").alias("counts"))
    ratios = measured.select("lang", "source", *[c.alias(name) for name, c in _ratios("counts").items()])
    groups = materialise(ratios.groupBy("lang", "source").agg(
        F.count("word_length").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in RATIOS])).where("n > 0")

    def merged(level: str, *keys: str) -> DataFrame:
        return groups.groupBy(*[F.col(k).alias(f"{level}_{k}") for k in keys]).agg(
            F.sum("n").alias(f"{level}_n"), *[F.kll_merge_agg_double(name).alias(f"{level}_{name}") for name in RATIOS])

    def limit(name: str) -> Column:
        sketch = (F.when(F.col("n") >= MIN_GROUP, F.col(name))
                  .when(F.col("by_lang_n") >= MIN_GROUP, F.col(f"by_lang_{name}")).otherwise(F.col(f"all_{name}")))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        return middle + F.greatest(F.lit(RATIOS[name]), SPREAD * (high - low))

    wide = groups.join(merged("by_lang", "lang"), F.col("lang").eqNullSafe(F.col("by_lang_lang")))
    return wide.join(F.broadcast(merged("all"))).select("lang", "source", *[limit(name).alias(name) for name in RATIOS])


def judge(docs: DataFrame) -> DataFrame:
    """Add the counts of every document, ``base_failed`` and ``kept`` to ``docs`` (text, lang, source, ...).

    ``base_failed`` marks fewer than 10 words, or more than a fifth of the words in repeated wording.
    ``kept`` is false for those and for documents with a ratio above its group's limit. A null or
    empty text has no words and fails; null languages and sources form groups of their own; repeated
    rows are judged alike. A column of ``docs`` that has the name of an added one is replaced.
    """
    bounds = materialise(limits(docs)).select(
        F.col("lang").alias("__lang"), F.col("source").alias("__source"), F.struct(*RATIOS).alias("__limits"))
    same_group = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    judged = join_small(docs.withColumn("__counts", text_counts("text")), bounds, same_group, "left")
    part = lambda name: F.col(f"__counts.{name}")
    failed = (part("n_words") < 10) | (100 * part("n_repeat_words") > 20 * part("n_words"))
    usual = [F.coalesce(ratio <= F.col(f"__limits.{name}"), F.lit(True)) for name, ratio in _ratios("__counts").items()]
    added = {**{c: part(c) for c in COUNTS}, "base_failed": failed, "kept": ~failed & reduce(and_, usual)}
    return judged.select(*[c for c in docs.columns if c not in added], *[c.alias(name) for name, c in added.items()])
