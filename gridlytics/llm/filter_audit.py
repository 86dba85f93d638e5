"""How quality filters act together: what each removes at every step of every order of application.

Every document gets a mask with one bit for each filter that it fails. Documents of a part with the
same mask fare alike in every order, so they are counted once as a cell, and only cells are folded
over the orders. A part has at most 32 cells, however many documents it has.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from gridlytics.llm.common import join_small, materialise
from gridlytics.llm.words import Words, mix, text_slices

#: A few words; B little variety; C capitals; D symbols; E copy of a document with a smaller id.
FILTERS = "ABCDE"
#: Each order is a list of the filters' bits.
ORDERS = [[1 << FILTERS.index(name) for name in order] for order in permutations(FILTERS)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))


def _slice_masks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words, n = Words(data, offsets), len(offsets) - 1
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(n), n_words)
    _, first = np.unique(mix(words.hashes() ^ mix(owner.astype(np.uint64))), return_index=True)
    distinct = np.bincount(owner[first], minlength=n)
    return ((n_words < 100) * 1 + (100 * distinct < 80 * n_words) * 2
            + (100 * per_text(CAPITALS[data]) > 10 * per_text((data & 0xC0) != 0x80)) * 4 + (per_text(SYMBOLS[data]) > 0) * 8)


@F.arrow_udf(IntegerType())
def text_mask(text: pa.Array) -> pa.Array:
    """Bits of the filters A to D that each text fails."""
    masks = [_slice_masks(data, offsets) for _, _, data, offsets in text_slices(text)]
    return pa.array(np.concatenate(masks or [np.zeros(0)]).astype(np.int32))


def _fold(order: Column, cell: Column) -> Column:
    """What happens to the documents of ``cell`` at each step of ``order``."""
    def step(state: Column, bit: Column) -> Column:
        fails, earlier = cell["mask"].bitwiseAND(bit) != 0, cell["mask"].bitwiseAND(state["seen"]) != 0
        here = fails & ~earlier
        count = lambda happens, of="n": F.when(happens, cell[of]).otherwise(F.lit(0).cast("long"))
        counts = [count(~fails & ~earlier), count(here), count(fails & earlier), count(cell["mask"] == bit),
                  count(here, "good"), count(here, "toxic")]
        row = F.struct(bit.alias("filter"), *[c.alias(name) for name, c in zip(COUNTS, counts)])
        return F.struct(state["seen"].bitwiseOR(bit).alias("seen"), F.concat(state["steps"], F.array(row)).alias("steps"))

    steps = ", ".join(["filter: int", *[f"{c}: bigint" for c in COUNTS]])
    start = F.struct(F.lit(0).alias("seen"), F.array().cast(f"array<struct<{steps}>>").alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def fold_orders(cells: DataFrame) -> DataFrame:
    """Counts for every part, order of the filters and step, from ``cells`` (part, mask, n, good, toxic).

    ``shapley`` is what the step's filter removes in all orders together. No cells give no rows.
    """
    orders = F.lit(ORDERS)
    every_step = lambda cell: F.flatten(F.transform(orders, lambda order: _fold(order, cell)))
    add = lambda a, b: F.struct(b["filter"].alias("filter"), *[(F.coalesce(a[c], F.lit(0)) + b[c]).alias(c) for c in COUNTS])
    merged = F.aggregate(F.slice("cells", 2, len(ORDERS)), every_step(F.col("cells")[0]),
                         lambda total, cell: F.zip_with(total, every_step(cell), add))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    steps = parts.select("part", merged.alias("steps"))
    removed = lambda bit: F.aggregate("steps", F.lit(0).cast("long"), lambda total, step: total + F.when(
        step["filter"] == bit, step["removed"]).otherwise(F.lit(0)))
    totals = F.create_map(*[x for k in range(len(FILTERS)) for x in (F.lit(1 << k), removed(1 << k))])
    rows = steps.select("part", totals.alias("totals"), F.posexplode("steps").alias("at", "step"))
    names = F.lit(["".join(order) for order in permutations(FILTERS)])
    size = len(FILTERS)
    return rows.select("part", names[F.floor(F.col("at") / size).cast("int")].alias("filter_order"),
                       (F.col("at") % size + 1).alias("step"), *[F.col(f"step.{c}").alias(c) for c in COUNTS],
                       F.col("totals")[F.col("step.filter")].alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters on ``docs`` (doc_id, text, lang, ...) for each language, with ``labels`` (doc_id, quality, toxic).

    A null text is empty, and a null language the empty one. A document without a label, or with null
    ones, counts as neither good nor toxic; repeated labels of a document count if any of them does.
    Repeated rows count as often as they occur, and none is a copy of another with the same or no id.
    No documents give no rows. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialise(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_mask("text").alias("mask"),
                                   F.unhex(F.sha2(text, 256)).alias("digest")))
    copied = materialise(rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                         .where("first < last").select("digest", "first"))
    is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    rows = join_small(rows, copied, "digest", "left").withColumn("mask", F.col("mask") + F.when(is_copy, 16).otherwise(0))
    marks = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")])
    return fold_orders(rows.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
