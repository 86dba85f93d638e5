"""Hard negatives: for an anchor and each of its positives, the most similar rows of other labels that
are still no closer than the positive.

Scores are exact inner products of whole numbers, computed by table lookup. The dimensions of an anchor
are taken eight at a time, and the sums of all 256 subsets of the eight components form a table. A
candidate's components are stored as bit planes, so that one byte of a plane names the subset whose
components have that bit. Adding up the looked-up sums and doubling from plane to plane gives the score
of a candidate with all anchors of a batch at once.

Candidates are dealt evenly to parts, and every part receives all anchors after its candidates. A part
keeps its candidates' planes in memory, answers the anchors as they stream in and returns a few rows
for each. The number of parts grows with the square root of the rows, which balances the rows that a
part holds against the copies of the anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.llm.common import materialise

#: Scores held at once in a task.
SCORES = 1 << 22
#: Candidates scored at once, so that sums stay in the processor's cache.
SLICE = 2_048
#: Squared length from which on a score might not fit into 64 bits.
MAX_SQUARE = 2.0**62


def _matrix(column: pa.Array, dims: int | None = None) -> np.ndarray:
    """Rows of a list column; missing components are zero, and those beyond ``dims`` are cut off."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    wide = np.zeros((len(column), max(lengths.max(initial=0), dims or 0)), np.int64)
    wide[np.arange(wide.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return wide[:, :dims]


def _in_eights(matrix: np.ndarray) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 8)))


class Candidates:
    """Rows of one part, ordered by label and id, with their vectors as bit planes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, labels))
        self.ids, self.labels, vectors = ids[order], labels[order], _in_eights(vectors[order])
        self.square = float((vectors.astype(float) ** 2).sum(1).max(initial=0))
        self.bits = max(int(vectors.max(initial=0)), -1 - int(vectors.min(initial=0))).bit_length() + 1
        self.planes = [np.packbits((vectors >> bit & 1).astype(np.uint8), axis=1, bitorder="little").T.copy() for bit in range(self.bits)]

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner product of each anchor (row) with each candidate (column)."""
        anchors = _in_eights(anchors)
        largest = self.square * float((anchors.astype(float) ** 2).sum(1).max(initial=0))
        kind = np.int32 if largest < 2.0**60 else np.int64
        tables = np.zeros((anchors.shape[1] // 8, 256, len(anchors)), kind)
        for i in range(8):  # the sums of subsets with component i follow from those without it
            tables[:, 1 << i : 2 << i] = tables[:, : 1 << i] + anchors.T[i::8, None].astype(kind)
        found = np.empty((len(anchors), len(self.ids)), kind)
        for start in range(0, len(self.ids), SLICE):
            total = np.zeros((min(SLICE, len(self.ids) - start), len(anchors)), kind)
            looked_up = np.empty_like(total)
            for bit in reversed(range(self.bits)):
                total <<= 1
                # The highest plane is the sign's and counts negatively.
                add = np.subtract if bit == self.bits - 1 else np.add
                for table, subsets in zip(tables, self.planes[bit]):
                    np.take(table, subsets[start : start + SLICE], axis=0, out=looked_up, mode="clip")
                    add(total, looked_up, out=total)
            found[:, start : start + SLICE] = total.T
        return found

    def best(self, scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
        """Of the candidates ``among``, the ``count`` with the highest scores; ties go to the smaller id."""
        if len(among) > count:
            there = scores[among]
            among = among[there >= np.partition(there, -count)[-count]]
        return among[np.lexsort((self.ids[among], -scores[among].astype(np.int64)))[:count]]


#: Given candidates, an anchor's id, label, scores and bounds: (bound, chosen candidates) for each list it asks for.
Choice = Callable[[Candidates, int, int, np.ndarray, list], Iterator[tuple[int, np.ndarray]]]


def _search(vectors: DataFrame, anchors: DataFrame, parts: int, choose: Choice) -> DataFrame:
    """Let every part choose candidates for all ``anchors`` (id, label, vector, bounds)."""
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    rows = vectors.select(part.alias("part"), F.lit(None).cast("array<bigint>").alias("bounds"), "id", "label", "vector").unionByName(
        anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    dealt = rows.repartitionById(parts, F.col("part")).sortWithinPartitions(F.col("bounds").isNotNull(), "id", "label", "vector")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, candidates = [], None
        for batch in batches:
            own = batch.column("bounds").null_count
            if own:
                held.append(batch.slice(0, own))
            if own == batch.num_rows:
                continue
            if candidates is None:
                table = pa.Table.from_batches(held, batch.schema).combine_chunks() if held else pa.Table.from_batches([batch.slice(0, 0)])
                ids, first = np.unique(table["id"].to_numpy(), return_index=True)
                vectors = _matrix(pa.concat_arrays(table["vector"].chunks or [pa.array([], batch.schema.field("vector").type)]))
                candidates, held = Candidates(ids, table["label"].to_numpy()[first], vectors[first]), []
                dims = vectors.shape[1]
                step = max(1, min(256, SCORES // max(len(ids), 1)))
            for start in range(own, batch.num_rows, step):
                asked = batch.slice(start, step)
                scores = candidates.scores(_matrix(asked.column("vector"), dims))
                found = [(anchor, bound, candidates.ids[chosen], row[chosen]) for anchor, label, row, bounds in zip(
                    asked.column("id").to_pylist(), asked.column("label").to_pylist(), scores, asked.column("bounds").to_pylist())
                    for bound, chosen in choose(candidates, anchor, label, row, bounds)]
                sizes = np.array([len(ids) for _, _, ids, _ in found], np.int64)
                columns = [np.repeat(np.array([f[k] for f in found], np.int64), sizes) for k in (0, 1)]
                columns += [np.concatenate([f[k] for f in found] or [[]]).astype(np.int64) for k in (2, 3)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "bound", "id", "score"])

    return dealt.mapInArrow(answer, "anchor_id bigint, bound bigint, id bigint, score bigint")


def _first(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` rows for each anchor and bound, numbered from 1."""
    order = Window.partitionBy("anchor_id", "bound").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (vec_id, embedding, label, ...), for each of their positives.

    Components are multiplied by ``scale`` and rounded down. An anchor's positives are its best other rows
    of the same label; a positive's negatives are the anchor's best rows of other labels that score at
    least ``percent`` of the positive and no more than it. Returns (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score).

    Rows with a null id, label, vector or component, or one that isn't finite, take no part, nor do vectors
    so long that a score might not fit into 64 bits (a length of 2**31 after scaling). Of rows with the
    same id, the one with the smallest label, then vector, counts. Shorter vectors are filled up with zeros. An
    anchor without positives, or a positive without negatives, gives no rows. Other columns are ignored.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double") * scale) + 1, 2))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).try_cast("int"))
    # A sum with a component that is null, infinite or no number is never below the bound.
    fits = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (square < MAX_SQUARE)
    vectors = rows.where(fits).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                                      whole.alias("vector"), is_anchor.alias("is_anchor"))
    anchors = materialise(vectors.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    vectors = vectors.drop("is_anchor")
    parts = int(np.ceil(vectors.count() ** 0.5 / 32)) or 1

    def same_label(candidates: Candidates, anchor: int, label: int, scores: np.ndarray, bounds: list):
        start, end = np.searchsorted(candidates.labels, [label, label + 1])
        among = np.arange(start, end)
        yield 0, candidates.best(scores, among[candidates.ids[start:end] != anchor], positives)

    def other_labels(candidates: Candidates, anchor: int, label: int, scores: np.ndarray, bounds: list):
        start, end = np.searchsorted(candidates.labels, [label, label + 1])
        least = {bound: -(-percent * bound // 100) for bound in bounds}
        likely = np.flatnonzero(scores >= min(least.values()))
        likely = likely[(likely < start) | (likely >= end)]
        there = scores[likely]
        for bound in bounds:
            yield bound, candidates.best(scores, likely[(there >= least[bound]) & (there <= bound)], negatives)

    near = _search(vectors, anchors.withColumn("bounds", F.array().cast("array<bigint>")), parts, same_label)
    near = materialise(_first(near, positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("bound")))
    bounds = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("bound").alias("bounds"))
    found = _first(_search(vectors, anchors.join(bounds, "id"), parts, other_labels), negatives)
    return near.join(found, ["anchor_id", "bound"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("bound").alias("positive_score"),
        F.col("score").alias("negative_score"))
