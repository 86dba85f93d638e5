"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Documents and n-grams span a sparse incidence matrix; its product with its own transpose holds the
overlap of every two documents. Only few of these products can reach the wanted similarity, and
bounds that follow from the documents' sizes find them: two similar documents differ in at most
``d`` n-grams, so if the columns are cut into more than ``d`` blocks, they agree in at least one
entirely. Documents that share a block land in one cluster. A large cluster, as a common passage makes
them, first falls apart by a bound on how much its documents differ. What is left is multiplied block by
block, adding up overlaps, until it is decided which documents are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridlytics.llm.common import components, join_small, materialise
from gridlytics.llm.words import U64, Words, mix, span_hashes, text_slices

#: Sizes of one class differ by less than this factor; a class shares its number of blocks.
CLASS_RATIO = 1.5
#: Documents, and n-grams in all, that one task multiplies with each other.
TASK_DOCS, TASK_NGRAMS = 1024, 1 << 22
#: Columns of the incidence matrix that are multiplied at once.
COLUMNS = 4096
#: Block keys that are tied at once before the shuffle.
TIED_KEYS = 1 << 19
#: Leading bits of a block key by which keys are shuffled; 32 more tell the blocks of one part apart.
PART_BITS = 12
#: The bits of a node that stand for it while clusters are sought.
SHORT = (1 << 48) - 1


def ngram_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct n-grams of ``width`` lower-cased words, as ascending hashes. A text
    with fewer words has them all as one n-gram; without words it has none."""
    for _, _, data, offsets in text_slices(column):
        words = Words(data, offsets)
        hashes = words.hashes(lower=True)
        first = words.first
        last = np.maximum(first[1:] - width, first[:-1])
        starts = np.arange(len(hashes))
        grams = span_hashes(hashes, starts, np.minimum(starts + width, len(hashes)))
        for a, b, end in zip(first[:-1], last, first[1:]):
            if end - a < width:
                yield span_hashes(hashes[a:end], np.array([0]), np.array([end - a])) if end > a else grams[:0]
            else:
                yield np.unique(grams[a : b + 1])


def set_id(grams: np.ndarray) -> np.int64:
    return np.int64(mix(np.sum(mix(grams), dtype=U64)[None] + U64(len(grams)))[0].view(np.int64))


def parities(grams: np.ndarray) -> bytes:
    """One bit for each of 2**k buckets, set if an odd number of n-grams falls in it; at least one bit per n-gram.

    An n-gram that two texts share changes the same bit of both, so they differ in at least as many
    n-grams as bits. Halves of the bits can be combined by exclusive or, to compare with fewer.
    """
    buckets = 1 << max(6, (len(grams) - 1).bit_length())
    counts = np.bincount((grams & U64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


class Blocks:
    """Column blocks for pairs whose similarity is at least ``percent``.

    Two texts that differ in ``d`` n-grams agree in all but ``d`` of the blocks that either of them
    uses, so each class of sizes has enough blocks for a text to use more than ``d``. The rare text
    that doesn't is cut once more with other limits, as is any equally unlucky partner.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.highs, self.plans = [1], [(0, 0)]
        while self.highs[-1] < 1 << 32:
            low = self.highs[-1] * percent / 100
            self.highs.append(max(self.highs[-1] + 1, int(self.highs[-1] * CLASS_RATIO)))
            differing = (100 - percent) * 2 * self.highs[-1] // (100 + percent)
            count = differing + 1
            while differing and count < 2 * differing + 2:
                unused = count * math.exp(-low / count)
                if count - unused - 2 * math.sqrt(unused) > differing:
                    break
                count += 1 + count // 50
            self.plans.append((differing, count))

    def keys(self, grams: np.ndarray) -> list[np.ndarray]:
        """Hashes of the document's blocks, in the class of its size and in those of larger partners."""
        size, found = len(grams), []
        low, high = np.searchsorted(self.highs, [size, 100 * size // self.percent])
        for c in range(low, high + 1):
            differing, count = self.plans[c]
            if differing:  # else only equal sets are that similar
                self._cut(grams, differing, count, np.array([c + 1], U64), found)
        return found

    def _cut(self, grams: np.ndarray, differing: int, count: int, salt: np.ndarray, found: list[np.ndarray], again: int = 3) -> None:
        limits = (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(U64)
        cuts = np.concatenate(([0], np.searchsorted(grams, limits), [len(grams)]))
        total = np.concatenate((np.zeros(1, U64), np.cumsum(mix(grams + salt), dtype=U64)))
        used = np.flatnonzero(cuts[1:] > cuts[:-1])
        found.append(mix(total[cuts[used + 1]] - total[cuts[used]] + mix(used.astype(U64) + mix(salt))))
        if len(used) <= differing and again:
            salt = mix(salt)
            self._cut(np.sort(mix(grams ^ salt)), differing, count, salt, found, again - 1)


def _first_of_each(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: where a new key begins, and the first node of each row's key."""
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    return new, node[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]


def _ties(node: np.ndarray, hub: np.ndarray) -> np.ndarray:
    return np.unique(np.stack((node, hub))[:, node != hub], axis=1)


def _packed(node: np.ndarray) -> np.ndarray:
    """The lower 48 bits of each node, as three numbers of 16 bits."""
    return node.astype("<i8").view("<u2").reshape(-1, 4)[:, :3]


def _unpacked(data: bytes) -> np.ndarray:
    parts = np.frombuffer(data, "<u2").reshape(-1, 3)
    return np.pad(parts, ((0, 0), (0, 1))).view("<i8").ravel()


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between each two of the given rows."""
    width = data.itemsize * (data.shape[1] if data.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def packed_blocks(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows of block keys (part, blocks, nodes), packed by the first bits of the keys, with 10 bytes for each.

    Most blocks stand in one text only, so they are what fills the shuffle. Texts read together tie their
    own nodes and send on one per block, so a block that very many texts share stays small there. Such
    ties are rows without ``blocks``.
    """
    def tied_rows(keys: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
        key, node = np.concatenate(keys), np.concatenate(nodes)
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        new, hub = _first_of_each(key, node)
        tied = _ties(node, hub)
        key, node = key[new], node[new]
        part = (key >> U64(64 - PART_BITS)).astype(np.int32)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        cuts = np.append(first, len(key))
        parts, blocks, packed = [part[first]], [_binary((key >> U64(32 - PART_BITS)).astype("<u4"), cuts)], [_binary(_packed(node), cuts)]
        if tied.size:
            parts.append((tied[0, :1] & ((1 << PART_BITS) - 1)).astype(np.int32))  # any will do
            blocks.append(pa.nulls(1, pa.binary()))
            packed.append(pa.array([_packed(tied.ravel()).tobytes()], pa.binary()))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(parts)), pa.concat_arrays(blocks), pa.concat_arrays(packed)], ["part", "blocks", "nodes"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(percent)
        keys, nodes, size = [], [], 0
        for batch in batches:
            for grams in ngram_sets(batch.column(0), width):
                if len(grams) and (own := blocks.keys(grams)):
                    keys += own
                    nodes.append(np.full(sum(map(len, own)), set_id(grams)))
                    size += len(nodes[-1])
                if size >= TIED_KEYS:
                    yield tied_rows(keys, nodes)
                    keys, nodes, size = [], [], 0
        if keys:
            yield tied_rows(keys, nodes)

    return docs.select("text").mapInArrow(cut, "part int, blocks binary, nodes binary")


def _sharing(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) that tie together all texts that agree in a block; they hold the ``SHORT`` bits of nodes.

    Blocks or nodes whose bits agree by chance only make a cluster larger.
    """
    def tie(rows: pa.Table) -> pa.Table:
        keys, nodes, tied = [], [], []
        for blocks, packed in zip(rows["blocks"].to_pylist(), rows["nodes"].to_pylist()):
            if blocks is None:
                tied.append(_unpacked(packed).reshape(2, -1))
            else:
                keys.append(np.frombuffer(blocks, "<u4"))
                nodes.append(_unpacked(packed))
        if keys:
            key, node = np.concatenate(keys), np.concatenate(nodes)
            order = np.lexsort((node, key))
            tied.append(_ties(node[order], _first_of_each(key[order], node[order])[1]))
        a, b = np.concatenate(tied, axis=1)
        return pa.table({"a": a, "b": b})

    return packed_blocks(docs, width, percent).groupBy("part").applyInArrow(tie, "a bigint, b bigint").distinct()


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common elements of every two sets: the incidence matrix times its transpose, by blocks of columns."""
    column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count > 1
    rank = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], rank[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - begin] = 1
        total += part @ part.T
    return total


def differing_bits(parity: list[bytes]) -> np.ndarray:
    """In how many bits every two of the given parities differ, at the length of the shortest."""
    width = min(map(len, parity))
    packed = np.stack([np.bitwise_xor.reduce(np.frombuffer(p, np.uint8).reshape(-1, width), axis=0) for p in parity])
    agreeing = np.zeros((len(parity), len(parity)), np.float32)  # less those that differ
    for begin in range(0, width, COLUMNS // 8):
        signs = np.unpackbits(packed[:, begin : begin + COLUMNS // 8], axis=1).astype(np.float32) * 2 - 1
        agreeing += signs @ signs.T
    return (8 * width - agreeing.astype(np.float64)) / 2


def _tree(node: np.ndarray, linked: np.ndarray) -> pa.Table:
    """Tie each node to the smallest that links lead to; ``node`` is ascending and ``linked`` symmetric."""
    np.fill_diagonal(linked, True)
    label = np.arange(len(node))
    while True:  # the smallest label among the neighbours, until nothing changes
        least = np.array([label[near].min() for near in linked])
        least = np.minimum(least, least[least])
        if (least == label).all():
            tied = label != np.arange(len(node))
            return pa.table({"a": node[tied], "b": node[label[tied]]})
        label = least


def _distinct_nodes(rows: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Nodes in ascending order, and one row for each."""
    node, first = np.unique(rows["node"].to_numpy(), return_index=True)
    return node, rows.take(pa.array(first))


def _possible_links(percent: int):
    """A function that ties together the rows of one task whose parities leave room for a link."""
    def run(rows: pa.Table) -> pa.Table:
        node, rows = _distinct_nodes(rows)
        sizes = rows["n"].to_numpy().astype(np.float64)
        room = (100 - percent) * (sizes[:, None] + sizes[None, :])
        return _tree(node, (100 + percent) * differing_bits(rows["parity"].to_pylist()) <= room)

    return run


def _links(percent: int):
    """A function that links the similar documents among the rows of one task by a spanning tree."""
    def run(rows: pa.Table) -> pa.Table:
        node, rows = _distinct_nodes(rows)
        sets = [np.frombuffer(x, U64) for x in rows["grams"].to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float32)
        common = overlaps(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        return _tree(node, linked)

    return run


def _with_roots(stars: DataFrame) -> DataFrame:
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _parts() -> Column:
    """Into how many parts a group of documents is split."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / TASK_DOCS, F.sum("n") / TASK_NGRAMS)).cast("int").alias("parts")


def _large(nodes: DataFrame) -> DataFrame:
    """Roots of the clusters that one task can't compare."""
    return nodes.groupBy("root").agg(_parts()).where("parts > 1").select("root", F.lit(True).alias("large"))


def _by_size(nodes: DataFrame, percent: int) -> DataFrame:
    """Split large clusters by size: similar sets are of one size class or of two that adjoin."""
    size = F.floor(F.log("n") / (math.log(100 / percent) * (1 + 1e-9))).cast("int")
    split = nodes.join(_large(nodes), "root", "left").withColumn(
        "size", F.explode(F.when(F.col("large"), F.array(size, size + 1)).otherwise(F.array(F.lit(0)))))
    return split.join(split.groupBy("root", "size").agg(_parts()), ["root", "size"])


def _tasks(nodes: DataFrame) -> GroupedData:
    """Group the documents of each (root, size) so that every two of its parts meet in one task."""
    dealt = nodes.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.groupBy("root", "size", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))


def documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): (doc_id, version, n_shingles, node, root).

    Two documents are linked if ``percent`` of the n-grams of either are common; ``root`` names the
    connected component, and ``node`` the set of n-grams. Documents without words have neither, as they
    are linked with nothing. ``version`` is a hash of the text that tells rows of one id apart.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(g), set_id(g), parities(g)) if len(g) else (0, None, None) for g in ngram_sets(batch.column(2), width)]
            sizes, nodes, parity = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(parity, pa.binary())],
                ["doc_id", "version", "n_shingles", "node", "parity"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    rows = materialise(texts.mapInArrow(measure, "doc_id bigint, version bigint, n_shingles bigint, node bigint, parity binary"))
    clusters = _with_roots(components(_sharing(docs, width, percent))).withColumnRenamed("node", "short")

    # One text stands for all with its set of n-grams.
    one = materialise(rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("parity").alias("parity")).join(
        clusters, F.col("node").bitwiseAND(F.lit(SHORT)) == F.col("short")).drop("short"))
    large = one.join(_large(one), "root").drop("large")
    possible = _tasks(_by_size(large, percent).select("root", "size", "parts", "node", "n", "parity")).applyInArrow(
        _possible_links(percent), "a bigint, b bigint")
    finer = large.drop("root").join(_with_roots(components(possible)), "node")
    one = one.join(_large(one), "root", "left_anti").unionByName(finer).drop("parity")
    wanted = materialise(_by_size(one, percent).groupBy("root", "node").agg(
        F.min("doc_id").alias("of"), F.collect_list(F.struct("size", "parts")).alias("tasks")).withColumnRenamed("node", "expected"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = list(ngram_sets(batch.column(0), width))
            same = [len(g) > 0 and set_id(g) == e for g, e in zip(grams, batch.column(1).to_pylist())]
            kept = batch.filter(pa.array(same, pa.bool_()))
            sets = pa.array([g.tobytes() for g, s in zip(grams, same) if s], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept.columns[1:], sets], ["node", "root", "tasks", "grams"])

    members = join_small(docs.select("doc_id", "text"), wanted, F.col("doc_id").eqNullSafe(F.col("of"))).select(
        "text", "expected", "root", "tasks").mapInArrow(
        gather, "node bigint, root bigint, tasks array<struct<size: int, parts: int>>, grams binary")
    links = _tasks(members.select("node", "root", "grams", F.inline("tasks"))).applyInArrow(_links(percent), "a bigint, b bigint")
    return rows.drop("parity").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))


def components_of(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document of ``docs`` (doc_id, text): (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest doc_id that links lead to, the document's own included. A null or
    empty text is linked with nothing. Repeated rows are linked with each other and returned as often
    as they occur; other columns are ignored.
    """
    found = materialise(documents(docs, width, percent))
    least = found.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return found.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def deduplicate(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) without near duplicates: one of each component stays.

    That is the one with the smallest doc_id. Documents without words all stay.
    """
    key = F.struct("doc_id", "version")
    found = materialise(documents(docs, width, percent).where("root is not null"))
    stay = found.groupBy("root").agg(F.min(key).alias("stays"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = found.join(stay, "root").groupBy("doc_id", "version").agg(
        F.max(key.eqNullSafe(F.col("stays"))).alias("stays"), F.count(F.lit(1)).alias("n")).where("not stays or n > 1")
    copies = materialise(copies.select(F.col("doc_id").alias("__id"), F.col("version").alias("__version"), F.col("stays").alias("__stays")))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__version"))
    once = join_small(docs, copies.where("__stays").drop("__stays"), same).dropDuplicates(["__id", "__version"]).select(*docs.columns)
    return join_small(docs, copies, same, "left_anti").unionByName(once)
