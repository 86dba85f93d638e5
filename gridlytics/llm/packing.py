"""Packing tokenised documents into fixed-length training sequences.

Documents keep their order. Every partition is a stream of token ids that is cut into windows of at
most ``length`` tokens. Dynamic programming picks the cuts: a cut may fall after a document, after a
sentence, or, within a very long sentence, anywhere at regular steps; each kind has a price in
tokens, and so has each token of padding. The best earlier cut for each position is the minimum of a
sliding window, which a monotone queue yields in constant time. Only the last window of a partition
is left partly empty, and it too is split where that saves padding.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from gridlytics.llm.words import LOWER, text_slices

#: Price, in tokens of padding, of a cut after a sentence and of one within a sentence.
SENTENCE_CUT, WORD_CUT = 8, 48
#: Within longer sentences, a cut is possible after each such number of tokens.
STEP = 128
#: Tokens whose cuts are planned together; it bounds the memory of a task.
PLANNED = 1 << 18
#: Distinct stretches of text whose ids a worker remembers.
REMEMBERED = 1 << 17
#: Bytes of text encoded together.
TOGETHER = 1 << 20

_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
_MARK = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))
_PLAIN = re.compile(rb"[a-z]+")


class Encoder:
    """Token ids of whole texts, as little-endian 32-bit integers.

    The vocabulary is lower-case and never joins stretches across white space, or a letter with a
    punctuation mark. So texts are cut there, and each distinct stretch is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size, vocabulary = self.tokenizer.get_vocab_size(), self.tokenizer.get_vocab()
        self.ends_sentence, self.ends_word = np.zeros(size, bool), np.zeros(size, bool)
        for token, i in vocabulary.items():
            self.ends_sentence[i] = bool(re.fullmatch(r"[.!?]+[\"')\]]*(</w>)?", token))
            self.ends_word[i] = token.endswith("</w>")
        self.known: dict[bytes, bytes] = {b"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, stretches: list[bytes]) -> None:
        plain = [x for x in stretches if _PLAIN.fullmatch(x) or x.decode("utf-8", "replace").isalpha()]
        for k in range(0, len(plain), 1000):  # runs of letters are one word each, so many share a call
            part = plain[k : k + 1000]
            ids = self._ids(b" ".join(part).decode("utf-8", "replace"))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(part):
                raw, begin = ids.tobytes(), 0
                for x, end in zip(part, (4 * ends).tolist()):
                    self.known[x], begin = raw[begin:end], end
        for x in stretches:
            if x not in self.known:
                self.known[x] = self._ids(x.decode("utf-8", "replace")).tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Ids of each of the texts ``data[offsets[i]:offsets[i + 1]]``."""
        lower = LOWER[data]
        letter, mark = _LETTER[lower], _MARK[lower]
        cut = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
        spaced = np.insert(lower, cut, 32)
        moved = offsets + np.searchsorted(cut, offsets)
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
            None, pa.py_buffer(moved.astype(np.int64)), pa.py_buffer(spaced)]).cast(pa.large_string())
        split = pc.ascii_split_whitespace(texts)
        stretches = split.flatten().dictionary_encode()
        distinct = stretches.dictionary.cast(pa.large_binary()).to_pylist()
        if len(self.known) > REMEMBERED:
            self.known = {b"": b""}
        if new := [x for x in distinct if x not in self.known]:
            self._learn(new)

        found = [self.known[x] for x in distinct]
        flat = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(sizes) - sizes
        index = stretches.indices.to_numpy()
        lengths = sizes[index]
        ends = np.cumsum(lengths)
        ids = flat[np.repeat(begins[index] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate(([0], ends))[np.asarray(split.offsets) - split.offsets[0].as_py()]
        texts = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        if b"<|" in data.tobytes():  # may spell a special token, which the cuts would break
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                if b"<|" in (text := data[a:b].tobytes()):
                    texts[i] = self._ids(text.decode("utf-8", "replace")).tobytes()
        return texts


_encoders: dict[str, Encoder] = {}


def plan_cuts(places: np.ndarray, prices: np.ndarray, length: int) -> list[int]:
    """Cheapest cuts that start at ``places[0]``, end at the last place and are at most ``length`` apart.

    The cost of a window is its padding plus the price of the cut at its end. ``places`` ascend in
    steps of at most ``length``.
    """
    at, price = places.tolist(), prices.tolist()
    best, came = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(at[0], 0)])  # (cost up to a cut + its place, index), ascending
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - length:
            queue.popleft()
        so_far, came[j] = queue[0]
        best[j] = so_far + length - at[j] + price[j]
        value = best[j] + at[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, and what each costs."""
    price = np.full(len(ids) + 1, -1)
    price[np.flatnonzero(ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]) + 1] = SENTENCE_CUT
    price[ends] = price[0] = 0
    natural = np.flatnonzero(price >= 0)
    for g in np.flatnonzero(np.diff(natural) > step):
        price[natural[g] + step : natural[g + 1] : step] = WORD_CUT
    places = np.flatnonzero(price >= 0)
    return places, price[places]


def _powers_of_two(start: int, end: int) -> list[int]:
    """Cuts that split a rest into windows whose lengths are powers of two, which need no padding."""
    cuts = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


class _Packer:
    def __init__(self, encoder: Encoder, length: int, end_id: int, partition: int):
        self.encoder, self.length, self.end_id = encoder, length, np.array([end_id], "<u4").tobytes()
        self.sequence = partition << 40
        self.docs: list[list] = []  # [id, tokens, tokens already packed]
        self.waiting: list[bytes] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        ids += self.end_id
        self.docs.append([doc_id, len(ids) // 4, 0])
        self.waiting.append(ids)
        self.size += len(ids) // 4

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of all full windows; the tokens of the final one wait for more unless ``last``."""
        raw = b"".join(self.waiting)
        ids = np.frombuffer(raw, "<u4")
        if not len(ids):
            return []
        ends = np.cumsum([n - done for _, n, done in self.docs])
        cuts = plan_cuts(*_places(ids, ends, self.encoder.ends_sentence, min(STEP, max(1, self.length // 8))), self.length)
        begin = cuts[-2] if len(cuts) > 1 else 0
        cuts = cuts[:-1] + _powers_of_two(begin, len(ids)) if last else cuts[:-1]
        pieces, d, at = [], 0, 0
        for cut in cuts:
            offset = 0
            while at < cut:
                doc_id, n, done = self.docs[d]
                take = min(cut - at, n - done)
                pieces.append((doc_id, done, take, raw[4 * at : 4 * (at + take)], n, self.sequence, offset))
                at, offset, self.docs[d][2] = at + take, offset + take, done + take
                d += done + take == n
            self.sequence += 1
        self.docs, self.waiting, self.size = self.docs[d:], [raw[4 * at :]], len(ids) - at
        return pieces


SCHEMA = StructType([StructField(n, BinaryType() if n == "ids" else LongType()) for n in
                     ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: ``start`` and ``length`` within its ``doc_tokens``
    tokens, the token ``ids`` (little-endian 32-bit integers), and its ``sequence_id`` and ``offset``.
    ``end_id`` closes every document, so a null or empty text has that one token. Repeated rows are
    packed as often as they occur; other columns are ignored; an empty table gives no rows. Sequence
    ids depend on the partition and the order of its rows, so a task that runs again repeats them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = Encoder(tokenizer_path)
        packer = _Packer(_encoders[tokenizer_path], length, end_id, TaskContext.get().partitionId())
        names = SCHEMA.names
        kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]

        def out(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names)

        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1), TOGETHER):
                for doc_id, ids in zip(batch.column(0)[i:j].to_pylist(), packer.encoder.encode(data, offsets)):
                    packer.add(doc_id, ids)
                    if packer.size >= PLANNED and (pieces := packer.pack(last=False)):
                        yield out(pieces)
        if pieces := packer.pack(last=True):
            yield out(pieces)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
