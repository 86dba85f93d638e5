"""Licence notices and identifier tags in documents.

One Aho-Corasick automaton finds all notice phrases in a single pass over the normalised words of a
text. Identifier tags hold expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``; a
shunting-yard parser turns them into postfix order, where ``or`` lets the reader pick the freer
licence and ``and`` binds them to the stricter one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

#: Notice phrases beyond the caller's, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "released into the public domain": "public-domain",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
#: How freely a text under a label may be used, from 0 (not at all) to 1. Others count as 0.5.
FREEDOM = {"mit": 1.0, "apache-2": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0,
           "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2,
           "cc-by-nd": 0.1, "cc-by-nc": 0.0, "all-rights-reserved": 0.0}
UNKNOWN = 0.5

TAG = re.compile(r"SPDX-License-Identifier:", re.I)
_TOKEN = re.compile(r"[()\r\n]|[A-Za-z0-9.+:-]+")
_RANK = {"or": 1, "and": 2, "with": 3}

#: Maps A-Z to a-z and every ASCII character that is no letter or digit to a space.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def identifier_label(name: str) -> str:
    """Short label of a licence identifier: ``GPL-2.0-or-later`` becomes ``gpl``."""
    name = name.lower()
    known = [label for label in FREEDOM if name == label or name.startswith(label + "-") or name.startswith((label + "+", label + "."))]
    return max(known, key=len) if known else name


def postfix(text: str, start: int = 0) -> list[str]:
    """The operands and operators of the licence expression at ``start`` in postfix order, up to the
    first error or the end of the line."""
    out: list[str] = []
    waiting: list[str] = []
    want_operand = True
    for found in _TOKEN.finditer(text, start):
        token = found[0]
        word = token.lower()
        if word in "\r\n" or want_operand != (word not in _RANK and word != ")"):
            break
        if word == "(":
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif word in _RANK:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[word]:
                out.append(waiting.pop())
            waiting.append(word)
            want_operand = True
        else:
            out.append(token)
            want_operand = False
    if want_operand and waiting and waiting[-1] in _RANK:
        waiting.pop()
    return out + [w for w in reversed(waiting) if w != "("]


def evaluate(text: str, start: int = 0) -> tuple[set[str], float | None]:
    """Labels named in the licence expression at ``start``, and how freely it lets a text be used."""
    labels: set[str] = set()
    values: list[float] = []
    for token in postfix(text, start):
        if token in _RANK or token.lower() in _RANK:
            if len(values) < 2:
                break
            right, left = values.pop(), values.pop()
            values.append({"or": max(left, right), "and": min(left, right), "with": left}[token.lower()])
        else:
            label = identifier_label(token)
            if not label.endswith("exception") and "-exception" not in label:
                labels.add(label)
            values.append(FREEDOM.get(label, UNKNOWN))
    return labels, values[-1] if values else None


def _automaton(phrases: dict[str, str], notices: dict[str, str]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in {**notices, **phrases}:
        found.add_word(f" {phrase} ", (len(phrase) + 1, phrases.get(phrase), notices.get(phrase)))
    found.make_automaton()
    return found


def scan_text(text: str, automaton) -> tuple:
    words = b" ".join(text.encode("utf-8", "replace").translate(_NORMAL).split()).decode("utf-8", "replace")
    words = f" {words} "
    starts, base, labels, freedom, spaces = [], set(), set(), [], []
    for end, (length, own, notice) in automaton.iter(words):
        if own is not None:
            spaces = spaces or [m.start() for m in re.finditer(" ", words)]
            starts.append(bisect_left(spaces, end - length + 1) - 1)
            base.add(own)
        labels.add(own or notice)
        freedom.append(FREEDOM.get(own or notice, UNKNOWN))
    if " spdx license identifier " in words:
        for tag in TAG.finditer(text):
            named, value = evaluate(text, tag.end())
            labels |= named
            freedom += [] if value is None else [value]
    n_words = words.count(" ") - 1 if len(words) > 2 else 0
    return n_words, starts, sorted(base), sorted(labels), min(freedom, default=0.0)


ADDED = [StructField("n_words", LongType()), StructField("starts", ArrayType(LongType())),
         StructField("base_labels", ArrayType(StringType())), StructField("labels", ArrayType(StringType())),
         StructField("score", DoubleType())]


def scan(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Find licence notices in ``docs`` (doc_id, text).

    ``phrases`` maps lower-case word sequences to labels. Returns, per document, its number of words
    (runs of letters, digits and non-ASCII characters), the ``starts`` in words of all places of the
    given phrases, their ``base_labels``, all ``labels`` and a ``score``: how freely its strictest
    notice lets the text be used, 0 without a notice. A null or empty text has no words and no
    notice; repeated rows are returned as often as they occur; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(phrases, NOTICES)
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]
        for batch in batches:
            rows = [scan_text(text.as_py() or "", automaton) for text in batch.column(1)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *[f.name for f in ADDED]])

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(run, StructType([ids.schema["doc_id"], *ADDED]))
