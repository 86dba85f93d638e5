"""The audit of filter orders against a plain simulation of every order."""

import re
from collections import Counter
from itertools import permutations

from gridlytics.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented_documents():
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [plain, plain, "few words", None, "", "Ä# few", plain + " $", "LOUD " * 120, "same " * 150, plain.upper() + "é", plain]
    rows = [(i, t, ("en", "de", None, "")[i % 4], "clash") for i, t in enumerate(texts)]
    return rows + [rows[1], (None, plain, "en", None)]


def simulated(docs, labels):
    first = {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    found = Counter()
    for i, text, lang, _ in docs:
        text, part = text or "", lang or ""
        w = WORD.findall(text)
        fails = {"A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and i > first[text]}
        good = any(q == 1 for d, q, _ in labels if d == i and i is not None)
        toxic = any(t == 1 for d, _, t in labels if d == i and i is not None)
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                here = fails[f] and not gone
                found.update({(part, order, step, name): n for name, n in {
                    "kept": not gone and not here, "removed": here, "redundant": fails[f] and gone,
                    "unique_fails": fails[f] and sum(fails.values()) == 1, "good_lost": here and good, "toxic_lost": here and toxic}.items()})
                found[part, f, "shapley"] += here
                gone |= here
    return found


def test_audit_matches_simulation(spark):
    docs = invented_documents()
    labels = [(0, 1, 0), (2, 1, 1), (3, 0, 1), (3, 1, None), (7, None, None), (None, 1, 1), (10, 1, 0), (99, 1, 1)]
    rows = filter_audit.audit(spark.createDataFrame(docs, "doc_id bigint, text string, lang string, mask string"),
                              spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
    expected = simulated(docs, labels)
    assert len({(r.part, r.filter_order, r.step) for r in rows}) == len(rows) == 600 * 3
    for r in rows:
        for name in filter_audit.COUNTS:
            assert r[name] == expected[r.part, r.filter_order, r.step, name], (r, name)
        assert r.shapley == expected[r.part, r.filter_order[r.step - 1], "shapley"]


def test_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit(docs, labels).count() == 0
