"""Training-data operators against brute-force versions and exact round trips, on small invented rows."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from gridlytics.llm import (chat_format, fingerprints, html_text, licenses, mixing, near_duplicates, packing, quality,
                            repeats, url_templates)
from gridlytics.llm.common import components
from gridlytics.llm.queries import LICENSE_PHRASES, URL_RULES, tokenizer_path

DOCS = "doc_id bigint, text string, lang string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(n, seed):
    rng = random.Random(seed)
    return [rng.choice("amber birch cedar dune elm fjord grove heath iris jade".split()) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: exact and near copies, a shared passage, nulls, blanks, repeated rows and ids."""
    base, passage = words_of(300, 1), words_of(40, 2)
    near = base[:150] + ["changed"] + base[151:]
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", " \n\t ", "one", "one", "x" * 50_000,
             "\n".join(words_of(60, 3) + passage), " ".join(passage + words_of(60, 4)), "same line here\n" * 30,
             "Über###  naïve\x1c words   and more 漢字"]
    rows = [(i, t, "en", "a" if i % 3 else None, "clash") for i, t in enumerate(texts)]
    rows += [rows[0], (1, "another text of the same id", None, "b", None), (None, " ".join(near), None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_repeats_match_every_window(docs):
    width, given = 35, [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    seen = Counter(tuple(w[i : i + width]) for _, w in given for i in range(len(w) - width + 1))
    expected = Counter()
    for doc_id, w in given:
        gone = {k for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] > 1 for k in range(i, i + width)}
        expected[doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    found = Counter((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in repeats.remove_repeats(docs).collect())
    assert found == expected


@pytest.mark.parametrize("width, percent, task_docs", [(3, 90, 1024), (5, 80, 1024), (5, 80, 1)])
def test_components_match_all_pairs(docs, width, percent, task_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_DOCS", task_docs)  # with 1, every cluster counts as large
    sets = []
    for r in docs.collect():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets.append((r.doc_id, {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(sets, group) if h == g and d is not None), default=None) for g in group}
    expected = Counter((d, len(s), least[g]) for (d, s), g in zip(sets, group))
    assert rows(near_duplicates.components_of(docs, width, percent)) == expected


def test_deduplicate_keeps_one_of_each_group(docs):
    kept = near_duplicates.deduplicate(docs)
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect())["one"] == 1
    assert sum(1 for r in kept.collect() if r.text and len(WORD.findall(r.text)) == 300) == 1
    assert sum(1 for r in kept.collect() if not (r.text or "").strip()) == 3


def test_similar_texts_always_share_a_block():
    """Pairs at the similarity bound, of many sizes, must agree in a block."""
    import numpy as np

    rng = np.random.default_rng(5)
    for percent in (80, 90):
        blocks = near_duplicates.Blocks(percent)
        for size in list(range(5, 80)) + [300, 2000]:
            common = rng.integers(0, 2**63, size, dtype=np.uint64)
            extra = int(size * (100 - percent) / percent)
            a, b = np.unique(common), np.unique(np.concatenate((common, rng.integers(0, 2**63, extra, dtype=np.uint64) * 2)))
            if extra:
                assert set(np.concatenate(blocks.keys(a)).tolist()) & set(np.concatenate(blocks.keys(b)).tolist()), (percent, size)


def test_block_keys_are_shuffled_with_ten_bytes_each(spark):
    """Made-up texts of 300 distinct words; a row for each key took 20 bytes and more."""
    texts = spark.range(40).selectExpr("concat_ws(' ', transform(sequence(1, 300), x -> concat(id, '-', x))) AS text")
    sent = near_duplicates.packed_blocks(texts, 5, 80).collect()
    keys = sum(len(r.blocks) // 4 for r in sent)
    assert keys > 40 * 60 and sum(len(r.blocks) + len(r.nodes) for r in sent) == 10 * keys


def test_texts_differ_in_no_fewer_ngrams_than_bits():
    import numpy as np

    rng = np.random.default_rng(7)
    sets = [np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in (1, 60, 65, 300)]
    sets += [np.unique(np.concatenate((s[: len(s) * 9 // 10], sets[1][:7]))) for s in sets]
    bits = near_duplicates.differing_bits([near_duplicates.parities(s) for s in sets])
    differing = np.array([[len(np.setxor1d(a, b)) for b in sets] for a in sets])
    assert (bits <= differing).all() and (np.diag(bits) == 0).all() and bits.max() > 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101 + i) for i in range(20)] + [(7, 7)]
    found = dict(rows(components(spark.createDataFrame(edges, "a bigint, b bigint"))).keys())
    assert found == {**{i: 1 for i in range(2, 41)}, **{101 + i: 100 for i in range(20)}}


def test_packing_covers_every_token_once(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path())
    expected = Counter((r.doc_id, tuple(plain.encode(r.text or "", add_special_tokens=False).ids) + (2,)) for r in docs.collect())
    pieces = sorted(packing.pack(docs, tokenizer_path(), length=64).collect(), key=lambda p: (p.sequence_id, p.offset))
    found, ids, end = Counter(), b"", {}
    for p in pieces:
        assert p.offset == end.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length and p.start == len(ids) // 4
        end[p.sequence_id] = p.offset + p.length
        ids += p.ids
        if p.start + p.length == p.doc_tokens:
            found[p.doc_id, tuple(memoryview(ids).cast("I"))] += 1
            ids = b""
    assert found == expected and max(end.values()) <= 64
    padding = sum(64 - n for n in end.values() if n & (n - 1))
    assert padding < 0.15 * sum(end.values())


def test_cheapest_cuts_match_brute_force():
    import numpy as np

    rng = random.Random(3)
    for _ in range(50):
        places = np.cumsum([0] + [rng.randint(1, 6) for _ in range(9)])
        prices = np.array([rng.randint(0, 5) for _ in places])
        def cost(cuts):
            ends = [0, *cuts]
            return sum(10 - (b - a) + prices[list(places).index(b)] for a, b in zip(ends, ends[1:]))
        best = {0: 0}
        for j in range(1, 10):
            best[j] = min(best[i] + 10 - (places[j] - places[i]) + prices[j] for i in range(j) if places[j] - places[i] <= 10)
        assert cost(packing.plan_cuts(places, prices, 10)) == best[9]


def test_quality_counts_and_limits(docs, spark):
    for r in quality.judge(docs).collect():
        text = r.text or ""
        w, seen, lines = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        grams = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        again = {k for i in range(len(w) - 4) if grams[tuple(w[i : i + 5])] > 1 for k in range(i, i + 5)}
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w)) and not (r.base_failed and r.kept)
    clean = [(i, " ".join(words_of(50, i)), "en", "a", None) for i in range(300)]
    junk = [(1000 + i, "### ".join(words_of(50, i)), "en", "a", None) for i in range(20)]
    kept = {r.doc_id for r in quality.judge(spark.createDataFrame(clean + junk, DOCS)).where("kept").collect()}
    assert kept == set(range(300))


def test_unusual_repetition_is_rejected(spark):
    clean = [(i, "\n".join(" ".join(words_of(12, 100 * i + k)) for k in range(20)), "en", "a", None) for i in range(300)]
    wording, lines = words_of(200, 7), [" ".join(words_of(12, 9000 + k)) for k in range(20)]
    odd = [(1000, " ".join(wording + wording[:19]), "en", "a", None), (1001, "\n".join(lines[:10] + ["a b c"] * 8), "en", "a", None)]
    found = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(spark.createDataFrame(clean + odd, DOCS)).collect()}
    assert found[1000] == found[1001] == (False, False) and all(found[i][1] for i in range(300))


def test_mixing_keeps_every_row_and_meets_weights(docs, spark):
    mixed = mixing.mix(docs)
    assert rows(mixed.where("pass = 1").select(*docs.columns)) == rows(docs)
    many = [(i, " ".join(words_of(20, i)), "en", "big" if i % 10 else "small", None) for i in range(3000)]
    table = spark.createDataFrame(many, DOCS)
    share = {r.source: (r.n / r.total, r.weight) for r in mixing.mix(table, max_passes=4.0).groupBy("source").agg(
        F.count("*").alias("n"), F.first("weight").alias("weight")).join(
        mixing.mix(table, max_passes=4.0).agg(F.count("*").alias("total"))).collect()}
    assert share["small"][0] > 0.15 and all(abs(n - w) < 0.02 for n, w in share.values())


def test_weights_are_powers_of_the_shares(spark):
    sizes = {"a": 900, "b": 90, "c": 10}
    table = spark.createDataFrame([(i, None, "en", s, None) for i, s in enumerate(x for x, n in sizes.items() for _ in range(n))], DOCS)
    for evenness, limit in ((0.5, 100.0), (0.5, 2.0), (0.0, 2.0)):
        weight = {r.source: r.weight for r in mixing.passes(table, evenness, limit).select("source", "weight").distinct().collect()}
        power = math.log(weight["b"] / weight["a"]) / math.log(0.1)
        total = sum(n**power for n in sizes.values())
        assert all(abs(weight[s] - n**power / total) < 1e-9 for s, n in sizes.items())
        times = {s: weight[s] / weight["a"] * 900 / n for s, n in sizes.items()}
        entropy = lambda shares: -sum(x / sum(shares) * math.log(x / sum(shares)) for x in shares)
        target = entropy(sizes.values()) + evenness * (math.log(3) - entropy(sizes.values()))
        assert max(times.values()) < limit + 1e-6 and (abs(entropy(weight.values()) - target) < 1e-3 or max(times.values()) > limit - 1e-6)


def test_labelled_urls_reject_a_template(spark):
    pages = spark.createDataFrame([(i, f"http://x.example/{'bad' if i % 2 else 'good'}/{i}") for i in range(80)], "page_id int, url string")
    known = spark.createDataFrame([(f"http://x.example/{'bad' if i % 2 else 'good'}/k{i}", i % 2) for i in range(800)], "url string, blocked int")
    verdicts = {r.page_id: r.verdict for r in url_templates.judge(pages, {}, known).collect()}
    assert verdicts == {i: "block" if i % 2 else "allow" for i in range(80)}
    assert {r.verdict for r in url_templates.judge(pages, {}).collect()} == {"allow"}


def test_long_broken_texts_take_seconds():
    automaton = licenses._automaton(LICENSE_PHRASES, licenses.NOTICES)
    began = time.process_time()
    n_words, starts, *_ = licenses.scan_text("cc by nc " * 300_000, automaton)
    assert (n_words, len(starts), starts[:2], starts[-1]) == (900_000, 300_000, [0, 3], 899_997)
    for piece in ("<a ", "<svg>", "<form>", "<!-- x "):
        html_text.parse("<p>text</p>" + piece * 50_000)
    assert time.process_time() - began < 60


def test_a_form_around_the_page_keeps_its_article():
    article = "".join(f"<p>Sentence number {i} of the article tells a little more about it.</p>" for i in range(9))
    page = f"<html><head><script>{'x' * 9000}</script></head><body><form action='/'><h1>The title of the page</h1>{article}</form></body></html>"
    assert html_text.main_text(page).count("Sentence") == 9
    fields = "<p>Tell us what you think about our shop in a few words.</p>" * 3
    assert "shop" not in html_text.main_text(f"<body><article>{article}</article><form><h1>Write to us</h1>{fields}</form></body>")


def test_chat_round_trip_and_fold(spark):
    texts = ["</s>[INST] ok [/INST]", "a <|end|>\n b", "<\\|turn|> \\\\ <", "", None, "<<|", "\\"]  # made-up control strings
    log = [(c, i, "message", i, role, t) for c in (1, 2) for i, (role, t) in enumerate(zip(["user", "assistant"] * 4, texts))]
    log += [(3, 1, "message", 1, "user", "hi"), (3, 2, "message", 2, "assistant", "wrong"), (3, 4, "delta", 2, None, " two"),
            (3, 3, "regenerate", 2, None, "one"), (3, 5, "edit", 1, None, "hello"), (4, 1, "message", 1, None, "x"), (4, 1, "message", 1, None, "x")]
    folded = chat_format.fold(spark.createDataFrame(log, "conv_id bigint, seq bigint, kind string, message bigint, role string, text string"))
    turns = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in folded.collect()}
    assert turns[3] == [("user", "hello"), ("assistant", "one two")] and turns[4] == [("", "x")] * 2
    rendered = chat_format.render(folded)
    for r in rendered.withColumn("read", chat_format.parse(F.col("formatted"))).collect():
        assert [(t.role, t.text) for t in r["read"]] == turns[r.conv_id]
    for r in chat_format.digests(rendered).collect():
        learned = "".join(t for role, t in turns[r.conv_id] if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_fingerprints_estimate_weighted_similarity(spark):
    a = words_of(600, 1)
    pairs = [(i, " ".join(a), " ".join(a[: 600 - 60 * i] + words_of(60 * i, 50 + i))) for i in range(11)] + [(20, "", None), (21, "x", "")]
    found = fingerprints.fingerprints(spark.createDataFrame(pairs, "k int, a string, b string"), ["k"], ["a", "b"])
    found = {r.k: r.near for r in found.withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).collect()}
    for k, x, y in pairs[:11]:
        p, q = Counter(x.split()), Counter(y.split())
        assert abs(found[k] - sum((p & q).values()) / sum((p | q).values())) < 0.2
    assert found[0] == 1 and found[20] == 1 and found[21] == 0


def test_fingerprints_weigh_frequent_words(spark):
    few = lambda name: [f"{name}{i}" for i in range(60)]
    pairs = [(1, ["hot"] * 1000 + few("a"), ["hot"] * 1000 + few("b")), (2, ["hot"] * 1000 + few("a"), ["warm"] * 1000 + few("a"))]
    table = spark.createDataFrame([(k, " ".join(x), " ".join(y)) for k, x, y in pairs], "k int, a string, b string")
    found = fingerprints.fingerprints(table, ["k"], ["a", "b"]).withColumn("near", fingerprints.likeness(F.col("a"), F.col("b")))
    near = {r.k: r.near for r in found.collect()}
    assert abs(near[1] - 1000 / 1120) < 0.15 and abs(near[2] - 60 / 2060) < 0.15


def test_fingerprints_ignore_white_space_around_a_text(spark):
    texts = ["a b", " a\tb \n", "", None, "  "]
    found = fingerprints.fingerprints(spark.createDataFrame(list(enumerate(texts)), "k int, a string"), ["k"], ["a"]).orderBy("k").collect()
    assert found[0].a == found[1].a and len(found[0].a) == fingerprints.MARKS * fingerprints.DIGITS
    assert [r.a for r in found[2:]] == ["", "", ""]


def test_license_places_and_expressions(docs, spark):
    text = "Licensed UNDER the-MIT license; under the mit license.\nSPDX-License-Identifier: GPL-2.0 OR (MIT AND cc-by-4.0)"
    found = {r.doc_id: r for r in licenses.scan(docs.limit(0).unionByName(spark.createDataFrame(
        [(1, text, None, None, None), (2, None, None, None, None), (3, "cc by nc cc by nc", None, None, None)], DOCS)), LICENSE_PHRASES).collect()}
    assert (found[1].starts, found[1].base_labels, found[1].labels) == ([1, 5], ["mit"], ["cc-by", "gpl", "mit"])
    assert (found[2].n_words, found[2].starts, found[2].score) == (0, [], 0.0) and found[3].starts == [0, 3]
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0 AND MIT") == ({"gpl", "mit"}, 0.3)
    assert licenses.evaluate("(((") == (set(), None) and licenses.postfix("a OR b AND c") == ["a", "b", "c", "and", "or"]


def test_long_license_expressions_are_read_to_the_end(spark):
    long = "SPDX-License-Identifier: " + " AND ".join(["MIT"] * 100 + ["AGPL-3.0-only"])
    texts = [long, "SPDX-License-Identifier: MIT */ SPDX-License-Identifier: GPL-2.0\nAND ISC"]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), LICENSE_PHRASES)
    assert {r.doc_id: (r.labels, r.score) for r in found.collect()} == {0: (["agpl", "mit"], 0.2), 1: (["gpl", "mit"], 0.3)}


def test_url_rules_and_templates(spark):
    urls = ["http://A.Net/x", "https://example.net/en/1", "http://sub.example.com/de/9?x=/", "http://x.org/fr/", "http://x.org/french",
            "http://net", "nothing", None, "http://h.example.com/en/3#a?b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge(pages, URL_RULES).collect()}
    assert found[0] == ("a.net", "/x", "net/", "block") and found[1] == ("example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("sub.example.com", "/de/9", "example.com/de/", "block") and found[3][2:] == ("org/fr/", "allow")
    assert found[4][2] is None and found[5] == ("net", "", None, found[5][3]) and found[6][:3] == found[7][:3] == ("", "", None)
    many = [(i, f"http://shop.example.com/{'sale' if i % 2 else 'news'}/{i}/item{i}") for i in range(400)]
    rules = {f"shop.example.com/sale/{i}": "block" for i in (1, 3, 5)} | {"shop.example.com/news/": "allow"}
    verdicts = url_templates.judge(spark.createDataFrame(many, "page_id int, url string"), rules)
    assert {(r.template.split("/")[1], r.verdict) for r in verdicts.where("rule is null").collect()} == {("sale", "block")}


def test_small_sections_of_large_hosts_are_judged_apart(spark):
    sections = ["en"] * 4000 + ["de"] * 60 + ["fr"] * 60
    urls = [(i, f"http://www.example.com/{s}/{i}") for i, s in enumerate(sections)]
    rules = {"www.example.com/de/": "block", "www.example.com/en/": "allow"}
    verdicts = url_templates.judge(spark.createDataFrame(urls, "page_id int, url string"), rules)
    assert {r.verdict for r in verdicts.where("path like '/fr/%'").collect()} == {"allow"}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><div id="cookie-notice">We use cookies.</div>
<div class="content"><h1>A &amp; B</h1><p>First <b>bold</b>
text&nbsp;here.<p>Second<br>line.<div class="ad">Buy now!</div><script>var a="</p>";</script><p>Third one is the last paragraph.</p></div>
<form><label>Name</label></form><section class="comments"><article><p>Nice post, thank you very much.</p></article></section>
<aside>Related</aside><footer>&copy; me</footer></body></html>"""


def test_page_text(spark):
    assert html_text.main_text(PAGE) == "A & B\nFirst bold text here.\nSecond line.\nThird one is the last paragraph."
    odd = [None, "", "<", "<p", "plain text, no markup.", "<div " + "a='" * 2000, "<!-- open", "<script>never closed", "<p>" * 5000 + "deep text."]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate(odd)], "page_id int, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert len(found) == len(odd) and found[0] == found[1] == found[6] == found[7] == "" and found[4] == odd[4]


@pytest.mark.parametrize("wrapper", ['class="site has-sidebar"', 'id="page" class="header-fixed"'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_layout_names_around_the_article(wrapper, tag):
    told = [f"Paragraph {i} tells a part of the story, and it goes on for long enough to be read as running text." for i in range(4)]
    page = f"""<body><div {wrapper}><div class="menu"><a href=/>Home</a></div><{tag}>{"".join(f"<p>{t}</p>" for t in told)}</{tag}>
<div class="sidebar"><p>Popular stories of the week.</p></div><div class="comments"><article><p>{told[0]}</p></article></div></div></body>"""
    assert html_text.main_text(page) == "\n".join(told)


@pytest.mark.parametrize("run", [
    repeats.remove_repeats, near_duplicates.components_of, near_duplicates.deduplicate, quality.judge, mixing.mix,
    lambda d: packing.pack(d, tokenizer_path()), lambda d: licenses.scan(d, LICENSE_PHRASES),
    lambda d: fingerprints.fingerprints(d, ["doc_id"], ["text"]),
    lambda d: url_templates.judge(d.selectExpr("doc_id page_id", "text url"), URL_RULES),
    lambda d: html_text.extract(d.selectExpr("doc_id page_id", "lang url", "text html"))])
def test_empty_tables(docs, run):
    assert run(docs.limit(0)).count() == 0
