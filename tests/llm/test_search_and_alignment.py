"""Ranked search, token alignment and page extraction against plain loops, on texts made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from headway.llm import main_text, ranked_search, token_alignment

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _ranked(documents, queries, k):
    """Scores of all documents for all queries, straight from the formula."""
    held = [(i, Counter(_terms(t))) for i, t in documents if i is not None and _terms(t)]
    count, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(_terms(text)))
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_scoring_everything(spark):
    rng = random.Random(3)
    words = ["Élan", "élan", "Bus", "bus", "x9", "42", "zone", "Ö", "stop-time", "a_b", "漢字", *(f"w{i}" for i in range(300))]
    documents = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for i in range(700)]
    # One text in many copies, which all tie, and rows without terms or without an id.
    documents += [(i, "bus zone w1 w2 w3") for i in range(1000, 1400)] + [(2000, None), (2001, ""), (2002, " - "), (None, "bus")]
    queries = [(1, "Bus to zone w1, w2 and w3!"), (2, "Élan ö 漢字 w7"), (3, None), (4, ""), (5, "unheardof"), (None, "w9 w9")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in documents], "doc_id long, text string, rank int, query long")
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id int, text string, terms int")
    got = ranked_search.search(docs, asked, k=5)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _ranked(documents, queries, 5)


def test_search_in_blocks_of_queries_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 2)
    documents, queries = [(1, "a b"), (2, "b c c"), (3, "d")], [(i, t) for i, t in enumerate("abcde")]
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert {tuple(r) for r in ranked_search.search(docs, asked, 50).collect()} == _ranked(documents, queries, 50)
    assert ranked_search.search(docs.limit(0), asked).count() == 0
    assert ranked_search.search(docs, asked.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _aligned(rows, paths):
    """Groups by one pointer for each tokenizer and text, with the ``tokenizers`` library for the first one."""
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    pair = token_alignment.tokenizer_pair(*paths)
    a_bytes, b_bytes = pair.a_bytes.to_pylist(), pair.b_bytes.to_pylist()
    groups = []
    for _, text in rows:
        want, found = (" " + (text or "")).encode(), []
        a = first.encode(want.decode(), add_special_tokens=False).ids if text else []
        b = pair._b.encode(text) if text else []
        if b"".join(a_bytes[i] for i in a) == want == b"".join(b_bytes[i] for i in b):
            x = y = 0
            group = [[], []]
            a, b = a[::-1], b[::-1]
            while a or b:
                if x <= y and a:
                    group[0].append(a.pop())
                    x += len(a_bytes[group[0][-1]])
                else:
                    group[1].append(b.pop())
                    y += len(b_bytes[group[1][-1]])
                if x == y and group[1]:
                    found.append(group)
                    group = [[], []]
        groups.append(found)
    links = [Counter((a, b) for g in found for a in g[0] for b in g[1]) for found in groups]
    docs = Counter(pair for c in links for pair in c)
    best = {}
    for (a, _), n in docs.items():
        best[a] = max(n, best.get(a, 0))
    for (i, _), found, c in zip(rows, groups, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)
        yield (i, sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), sum(c.values()),
               hashlib.sha256(written.encode()).hexdigest() if found else "",
               sum(n for p, n in c.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in c.items()))


@pytest.mark.parametrize("most", [2_000_000, 0], ids=["broadcast", "shuffle"])
def test_alignment_equals_single_pointers(spark, vocabularies, monkeypatch, most):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", most)
    rng = random.Random(7)
    parts = ["a", "the", " ", "  ", "\n", "é", "漢", "😀", "▁", "<|endoftext|>", "<s>", "'s", "1", "23", ".", "!!", "ing", " un", "\x00", "É"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(300)]
    rows += [(900, "a" * 20_000), (901, "漢" * 3000), (902, None), (903, ""), (None, "the"), (5, "the"), (5, "the")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, pairs string")
    got = token_alignment.align(df, *vocabularies).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_aligned(rows, vocabularies), key=str)
    assert token_alignment.align(df.limit(0), *vocabularies).count() == 0


def _extracted(spark, pages, **columns):
    df = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, host string")
    rows = main_text.extract(df).collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    return [r.text for r in sorted(rows)]


def test_marked_articles(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="<p>no</p>";</script><body>
      <header>no</header><nav><ul><li><a href="/x">no</a></ul></nav><div class="ad-box">no</div><p>no
      <main><article class=post><header><h1>A &amp; B &lt;c&gt;</h1></header><p>One  <b>two<br>three</b>
      <p title="a > b">Four&nbsp;five<!-- no --><form><p>no</p></form><aside>no</aside><ul><li>six<li>seven</ul>
      <article class="comment"><p>no</p></article></article></main><footer>no</footer>"""
    assert _extracted(spark, [("http://a.example/1", page), ("http://a.example/1", page), ("", None), (None, ""), ("x", "<p>")]) == [
        "A & B <c>\nOne two three\nFour five\nsix\nseven"] * 2 + ["", "", ""]


def test_site_without_marks(spark):
    """Branches that a site repeats go, also where their tags say nothing; other sites don't matter."""
    def page(i, top):
        return (f"<html><body><div id=x{i}><p>{top}</p></div><div class=story><h2>Title {i}</h2><p>Text {i} of many.</p>"
                f"<div class=box><p>Read more here</p></div></div></body></html>")
    pages = [(f"https://u@b.example:80/{i}", page(i, f"Section {i % 2}")) for i in range(40)]
    # Copies of one page are one page of the style tree.
    pages += [("https://b.example/copy", page(0, "Section 0"))] * 60
    pages += [("https://c.example/", page(7, "Section 1"))]
    texts = _extracted(spark, pages)
    assert texts[:40] == [f"Title {i}\nText {i} of many." for i in range(40)]
    assert texts[40:100] == ["Title 0\nText 0 of many."] * 60
    assert texts[100] == "Section 1\nTitle 7\nText 7 of many.\nRead more here"
    assert main_text.extract(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
