"""The corpus operators against brute force, round trips and odd rows, on small made-up texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from headway.llm.byte_pair import BytePairCodec, decode_ids, encode_texts
from headway.llm.embedding_neighbours import near_duplicate_vectors
from headway.llm.near_duplicates import _joining, near_duplicates
from headway.llm.packing import pack_documents
from headway.llm.preference_format import format_preferences
from headway.llm.quality_classifier import score_quality
from headway.llm.quality_rules import apply_rules
from headway.llm.repeated_passages import remove_repeated_passages
from headway.llm.token_files import read_token_files, write_token_files
from headway.llm.toxicity import score_toxicity

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def corpus() -> list[tuple]:
    """Made-up texts: random words, near copies, a shared passage, repeats and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 200))) for _ in range(30)]
    texts += [t.replace(" ", "\n", 3) + " more" for t in texts[:6]]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts += [f"{t}\n{passage} end" for t in texts[10:14]]
    texts += [None, "", " \t\n", "one two", "one two", "ünï <|endoftext|> 漢字  x", "a" * 3000, texts[0], texts[0]]
    # A column that shares a name with a result.
    return [(i, t, None, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(corpus(), "doc_id long, text string, lang string, n_words long").repartition(3).checkpoint()


def words_of(text):
    return (text or "").encode().split()


def test_near_duplicates_match_all_pairs(documents):
    sets = {}
    for i, text, *_ in corpus():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_two_groups_of_copies_in_one_cell_get_one_link():
    shingles = np.arange(100, dtype=np.uint64).tobytes()
    cell = pa.table({"doc_id": range(40), "component": [i % 2 for i in range(40)], "shingles": [shingles] * 40})
    assert _joining(80)(cell).to_pylist() == [{"a": 0, "b": 1}]


def test_near_duplicates_join_all_edits_of_one_original(spark):
    # Made-up words: every copy replaces other places, so copies are like the original but not like each other.
    rng = random.Random(11)
    original = [f"w{i}" for i in range(300)]
    rows = [(0, " ".join(original))]
    for i in range(1, 601):
        copy = list(original)
        for place in rng.sample(range(10, 290, 10), 5):
            copy[place] = f"x{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, percent=84).collect()
    assert len(got) == 601 and {r.component_id for r in got} == {0} and [r.doc_id for r in got if r.kept] == [0]


def test_repeated_passages_match_a_scan(documents):
    first, expected = {}, {}
    for i, text, *_ in corpus():
        words, gone = words_of(text), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        expected[i] = len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]
    rows = remove_repeated_passages(documents).collect()
    assert {r.document.doc_id: (r.n_words, r.n_removed, words_of(r.text)) for r in rows} == expected
    assert all(sum(s.end - s.begin for s in r.removed) == r.n_removed for r in rows)


def test_byte_pair_codes_equal_the_library_and_decode_back(documents):
    from tokenizers import Tokenizer
    texts = [t or "" for _, t, *_ in corpus()] + ["'ll  I'd\n \n x", "a  b   c", "\x85 \x1c"]
    expected = [e.ids for e in Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in BytePairCodec(BYTES).encode(texts)] == expected
    got = {r.doc_id: r.text for r in decode_ids(encode_texts(documents, BYTES), BYTES).collect()}
    assert got == {i: t or "" for i, t, *_ in corpus()}


def test_token_files_and_packing_keep_every_token(spark, documents, tmp_path):
    from tokenizers import Tokenizer
    coded = Tokenizer.from_file(WORDS).encode_batch([t or "" for _, t, *_ in corpus()], add_special_tokens=False)
    write_token_files(documents, str(tmp_path / "tokens"), WORDS)
    start = 0
    for row, c in zip(sorted(read_token_files(spark, str(tmp_path / "tokens")).collect()), coded, strict=True):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, [*c.ids, 2])
        start += row.n_tokens
    places = {}
    for r in pack_documents(documents, WORDS, 256).collect():
        ids = np.array([*coded[r.doc_id].ids, 0][r.start:r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids.tobytes())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(n for p in places.values() for _, n in p) == sum(len(c.ids) + 1 for c in coded)
    for p in places.values():
        end = 0
        for offset, length in sorted(p):
            assert offset == end
            end += length
        assert end <= 256


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(20, 8))
    near = np.concatenate([base, base[:10] + 0.05 * rng.normal(size=(10, 8)), base[:3], base[:2] * 2])
    rows = [(i, v.tolist(), i % 2 if i < 20 else (i - 20) % 10 % 2) for i, v in enumerate(near)]
    rows += [(90, None, 1), (91, [], 1), (92, [0.0] * 8, 1), (93, [float("nan")] * 8, 1), (94, [None] * 8, 1),
             (95, near[0].tolist(), None), (96, [1.0, 2.0], 1)]
    links = {i: set() for i, *_ in rows}
    for i, a, x in rows[:len(near)]:
        for j, b, y in rows[:len(near)]:
            if i != j and x == y and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i].add(j)
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *[group[j] for j in links[i]]]) for i in links}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(df).collect()}
    assert got == {i: (len(links[i]), group[i]) for i in links}


def test_classifiers_learn_and_keep_rows(spark):
    # Made-up texts: bad ones are symbols, toxic ones hold an invented insult.
    rng = random.Random(5)
    text = lambda: " ".join(rng.choice(["river", "stone", "quiet", "lamp", "green", "walk"]) for _ in range(60))
    rows = [(i, "*** ### " * 30 if i % 4 == 0 else text() + (" grobnik" if i % 5 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 5 == 0 and i % 4 != 0)) for i, _ in rows],
                                   "doc_id long, quality int, toxic int")
    good = {r.doc_id: r.quality_score >= 0.7 for r in score_quality(docs, labels).collect()}
    toxic = {r.doc_id: r.toxicity_score >= 0.3 for r in score_toxicity(docs, labels).collect()}
    assert len(good) == len(toxic) == 202
    assert all(good[i] == (i % 4 != 0) and toxic[i] == (i % 5 == 0 and i % 4 != 0) for i, _ in rows)


def test_rules_measure_and_reject(documents):
    rows = {r.doc_id: r for r in apply_rules(documents).collect()}
    for i, text, *_ in corpus():
        words = [w.decode() for w in words_of(text)]
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + d for k, r in enumerate(runs) if runs.count(r) > 1 for d in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert not (rows[i].kept and len(words) < 50)
    assert rows[5].kept


def test_preferences_share_the_prompt(spark):
    turn = "array<struct<role:string,text:string>>"
    # Made-up chat turns.
    ask, yes, no = ("user", "Is it late?"), ("assistant", "Yes."), ("assistant", "No idea.")
    rows = [(1, [ask, yes], [ask, no]), (2, [ask], [ask]), (3, None, [ask, yes]), (4, [(None, None)], [])]
    got = {r.pair_id: r for r in format_preferences(
        spark.createDataFrame(rows, f"pair_id long, chosen {turn}, rejected {turn}")).collect()}
    one = got[1]
    assert one.prompt == "<|user|>\nIs it late?<|end|>\n" and one.n_shared == 1 and one.usable
    assert [one.chosen[m.begin:m.end] for m in one.chosen_mask] == ["Yes.<|end|>\n"]
    assert [one.rejected[m.begin:m.end] for m in one.rejected_mask] == ["No idea.<|end|>\n"]
    assert not (got[2].usable or got[3].usable or got[4].usable)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    for result in (near_duplicates(none), remove_repeated_passages(none), pack_documents(none, WORDS), apply_rules(none),
                   score_quality(none, labels), score_toxicity(none, labels), near_duplicate_vectors(vectors),
                   encode_texts(none, BYTES)):
        assert result.count() == 0
