"""Single stages of the corpus pipeline on small made-up tables."""

import random

import corpus_pipeline


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeinorst") for _ in range(6)) for _ in range(words))


def test_repeated_ids_are_judged_row_by_row(spark):
    # Made-up texts: id 2 has a copy of id 1 and a text of its own, id 3 stands there three times.
    one, two, three, shared = prose(1), prose(2), prose(3), prose(4, 60)
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (3, three), (None, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (2, two), (3, three), (None, two)], key=str)

    rows = [(1, f"{one} {shared}"), (2, f"{shared} {two}"), (2, three)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = {(r.doc_id, " ".join(r.text.split())) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert left == {(1, f"{one} {shared}"), (2, two), (2, three)}


def test_documents_stay_when_no_label_is_usable(spark, tmp_path):
    # Document 5 is held out of training, document 1 has no label and document 2 no words.
    docs = spark.createDataFrame([(1, prose(1)), (2, " \n"), (5, prose(3))], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1), (5, 1)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == sorted([1, 2, 5])
