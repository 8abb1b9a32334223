"""Packing improves from generation to generation, and token files give single documents."""

import os

import numpy as np
import pytest

from headway.llm import packing
from headway.llm.packing import pack_pieces
from headway.llm.token_files import read_token_files, write_token_files


def test_children_improve_the_packing(monkeypatch):
    lengths = np.random.default_rng(2).integers(300, 1100, 2000)
    least = -(-int(lengths.sum()) // 2048)
    later = packing.evolve(lengths, 2048, [], 7)
    monkeypatch.setattr(packing, "CHILDREN", 0)
    first = packing.evolve(lengths, 2048, [], 7)
    assert np.bincount(later, weights=lengths).max() <= 2048
    assert least <= later.max() + 1 < first.max() + 1
    assert later.max() + 1 <= 1.03 * least


def test_short_pieces_take_the_fewest_sequences(spark):
    # Lengths of which many are small, as documents are.
    lengths = (np.random.default_rng(4).pareto(1.2, 6000) * 60 + 1).astype(int).clip(1, 2048).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECE)
    used = {r.sequence_id for r in pack_pieces(pieces, 2048).collect()}
    assert len(used) <= -(-sum(lengths) // 2048) + 1


@pytest.mark.parametrize("asked", [[3, 1500], [], [99999]])
def test_single_documents_from_token_files(spark, tmp_path, asked):
    documents = spark.createDataFrame([(i, f"word {i} " * (i % 9)) for i in range(2000)], "doc_id long, text string")
    path = str(tmp_path / "tokens")
    write_token_files(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    everything = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    assert len(everything) == 2000
    assert read_token_files(spark, path, asked).collect() == [everything[i] for i in asked if i in everything]
