"""Encoding piece by piece gives the ids that the tokenizers library gives for whole texts."""

import os
import random

import numpy as np
import pyarrow as pa

from headway.llm.encoding import encoder

#: Made up for the test: letters, marks that combine with them, quotes, blanks and special tokens.
PARTS = [*"abcSTJd'''’.,!?-1239 \n\t_*<|>~{", "'s", "'ll", "̌", "̸", "é", "É", "İ", "ß", "½", "中", " ", " ",
         "\x01", "\x1c", "\x85", "<|endoftext|>", "😀", *map(chr, range(0xA1, 0x260, 7)), "ſ", "ǅ", "Σ", "ΑΣ"]


def test_pieces_encode_like_whole_texts():
    rng = random.Random(3)
    texts = ["", "don't stop.", *["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(5000)]]
    coder = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = coder._tokenizer.encode_batch(texts, add_special_tokens=False)
    assert coder.encode(pa.array([*texts, None])) == [*[np.array(w.ids, "<u4").tobytes() for w in whole], b""]
    assert coder.encode(pa.array([None, "", "don't stop."])) == [b"", b"", np.array(whole[1].ids, "<u4").tobytes()]
