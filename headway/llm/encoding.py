"""Token ids of whole texts from a word-level BPE vocabulary file.

The vocabulary drops white space and joins neither text across it nor a letter
with punctuation other than an apostrophe.  Texts are cut there, each distinct
piece is encoded once per Python process, and texts are put together from the
results.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from headway.llm.byte_pair import byte_letters
from headway.llm.text import CodedPieces, text_blocks, word_bounds

#: 1 for ASCII letters and 2 for ASCII punctuation and digits; texts are cut where one follows the other.
#: Apostrophes, controls and all other characters stay with what is around them.
KIND = np.array([(c := chr(b)).isascii() and (1 if c.isalpha() else 2 if c.isprintable() and c not in " '" else 0)
                 for b in range(256)], np.uint8)

#: How a piece falls into words before merging; the pattern belongs to the vocabulary.
WORD_PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+""")
#: Stands for the end of a word, which the vocabulary writes as a suffix.
END, SUFFIX = "\x01", "</w>"
#: Characters that need the vocabulary's own normaliser, and white space that is no border of pieces.
UNUSUAL = re.compile("[\x01\x1c-\x1f\x85\xa0\u0130\u0250-\U0010ffff]")


class WordEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary that treats white space only as a border."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        letters, ids = byte_letters(), model["vocab"]
        merged = [a + b for a, b in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
        # Single bytes come first and join the end of their word before anything else merges.
        order = [*letters, *(c + SUFFIX for c in letters), *merged]
        ranks = {bytes(letters[c] for c in t.removesuffix(SUFFIX)) + END.encode() * t.endswith(SUFFIX): i
                 for i, t in enumerate(order)}
        self._merger = tiktoken.Encoding("words", pat_str=f"[^ {END}]+{END}| ", mergeable_ranks=ranks, special_tokens={})
        self._ids, self._space = np.array([ids[t] for t in order], "<u4"), ranks[b" "]
        self._cache = CodedPieces()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces without white space, all merged in one call."""
        words = WORD_PATTERN.sub(rf"\g<0>{END}", " ".join([*pieces, ""]).lower())
        merged = self._merger.encode_to_numpy(words, disallowed_special=())
        ends = np.flatnonzero(merged == self._space)
        # The spaces between pieces are cut out with the bounds.
        bounds, data = (4 * ends).tolist(), self._ids[merged].tobytes()
        return [data[a:b] for a, b in zip([0, *(b + 4 for b in bounds)], bounds)]

    def _learn(self, new: list[bytes]) -> None:
        texts = [p.decode() for p in new]
        unusual = [UNUSUAL.search(t) is not None or "<|" in t for t in texts]
        plain = [i for i, u in enumerate(unusual) if not u]
        self._cache.learn([new[i] for i in plain], self.encode_pieces([texts[i] for i in plain]))
        rest = [i for i, u in enumerate(unusual) if u]
        coded = self._tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)
        self._cache.learn([new[i] for i in rest], [np.array(c.ids, "<u4").tobytes() for c in coded])

    def _codes(self, distinct: pa.Array) -> list[bytes]:
        """Ids of distinct pieces, from memory where they are known."""
        if not len(distinct):
            return []
        _, ends, data = distinct.buffers()
        ends, data = np.frombuffer(ends, np.int64)[:len(distinct) + 1].tolist(), data.to_pybytes()
        pieces = [data[a:b].strip() for a, b in zip(ends, ends[1:])]
        self._cache.make_room()
        codes = list(map(self._cache.get, pieces))
        new = [i for i, c in enumerate(codes) if c is None]
        self._learn(list(dict.fromkeys(pieces[i] for i in new)))
        for i in new:
            codes[i] = self._cache[pieces[i]]
        return codes

    def encode(self, column: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        out = []
        for _, _, data, offsets in text_blocks(column):
            starts = _piece_starts(data, offsets)
            # A piece takes along the white space behind it, so the text itself holds all pieces in a row.
            pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [
                None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
            codes = self._codes(pieces.dictionary)
            sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
            piece = pieces.indices.to_numpy()
            length = sizes[piece]
            ends = np.cumsum(length)
            at = np.repeat((np.cumsum(sizes) - sizes)[piece] - ends + length, length) + np.arange(length.sum())
            ids = np.frombuffer(b"".join(codes), "<u4")[at].tobytes()
            bounds = (4 * np.append(0, ends)[np.searchsorted(starts, offsets)]).tolist()
            out += [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        return out


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at words, and inside them between letters and punctuation."""
    kind = KIND[data]
    inside = np.flatnonzero((kind[1:] ^ kind[:-1]) == 3) + 1
    # Special tokens are punctuation and letters, so texts that may hold some are cut at white space only.
    special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    if len(special):
        whole = np.zeros(len(offsets), bool)
        whole[np.searchsorted(offsets, special, "right") - 1] = True
        inside = inside[~whole[np.searchsorted(offsets, inside, "right") - 1]]
    begins = np.zeros(len(data), bool)
    begins[inside] = True
    begins[word_bounds(data, offsets)[0]] = True
    return np.flatnonzero(begins)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    return WordEncoder(path)
