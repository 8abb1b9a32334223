"""Byte-level BPE encoding and decoding by speculation and verification.

Each distinct word is first cut greedily into the longest known tokens.  Such a
cut equals the result of merging pairs in rank order exactly when every two
neighbouring tokens are compatible, that is, when no earlier merge would have
joined their border.  All borders are tested at once in numpy; only words with
an incompatible border are merged step by step.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from headway.llm.tables import prepare
from headway.llm.text import CodedPieces

#: How a text falls into words before merging; the pattern belongs to the vocabulary.
WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Blanks between which a space belongs to a longer run of white space.
SPACE_INSIDE = regex.compile(r"\s (?=\s|$)")
NEVER = 1 << 30


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes to and decodes from the token ids of a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self._tokens = pa.array(self.token_bytes, pa.large_binary())
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        merges: list[tuple[int, int]] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, whole = ids[a], ids[b], ids[a + b]
            merges.append((left, right))
            self.rank[whole], self.left[whole], self.right[whole] = rank, left, right
        keys = np.array([a * size + b for a, b in merges])
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order
        made = np.flatnonzero(self.rank >= 0)
        sound = np.ones(size, bool)
        sound[made] = self.compatible(self.left[made], self.right[made], self.rank[made])
        single = {self.token_bytes[i]: i for i in ids.values() if self.rank[i] < 0}
        order = [*(single[bytes([b])] for b in range(256)), *made[np.argsort(self.rank[made])].tolist()]
        self._merger = tiktoken.Encoding("merges", pat_str="(?s:.+)", special_tokens={},
                                         mergeable_ranks={self.token_bytes[i]: n for n, i in enumerate(order)})
        self._of_merger = np.array(order)
        self.whole_id = {self.token_bytes[i]: i for i in ids.values() if sound[i]}
        #: Length of the longest token that begins with four bytes, if there is one.
        self.reach: dict[bytes, int] = {}
        for token in self.whole_id:
            if len(token) > 3:
                self.reach[token[:4]] = max(len(token), self.reach.get(token[:4], 4))
        self._cache = CodedPieces(96 << 20)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when their bytes are merged together.

        Merges are undone from the last to the first on both sides of the
        border.  Two pieces face each other until one becomes part of a larger
        piece; a merge across the border that comes before that joins them.
        Of equal ranks the leftmost merge comes first.
        """
        apart = np.ones(len(a), bool)
        at, a, b = np.arange(len(a)), a.copy(), b.copy()
        a_until, b_until = np.broadcast_to(until, len(a)).copy(), np.broadcast_to(until, len(a)).copy()
        outer = a_until.copy()
        while len(at):
            key = a * len(self.rank) + b
            place = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            joined = np.where(self._keys[place] == key, self._ranks[place], NEVER)
            clash = (joined < a_until) & (joined <= b_until) & (joined < outer)
            apart[at[clash]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~clash & ((ra >= 0) | (rb >= 0))
            at, a, b, ra, rb, a_until, b_until, outer = (x[go] for x in (at, a, b, ra, rb, a_until, b_until, outer))
            on_left = ra > rb
            a_until, b_until = np.where(on_left, ra, a_until), np.where(on_left, b_until, rb)
            a, b = np.where(on_left, self.right[a], a), np.where(on_left, b, self.left[b])
        return apart

    def _longest_tokens(self, word: bytes) -> list[int]:
        out, i, n, known, reach = [], 0, len(word), self.whole_id, self.reach
        while i < n:
            j = min(n, i + reach.get(word[i:i + 4], 3))
            while (token := known.get(word[i:j])) is None:
                j -= 1
            out.append(token)
            i = j
        return out

    def merge(self, word: str) -> list[int]:
        """Merge neighbouring pairs in rank order until none is left."""
        return self._of_merger[self._merger.encode_ordinary(word)].tolist()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        cuts = [self._longest_tokens(w.encode()) for w in words]
        flat = np.fromiter((i for c in cuts for i in c), np.int64)
        of = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
        inner = np.flatnonzero(of[1:] == of[:-1])
        clash = inner[~self.compatible(flat[inner], flat[inner + 1])]
        bounds, data = np.cumsum([0, *(4 * len(c) for c in cuts)]).tolist(), flat.astype("<u4").tobytes()
        coded = [data[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in np.unique(of[clash]).tolist():
            coded[i] = np.array(self.merge(words[i]), "<u4").tobytes()
        return coded

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces of text that are not known yet."""
        self._cache.make_room()
        self._cache.update((t, i.to_bytes(4, "little")) for t, i in self.special.items())
        new = [p for p in pieces if p not in self._cache]
        split = [[p] if p.isalpha() or p[1:].isalpha() and p[0] == " " else WORD_PATTERN.findall(p) for p in new]
        words = list({w for ws in split for w in ws})
        known = dict(zip(words, self.encode_words(words), strict=True))
        self._cache.learn(new, [known[ws[0]] if len(ws) == 1 else b"".join([known[w] for w in ws]) for ws in split])

    def _pieces(self, text: str) -> list[str]:
        """Pieces that encode one by one as they do together: cut in front of single spaces."""
        if SPACE_INSIDE.search(text):
            return WORD_PATTERN.findall(text)
        head, *rest = text.split(" ")
        return [head, *[" " + r for r in rest]] if head else [" " + r for r in rest]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            parts = self.split_special.split(text) if "<" in text and self.split_special else [text]
            split.append([[p] if p in self.special else self._pieces(p) for p in parts if p])
        self._learn({p for parts in split for pieces in parts for p in pieces})
        cache = self._cache
        return [b"".join([cache[p] for pieces in parts for p in pieces]) for parts in split]

    def decode(self, coded: list[bytes]) -> list[str]:
        """The texts of ids, special tokens included; broken characters become U+FFFD."""
        tokens = self._tokens.take(pa.array(np.frombuffer(b"".join(coded), "<u4")))
        _, ends, data = tokens.buffers()
        at = np.cumsum([0, *(len(ids) // 4 for ids in coded)])
        bounds = np.frombuffer(ends, np.int64)[at].tolist() if len(tokens) else [0] * len(at)
        data = data.to_pybytes() if data else b""
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, loaded once in each Python process."""
    return BytePairCodec(path)


def encode_texts(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers in one binary).

    Null and empty texts have no ids.  Rows are neither merged nor dropped; other columns are ignored.
    """
    prepare(documents)

    def run(batches):
        for batch in batches:
            bpe = codec(vocabulary)
            texts = batch.column(1).fill_null("")
            for i in range(0, len(texts), 256):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 256), pa.array(bpe.encode(texts.slice(i, 256).to_pylist()), pa.binary())],
                    ["doc_id", "ids"])

    return documents.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(
        run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Decode the result of :func:`encode_texts`: ``doc_id``, ``n_tokens``, ``ids`` and ``text``."""
    prepare(encoded)

    def run(batches):
        for batch in batches:
            bpe = codec(vocabulary)
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                ids = part.column(1).fill_null(b"").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), part.column(1),
                     pa.array(bpe.decode(ids), pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")


def encoded_document_digests(spark, data_dir: str) -> DataFrame:
    """Token count of each document with digests of its ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = decode_ids(encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), path), path)
    return coded.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) ids_sha256", "sha2(text, 256) decoded_sha256")
