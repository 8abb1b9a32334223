"""Aligns the tokens that two tokenizers cut from the same texts, and counts which ids stand for each other.

One vocabulary is byte-level BPE (a ``tokenizers`` file), the other a
``sentencepiece`` model with byte fallback.  Both see each text behind a space.
Where a token of both ends at the same byte, the text is cut; the tokens between
two cuts form a group, and every pair of them across the vocabularies is a link.

All texts of a batch are merged in lockstep: one pair of pointers for each text
moves over its two lists of token ends, all in the same numpy step, and texts
that are done leave the arrays.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.byte_pair import WORD_PATTERN, byte_letters
from headway.llm.tables import cut, prepare
from headway.llm.text import text_blocks
from headway.session import new_scratch_dir

#: Token pairs of one group that are listed one by one.
LISTED_PAIRS = 1 << 12
#: Most id pairs whose counts are sent to every executor; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000


class TokenizerPair:
    """Both tokenizers, with the bytes and the printed id of every token."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken
        with open(byte_level_path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        self._a = tiktoken.Encoding("pair", pat_str=WORD_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a_bytes = pa.array([t for t, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.large_binary())
        self.b_bytes = pa.array([
            bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i)
            else self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(self._b.get_piece_size())],
            pa.large_binary())
        self.sizes = len(self.a_bytes), len(self.b_bytes)
        self.a_sizes, self.b_sizes = (pc.binary_length(t).to_numpy() for t in (self.a_bytes, self.b_bytes))
        # Ids as they are written for a group: a comma follows, or what ends the group's list.
        self.printed = pa.array([f"{i}{end}" for n, ends in zip(self.sizes, (",|", ",;")) for end in ends for i in range(n)],
                                pa.large_binary())

    def encode(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, all ids and where each text's begin (with an end mark)."""
        a = [self._a.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]
        b = [np.array(ids, np.uint32) for i in range(0, len(texts), 64) for ids in self._b.encode(texts[i:i + 64], num_threads=1)]
        return tuple((np.concatenate([np.empty(0, np.uint32), *lists]).astype(np.int64),
                      np.cumsum([0, *map(len, lists)])) for lists in (a, b))


@lru_cache(maxsize=2)
def tokenizer_pair(byte_level_path: str, pieces_path: str) -> TokenizerPair:
    """The tokenizers of two vocabulary files, loaded once in each Python process."""
    return TokenizerPair(byte_level_path, pieces_path)


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and where each ends."""
    taken = table.take(pa.array(ids))
    _, ends, data = taken.buffers()
    ends = np.frombuffer(ends, np.int64)[:len(ids) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), ends


def lockstep_cuts(a_ends: np.ndarray, a_heads: np.ndarray, b_ends: np.ndarray, b_heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups end in the lists of ``a`` and ``b`` tokens, for all texts together.

    ``a_ends`` and ``b_ends`` are the tokens' last bytes, and a text's tokens start at its
    place in ``a_heads`` and ``b_heads``.  The last tokens of a text end at the same byte.
    """
    a, b, last = a_heads[:-1].copy(), b_heads[:-1].copy(), a_heads[1:]
    a, b, last = (x[a_heads[1:] > a_heads[:-1]] for x in (a, b, last))
    a_cuts, b_cuts = [], []
    while len(a):
        left, right = a_ends[a], b_ends[b]
        a = a + (left <= right)
        b = b + (right <= left)
        cut_here = left == right
        a_cuts.append(a[cut_here])
        b_cuts.append(b[cut_here])
        going = a < last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    nothing = np.empty(0, np.int64)
    # Both lists ascend from group to group, so sorting them apart keeps them paired.
    return np.sort(np.concatenate([nothing, *a_cuts])), np.sort(np.concatenate([nothing, *b_cuts]))


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Consecutive numbers from each start."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def linked_pairs(a_ids, b_ids, a_cuts, b_cuts, doc, pair_size: int, b_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked id pairs of every text, with the number of links of each.

    ``doc`` is each group's text; a pair is coded as ``(text * a_size + a) * b_size + b``.
    """
    a_from, b_from = np.concatenate([[0], a_cuts[:-1]]), np.concatenate([[0], b_cuts[:-1]])
    n_a, n_b = a_cuts - a_from, b_cuts - b_from
    short = n_a * n_b <= LISTED_PAIRS
    # Each A token of a group meets all its B tokens.
    group = np.repeat(np.flatnonzero(short), n_a[short])
    a_at = _spread(a_from[short], n_a[short])
    meets = n_b[group]
    keys, counts = np.unique(np.repeat(doc[group] * pair_size + a_ids[a_at] * b_size, meets)
                             + b_ids[_spread(b_from[group], meets)], return_counts=True)
    if short.all():
        return keys, counts
    keys, counts = [keys], [counts]
    for g in np.flatnonzero(~short):
        # A long group repeats few ids, so these are counted before they meet.
        (x, m), (y, n) = (np.unique(ids[start:end], return_counts=True) for ids, start, end in
                          ((a_ids, a_from[g], a_cuts[g]), (b_ids, b_from[g], b_cuts[g])))
        keys.append((doc[g] * pair_size + x[:, None] * b_size + y).ravel())
        counts.append((m[:, None] * n).ravel())
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new], np.add.reduceat(counts, new)


def _align(texts: list[str], tokenizers: TokenizerPair) -> dict[str, pa.Array]:
    """All results of a block of texts but those that need counts over the whole corpus."""
    (a_ids, a_heads), (b_ids, b_heads) = tokenizers.encode(texts)
    (a_data, a_ends), (b_data, b_ends) = _joined(tokenizers.a_bytes, a_ids), _joined(tokenizers.b_bytes, b_ids)
    kept = np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        want = b" " + text.encode()
        kept[i] = (text != "" and a_data[a_ends[a_heads[i]]:a_ends[a_heads[i + 1]]].tobytes() == want
                   and b_data[b_ends[b_heads[i]]:b_ends[b_heads[i + 1]]].tobytes() == want)
    n_a, n_b = np.where(kept, np.diff(a_heads), 0), np.where(kept, np.diff(b_heads), 0)
    # Of the texts kept, both lists of tokens hold the same bytes, so ends can be counted through all texts.
    a_ids, b_ids = a_ids[np.repeat(kept, np.diff(a_heads))], b_ids[np.repeat(kept, np.diff(b_heads))]
    a_heads, b_heads = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
    a_cuts, b_cuts = lockstep_cuts(np.cumsum(tokenizers.a_sizes[a_ids]), a_heads, np.cumsum(tokenizers.b_sizes[b_ids]), b_heads)
    group_heads = np.searchsorted(a_cuts, a_heads, "right")
    group_heads[0] = 0
    n_groups = np.diff(group_heads)
    doc = np.repeat(np.arange(len(texts)), n_groups)
    a_size, b_size = tokenizers.sizes
    keys, counts = linked_pairs(a_ids, b_ids, a_cuts, b_cuts, doc, a_size * b_size, b_size)
    pair_heads = np.searchsorted(keys, np.arange(len(texts) + 1) * a_size * b_size)
    per_group = np.diff(a_cuts, prepend=0) * np.diff(b_cuts, prepend=0)
    linked = np.concatenate([[0], np.cumsum(per_group)])[group_heads]
    return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "n_links": pa.array(np.diff(linked)),
            "groups_sha256": pa.array(_digests(a_ids, b_ids, a_cuts, b_cuts, a_heads + b_heads, tokenizers)),
            "pairs": pa.ListArray.from_arrays(pa.array(pair_heads, pa.int32()), pa.array(keys % (a_size * b_size))),
            "links": pa.ListArray.from_arrays(pa.array(pair_heads, pa.int32()), pa.array(counts))}


def _digests(a_ids, b_ids, a_cuts, b_cuts, heads, tokenizers: TokenizerPair) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``; empty without tokens."""
    a_size, b_size = tokenizers.sizes
    a_last, b_last = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
    a_last[a_cuts - 1] = b_last[b_cuts - 1] = True
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    # A token comes after all tokens of its own list before it and those of the other list in groups before it.
    order[np.arange(len(a_ids)) + np.repeat(np.concatenate([[0], b_cuts])[:-1], np.diff(a_cuts, prepend=0))] = a_ids + a_last * a_size
    order[np.arange(len(b_ids)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = 2 * a_size + b_ids + b_last * b_size
    data, ends = _joined(tokenizers.printed, order)
    return [hashlib.sha256(data[ends[i]:ends[j] - 1]).hexdigest() if j > i else "" for i, j in zip(heads, heads[1:])]


def aligned_texts(documents: DataFrame, byte_level_path: str, pieces_path: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Tokens, groups and links of each text by themselves.

    ``pairs`` are the distinct linked id pairs, coded as the first id times the
    second vocabulary's size plus the second id, and ``links`` how often each occurs.
    """
    prepare(documents)

    def run(batches):
        for batch in batches:
            # Texts of like length are merged together, so that few steps serve only the longest ones.
            batch = batch.take(pc.sort_indices(pc.binary_length(batch.column(1))))
            for first, last, _, _ in text_blocks(batch.column(1)):
                part = batch.slice(first, last - first)
                found = _align(part.column(1).fill_null("").to_pylist(), tokenizer_pair(byte_level_path, pieces_path))
                yield pa.RecordBatch.from_arrays([part.column(0), *found.values()], ["doc_id", *found])

    return documents.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "pairs array<long>, links array<long>")


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """In how many documents each id ``pair`` is linked (``docs``), and whether no pair of its first id is in more (``best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.expr(f"pair div {b_size}")))
    return counts.withColumn("best", F.col("docs") == most)


def align(documents: DataFrame, byte_level_path: str, pieces_path: str, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Align two tokenizers on every text and weigh its links by how common they are in the corpus.

    Returns for each row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of
    groups and of links, ``groups_sha256``, ``n_best`` (links whose id pair is the one
    that most documents share among all pairs of its first id, ties included) and
    ``count_sum`` (for each link, the documents that hold its pair).

    A text that is null or empty, or whose bytes a tokenizer doesn't give back, has
    no tokens: all numbers are 0 and the digest is empty.  Repeated rows and null
    ids stay and count as documents of their own; other columns are ignored.
    """
    spark = documents.sparkSession
    b_size = tokenizer_pair(byte_level_path, pieces_path).sizes[1]
    table = new_scratch_dir(spark, "aligned-texts")
    (aligned_texts(documents, byte_level_path, pieces_path, id_column, text_column)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(table))
    aligned = spark.read.parquet(table)
    counts = cut(pair_counts(aligned, b_size))
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    weighed = (aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("link"))
               .select("row", F.col("link.pairs").alias("pair"), F.col("link.links").alias("links")).join(counts, "pair")
               .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                   F.sum(F.col("links") * F.col("docs")).alias("count_sum")))
    return (aligned.drop("pairs", "links").join(weighed, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align a byte-level vocabulary with a piece vocabulary on all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                 os.path.join(folder, "piece_bpe_32k.model"))
