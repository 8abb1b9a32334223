"""Removal of passages that already occur in an earlier document.

Every run of ``size`` words is a window with a Rabin-Karp hash.  A window that
also starts in a document with a smaller id is redundant, and overlapping
redundant windows merge into one removal interval.

To count windows without moving all of them, each window is first represented
by the least hash of the shorter word runs inside it.  Neighbouring windows
share that anchor, so there are few, and equal windows have equal anchors.
Only windows whose anchor occurs in two documents are counted one by one.
Documents with the same words throughout are settled by one hash per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.llm.tables import cut, only_keys, prepare
from headway.llm.text import (mix, owners, rolling, sliding_minimum, span_hashes, text_blocks, word_bounds)


def _windows(words: np.ndarray, heads: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all windows inside one document, and each window's anchor."""
    gram = max(1, size // 3)
    anchors = sliding_minimum(rolling(words, gram), size - gram + 1)
    of = owners(heads)
    inside = np.flatnonzero(of[:len(anchors)] == of[size - 1:]) if len(anchors) else np.empty(0, np.int64)
    return inside, anchors[inside]


def _digests(size: int):
    """One row per document: word count, hash of all words, distinct window anchors."""
    def run(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                starts, ends, heads = word_bounds(data, offsets)
                words, counts = span_hashes(data, starts, ends), np.diff(heads)
                place = np.arange(len(words), dtype=np.uint64) - np.repeat(heads[:-1], counts).astype(np.uint64)
                placed = mix(words + mix(place))
                sums = np.zeros((2, len(words) + 1), np.uint64)
                np.cumsum(placed, out=sums[0, 1:])
                np.cumsum(mix(placed), out=sums[1, 1:])
                keys = (sums[:, heads[1:]] - sums[:, heads[:-1]]).view(np.int64)
                at, anchors = _windows(words, heads, size)
                of = owners(heads)[at]
                order = np.lexsort((anchors, of))
                anchors, of = anchors[order], of[order]
                new = np.ones(len(of), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (of[1:] != of[:-1])
                bounds = np.concatenate([[0], np.cumsum(np.bincount(of[new], minlength=last - first))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(counts.astype(np.int64)),
                     pa.array(keys[0]), pa.array(keys[1]),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                              pa.array(anchors[new].view(np.int64)))],
                    ["doc_id", "n_words", "key1", "key2", "anchors"])
    return run


def _shared_windows(size: int):
    """Every window whose anchor is in its document's list of shared anchors."""
    def run(batches):
        for batch in batches:
            lists = batch.column(2)
            for first, last, data, offsets in text_blocks(batch.column(1)):
                starts, ends, heads = word_bounds(data, offsets)
                words = span_hashes(data, starts, ends)
                at, anchors = _windows(words, heads, size)
                of = owners(heads)[at]
                own = lists.slice(first, last - first)
                shared = mix(own.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                             + np.repeat(np.arange(last - first), own.value_lengths().to_numpy()).astype(np.uint64))
                hit = np.isin(mix(anchors + of.astype(np.uint64)), shared)
                at, of = at[hit], of[hit]
                ids = batch.column(0).slice(first, last - first).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rolling(words, size)[at].view(np.int64)), pa.array(ids[of]),
                     pa.array((at - heads[of]).astype(np.int32))], ["hash", "doc_id", "start"])
    return run


def _cut_texts(size: int):
    """Cut the words covered by redundant windows out of each text."""
    def run(batches):
        for batch in batches:
            lists, copied = batch.column(2), batch.column(3)
            for first, last, data, offsets in text_blocks(batch.column(1)):
                starts, _, heads = word_bounds(data, offsets)
                counts, n = np.diff(heads), last - first
                own = lists.slice(first, n)
                of = np.repeat(np.arange(n), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                at = own.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                fits = at + size <= counts[of]
                at = at[fits] + heads[of[fits]]
                turns = (np.bincount(at, minlength=len(starts) + 1)
                         - np.bincount(at + size, minlength=len(starts) + 1))
                gone = np.cumsum(turns)[:len(starts)] > 0
                whole = copied.slice(first, n).fill_null(False).to_numpy(zero_copy_only=False) & (counts >= size)
                gone |= np.repeat(whole, counts)
                # A removed word takes the blanks behind it along.
                until = np.append(starts[1:], len(data))
                full = np.flatnonzero(counts)
                until[heads[full + 1] - 1] = offsets[full + 1]
                edges = np.zeros(len(data) + 1, np.int8)
                np.add.at(edges, starts[gone], 1)
                np.add.at(edges, until[gone], -1)
                keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
                sizes = np.concatenate([[0], np.cumsum(keep)])[offsets]
                text = pa.Array.from_buffers(pa.large_string(), n, [
                    None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[keep]))])
                total = np.concatenate([[0], np.cumsum(gone)])
                change = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                # Intervals end at document borders.
                edge = heads[1:-1][(heads[1:-1] > 0) & (heads[1:-1] < len(gone))]
                edge = np.unique(edge[gone[edge] & gone[edge - 1]])
                change = np.sort(np.concatenate([change, edge, edge]))
                begin, end = change[::2], change[1::2]
                holder = owners(heads)[begin] if len(begin) else begin
                bounds = np.searchsorted(holder, np.arange(n + 1)).astype(np.int32)
                spans = pa.StructArray.from_arrays(
                    [pa.array((begin - heads[holder]).astype(np.int32)),
                     pa.array((end - heads[holder]).astype(np.int32))], ["begin", "end"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), text.cast(pa.string()), pa.array(counts.astype(np.int64)),
                     pa.array(total[heads[1:]] - total[heads[:-1]]), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                    ["document", "text", "n_words", "n_removed", "removed"])
    return run


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             size: int = 50) -> DataFrame:
    """Remove every word covered by a run of ``size`` words that also starts in a document with a smaller id.

    Returns one row per input row: ``document`` (a struct of the other input
    columns), ``text`` (what is left), ``n_words``, ``n_removed`` and
    ``removed`` (word intervals ``begin`` to ``end``, end excluded).  Windows are
    judged on the input, so a passage stays in the first document that has it.
    A null text counts as empty; shorter texts have no window and stay whole.
    A row without an id stays whole and is no reason to remove anything.
    """
    prepare(documents)
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text_column])
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    digests = cut(docs.where("doc_id is not null").mapInArrow(
        _digests(size), "doc_id long, n_words long, key1 long, key2 long, anchors array<long>")
        .where(F.col("n_words") >= size))
    originals = cut(digests.groupBy("key1", "key2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last"))
                    .where("first_id < last").drop("last"))
    copies = cut(digests.join(originals, ["key1", "key2"]).where("doc_id > first_id")
                 .select("doc_id").dropDuplicates())

    anchors = (digests.join(copies, "doc_id", "left_anti")
               .select("doc_id", F.explode("anchors").alias("anchor")))
    common = cut(anchors.groupBy("anchor").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last"))
                 .where("first_id < last").select("anchor"))
    sharing = cut(anchors.join(common, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    windows = (only_keys(docs, sharing.select("doc_id"), "doc_id").join(sharing, "doc_id")
               .select("doc_id", "text", "anchors")
               .mapInArrow(_shared_windows(size), "hash long, doc_id long, start int")
               .select("hash", "doc_id", "start").persist(StorageLevel.DISK_ONLY))
    firsts = cut(windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last"))
                 .where("first_id < last").drop("last"))
    redundant = cut(windows.join(firsts, "hash").where("doc_id > first_id")
                    .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))
    windows.unpersist()

    removals = redundant.withColumn("copied", F.lit(False)).unionByName(
        copies.select("doc_id", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("copied")))
    document = documents.select(F.col(id_column).cast("long").alias("doc_id"), others.alias("document"),
                                F.col(text_column).alias("text"))
    return (document.join(removals, "doc_id", "left").select("document", "text", "starts", "copied")
            .mapInArrow(_cut_texts(size), _result_type(document)))


def _result_type(document: DataFrame):
    rest = StructType.fromDDL(
        "text string, n_words long, n_removed long, removed array<struct<begin: int, end: int>>")
    return StructType([document.schema["document"], *rest])


def repeated_passage_removal(spark, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of 50 words from earlier ones, and a digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("document.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
