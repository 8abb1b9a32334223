"""Files of token ids with fast access to short documents.

Documents are written in ascending id order.  Each one is compressed by itself
with a zstandard dictionary that all share, so a reader unpacks only what it
asks for.  A file row holds a few hundred documents: their ids, token counts and
byte offsets, the packed data, and the hash of the dictionary that unpacks it.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.encoding import encoder
from headway.llm.tables import prepare
from headway.session import new_scratch_dir

#: Documents that the dictionary is trained on, its size in bytes, and documents in a row.
TRAINING_DOCUMENTS = 1000
DICTIONARY_BYTES = 65_536
ROW_DOCUMENTS = 256

ROW = ("shard int, row int, first_token long, doc_ids array<long>, n_tokens array<long>, "
       "offsets array<long>, dictionary_sha256 string, data binary")


def _train(samples: list[bytes]) -> bytes:
    """A dictionary for the samples, or none where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if len(s) >= 8]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = 2,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole texts, add ``end_id`` to each and write them to the folder ``path``.

    ``path/documents`` holds the rows described above, ``path/dictionary`` the
    shared dictionary.  It is trained on the ids of at most
    ``TRAINING_DOCUMENTS`` documents, those whose id has the smallest hash.
    Null and empty texts are just the end id.  Repeated rows are written each
    time, and rows without an id come first.
    """
    prepare(documents)
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def serialise(column):
        end = end_id.to_bytes(4, "little")
        return [ids + end for ids in encoder(vocabulary).encode(column)]

    def sample(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(serialise(batch.column(1)), pa.binary())], ["ids"])

    # About four times as many ids as needed lie below the bar, so few texts are sorted, however many there are.
    bar = min(1.0, 4 * TRAINING_DOCUMENTS / max(1, docs.count())) * (1 << 64) - (1 << 63)
    place = F.xxhash64("doc_id")
    chosen = docs.where(place.cast("double") <= bar).dropDuplicates(["doc_id"]).orderBy(place, "doc_id").limit(TRAINING_DOCUMENTS)
    content = _train([r.ids for r in chosen.mapInArrow(sample, "ids binary").collect()])
    digest = hashlib.sha256(content).hexdigest()
    spark = documents.sparkSession
    spark.createDataFrame([(digest, bytearray(content))], "sha256 string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary")

    def pack(batches):
        shard, row, first_token = TaskContext.get().partitionId(), 0, 0
        press = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(content))
        for batch in batches:
            for i in range(0, batch.num_rows, ROW_DOCUMENTS):
                part = batch.slice(i, ROW_DOCUMENTS)
                ids = serialise(part.column(1))
                packed = [press.compress(x) for x in ids]
                counts = [len(x) // 4 for x in ids]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in packed])])
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "row": pa.array([row], pa.int32()),
                    "first_token": pa.array([first_token], pa.int64()),
                    "doc_ids": pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                    "n_tokens": pa.array([counts], pa.list_(pa.int64())),
                    "offsets": pa.array([offsets], pa.list_(pa.int64())),
                    "dictionary_sha256": [digest], "data": pa.array([b"".join(packed)], pa.binary())})
                row, first_token = row + 1, first_token + sum(counts)

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, ROW)
     .write.parquet(f"{path}/documents"))


def read_token_files(spark, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    With ``doc_ids``, only those documents are unpacked, each from its place in the packed data.
    Raises an error where a row was packed with another dictionary.
    """
    rows = spark.read.parquet(f"{path}/documents")
    prepare(rows)
    wanted = None if doc_ids is None else frozenset(doc_ids)
    stored = spark.read.parquet(f"{path}/dictionary").first()
    digest, content = stored.sha256, bytes(stored.content)

    # One total for each file part, so this window is as small as the number of parts.
    totals = rows.groupBy("shard").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)")).alias("total"))
    before = totals.select("shard", F.coalesce(
        F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def unpack(batches):
        press = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != digest:
                    raise ValueError("the token file was packed with another dictionary")
                data, at = row["data"], row["offsets"]
                counts = np.array(row["n_tokens"], np.int64)
                starts = row["before"] + row["first_token"] + np.cumsum(counts) - counts
                kept = [i for i, d in enumerate(row["doc_ids"]) if wanted is None or d in wanted]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([row["doc_ids"][i] for i in kept], pa.int64()),
                    "start": starts[kept], "n_tokens": counts[kept],
                    "ids": pa.array([press.decompress(data[at[i]:at[i + 1]]) for i in kept], pa.binary())})

    if wanted is not None:
        rows = rows.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, sorted(wanted))).cast("array<long>")))
    return (rows.join(before, "shard").drop("row", "shard")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_round_trip(spark, data_dir: str) -> DataFrame:
    """Write ``documents`` as token files and return where each document lies in them, with a checksum of its ids."""
    path = new_scratch_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
