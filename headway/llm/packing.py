"""Packing of tokenised documents into sequences of fixed length.

Finding the fewest sequences is bin packing.  Pieces are dealt into groups of a
few thousand, and a grouping genetic algorithm packs each group: a child takes
over whole well-filled sequences of one parent, drops the sequences of the other
that hold the same pieces, and puts the pieces displaced by that where they fit
best.  Every group is worked on by several islands in parallel; after an epoch
each island receives the best solution of its neighbour.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.encoding import encoder
from headway.llm.tables import cut, prepare

#: Pieces in a group, islands, epochs, solutions on an island, and children in an epoch.
GROUP_PIECES = 8192
ISLANDS, EPOCHS, POPULATION, CHILDREN = 2, 2, 3, 24

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(documents: DataFrame, vocabulary: str, size: int, end_id: int = 0,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those of over ``size`` tokens into pieces."""
    prepare(documents)

    def run(batches):
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            coded = [ids + end for ids in encoder(vocabulary).encode(batch.column(1))]
            rows = [(d, at, ids[at * size * 4:(at + 1) * size * 4])
                    for d, ids in zip(batch.column(0).to_pylist(), coded, strict=True)
                    for at in range(-(-len(ids) // (4 * size)))]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([r[0] for r in rows], pa.int64()), "piece": pa.array([r[1] for r in rows], pa.int32()),
                "start": pa.array([r[1] * size for r in rows], pa.int64()),
                "length": pa.array([len(r[2]) // 4 for r in rows], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(r[2]) for r in rows], pa.int64())})

    return documents.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(run, PIECE)


def best_fit(order: np.ndarray, lengths: np.ndarray, place: np.ndarray, room: np.ndarray, size: int) -> None:
    """Put each piece of ``order`` into the open sequence that it fills best, or into a new one.

    ``place`` (sequence of each piece) changes in place.  ``room`` is the space
    left in each sequence in use.
    """
    open_at: dict[int, list[int]] = {}
    sizes = 0
    for b in np.flatnonzero(room > 0).tolist():
        open_at.setdefault(int(room[b]), []).append(b)
    for r in open_at:
        sizes |= 1 << r
    new = len(room)
    for i, n in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = sizes >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            b = open_at[r].pop()
            if not open_at[r]:
                sizes ^= 1 << r
        else:
            r, b, new = size, new, new + 1
        place[i] = b
        if r > n:
            open_at.setdefault(r - n, []).append(b)
            sizes |= 1 << (r - n)


def _tidy(place: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the sequences without gaps; also the space left in each."""
    _, place = np.unique(place, return_inverse=True)
    return place, size - np.bincount(place, weights=lengths).astype(np.int64)


def _cost(room: np.ndarray, size: int) -> float:
    """Sequences in use; among equals, less is better the more unequally they are filled."""
    return len(room) - float(np.mean((1 - room / size) ** 2))


def _child(one: np.ndarray, two: np.ndarray, lengths: np.ndarray, size: int, rng) -> np.ndarray:
    """Inject well-filled sequences of ``one`` into ``two`` and re-insert the displaced pieces."""
    _, room = _tidy(one, lengths, size)
    full = room <= np.quantile(room, 0.5)
    moved = (full & (rng.random(len(room)) < rng.uniform(0.2, 1)))[one]
    place, _ = _tidy(two, lengths, size)
    broken = np.zeros(place.max() + 1, bool)
    broken[place[moved]] = True
    # The emptiest sequences are dissolved as well, so that their pieces can fill gaps.
    _, room_two = _tidy(two, lengths, size)
    broken |= room_two > np.quantile(room_two, rng.uniform(0.2, 0.95))
    loose = np.flatnonzero(broken[place] & ~moved)
    place[moved] = place.max() + 1 + one[moved]
    kept = np.ones(len(place), bool)
    kept[loose] = False
    _, tight = np.unique(place[kept], return_inverse=True)
    out = np.zeros(len(place), np.int64)
    out[kept] = tight
    room = size - np.bincount(tight, weights=lengths[kept]).astype(np.int64) if len(tight) else np.empty(0, np.int64)
    best_fit(loose[np.argsort(-lengths[loose], kind="stable")], lengths, out, room, size)
    return _tidy(out, lengths, size)[0]


def _at_random(lengths: np.ndarray, size: int, rng) -> np.ndarray:
    """A packing that takes the pieces in random order."""
    place = np.zeros(len(lengths), np.int64)
    best_fit(rng.permutation(len(lengths)), lengths, place, np.empty(0, np.int64), size)
    return place


def evolve(lengths: np.ndarray, size: int, elites: list[np.ndarray], seed: int) -> np.ndarray:
    """The best packing after one epoch on an island that starts from ``elites`` and packings in random order.

    Every other child has a new random packing for a parent, which keeps the island from
    agreeing too soon.  The epoch ends early once no packing can have fewer sequences.
    """
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // size)

    def ranked(packings):
        tidy = [_tidy(p, lengths, size) for p in packings]
        return [p for p, _ in sorted(tidy, key=lambda x: _cost(x[1], size))][:POPULATION]

    crowd = ranked([*elites, *(_at_random(lengths, size, rng) for _ in range(POPULATION - len(elites)))])
    for k in range(CHILDREN):
        if int(crowd[0].max()) + 1 <= least:
            break
        i, j = rng.choice(len(crowd), 2, replace=False)
        other = _at_random(lengths, size, rng) if k % 2 else crowd[j]
        crowd = ranked([*crowd, _child(crowd[i], other, lengths, size, rng)])
    return crowd[0]


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens (columns of ``PIECE``).

    Pieces of exactly ``size`` tokens are sequences of their own.  The others are
    dealt evenly by their row, not by a key, so repeated ids do not crowd a group.
    """
    prepare(pieces)
    pieces = cut(pieces.withColumn("row", F.monotonically_increasing_id()))
    short = pieces.where(F.col("length") < size)
    groups = max(1, round(short.count() / GROUP_PIECES))

    def gather(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        order = np.argsort(table["row"].to_numpy(), kind="stable")
        return pa.table({"problem": table["problem"].slice(0, 1), **{
            name: pa.array([table[name].to_numpy()[order].tobytes()], pa.binary())
            for name in ("doc_id", "piece", "start", "length", "ids_crc32")}})

    dealt = short.fillna({"doc_id": NO_ID}).withColumn("problem", F.pmod(F.xxhash64("row"), F.lit(groups)))
    gathered = cut(dealt.groupBy("problem").applyInArrow(
        gather, "problem long, doc_id binary, piece binary, start binary, length binary, ids_crc32 binary"))

    def epoch(number: int):
        def run(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    lengths = np.frombuffer(row["length"], np.int64)
                    elites = [np.frombuffer(x, np.int32).astype(np.int64) for x in row["elites"]]
                    place = evolve(lengths, size, elites, 1000 * number + row["island"])
                    cost = _cost(_tidy(place, lengths, size)[1], size)
                    yield pa.RecordBatch.from_pydict({
                        "problem": [row["problem"]], "island": pa.array([row["island"]], pa.int32()),
                        "cost": [cost], "place": pa.array([place.astype(np.int32).tobytes()], pa.binary())})
        return run

    islands = (gathered.select("problem", "length")
               .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))))
    elites = islands.select("problem", "island", F.array().cast("array<binary>").alias("elites"))
    for number in range(EPOCHS):
        start = islands.join(elites, ["problem", "island"]).select("problem", "island", "length", "elites")
        solved = cut(start.repartition(ISLANDS * groups, "problem", "island")
                     .mapInArrow(epoch(number), "problem long, island int, cost double, place binary"))
        both = solved.select("problem", "island", "place").union(
            solved.select("problem", F.pmod(F.col("island") + 1, F.lit(ISLANDS)), "place"))
        elites = both.groupBy("problem", "island").agg(F.collect_list("place").alias("elites"))
    best = solved.groupBy("problem").agg(F.min_by("place", F.struct("cost", "island")).alias("place"))

    def place_pieces(batches):
        for batch in batches:
            for row in batch.to_pylist():
                place = np.frombuffer(row["place"], np.int32)
                order = np.argsort(place, kind="stable")
                values = {name: np.frombuffer(row[name], kind)[order] for name, kind in (
                    ("doc_id", np.int64), ("piece", np.int32), ("start", np.int64), ("length", np.int64),
                    ("ids_crc32", np.int64))}
                place = place[order]
                before = np.cumsum(values["length"]) - values["length"]
                first = np.searchsorted(place, place)
                yield pa.RecordBatch.from_pydict(values | {
                    "sequence_id": (np.int64(row["problem"]) << 32) + place, "offset": before - before[first]})

    packed = gathered.join(best, "problem").mapInArrow(place_pieces, f"{PIECE}, sequence_id long, offset long")
    packed = packed.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
    whole = pieces.where(F.col("length") >= size).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (-1 - F.col("row")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(whole)


#: Stands for a missing id inside the binary columns.
NO_ID = -(1 << 63)


def pack_documents(documents: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack whole documents into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` and ``length`` in
    the document, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence.
    Null and empty texts consist of the end id.  Repeated rows are packed each
    time.  An empty table gives an empty result.
    """
    return pack_pieces(document_pieces(documents, vocabulary, size, end_id), size)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Pack ``documents`` into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
