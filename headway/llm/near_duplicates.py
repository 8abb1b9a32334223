"""Near-duplicate documents by a forest of sorted MinHash signatures.

Every document is a set of word shingles.  Documents with equal sets are merged
first.  The others get a MinHash signature, which is sorted in several orders,
each starting at another place of the signature.  Documents that share a long
prefix in one order stand next to each other; the prefix that a region needs
grows until few documents share it, so crowded regions are searched deeper.
Candidates are confirmed on their full shingle sets, and confirmed links are
joined into components.  Where a crowded region still holds several components,
all its documents are then compared across them: first by signature, then the
ones that may have a partner by their full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.tables import components, cut, only_keys, prepare
from headway.llm.text import LOWER, binaries, mix, owners, rolling, span_hashes, text_blocks, word_bounds

#: Values in a signature, and where in it the sort orders start.
SIGNATURE = 48
ORDERS = tuple(range(0, SIGNATURE, 4))
#: Least number of values that neighbours share, and most documents compared with each other.
LEAST_DEPTH, REGION = 2, 6
#: Documents in each of the two shares of a crowded region that one task compares, and shingles it looks at together.
SHARE, COLUMNS = 256, 4096

_SALTS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _shingle_sets(column: pa.Array, size: int):
    """Yield ``(first, last, shingles, documents)``: distinct shingle hashes sorted by document."""
    for first, last, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, heads = word_bounds(data, offsets)
        words, doc = span_hashes(data, starts, ends), owners(heads)
        shingles = rolling(words, size)
        whole = doc[:len(shingles)] == doc[size - 1:] if len(shingles) else np.empty(0, bool)
        shingles, of = shingles[whole], doc[:len(whole)][whole]
        counts = np.diff(heads)
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            alone = [rolling(words[heads[d]:heads[d + 1]], int(counts[d]))[0] for d in short]
            shingles, of = np.append(shingles, np.array(alone, np.uint64)), np.append(of, short)
        order = np.lexsort((shingles, of))
        shingles, of = shingles[order], of[order]
        new = np.ones(len(of), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (of[1:] != of[:-1])
        yield first, last, shingles[new], of[new]


def _sketches(size: int):
    def run(batches):
        for batch in batches:
            for first, last, shingles, of in _shingle_sets(batch.column(1), size):
                n = last - first
                counts = np.bincount(of, minlength=n)
                full = np.flatnonzero(counts)
                heads = np.concatenate([[0], np.cumsum(counts[full])])[:-1]
                keys = np.zeros((2, n), np.uint64)
                signature = np.zeros((n, SIGNATURE), ">u2")
                if len(full):
                    keys[0, full] = np.add.reduceat(mix(shingles), heads)
                    keys[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), heads)
                    for i, salt in enumerate(_SALTS):
                        least = np.minimum.reduceat(shingles * salt, heads)
                        signature[full, i] = (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(counts.astype(np.int64)),
                     pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                     binaries(signature.reshape(-1), np.full(n, SIGNATURE))],
                    ["doc_id", "n_shingles", "key1", "key2", "signature"])
    return run


def _neighbours(least_share: float):
    """Candidate pairs among rows sorted by order and rotated signature."""
    def run(batches):
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(1).to_numpy()
            order = batch.column(0).to_numpy()
            signature = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, SIGNATURE)
            if tail is not None:
                ids, order = np.append(tail[0], ids), np.append(tail[1], order)
                signature = np.concatenate([tail[2], signature])
            tail = ids[-REGION:], order[-REGION:], signature[-REGION:]
            if len(ids) < 2:
                continue
            same = signature[1:] == signature[:-1]
            shared = np.where(same.all(1), SIGNATURE, same.argmin(1)) * (order[1:] == order[:-1])
            region, settled = np.arange(len(ids)), np.zeros(len(ids), bool)
            for depth in range(LEAST_DEPTH, SIGNATURE + 1):
                run_of = np.concatenate([[0], np.cumsum(shared < depth)])
                small = (np.bincount(run_of)[run_of] <= REGION) & ~settled
                region[small] = -1 - run_of[small] - depth * len(ids)
                settled |= small
                if settled.all():
                    break
            left, right = [np.flatnonzero(shared >= LEAST_DEPTH)], [np.flatnonzero(shared >= LEAST_DEPTH) + 1]
            for step in range(2, REGION):
                i = np.flatnonzero(region[step:] == region[:-step])
                left.append(i)
                right.append(i + step)
            left, right = np.concatenate(left), np.concatenate(right)
            share = (signature[left] == signature[right]).mean(1)
            fit = share >= least_share
            a, b, share = ids[left[fit]], ids[right[fit]], share[fit]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(share)], ["a", "b", "share"])
    return run


def _sets(size: int):
    def run(batches):
        for batch in batches:
            for first, last, shingles, of in _shingle_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     binaries(shingles, np.bincount(of, minlength=last - first))], ["doc_id", "shingles"])
    return run


def _confirm(percent: int):
    def run(batches):
        for batch in batches:
            fit = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                if min(len(a), len(b)) * 100 < max(len(a), len(b)) * percent:
                    continue
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                fit[i] = 100 * common >= percent * (len(both) - common)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(fit))
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(two, "b").join(one, "a").select("a", "b", "left", "right")
            .mapInArrow(_confirm(percent), "a long, b long"))


def _in_cells(members: DataFrame) -> DataFrame:
    """Deal the members of each region with several components to cells; every two members meet in one.

    A region is split into shares of about ``SHARE`` members, and a cell has two of them.
    """
    shares = (members.groupBy("region")
              .agg(F.ceil(F.count(F.lit(1)) / SHARE).cast("int").alias("shares"),
                   F.min("component").alias("_least"), F.max("component").alias("_most"))
              .where("_least < _most").select("region", "shares"))
    return (members.join(shares, "region")
            .withColumn("own", F.pmod(F.xxhash64("doc_id"), "shares").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("shares", "own", "other"))


def _apart(table: pa.Table) -> np.ndarray:
    component = table["component"].to_numpy()
    return component[:, None] != component


def _hopeful(least_share: float):
    """Members of a cell whose signature is close to one of another component."""
    def run(table: pa.Table) -> pa.Table:
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, SIGNATURE)
        same = np.zeros((len(signature), len(signature)), np.uint8)
        for values in signature.T:
            same += values[:, None] == values
        fit = (same >= least_share * SIGNATURE) & _apart(table)
        return table.select(["region", "doc_id"]).filter(pa.array(fit.any(1)))
    return run


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that every two different sets share."""
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[shared]
    column = (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        i, j = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[of[i:j], column[i:j] - first] = 1
        common += has @ has.T
    return common


def _joining(percent: int):
    """Links between the components of a cell whose members overlap enough, one fewer than there are components at most."""
    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        sizes, common = np.array([len(s) for s in sets]), _common(sets)
        near = (100 * common >= percent * (sizes[:, None] + sizes - common)) & _apart(table)
        names, of = np.unique(table["component"].to_numpy(), return_inverse=True)
        met = np.zeros((len(names), len(names)), bool)
        one, two = np.nonzero(near)
        met[of[one], of[two]] = True
        left, right, unseen = [], [], np.ones(len(names), bool)
        for root in range(len(names)):
            reached = [root] if unseen[root] else []
            unseen[root] = False
            while reached:
                i = reached.pop()
                new = np.flatnonzero(met[i] & unseen)
                unseen[new] = False
                reached.extend(new)
                left.append(np.full(len(new), names[i]))
                right.append(names[new])
        a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (left, right))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return run


def _crowded_links(docs: DataFrame, classes: DataFrame, groups: DataFrame, words: int, percent: int,
                   least_share: float) -> DataFrame:
    """Links between the labels of different ``groups`` within regions too crowded to have been compared pair by pair."""
    regions = [F.concat(F.lit(bytes([i])), F.substring("signature", 2 * o + 1, 2 * LEAST_DEPTH))
               for i, o in enumerate(ORDERS)]
    places = classes.select(F.col("first_id").alias("doc_id"), "signature", F.explode(F.array(*regions)).alias("region"))
    crowded = cut(places.groupBy("region").count().where(F.col("count") > REGION).select("region"))
    labels = groups.select(F.col("node").alias("doc_id"), "label")
    members = cut(only_keys(places, crowded, "region").join(labels, "doc_id", "left")
                  .select("region", "doc_id", F.coalesce("label", "doc_id").alias("component"), "signature"))
    cell = ["region", "low", "high"]
    hopeful = cut(_in_cells(members).groupBy(*cell)
                  .applyInArrow(_hopeful(least_share), "region binary, doc_id long").dropDuplicates())
    wanted = cut(hopeful.select("doc_id").dropDuplicates())
    sets = (only_keys(docs, wanted, "doc_id").mapInArrow(_sets(words), "doc_id long, shingles binary")
            .dropDuplicates(["doc_id"]))
    rest = hopeful.join(members.drop("signature"), ["region", "doc_id"])
    return (_in_cells(rest).join(sets, "doc_id").groupBy(*cell)
            .applyInArrow(_joining(percent), "a long, b long").dropDuplicates())


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the group) and ``kept`` (whether this is that document).
    A-Z are lower-cased; a text of fewer than ``words`` words is one shingle.
    Null, empty and blank texts are groups of their own.  Repeated rows of one
    id stay as they are.  A row without an id is alone and kept.  Other columns
    are ignored.
    """
    prepare(documents)
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = cut(docs.mapInArrow(
        _sketches(words), "doc_id long, n_shingles long, key1 long, key2 long, signature binary"))
    classes = cut(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("key1", "key2")
                  .agg(F.min("doc_id").alias("first_id"), F.max("signature").alias("signature")))
    turned = [F.concat(F.substring("signature", 2 * o + 1, 2 * SIGNATURE), F.substring("signature", 1, 2 * o))
              for o in ORDERS]
    ordered = (classes.select("first_id", F.posexplode(F.array(*turned)).alias("order", "turned"))
               .select("order", "first_id", "turned")
               .repartitionByRange("order", "turned").sortWithinPartitions("order", "turned"))
    share = percent / 100
    least = share - 5 * (share * (1 - share) / SIGNATURE) ** 0.5
    pairs = cut(ordered.mapInArrow(_neighbours(least), "a long, b long, share double")
                .groupBy("a", "b").agg(F.max("share").alias("share")))

    wanted = cut(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).dropDuplicates())
    sets = cut(only_keys(docs, wanted, "doc_id").mapInArrow(_sets(words), "doc_id long, shingles binary")
               .dropDuplicates(["doc_id"]))
    # One likely link per document joins most groups; the other pairs only matter between groups.
    likely = (pairs.groupBy("b").agg(F.max(F.struct("share", (-F.col("a")).alias("a"))).alias("best"))
              .select((-F.col("best.a")).alias("a"), "b"))
    links = cut(_confirmed(likely, sets, percent))
    groups = components(links)
    left = groups.select(F.col("node").alias("a"), F.col("label").alias("_a"))
    right = groups.select(F.col("node").alias("b"), F.col("label").alias("_b"))
    between = (pairs.join(left, "a", "left").join(right, "b", "left")
               .where(F.coalesce("_a", "a") != F.coalesce("_b", "b")).select("a", "b")
               .join(likely, ["a", "b"], "left_anti"))
    # Groups are linked once each, however many of their documents are alike.
    joined = (_confirmed(between, sets, percent).join(left, "a", "left").join(right, "b", "left")
              .select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")))
    more = cut(joined.union(_crowded_links(docs, classes, groups, words, percent, least)).dropDuplicates())

    named = (classes.join(groups, classes.first_id == groups.node, "left")
             .select("key1", "key2", F.coalesce("label", "first_id").alias("component")))
    if not more.isEmpty():
        merged = components(more)
        named = (named.join(merged, named.component == merged.node, "left")
                 .select("key1", "key2", F.coalesce("label", "component").alias("component")))
    return (sketches.drop("signature").join(named, ["key1", "key2"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` at an overlap of 85 percent."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
