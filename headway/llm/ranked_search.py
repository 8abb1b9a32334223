"""Ranked lexical search over all documents by hashed sketches of term impacts.

Every query term that a document holds has an impact on its score.  A document's
impacts are folded into a short vector that keeps the largest one at each hashed
coordinate.  Looking up a query's terms there gives an upper bound of its score,
so documents are scored exactly in descending order of their bound only until
no bound reaches the scores already found.

Documents are searched in a few rounds, each many times larger than the one
before.  What a round finds is the bar for all tasks of the next one, so that few
documents leave a task, however many tasks there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.tables import cut, prepare
from headway.llm.text import LOWER, binaries, owners, span_hashes, text_blocks, word_bounds

#: Bytes between terms: all of ASCII but letters and digits.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Coordinates of a sketch, and documents sketched together.
COORDINATES, DOCUMENTS = 1024, 1024
#: Queries answered in one pass over the documents, and how much larger each round of a pass is than all before it.
QUERIES, GROWTH = 1000, 64

_POSTING = np.dtype([("term", "<u4"), ("count", "<u4")])
_IDS = 1 << 62


def _terms(column: pa.Array):
    """Yield ``(first, last, hashes, first_terms)`` of all terms for runs of whole texts."""
    for first, last, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, heads = word_bounds(data, offsets, BETWEEN_TERMS)
        yield first, last, span_hashes(data, starts, ends), heads


def query_terms(queries: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``item_id`` and the ``terms`` of each row, as distinct 64-bit hashes in one binary."""
    def run(batches):
        for batch in batches:
            for first, last, hashes, heads in _terms(batch.column(1)):
                terms = [np.unique(hashes[a:b]).tobytes() for a, b in zip(heads, heads[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(terms, pa.binary())],
                                                 ["item_id", "terms"])

    return queries.selectExpr(f"cast(`{id_column}` as long) item_id", f"`{text_column}` text").mapInArrow(
        run, "item_id long, terms binary")


def postings(documents: DataFrame, vocabulary: np.ndarray, id_column: str, text_column: str) -> DataFrame:
    """Per document with terms: its number of terms ``n`` and how often it holds each of the sorted ``vocabulary``."""
    def run(batches):
        for batch in batches:
            for first, last, hashes, heads in _terms(batch.column(1)):
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                keys, counts = np.unique(owners(heads)[known] * len(vocabulary) + place[known], return_counts=True)
                held = np.empty(len(keys), _POSTING)
                held["term"], held["count"] = keys % len(vocabulary), counts
                per_text = np.bincount(keys // len(vocabulary), minlength=last - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(heads)), binaries(held, per_text)],
                    ["doc_id", "n", "postings"])

    return (documents.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").where("doc_id IS NOT NULL")
            .mapInArrow(run, "doc_id long, n long, postings binary").where("n > 0"))


def _documents_with(held: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def run(batches):
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total[np.frombuffer(value.as_buffer(), _POSTING)["term"]] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "df"])

    df = np.zeros(terms, np.int64)
    for row in held.select("postings").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[row.term] = row.df
    return df


class _Searcher:
    """Finds each query's best documents in one task."""

    def __init__(self, queries: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray, mean: tuple[int, int],
                 bar: dict[int, tuple[int, int]], k: int):
        self.queries, self.weights, self.mean, self.k = queries, weights, mean, k
        self.coordinate = (vocabulary % np.uint64(COORDINATES)).astype(np.int64)
        nothing = np.empty(0, np.int64)
        # The bar is the last place so far: its score and, as the larger id loses a tie, its document.
        self.bar = [bar.get(i, (1, _IDS * 2 - 1)) for i in range(len(queries))]
        self.found = [(nothing, nothing)] * len(queries)

    def add(self, ids: np.ndarray, n: np.ndarray, held: np.ndarray, heads: np.ndarray) -> None:
        """Search a block of documents; ``held`` are their postings and ``heads`` where each one's begin."""
        documents, terms = self.mean
        length = 50 + 50 * n * documents // terms
        doc = owners(heads)
        term, count = held["term"].astype(np.int64), held["count"].astype(np.int64)
        impact = self.weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc]))
        sketch = np.zeros((COORDINATES, len(ids)), np.int64)
        np.maximum.at(sketch, (self.coordinate[term], doc), impact)
        wanted = np.zeros(len(self.weights), bool)
        for i, query in enumerate(self.queries):
            bound = sketch[self.coordinate[query]].sum(axis=0)
            order = np.flatnonzero(bound >= self.bar[i][0])
            order = order[np.argsort(-bound[order], kind="stable")]
            wanted[query] = True
            step = self.k
            while len(order) and bound[order[0]] >= self.bar[i][0]:
                self._score(i, order[:step], ids, term, impact, heads, wanted)
                order, step = order[step:], step * 2
            wanted[query] = False

    def _score(self, i, chosen, ids, term, impact, heads, wanted) -> None:
        """Score documents exactly and keep the best."""
        sizes = heads[chosen + 1] - heads[chosen]
        ends = np.cumsum(sizes)
        at = np.repeat(heads[chosen] - ends + sizes, sizes) + np.arange(ends[-1])
        sums = np.concatenate([[0], np.cumsum(np.where(wanted[term[at]], impact[at], 0))])
        scores, found = sums[ends] - sums[ends - sizes], ids[chosen]
        least, last = self.bar[i]
        good = (scores > least) | ((scores == least) & (found <= last))
        if not good.any():
            return
        scores, found = (np.concatenate(pair) for pair in zip(self.found[i], (scores[good], found[good])))
        best = np.lexsort((found, -scores))[:self.k]
        self.found[i] = scores[best], found[best]
        if len(best) == self.k:
            self.bar[i] = int(scores[best[-1]]), int(found[best[-1]])

    def results(self) -> pa.RecordBatch:
        scores, ids = (np.concatenate(x) for x in zip(*self.found))
        query = np.repeat(np.arange(len(self.found)), [len(s) for s, _ in self.found])
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])


def _best_in(held: DataFrame, *searcher) -> DataFrame:
    """Each task's best documents per query that reach the bar: ``query``, ``doc_id``, ``score``."""
    def run(batches):
        search = _Searcher(*searcher)
        for batch in batches:
            for i in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(i, DOCUMENTS)
                values = part.column(2).to_pylist()
                heads = np.concatenate([[0], np.cumsum([len(v) // _POSTING.itemsize for v in values])])
                search.add(part.column(0).to_numpy(), part.column(1).to_numpy(), np.frombuffer(b"".join(values), _POSTING), heads)
        yield search.results()

    return held.select("doc_id", "n", "postings").mapInArrow(run, "query long, doc_id long, score long")


def _search(documents: DataFrame, items: list, k: int, id_column: str, text_column: str) -> DataFrame:
    """Results of one block of queries ``(item_id, terms)``."""
    spark = documents.sparkSession
    vocabulary = np.unique(np.concatenate([terms for _, terms in items]))
    queries = [np.searchsorted(vocabulary, terms) for _, terms in items]
    held = cut(postings(documents, vocabulary, id_column, text_column))
    count, terms = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
                        for df in _documents_with(held, len(vocabulary)).tolist()], np.int64)
    rounds = 1
    while count > k * GROWTH ** rounds:
        rounds += 1
    place = F.xxhash64("doc_id").bitwiseAND(_IDS - 1)
    ranking = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    best, bar, start = None, {}, 0
    for left in reversed(range(rounds)):
        end = _IDS // GROWTH ** left
        found = _best_in(held.where((place >= start) & (place < end)), queries, vocabulary, weights, (count, max(terms, 1)), bar, k)
        best = found if best is None else best.unionByName(found)
        best = cut(best.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)).drop("rank")
        if left:
            last = best.groupBy("query").agg(F.count("*").alias("n"), F.max(F.struct(-F.col("score"), "doc_id")).alias("last"))
            bar = {row.query: (-row.last[0], row.last[1]) for row in last.where(F.col("n") == k).collect()}
        start = end
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query long, item_id long")
    return (best.withColumn("rank", F.row_number().over(ranking)).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score"))


def search(documents: DataFrame, queries: DataFrame, k: int = 50, query_id: str = "item_id", query_text: str = "text",
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term is a run of letters, digits and characters beyond ASCII; ``A`` to ``Z``
    count as lower case.  Rare terms weigh more, repeats add less and less, and
    longer documents need more of them.  Only scores above 0 count, and of equal
    scores the smaller ``doc_id`` comes first.

    Null and empty texts have no terms, so such queries have no rows and such
    documents are in none.  Query rows that share an id are one query with the
    terms of all; a null id is an id of its own.  Documents without an id are
    ignored, and repeated ones are ranked each.  Without documents or queries the
    result is empty.  Terms are compared by 64-bit hashes.
    """
    prepare(documents)
    coded = cut(query_terms(queries, query_id, query_text).groupBy("item_id").agg(F.collect_set("terms").alias("terms")))
    blocks = max(1, math.ceil(coded.count() / QUERIES))
    result = None
    for block in range(blocks):
        rows = coded.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        items = [(r.item_id, np.unique(np.frombuffer(b"".join(r.terms), np.uint64))) for r in rows]
        items = [(item, terms) for item, terms in items if len(terms)]
        if items:
            found = _search(documents, items, k, id_column, text_column)
            result = found if result is None else result.unionByName(found)
    if result is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return result


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
