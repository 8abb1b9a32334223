"""Document quality from learned subword embeddings.

Words and character n-grams are hashed to rows of an embedding table.  A
document is the average of its rows; a softmax layer turns it into a
probability.  The table is trained by stochastic gradient descent in numpy on a
bounded sample of labelled documents.  Averaging is linear, so for scoring the
trained table collapses to one number per row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.samples import held_out, labelled_texts
from headway.llm.tables import prepare
from headway.llm.text import SEPARATORS, owners, span_hashes, text_blocks, word_bounds

#: Most documents trained on, rows of the table (words, then n-grams), vector length, passes and step size.
TRAINING_DOCUMENTS = 3000
WORD_ROWS = NGRAM_ROWS = 1 << 15
DIMENSIONS, PASSES, STEP = 8, 12, 20.0
NGRAMS = (3, 4)
#: Documents that score at least this are predicted to be good.
THRESHOLD = 0.7

_REPEATED = 0  # the row that stands for a word equal to the one before it


def _features(data: np.ndarray, offsets: np.ndarray):
    """Yield ``(rows, documents)`` for all words, repeated words and n-grams of a block."""
    starts, ends, heads = word_bounds(data, offsets)
    words, of = span_hashes(data, starts, ends), owners(heads)
    yield (words % np.uint64(WORD_ROWS - 1)).astype(np.int32) + 1, of
    again = np.flatnonzero((words[1:] == words[:-1]) & (of[1:] == of[:-1]))
    yield np.full(len(again), _REPEATED, np.int32), of[again]
    blank = SEPARATORS[data]
    plain = np.where(blank, 0x20, data).astype(np.uint32)
    position_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for n in NGRAMS:
        if len(data) < n:
            continue
        m = len(data) - n + 1
        code, inside = plain[:m].copy(), position_of[:m] == position_of[n - 1:]
        for k in range(1, n):
            code = code * np.uint32(0x01000193) ^ plain[k:m + k]
            if k < n - 1:
                inside &= ~blank[k:m + k]
        row = ((code * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int32) + WORD_ROWS
        yield row[inside], position_of[:m][inside]


def _bags(batches):
    """Distinct feature rows of each labelled document with their shares."""
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column(1)):
            rows, of = (np.concatenate(x) for x in zip(*_features(data, offsets), strict=True))
            key, counts = np.unique(of.astype(np.int64) * (WORD_ROWS + NGRAM_ROWS) + rows, return_counts=True)
            of, rows = np.divmod(key, WORD_ROWS + NGRAM_ROWS)
            bounds = np.searchsorted(of, np.arange(last - first + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first),
                 pa.array([rows[a:b].astype("<i4").tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]),
                 pa.array([(counts[a:b] / max(1, counts[a:b].sum())).astype("<f4").tobytes()
                           for a, b in zip(bounds, bounds[1:], strict=False)])], ["label", "rows", "shares"])


def train(bags: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 7) -> tuple[np.ndarray, float]:
    """Log-odds of the label 1 for each table row, and their offset, from ``(label, rows, shares)`` bags."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1, 1, (WORD_ROWS + NGRAM_ROWS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    out = np.zeros((DIMENSIONS + 1, 2), np.float32)
    bags = [b for b in bags if len(b[1])]
    steps = max(1, PASSES * len(bags))
    for step in range(PASSES * len(bags)):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        label, rows, shares = bags[order[step % len(bags)]]
        pace = 1 - step / steps
        hidden = np.append(shares @ table[rows], np.float32(1))
        logits = hidden @ out
        chance = np.exp(logits - logits.max())
        error = chance / chance.sum()
        error[label] -= 1
        back = out[:-1] @ error
        out -= np.float32(0.1 * pace) * np.outer(hidden, error)
        table[rows] -= np.float32(STEP * pace) * shares[:, None] * back
    change = out[:, 1] - out[:, 0]
    return table @ change[:-1], float(change[-1])


def score_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> DataFrame:
    """Add ``quality_score``, the probability that a text is labelled 1, to every document.

    Trains on at most ``TRAINING_DOCUMENTS`` labelled documents that are not held
    out.  A text without words (null, empty, blank) gets the score 0; if no label
    is known, every other text gets 0.5.  All input columns and rows are kept.
    """
    prepare(documents)
    sample = labelled_texts(documents, labels, label_column, TRAINING_DOCUMENTS, id_column, text_column)
    bags = [(r.label, np.frombuffer(r.rows, "<i4"), np.frombuffer(r.shares, "<f4"))
            for r in sample.mapInArrow(_bags, "label int, rows binary, shares binary").collect()]
    odds, offset = train(bags)
    shared = documents.sparkSession.sparkContext.broadcast(odds)

    def run(batches):
        for batch in batches:
            scores = []
            for first, last, data, offsets in text_blocks(batch.column(batch.schema.get_field_index(text_column))):
                total, count = np.zeros(last - first), np.zeros(last - first)
                for rows, of in _features(data, offsets):
                    total += np.bincount(of, weights=shared.value[rows], minlength=last - first)
                    count += np.bincount(of, minlength=last - first)
                _, _, heads = word_bounds(data, offsets)
                chance = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + offset, -30, 30)))
                scores.append(np.where(np.diff(heads) > 0, chance, 0.0))
            yield batch.append_column("quality_score", pa.array(np.concatenate(scores) if scores else np.empty(0)))

    schema = documents.drop("quality_score").schema.add("quality_score", "double")
    return documents.drop("quality_score").mapInArrow(run, schema)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality score and prediction for each of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
