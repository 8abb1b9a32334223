"""Toxic documents by weak supervision.

Many voters look at a text: one for each word or word stem that is suspicious,
be it from a short list of insults or found in labelled texts, and one for each
pattern.  A voter that sees nothing abstains.  A generative model estimates how
often each voter fires on toxic and on clean texts and how strongly voters
depend on each other, and gives every training text a probability.  A linear
classifier learns those probabilities and scores all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.samples import held_out, labelled_texts
from headway.llm.tables import cut, prepare
from headway.llm.text import LOWER, mix, owners, text_blocks, word_bounds

#: Most documents trained on, and most voters found in them.
TRAINING_DOCUMENTS = 8000
FOUND_VOTERS = 400
#: Documents that score at least this are predicted to be toxic.
THRESHOLD = 0.3

#: Insults in the languages of the corpus.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown",
           "dumbass", "asshole", "bastard", "bitch", "retard", "arschloch", "dummkopf", "abschaum", "versager",
           "connard", "salaud", "abruti", "ordure", "imbécile", "gilipollas", "cabrón", "imbécil", "basura", "estúpido")

#: Word stems are compared by their first bytes.
STEMS = (4, 5, 6, 7, 8)

_BORDER = np.ones(256, bool)
_BORDER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: Texts that shout or quarrel: share of exclamation and question marks, of capitals.
PATTERNS = (("marks", b"!?", 0.02), ("capitals", bytes(range(0x41, 0x5B)), 0.3))


def _stems(data: np.ndarray, offsets: np.ndarray):
    """Yield ``(keys, documents)`` for the stems of each length and for whole words of up to 8 bytes."""
    data = np.append(LOWER[data], np.zeros(8, np.uint8))
    starts, ends, heads = word_bounds(data[:-8], offsets, _BORDER)
    size, of = ends - starts, owners(heads)
    packed = np.zeros(len(starts), np.uint64)
    for k in range(8):
        packed |= np.where(size > k, data[starts + k], 0).astype(np.uint64) << np.uint64(8 * k)
        if k + 1 in STEMS:
            fits = size > k + 1
            yield mix(packed[fits] + np.uint64(k + 1)), of[fits]
    fits = (size <= 8) & (size > 2)
    yield mix(packed[fits] ^ np.uint64(0xA5A5A5A5A5A5A5A5)), of[fits]


def _word_key(word: str) -> int:
    """The most specific key that :func:`_stems` gives for a word."""
    data = np.frombuffer(word.encode(), np.uint8)
    keys = [k for k, _ in _stems(data, np.array([0, len(data)])) if len(k)]
    return int(keys[-1][0])


def _counts(batches):
    """How many toxic and clean documents have each stem."""
    for batch in batches:
        labels = batch.column(0).to_numpy()
        for first, last, data, offsets in text_blocks(batch.column(1)):
            label = labels[first:last]
            for keys, of in _stems(data, offsets):
                order = np.lexsort((of, keys))
                keys, of = keys[order], of[order]
                new = np.ones(len(of), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
                key, place = np.unique(keys[new], return_inverse=True)
                toxic = np.bincount(place, weights=label[of[new]] == 1, minlength=len(key)).astype(np.int64)
                total = np.bincount(place, minlength=len(key))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(toxic), pa.array(total - toxic)], ["key", "toxic", "clean"])


def _fired(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(document, voter)`` pairs of a block: stems by place in the sorted ``keys``, then patterns."""
    maybe = np.zeros(1 << 16, bool)
    maybe[keys & np.uint64(0xFFFF)] = True
    pairs = []
    for found, of in _stems(data, offsets):
        hit = np.flatnonzero(maybe[found & np.uint64(0xFFFF)])
        found, of = found[hit], of[hit]
        place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        right = keys[place] == found
        pairs.append(of[right] * (len(keys) + len(PATTERNS)) + place[right])
    size = np.maximum(np.diff(offsets), 1)
    for i, (_, letters, share) in enumerate(PATTERNS):
        table = np.zeros(256, bool)
        table[list(letters)] = True
        seen = np.concatenate([[0], np.cumsum(table[data])])
        loud = np.flatnonzero((seen[offsets[1:]] - seen[offsets[:-1]]) / size > share)
        pairs.append(loud * (len(keys) + len(PATTERNS)) + len(keys) + i)
    return np.divmod(np.unique(np.concatenate(pairs)), len(keys) + len(PATTERNS))


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from votes (texts by voters) and the noisy given labels.

    Expectation-maximisation: rates of every voter on toxic and clean texts,
    then probabilities.  A voter counts less the more it fires together with
    others on texts of the same kind.
    """
    votes = votes.astype(np.float64)
    chance = np.where(labels == 1, 0.95, 0.05)
    given = np.log(chance / (1 - chance))
    for _ in range(rounds):
        toxic, clean = chance.sum(), (1 - chance).sum()
        on_toxic = (chance @ votes + 0.05) / (toxic + 1)
        on_clean = ((1 - chance) @ votes + 0.05) / (clean + 1)
        rest = (votes - on_toxic) * np.sqrt(chance)[:, None]
        spread = np.sqrt((rest ** 2).sum(0)) + 1e-6
        together = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(np.where(together > 0.3, together, 0).sum(0), 1)
        seen = votes @ (weight * np.log(on_toxic / on_clean))
        unseen = (1 - votes) @ (weight * np.log((1 - on_toxic) / (1 - on_clean)))
        new = 1 / (1 + np.exp(-np.clip(seen + unseen + given, -30, 30)))
        done = np.abs(new - chance).max() < 1e-4
        chance = new
        if done:
            break
    return chance


def linear_classifier(votes: np.ndarray, chance: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on soft labels, with a small penalty on large weights."""
    votes = votes.astype(np.float64)
    weights, offset = np.zeros(votes.shape[1]), float(np.log((chance.mean() + 1e-3) / (1 - chance.mean() + 1e-3)))
    speed = np.zeros(len(weights) + 1)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(votes @ weights + offset, -30, 30))) - chance
        slope = np.append(error @ votes + 0.02 * weights, error.sum())
        speed += slope ** 2
        step = 0.5 * slope / np.sqrt(speed + 1e-9)
        weights, offset = weights - step[:-1], offset - step[-1]
    return weights, offset


def score_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> DataFrame:
    """Add ``toxicity_score``, the probability that a text is toxic, to every document.

    Trains on at most ``TRAINING_DOCUMENTS`` labelled documents that are not held
    out; without labels, only the listed insults vote and every text scores
    low.  Null and empty texts score as texts on which no voter fires.  All
    input columns and rows are kept.
    """
    prepare(documents)
    sample = cut(labelled_texts(documents, labels, label_column, TRAINING_DOCUMENTS, id_column, text_column))
    kinds = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = kinds.get(1, 0), kinds.get(0, 0)
    known = np.unique(np.array([_word_key(w) for w in INSULTS], np.uint64))
    expected = F.lit(toxic / max(1, toxic + clean)) * (F.col("toxic") + F.col("clean"))
    found = (sample.mapInArrow(_counts, "key long, toxic long, clean long").groupBy("key")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(f"toxic >= 3 and toxic > 3 * clean * {toxic / max(1, clean)}")
             .orderBy(((F.col("toxic") - expected) / F.sqrt(expected)).desc(), "key").limit(FOUND_VOTERS).collect())
    keys = np.unique(np.append(known, np.array([r.key for r in found], np.int64).view(np.uint64)))

    def vote(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                of, voter = _fired(data, offsets, keys)
                bounds = np.searchsorted(of, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(voter.astype(np.int32)))], ["label", "voters"])

    seen = sample.mapInArrow(vote, "label int, voters array<int>").collect()
    votes = np.zeros((len(seen), len(keys) + len(PATTERNS)), bool)
    for i, r in enumerate(seen):
        votes[i, r.voters] = True
    if seen:
        weights, offset = linear_classifier(votes, label_model(votes, np.array([r.label for r in seen])))
    else:
        weights, offset = np.where(np.isin(keys, known), 1.0, 0.0), -3.0
        weights = np.append(weights, np.zeros(len(PATTERNS)))

    def run(batches):
        for batch in batches:
            scores = []
            for first, last, data, offsets in text_blocks(batch.column(batch.schema.get_field_index(text_column))):
                of, voter = _fired(data, offsets, keys)
                total = np.bincount(of, weights=weights[voter], minlength=last - first) + offset
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield batch.append_column("toxicity_score", pa.array(np.concatenate(scores) if scores else np.empty(0)))

    schema = documents.drop("toxicity_score").schema.add("toxicity_score", "double")
    return documents.drop("toxicity_score").mapInArrow(run, schema)


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity score and prediction for each of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity_score").alias("score"),
                         (F.col("toxicity_score") >= THRESHOLD).cast("int").alias("predicted"))
