"""Quality rules combined by weak supervision.

Each rule looks at one property of a text and votes for good, for bad, or
abstains.  Instead of dropping every text that fails any rule,
expectation-maximisation estimates from how the rules agree over all documents
how often each one votes which way on good and on bad texts, and a text is kept
when its probability of being good is high enough.  Texts are measured with DataFrame functions only; the
estimation works on the counts of distinct vote patterns, of which there are at
most three to the power of the number of rules.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.tables import cut

BLANKS = r"[\x20\x09-\x0D]+"

#: For each rule: what it measures, up to which value it votes for good, and from which value for bad.
RULES = {
    "word_length": ("abs(word_chars / n_words - 6)", 3.5, 6.0),
    "symbols": ("n_symbols / n_words", 0.1, 0.3),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, 0.3),
    "repeated_words": ("n_repeat_words / n_words", 0.15, 0.35),
    "non_letters": ("1 - n_letters / word_chars", 0.12, 0.25),
    "capitals": ("n_capitals / word_chars", 0.15, 0.4),
    "exclamations": ("n_exclamations / n_words", 0.1, 0.4),
}
#: A text is kept from this probability of being good.
LEAST_CHANCE = 0.5
ROUNDS = 50

#: How often a rule is expected to vote 1, 0 or -1 on good and on bad texts before any is seen,
#: and how much that counts, as a share of all texts.
EXPECTED = {1: (0.95, 0.5), 0: (0.04, 0.2), -1: (0.01, 0.3)}
EXPECTED_WEIGHT = 0.02


def _kept_length(column: str, unwanted: str) -> Column:
    """Characters that remain without those that the pattern matches."""
    return F.char_length(F.regexp_replace(column, unwanted, "")).cast("long")


def measure(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of words, characters, symbols, repeated lines and words of each text.

    ``n_repeat_words`` counts words in runs of three words found at least twice in the text.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    split = docs.select(
        "doc_id", F.array_remove(F.split("text", BLANKS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    runs = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array_join("words", "").alias("solid"),
        # Sorted by hash, equal runs of three words stand side by side; the words themselves decide.
        F.expr("""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> named_struct(
                    'hash', xxhash64(w, get(words, i + 1), get(words, i + 2)),
                    'run', struct(w, get(words, i + 1), get(words, i + 2)), 'at', i)))""").alias("runs"))
    return runs.select(
        "doc_id", "n_words", "n_lines", "n_dup_lines",
        F.char_length("solid").cast("long").alias("word_chars"),
        _kept_length("solid", r"[^#*$%&|<>]+").alias("n_symbols"),
        _kept_length("solid", r"\P{L}+").alias("n_letters"),
        _kept_length("solid", r"\P{Lu}+").alias("n_capitals"),
        _kept_length("solid", r"[^!]+").alias("n_exclamations"),
        F.expr("""cast(size(array_distinct(flatten(transform(
                    filter(runs, (r, k) -> r.run = get(runs, k - 1).run or r.run = get(runs, k + 1).run),
                    r -> array(r.at, r.at + 1, r.at + 2))))) as long)""").alias("n_repeat_words"))


def estimate(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Weights for the votes, from counted patterns of votes (1, 0 or -1).

    Returns the log-odds of a text being good before any vote, and for each rule
    what a vote adds to them.
    """
    if not patterns:
        return 0.0, [{v: 0.0 for v in EXPECTED} for _ in RULES]
    total = sum(n for _, n in patterns)
    held = EXPECTED_WEIGHT * total
    good = [0.9 if min(votes) >= 0 else 0.2 for votes, _ in patterns]
    for _ in range(ROUNDS):
        share = (sum(g * n for g, (_, n) in zip(good, patterns, strict=True)) + held) / (total + 2 * held)
        weights = []
        for k in range(len(patterns[0][0])):
            seen = {v: [held * e for e in EXPECTED[v]] for v in EXPECTED}
            for g, (votes, n) in zip(good, patterns, strict=True):
                seen[votes[k]][0] += g * n
                seen[votes[k]][1] += (1 - g) * n
            sums = [sum(x[side] for x in seen.values()) for side in (0, 1)]
            weights.append({v: log(x[0] / sums[0]) - log(x[1] / sums[1]) for v, x in seen.items()})
        odds = log(share / (1 - share))
        good = [1 / (1 + exp(-max(-30.0, min(30.0, odds + sum(w[v] for w, v in zip(weights, votes, strict=True))))))
                for votes, _ in patterns]
    return odds, weights


def apply_rules(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure, vote and combine: one row per input row with ``doc_id``, all measures, ``quality`` and ``kept``.

    ``base_failed`` texts have under 50 words, or more than half of their words in
    repeated runs; they are never kept.  On a text without words (null, empty,
    blank) all rules abstain.  Repeated rows and rows without an id count like others.
    """
    measured = cut(measure(documents, id_column, text_column))
    votes = F.array(*[
        F.expr(f"case when n_words = 0 then 0 when {value} <= {good} then 1 when {value} >= {bad} then -1 else 0 end")
        for value, good, bad in RULES.values()])
    voted = measured.withColumn("votes", votes)
    counts = voted.groupBy("votes").count().collect()
    odds, weights = estimate([(tuple(r["votes"]), r["count"]) for r in counts])
    log_odds = F.lit(odds)
    for k, weight in enumerate(weights):
        log_odds += F.get(F.array(*[F.lit(weight[v]) for v in (-1, 0, 1)]), F.get("votes", F.lit(k)) + 1)
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (voted.withColumn("quality", 1 / (1 + F.exp(-log_odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= LEAST_CHANCE)))


def document_rules(spark, data_dir: str) -> DataFrame:
    """Measures of each of ``documents`` and whether the weighted rules keep it."""
    return apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
