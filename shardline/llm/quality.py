"""Quality by weak supervision: rules vote, expectation-maximisation weighs them.

Each rule votes that a text is good (1) or bad (-1), or abstains (0). How often
a rule gives each vote on good and on bad texts is estimated from all texts
without labels, and the posterior probability of "good" decides, instead of
every rule having to pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.llm.text import staged, words
from shardline.sources.tables import read_table

MEASURES = {
    "n_words": "size(_words)",
    "word_chars": "length(array_join(_words, ''))",
    "n_symbols": "length(_text) - length(translate(_text, '#*$%&|<>', ''))",
    "n_symbol_runs": "regexp_count(_text, '[#*$%&|<>]+')",
    "n_lines": "size(_lines)",
    "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
    "n_distinct_words": "size(array_distinct(_words))",
    "n_repeat_words": """size(array_distinct(flatten(transform(
        filter(filter(sequence(0, size(_grams)), k -> get(_grams, k + 1) - get(_grams, k) <= _at),
               k -> slice(_words, int(get(_grams, k) & _at) + 1, 3) = slice(_words, int(get(_grams, k + 1) & _at) + 1, 3)),
        k -> flatten(transform(array(get(_grams, k) & _at, get(_grams, k + 1) & _at), at -> array(at, at + 1, at + 2)))))))""",
}
"""What the rules look at. ``_grams`` holds the 3-word windows in hash order: equal ones are
neighbours, found by their hashes and then compared by their words. Each is one bigint: its
hash, then its place in as many bits as the text needs (``_at`` has them set)."""

RULES = {
    "length": ("n_words >= 100", "n_words < 30"),
    "word_length": ("word_chars between 3 * n_words and 9 * n_words", "word_chars not between 2 * n_words and 14 * n_words"),
    "symbols": ("50 * n_symbols < n_words", "10 * n_symbols > n_words"),
    "symbol_runs": ("100 * n_symbol_runs < n_words", "8 * n_symbol_runs > n_words"),
    "symbol_share": ("200 * n_symbols < word_chars", "20 * n_symbols > word_chars"),
    "lines": ("n_lines >= 3 and n_dup_lines = 0", "4 * n_dup_lines > n_lines"),
    "repeats": ("10 * n_repeat_words < n_words", "4 * n_repeat_words > n_words"),
    "variety": ("2 * n_distinct_words > n_words", "4 * n_distinct_words < n_words"),
}
"""Per rule, when it votes good and when it votes bad. Their number bounds the table of vote patterns."""


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of MEASURES (bigint); input columns of these names are replaced."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in MEASURES]).alias("_doc"),
                       F.coalesce("text", F.lit("")).alias("_text"), words("text").alias("_words"),
                       F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("_lines"))
    rows = rows.withColumn("_at", F.expr("shiftleft(1L, length(bin(size(_words)))) - 1"))
    grams = F.expr(f"""sort_array(transform(if(size(_words) < 3, array(), sequence(0, size(_words) - 3)),
        i -> (xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)) & ({(1 << 63) - 1} - _at)) | i))""")
    return rows.withColumn("_grams", grams).select(
        "_doc.*", *[F.expr(e).cast("bigint").alias(name) for name, e in MEASURES.items()])


def vote(rule: str) -> Column:
    good, bad = RULES[rule]
    return F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).cast("int")


def good_probability(votes: list[Column], weights: list[float]) -> Column:
    """Posterior probability of "good": ``weights`` has the prior's log odds, then those of each rule's votes -1, 0, 1.

    The weights enter as one array, so Spark compiles this expression once for all passes.
    """
    table = F.array(*map(F.lit, weights))
    odds = sum((F.get(table, 3 * k + 2 + v) for k, v in enumerate(votes)), F.get(table, F.lit(0)))
    return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: DataFrame, passes: int = 25) -> list[float]:
    """Estimate how each rule votes on good and on bad texts by expectation-maximisation.

    ``patterns`` has one row per combination of votes and its number ``n`` of texts: at most
    3 ** rules rows whatever the corpus. The start trusts every rule alike; rates are smoothed
    by one vote of each kind, so they stay defined for an empty table.
    """
    votes = [F.col(rule) for rule in RULES]
    weights = [0.0] + [-2.0, 0.0, 0.5] * len(RULES)
    for _ in range(passes):
        shared = patterns.withColumn("good", F.col("n") * good_probability(votes, weights)).withColumn("bad", F.col("n") - F.col("good"))
        sums = [F.sum(F.when(column == v, F.col(x))) for column in votes for v in (-1, 0, 1) for x in ("good", "bad")]
        n_good, n_bad, *got = [x or 0.0 for x in shared.agg(F.sum("good"), F.sum("bad"), *sums).first()]
        before, weights = weights, [math.log((n_good + 1) / (n_bad + 1))] + [
            math.log((a + 1) / (n_good + 3) * (n_bad + 3) / (b + 1)) for a, b in zip(got[::2], got[1::2])]
        if max(abs(x - y) for x, y in zip(before, weights)) < 0.001:
            break
    return weights


def score_quality(docs: DataFrame) -> DataFrame:
    """Add the measures, one vote column per rule (``vote_<rule>``) and ``good``, the posterior.

    A null text counts as empty: no words, so most rules abstain or vote against it. Repeated
    rows are scored alike and each count; an empty table gives an empty result. The text is
    read once: its measures are staged and everything else works on those.
    """
    measured = measure(docs)
    measured = staged(measured.drop("text"), "quality-measures")
    named = measured.withColumns({f"vote_{rule}": vote(rule) for rule in RULES})
    patterns = staged(named.groupBy(*[F.col(f"vote_{r}").alias(r) for r in RULES]).agg(F.count(F.lit(1)).alias("n")), "quality-votes")
    return named.withColumn("good", good_probability([F.col(f"vote_{r}") for r in RULES], fit_votes(patterns)))


def quality_report(spark, folder: str) -> DataFrame:
    """Measures and verdict per document: very short or mostly repeated texts fail outright, the posterior judges the rest."""
    scored = score_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), "good")
