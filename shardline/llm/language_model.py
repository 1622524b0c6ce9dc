"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word before it,
how often it occurs at all, and a small constant for any word. The mixture depends on how
often the word before was seen. Its weights are learnt by expectation-maximisation on a
fold of the training documents, each measured against counts without its own words.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm import blocks
from shardline.llm.blocks import STEP, mixed
from shardline.llm.text import staged
from shardline.sources.tables import read_table

WORDS, PAIRS = 0, 1
FOLDS, HELD_OUT, TUNING = 7, 2, 3
"""Documents fall into folds by a checksum of their id: one is never learnt from, one sets the mixture."""

END = np.uint64(0x5EED0FE2D0C)
"""Stands for the end of a text, and for what comes before its first word."""

LEVELS = 40
"""Classes of context frequency: unseen, then by powers of two."""

GRAIN = 4
"""Held-out words are counted by their estimates, rounded to quarter powers of two."""


class Tokens(NamedTuple):
    ids: pa.ChunkedArray
    fold: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    doc: np.ndarray


def read_tokens(path: str) -> Tokens:
    """All tokens of a block: each text's words in lower case, then one end."""
    text = blocks.read_block(path, lower=True)
    ids, n_docs = text.docs["doc_id"], len(text.starts) - 1
    fold = np.array([zlib.crc32(str(i).encode()) % FOLDS if i is not None else -1 for i in ids.to_pylist()], np.int64)
    words = np.full(len(text.hashes) + n_docs, END)
    words[np.arange(len(text.hashes)) + text.doc_of] = text.hashes
    before = np.roll(words, 1)
    return Tokens(ids, fold, words, mixed(before * STEP + words), np.repeat(np.arange(n_docs), np.diff(text.starts) + 1))


def count_keys(path: str, ranges: int) -> list[dict]:
    """Different words and pairs of a block, with how often training documents use them."""
    tokens, out = read_tokens(path), []
    training = (tokens.fold != HELD_OUT)[tokens.doc]
    for kind, keys in ((WORDS, tokens.words), (PAIRS, tokens.pairs)):
        different, number = np.unique(keys, return_inverse=True)
        out += blocks.requests(path, kind, ranges, different, np.bincount(number, training, len(different)).astype(np.int32))
    return out


class Counts(NamedTuple):
    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray


def token_counts(tokens: Tokens, rows: pa.Table) -> Counts:
    """Corpus counts of every token, of the one before it and of the pair."""
    found = []
    for kind, keys in ((WORDS, tokens.words), (PAIRS, tokens.pairs)):
        found.append(blocks.answers_of(rows, kind, "int64")[np.unique(keys, return_inverse=True)[1]])
    return Counts(found[0], np.roll(found[0], 1), found[1])


def without_own(tokens: Tokens, counts: Counts) -> Counts:
    """The counts as if each token's own document had not been learnt from."""
    salt = tokens.doc.astype(np.uint64) * STEP
    own = []
    for keys in (tokens.words, tokens.pairs):
        _, number, times = np.unique(mixed(keys ^ salt), return_inverse=True, return_counts=True)
        own.append(times[number])
    return Counts(counts.word - own[0], counts.before - np.roll(own[0], 1), counts.pair - own[1])


def estimates(counts: Counts, total: int) -> tuple[np.ndarray, ...]:
    """Class of the context, and the probabilities by pair and by word."""
    level = np.minimum(np.frexp(counts.before.astype(float))[1], LEVELS - 1)
    return level, counts.pair / np.maximum(counts.before, 1), counts.word / max(total, 1)


def tuning_cells(rows: pa.Table, total: int) -> pa.Table:
    """Held-out tokens counted by context class and rounded estimates."""
    tokens = read_tokens(rows["block"][0].as_py())
    counts = token_counts(tokens, rows)
    chosen = np.flatnonzero((tokens.fold == TUNING)[tokens.doc])
    tokens = tokens._replace(words=tokens.words[chosen], pairs=tokens.pairs[chosen], doc=tokens.doc[chosen])
    level, pair, word = estimates(without_own(tokens, Counts(*(c[chosen] for c in counts))), total)
    with np.errstate(divide="ignore"):
        grain = lambda p: np.where(p > 0, np.round(GRAIN * np.log2(p)), 1).astype(np.int64)
        cells = pd.DataFrame({"level": level.astype(np.int64), "pair": grain(pair), "word": grain(word)})
    return pa.Table.from_pandas(cells.groupby(["level", "pair", "word"]).size().reset_index(name="n"), preserve_index=False)


def fit_mixture(cells: pd.DataFrame, unknown: float, passes: int = 60) -> np.ndarray:
    """Weights of the pair, word and constant estimates for each context class."""
    weights = np.tile([0.3, 0.6, 0.1], (LEVELS, 1))
    chance = lambda q: np.where(q > 0, 0.0, 2.0 ** (q / GRAIN))
    level, n = cells["level"].to_numpy(np.int64), cells["n"].to_numpy(float)
    p = np.stack([chance(cells["pair"].to_numpy(float)), chance(cells["word"].to_numpy(float)), np.full(len(cells), unknown)], 1)
    for _ in range(passes):
        parts = weights[level] * p
        parts *= (n / parts.sum(1))[:, None]
        sums = np.stack([np.bincount(level, parts[:, k], LEVELS) for k in range(3)], 1) + np.array([0.3, 0.6, 0.1])
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_block(rows: pa.Table, total: int, known: int, weights: np.ndarray) -> pa.Table:
    tokens = read_tokens(rows["block"][0].as_py())
    counts = token_counts(tokens, rows)
    level, pair, word = estimates(counts, total)
    w = weights[level]
    by_doc = lambda x: np.bincount(tokens.doc, x, len(tokens.fold))
    score = np.log10(w[:, 0] * pair + w[:, 1] * word + w[:, 2] / (known + 1))
    base = np.log10((counts.word + 1) / (total + known + 1))
    return pa.table({"doc_id": tokens.ids, "held_out": pa.array(tokens.fold == HELD_OUT),
                     "n_tokens": pa.array(by_doc(None).astype(np.int64)), "n_known": pa.array(by_doc(counts.word > 0).astype(np.int64)),
                     "train_tokens": pa.array(np.full(len(tokens.fold), total)), "base_score": pa.array(by_doc(base)), "score": pa.array(by_doc(score))})


SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text: ``score`` by the model, ``base_score`` by add-one word counts.

    ``docs`` needs doc_id (a whole number) and text. A null or empty text is one token, its
    end. Documents without an id are learnt from. Every row is scored, repeated ones alike;
    an empty table gives an empty result.
    """
    staged_docs = blocks.stage_blocks(docs.select("doc_id", "text"), "model-blocks")
    ranges = blocks.range_count(staged_docs)
    counted = staged(blocks.answer(blocks.ask(staged_docs, lambda path: count_keys(path, ranges)),
                                   lambda key, value: np.bincount(key, value).astype(np.int64)[key], "int32"), "model-counts")
    size = counted.where(F.col("kind") == WORDS).agg(F.sum("n_keys").alias("known"), F.sum("total").alias("total")).first()
    known, total = size.known or 0, size.total or 0
    cells = (blocks.by_block(counted, ranges).applyInArrow(lambda rows: tuning_cells(rows, total), "level bigint, pair bigint, word bigint, n bigint")
             .groupBy("level", "pair", "word").agg(F.sum("n").alias("n")))
    weights = fit_mixture(pd.DataFrame(cells.collect(), columns=cells.columns), 1 / (known + 1))  # bounded: classes x rounded estimates
    return blocks.by_block(counted, ranges).applyInArrow(lambda rows: score_block(rows, total, known, weights), SCORES)


def score_report(spark, folder: str) -> DataFrame:
    """Model and baseline log10 probability of every document."""
    return score_texts(read_table(spark, folder, "documents"))
