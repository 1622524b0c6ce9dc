"""Remove long word sequences that already occurred earlier in the corpus.

Equal passages are found by recompression. Every text is rewritten in rounds: short runs of
one word, then pairs of symbols, become new symbols named by a hash of what they stand for,
so the same passage gets the same symbols in every text, except near its ends. Each window
of n words is known by one symbol border well inside it. Borders that several blocks of
documents share reveal candidates, whose whole windows are then compared.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm import blocks
from shardline.llm.blocks import STEP, Words, mixed, window_hashes
from shardline.llm.files import locate
from shardline.llm.text import staged
from shardline.sources.tables import read_table

LENGTH = 20
LONGEST_RUN = 3
BORDERS, WINDOWS = 0, 1
NONE = np.uint64((1 << 64) - 1)
WORD = re.compile(r"([^ \t-\r]+)")


def merge(symbols: np.ndarray, sizes: np.ndarray, joined: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join every symbol marked in ``joined`` to the one before it; ``names`` holds the new names at the first parts."""
    first = np.flatnonzero(~joined)
    return names[first], np.add.reduceat(sizes, first), first


def symbol_borders(text: Words, n: int) -> tuple[np.ndarray, int]:
    """Places where a symbol starts, and how far from a window's ends they are sure to agree.

    A border is decided by the symbols around it, so each round widens the uncertain margin.
    Rounds go on while any window of n words keeps a border inside both margins.
    """
    symbols, places = text.hashes, np.arange(len(text.hashes))
    sizes, opens = np.ones(len(symbols), np.int64), np.zeros(len(symbols) + 1, bool)
    opens[text.starts] = True  # nothing is joined across documents
    if not len(symbols):
        return opens[:-1], 0
    same = np.concatenate([[False], symbols[1:] == symbols[:-1]]) & ~opens[:-1]
    run = np.cumsum(~same) - 1
    length = np.minimum(np.bincount(run)[run], LONGEST_RUN + 1)  # a window may see only a part of a longer run
    names = np.where(length > 1, mixed(symbols + length.astype(np.uint64) * STEP), symbols)
    symbols, sizes, kept = merge(symbols, sizes, same & (length <= LONGEST_RUN), names)
    places, margin, longest = places[kept], LONGEST_RUN, LONGEST_RUN
    while True:
        limit = max(LONGEST_RUN + 1, longest * 2 - 2)
        if n - 2 * (margin + longest) + 1 < limit:
            break
        left = (symbols & np.uint64(1 << 40)) == 0
        pair = left[:-1] & ~left[1:] & (sizes[:-1] + sizes[1:] <= limit) & ~opens[places[1:]]
        names = symbols.copy()
        names[:-1][pair] = mixed(symbols[:-1][pair] * STEP + symbols[1:][pair])
        symbols, sizes, kept = merge(symbols, sizes, np.concatenate([[False], pair]), names)
        places, margin, longest = places[kept], margin + longest, limit
    borders = np.zeros(len(text.hashes), bool)
    borders[places] = True
    return borders, margin


def window_borders(text: Words, n: int) -> np.ndarray:
    """For each place, the key of the border that stands for the window of n words starting there.

    A border's key is a hash of the words within the margin around it; of several borders in
    a window the smallest key is taken, so equal windows take the same one.
    """
    borders, margin = symbol_borders(text, n)
    keys = np.where(np.roll(borders, -margin), window_hashes(text.hashes, max(2 * margin, 1)), NONE)
    have, width = 1, n - 2 * margin + 1
    while have < width:
        step = min(have, width - have)
        keys = np.minimum(keys, np.roll(keys, -step))
        have += step
    return keys


def full_windows(text: Words, n: int) -> np.ndarray:
    """Places where a window of n words starts and ends in one document."""
    ends = np.repeat(text.starts[1:], np.diff(text.starts))
    return np.flatnonzero(np.arange(len(text.hashes)) + n <= ends)


def doc_ids(text: Words) -> np.ndarray:
    """Ids by document; null comes last, after every other."""
    return pc.fill_null(text.docs["doc_id"].combine_chunks(), np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def candidates(text: Words, rows: pa.Table, n: int) -> tuple[np.ndarray, ...]:
    """Windows whose border other blocks have too: their different keys and the first document of each."""
    at = full_windows(text, n)
    borders = window_borders(text, n)[at]
    shared = blocks.answers_of(rows, BORDERS, "bool")
    asked = shared[np.searchsorted(blocks.different(borders), borders)] if len(at) else np.zeros(0, bool)
    keys, number = np.unique(window_hashes(text.hashes, n)[at][asked], return_inverse=True)
    first = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(first, number, doc_ids(text)[text.doc_of[at][asked]])
    return keys, first


def repeated_words(text: Words, keys: np.ndarray, earlier: np.ndarray, n: int) -> np.ndarray:
    """Marks every word in a window that starts earlier too: elsewhere (``earlier``, by key), or in this block."""
    at = full_windows(text, n)
    marks = np.zeros(len(text.hashes) + 1, np.int64)
    if len(at):
        windows, doc = window_hashes(text.hashes, n)[at], text.doc_of[at]
        number = np.unique(windows, return_inverse=True)[1]
        first_doc = np.full(number.max() + 1, np.iinfo(np.int64).max)
        ids = doc_ids(text)[doc]
        np.minimum.at(first_doc, number, ids)
        repeated = first_doc[number] < ids
        within = np.ones(len(at), bool)
        within[np.unique(mixed(windows ^ (doc.astype(np.uint64) * STEP)), return_index=True)[1]] = False
        repeated |= within
        if len(keys):
            place = np.minimum(np.searchsorted(keys, windows), len(keys) - 1)
            repeated |= earlier[place] & (keys[place] == windows)
        np.add.at(marks, at[repeated], 1)
        np.add.at(marks, at[repeated] + n, -1)
    return np.cumsum(marks)[:-1] > 0


def cut_text(text: str, stay: np.ndarray) -> str:
    """The text with the words that stay and the space between them as it was.

    Where words are gone, a line break before or behind them stays, with the indentation behind it.
    """
    parts = WORD.split(text)
    space, found = parts[::2], parts[1::2]
    out, last = [], -1
    for at in np.flatnonzero(stay).tolist():
        before, behind = space[last + 1], space[at]
        if out and at > last + 1:
            behind = "\n" * (before.count("\n") - behind.count("\n")) + behind if "\n" in behind else before
        out += [behind if out else space[0], found[at]]
        last = at
    return "".join([*out, space[-1]]) if out else ""


def kept_texts(path: str, text: Words, removed: np.ndarray, layout: bool) -> pa.Table:
    """Every document of a block with n_words, n_removed and ``kept``: its other words, joined by blanks or laid out as before."""
    files, name = locate(path)
    done, docs = 0, pq.read_table(name, filesystem=files, columns=["doc", "text"])
    kept = []
    for batch in docs.select(["text"]).to_batches(max_chunksize=256):
        flat = pc.list_flatten(pc.ascii_split_whitespace(pc.fill_null(batch.column(0), "")))
        flat = flat.filter(pc.not_equal(flat, ""))
        bounds = text.starts[done:done + len(batch) + 1]
        stay = ~removed[bounds[0]:bounds[-1]]
        offsets = np.concatenate([[0], np.cumsum(stay)])[bounds - bounds[0]]
        if layout:
            parts = np.split(stay, (bounds - bounds[0])[1:-1])
            kept.append(pa.array([t or "" if s.all() else cut_text(t, s) for t, s in zip(batch.column(0).to_pylist(), parts)], pa.string()))
        else:
            kept.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat.filter(pa.array(stay))), " "))
        done += len(batch)
    n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[text.starts])
    return pa.table({"doc": docs["doc"], "text": docs["text"], "n_words": pa.array(np.diff(text.starts), pa.int64()),
                     "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.chunked_array(kept, pa.string())})


def remove_repeats(docs: DataFrame, n: int = LENGTH, layout: bool = False) -> DataFrame:
    """``docs`` with n_words, n_removed and ``kept``: the text without words of earlier passages.

    A word goes if it lies in n consecutive words that also start earlier: in a document with
    a smaller doc_id, or earlier in the same row. All windows are judged on the input. Null
    ids come last; rows that share an id are not earlier than one another. A null text has no
    words and keeps ''; shorter texts than n words stay whole. Input columns n_words,
    n_removed and kept are replaced. An empty table gives an empty result.

    The words of ``kept`` are joined by blanks; with ``layout`` they keep their lines and indentation.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    staged_docs = blocks.stage_blocks(docs, "substring-blocks")
    ranges = blocks.range_count(staged_docs)

    def ask_borders(path: str) -> list[dict]:
        text = blocks.read_block(path)
        keys = blocks.different(window_borders(text, n)[full_windows(text, n)])
        return blocks.requests(path, BORDERS, ranges, keys, np.ones(len(keys), bool))

    shared = staged(blocks.answer(blocks.ask(staged_docs, ask_borders), lambda key, _: np.bincount(key)[key] > 1, "bool"), "substring-borders")

    def ask_windows(rows: pa.Table) -> pa.Table:
        path = rows["block"][0].as_py()
        keys, first = candidates(blocks.read_block(path), rows, n)
        return pa.Table.from_pylist(blocks.requests(path, WINDOWS, ranges, keys, first), blocks.ASKED)

    def has_earlier(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
        first = np.full(key.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, key, doc)
        return first[key] < doc

    asked = blocks.by_block(shared, ranges).applyInArrow(ask_windows, blocks.REQUESTS)
    verified = blocks.answer(asked, has_earlier, "int64")

    def cut(rows: pa.Table) -> pa.Table:
        path = rows["block"][0].as_py()
        text = blocks.read_block(path)
        keys, _ = candidates(text, rows, n)
        return kept_texts(path, text, repeated_words(text, keys, blocks.answers_of(rows, WINDOWS, "bool"), n), layout)

    doc = F.struct(*[c for c in docs.columns if c != "text"])
    schema = docs.select(doc.alias("doc"), F.col("text").cast("string").alias("text")).schema
    for name, kind in (("n_words", "long"), ("n_removed", "long"), ("kept", "string")):
        schema = schema.add(name, kind)
    cleaned = blocks.by_block(shared.unionByName(staged(verified, "substring-windows")), ranges).applyInArrow(cut, schema)
    return cleaned.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns], "n_words", "n_removed", "kept")


def repeats_report(spark, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier passages, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
