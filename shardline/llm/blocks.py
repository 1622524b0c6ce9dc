"""Corpus-wide questions about hashed word sequences, asked once per block of documents.

Looking up every word sequence of a corpus row by row would shuffle it many times over.
Here the documents are staged as Parquet files (blocks). A task sends the *different* keys
of a block, as packed numbers, to the tasks that own the key ranges; these answer in the
same order, and the answers of a block return to one task, which reads its file again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm.files import locate
from shardline.llm.text import staged
from shardline.session import work_folder

BLOCK_ROWS = 4000
"""Documents in a block at most; it bounds the memory of a task."""

REQUESTS = "kind int, range int, block string, keys binary, values binary"
ASKED = pa.schema([("kind", pa.int32()), ("range", pa.int32()), ("block", pa.string()), ("keys", pa.binary()), ("values", pa.binary())])
ANSWERS = "kind int, range int, block string, answer binary, n_keys bigint, total bigint"
STEP = np.uint64(0x9E3779B97F4A7C15)
"""An odd multiplier (the golden ratio's bits) that spreads keys over 64 bits."""


class Words(NamedTuple):
    """The words of a block: their hashes in one array, and where each document's words start."""

    docs: pa.Table
    hashes: np.ndarray
    starts: np.ndarray

    @property
    def doc_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def stage_blocks(docs: DataFrame, name: str) -> DataFrame:
    """Write doc_id, text and the whole rest of each row (``doc``) as block files; return their paths in ``block``."""
    spark, path = docs.sparkSession, work_folder(docs.sparkSession, name)
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))
     .write.option("maxRecordsPerFile", BLOCK_ROWS).option("compression", "zstd").parquet(path))
    files = spark.read.schema("doc_id bigint, text string").parquet(path).select(F.col("_metadata.file_path").alias("block")).distinct()
    return staged(files, f"{name}-files").repartition(max(files.count(), 1))  # by number: each block is a task's work


def hash_texts(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the number of words of each text."""
    texts = pc.fill_null(texts, "")
    cut = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = pc.list_flatten(cut).dictionary_encode()
    words = np.array(coded.dictionary.to_pylist() or [""], dtype=object)
    codes = coded.indices.to_numpy()
    real = (words != "")[codes]
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False))]).astype(np.int64)
    counts = np.diff(np.concatenate([[0], np.cumsum(real)])[ends])
    return pd.util.hash_array(words, categorize=False)[codes][real], counts


def read_block(path: str, lower: bool = False) -> Words:
    files, name = locate(path)
    docs = pq.read_table(name, filesystem=files, columns=["doc_id", "text"])
    hashes, counts = [], []
    for batch in docs.select(["text"]).to_batches(max_chunksize=1000):
        h, n = hash_texts(batch.column(0), lower)
        hashes.append(h)
        counts.append(n)
    joined = lambda x, kind: np.concatenate(x).astype(kind) if x else np.zeros(0, kind)
    return Words(docs, joined(hashes, np.uint64), np.concatenate([[0], np.cumsum(joined(counts, np.int64))]).astype(np.int64))


def different(keys: np.ndarray) -> np.ndarray:
    """The different keys in order."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * STEP
    return x ^ (x >> np.uint64(29))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A key for every n consecutive words, by doubling; the last n - 1 places wrap and are not used."""
    out, have, power, part, size = np.zeros_like(hashes), 0, np.array([STEP]), hashes, 1
    while n:
        if n & 1:
            out = out * power + np.roll(part, -have)
            have += size
        part = part * power + np.roll(part, -size)
        power, size, n = power * power, size * 2, n >> 1
    return mixed(out)


def requests(block: str, kind: int, ranges: int, keys: np.ndarray, values: np.ndarray) -> list[dict]:
    """Rows asking about sorted different keys; ``values`` go along.

    Ranges without keys are left out, but for the first: so every block gets an answer.
    """
    bounds = np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // max(ranges, 2)))
    return [{"kind": kind, "range": r, "block": block, "keys": k.tobytes(), "values": v.tobytes()}
            for r, (k, v) in enumerate(zip(np.split(keys, bounds), np.split(values, bounds))) if len(k) or not r]


def answer(asked: DataFrame, combine: Callable[[np.ndarray, np.ndarray], np.ndarray], dtype: str) -> DataFrame:
    """Answer requests range by range.

    ``combine(key, value)`` gets the requests of one range from all blocks, with keys numbered
    from 0, and returns one answer per request. ``n_keys`` and ``total`` count the keys with a
    positive value and sum all values, over the range.
    """
    def one_range(rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]
        values = np.concatenate([np.frombuffer(v, dtype) for v in rows["values"].to_pylist()])
        number = np.unique(np.concatenate(keys), return_inverse=True)[1]
        parts = np.split(combine(number, values), np.cumsum([len(k) for k in keys])[:-1])
        stats = np.zeros((2, len(keys)), np.int64)
        stats[:, 0] = np.count_nonzero(np.bincount(number, values > 0)), values.sum()
        return pa.table([rows["kind"], rows["range"], rows["block"], pa.array([p.tobytes() for p in parts], pa.binary()),
                         pa.array(stats[0]), pa.array(stats[1])], names=["kind", "range", "block", "answer", "n_keys", "total"])
    return asked.groupBy("kind", "range").applyInArrow(one_range, ANSWERS)


def answers_of(rows: pa.Table, kind: int, dtype: str) -> np.ndarray:
    """The answers to one kind of request of a block, in the order of its sorted keys."""
    own = sorted((r, a) for k, r, a in zip(rows["kind"].to_pylist(), rows["range"].to_pylist(), rows["answer"].to_pylist()) if k == kind)
    return np.concatenate([np.frombuffer(a, dtype) for _, a in own])


def ask(blocks: DataFrame, make: Callable[[str], list[dict]]) -> DataFrame:
    """Requests of every block, made by ``make(path)``."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("block").to_pylist():
                yield from pa.Table.from_pylist(make(path), ASKED).to_batches()
    return blocks.mapInArrow(each, REQUESTS)


def by_block(answers: DataFrame, tasks: int):
    """Answers grouped by block, in as many tasks as named: they are small, but reading a block is not."""
    return answers.repartition(tasks, "block").groupBy("block")


def range_count(blocks: DataFrame) -> int:
    """Key ranges: as many as shuffle partitions, and at least one per block, so that a range stays as small as a block."""
    return max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count())
