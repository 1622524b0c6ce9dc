"""Pack texts of any length into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments (pieces of texts) and so many tokens
that bear loss. Each sequence takes the waiting text whose needs point most in the direction
of the room that is left (the largest dot product of both vectors), until no whole text
fits; the head of a longer one then fills the gap. Every task packs the rows it reads, so
nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm.lengths import LONGEST_BLANKS, load_encoding
from shardline.sources.tables import read_table

END = 0
"""The id that ends every text."""

WAITING = 1024
"""Texts that a task keeps waiting to choose from, with as many full sequences of ids at most; it bounds memory, not what is packed."""

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, loss_tokens bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class Piece(NamedTuple):
    """Ids ``start`` to ``end`` of a text; those from ``prompt`` on bear loss."""

    doc_id: int | None
    ids: np.ndarray
    prompt: int
    start: int
    end: int

    @property
    def needs(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, self.end - max(self.start, min(self.prompt, self.end))


def text_ids(folder: str | None = None) -> Callable[[str], list[int]]:
    """Ids of a text under the 50k byte-pair vocabulary in ``folder`` (by default the one TOKENIZER_DIR names).

    The rank file gives the same ids as the tokenizer file in less time, but its splitter runs
    out of stack on very long runs of white space; texts with such runs go to the other.
    """
    from tokenizers import Tokenizer
    folder = folder or os.environ["TOKENIZER_DIR"]
    fast, slow = load_encoding(os.path.join(folder, "byte_bpe_50k.tiktoken")), []
    blanks = re.compile(rf"\s{{{LONGEST_BLANKS}}}")

    def encode(text: str) -> list[int]:
        if len(text) < LONGEST_BLANKS or not blanks.search(text):
            return fast.encode_ordinary(text)
        if not slow:
            slow.append(Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")))
            slow[0].encode_special_tokens = True
        return slow[0].encode(text, add_special_tokens=False).ids
    return encode


class Packer:
    """Packs waiting pieces one sequence at a time."""

    def __init__(self, limits: Limits):
        self.size = np.array(limits, float)
        self.pieces: list[Piece | None] = []
        self.needs = np.zeros((0, 3))
        self.silent = np.zeros(0)
        self.free: list[int] = []
        self.tokens = 0

    def __len__(self) -> int:
        return len(self.pieces) - len(self.free)

    def add(self, piece: Piece) -> None:
        if not self.free:
            n, more = len(self.pieces), max(len(self.pieces), 64)
            self.free = list(range(n + more - 1, n - 1, -1))
            self.pieces += [None] * more
            self.needs = np.concatenate([self.needs, np.full((more, 3), np.inf)])
            self.silent = np.concatenate([self.silent, np.full(more, -np.inf)])
        at = self.free.pop()
        self.pieces[at], self.needs[at] = piece, piece.needs
        self.silent[at] = self.needs[at, 0] - self.needs[at, 2]
        self.tokens += piece.end - piece.start

    def take(self, at: int, n: int) -> Piece:
        """Remove the first n ids of a piece; the rest goes on waiting."""
        piece = self.pieces[at]
        self.pieces[at], self.needs[at], self.silent[at] = None, np.inf, -np.inf
        self.free.append(at)
        self.tokens -= piece.end - piece.start
        if piece.start + n < piece.end:
            self.add(piece._replace(start=piece.start + n))
        return piece._replace(end=piece.start + n)

    def longest_head(self, left: np.ndarray) -> tuple[int, int]:
        """The waiting piece of which most ids fit into the room left (the longest such), and their number."""
        heads = np.minimum(np.minimum(self.needs[:, 0], self.silent + left[2]), left[0])
        n = heads.max()
        return int(np.where(heads == n, self.needs[:, 0], -1).argmax()), int(n)

    def sequence(self) -> list[Piece]:
        """The next sequence: full, or else of a power of two, which needs no padding either."""
        taken, left = [], self.size.copy()
        at, n = self.longest_head(left)
        if n == left[0]:
            return [self.take(at, n)]
        while len(self) and left[0] and left[1]:
            fit = np.flatnonzero((self.needs <= left).all(1))
            if len(fit):
                at = fit[np.argmax((self.needs[fit] / self.size) @ (left / self.size))]
                n = int(self.needs[at, 0])
            else:
                at, n = self.longest_head(left)
                if not n:
                    break
            taken.append(self.take(at, n))
            left -= taken[-1].needs
        n = int(self.size[0] - left[0])
        surplus = n - (1 << n.bit_length() - 1) if left[0] else 0
        while surplus:
            last = taken.pop()
            keep = max(last.end - last.start - surplus, 0)
            surplus -= last.end - last.start - keep
            self.add(last._replace(start=last.start + keep))
            if keep:
                taken.append(last._replace(end=last.start + keep))
        return taken


def pack_texts(texts: DataFrame, limits: Limits = Limits(), prompt: str | None = None, folder: str | None = None) -> DataFrame:
    """One row per piece of a text: its ids (unsigned 32-bit, little-endian) and where they stand.

    ``texts`` has doc_id and text; ``prompt`` may name a column with what the model reads before
    the text but isn't trained on. Every text is followed by one end id. Each id lies in exactly
    one piece: ``start`` counts the text's ids before it, ``offset`` those before it in its
    sequence. Sequences hold limits.tokens ids or a power of two; where another limit is
    reached first, they end at a power of two. A null text counts as empty, so only its end is
    packed; rows that repeat are packed as often; a null doc_id stays null; an empty table has
    no pieces. Other columns are ignored.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = text_ids(folder), Packer(limits)
        first = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def close() -> None:
            nonlocal first
            offset = 0
            for p in packer.sequence():
                n, _, loss = p.needs
                rows.append((p.doc_id, p.start, n, p.ids[p.start:p.end].tobytes(), loss, len(p.ids), first, offset))
                offset += n
            first += 1

        def packed() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(schema)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for doc_id, text, before in zip(*(batch.column(i).to_pylist() for i in range(3))):
                silent = encode(before or "")
                ids = np.array([*silent, *encode(text or ""), END], "<u4")
                packer.add(Piece(doc_id, ids, len(silent), 0, len(ids)))
                while len(packer) >= WAITING or packer.tokens >= WAITING * limits.tokens:
                    close()
                if len(rows) >= 4096:
                    yield packed()
        while len(packer):
            close()
        yield packed()

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("loss_tokens", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    before = F.col(prompt) if prompt else F.lit(None)
    return texts.select(F.col("doc_id").cast("bigint"), F.col("text"), before.cast("string").alias("before")).mapInArrow(pack, PIECES)


def packing_report(spark, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack_texts(read_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
