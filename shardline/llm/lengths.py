"""Exact histogram of encoded lengths, which answers totals for every context limit."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.llm.text import staged
from shardline.sources.tables import read_table

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How texts are split before byte pairs are merged; it belongs to the vocabulary."""

LONGEST_BLANKS = 100_000
"""White space in a row that the splitter takes at once; runs of a million exhaust its stack."""

BLOCK = 1024
"""Lengths are summed in blocks of this many, so no window spans them all."""


def load_encoding(ranks_file: str | None = None):
    """The byte-pair encoding in a rank file; by default the 50k one in the folder TOKENIZER_DIR names."""
    import tiktoken
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def encode(encoding, text: str) -> list[int]:
    """Ids of a text. White space in a row is encoded in parts of LONGEST_BLANKS characters."""
    if len(text) < LONGEST_BLANKS:
        return encoding.encode_ordinary(text)
    parts = re.split(rf"(\s{{{LONGEST_BLANKS}}})", text)
    return [i for part in parts for i in encoding.encode_ordinary(part)]


def encoded_lengths(texts: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """One column ``n_tokens`` (bigint): the encoded length of every row's whole text, 0 for null."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            sizes = [len(encode(encoding, t.as_py() or "")) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])
    return texts.select("text").mapInArrow(count, "n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per encoded length, with what a context limit of that length would mean.

    n_docs have exactly this length; docs_at_least and tokens_at_least are suffix sums over
    the lengths; truncated_tokens is what remains of the corpus if every text is cut at this
    length; share_below is the share of shorter texts, so the q-quantile is the last length
    with share_below <= q. Empty for an empty table.
    """
    counts = staged(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
                    .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "token-lengths")
    later = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("t"))
    blocks = blocks.select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
                           F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"))
    total = counts.agg(F.sum("n_docs").alias("d"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("t")).first()
    here = Window.partitionBy("block").orderBy(F.col("n_tokens").desc())
    summed = counts.join(blocks, "block").select(
        "n_tokens", "n_docs", (F.col("later_docs") + F.sum("n_docs").over(here)).alias("docs_at_least"),
        (F.col("later_tokens") + F.sum(F.col("n_docs") * F.col("n_tokens")).over(here)).alias("tokens_at_least"))
    return summed.select("*", (F.lit(total.t or 0) - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least"))
                         .alias("truncated_tokens"), (1 - F.col("docs_at_least") / F.lit(float(total.d or 1))).alias("share_below"))


def token_length_report(spark, folder: str) -> DataFrame:
    """Length histogram of all documents in tokens."""
    return length_histogram(encoded_lengths(read_table(spark, folder, "documents")))
