"""Jobs that shuffle train rows into epoch shards and cut them into loader batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.operators import batching
from shardline.plans import common
from shardline.schema import DEFAULT_SETTINGS as S


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    return batching.shuffle_shards(common.train(spark, folder, columns=()).select("idx"), S)


def shuffle_key(spark: SparkSession, folder: str) -> DataFrame:
    """epoch, idx, key for every train example and epoch."""
    return batching.epoch_keys(common.train(spark, folder, columns=()).select("idx"), S).select("epoch", "idx", "key")


def shuffle_shards(spark: SparkSession, folder: str) -> DataFrame:
    """epoch, idx, key, shard, pos: each epoch's shard and in-shard order."""
    return _shards(spark, folder).select("epoch", "idx", "key", "shard", "pos")


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and key range of every (epoch, shard), empty shards included."""
    return batching.shard_counts(_shards(spark, folder), S)


def assign_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Shards and rows of each loader reader in epoch 0."""
    return batching.assign_readers(batching.shard_counts(_shards(spark, folder), S), S, epoch=0)


def _epoch0_stream(spark: SparkSession, folder: str):
    shards = _shards(spark, folder).where(F.col("epoch") == 0)
    counts = batching.shard_counts(shards, S)
    return batching.reader_stream(shards, counts, S), counts


def make_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch-0 batches of each reader: size and ids in stream order."""
    stream, _ = _epoch0_stream(spark, folder)
    return batching.make_batches(stream, S).select("reader", "batch", "size", "idxs")


def limit_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch-0 batches in loader order, keeping the first floor(N / batch size) steps."""
    stream, counts = _epoch0_stream(spark, folder)
    batches = batching.make_batches(stream, S)
    return batching.with_steps(batches, counts, S).select("step", "reader", "batch", "size")
