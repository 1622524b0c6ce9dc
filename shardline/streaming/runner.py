"""Starting a stream that processes what is available and stops, and tables that it adds a folder to per batch.

What must be remembered between batches (which rows came before, the latest row of a key) is
the stream's own state, kept by Spark in the checkpoint. A batch that is run again after a stop
writes another folder; readers take the latest of each batch, so its rows count once and nothing
written is ever replaced.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 30


def read_deliveries(spark: SparkSession, folder: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream over the Parquet files of ``folder`` (or of a pattern) with a fixed schema, oldest files first.

    A batch takes files up to ``batch_bytes``. Every batch goes through all partitions of the stream's
    state, so many small files must not make many batches.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def run_available(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process every delivery available now, one micro-batch at a time, then stop."""
    q = (stream.writeStream.foreachBatch(apply).outputMode(mode).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.parquet(f"{path}/batch={batch_id}/written={time.time_ns()}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches' rows with their ``batch``, each from the folder written last."""
    rows = spark.read.parquet(path)
    last = rows.groupBy("batch").agg(F.max("written").alias("written"))  # one row per batch
    return rows.join(F.broadcast(last), ["batch", "written"]).drop("written")
