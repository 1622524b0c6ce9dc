"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. They share
the common words and differ in those that one kind of text uses far more often. Every word
of a text is a window: if it compresses to clearly fewer bytes with the toxic dictionary, it
is a hit. A text is judged by its densest stretch, as chance hits add up in long texts. How many
bytes count as clear, and what a number of hits means, is calibrated on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm.near_duplicates import near_classes
from shardline.llm.text import SPACE, staged, words
from shardline.sources.tables import read_table

SAMPLE = 20_000
"""Labelled texts used for training at most; those with the smallest hash of their id."""

CONTRAST = 6.0
"""Standard errors between the shares of toxic and ordinary texts with a word, to set it apart.

It must also reach a quarter of the strongest contrast: weaker ones come from a few texts only."""

STEM = 5
"""Words count by their first letters too, since inflected forms are rare one by one."""

OWN, COMMON = 2_000, 1_500
"""Most words of one kind, and most common words, in a dictionary."""

SAVINGS = range(1, 8)
"""Saved bytes tried as the threshold of a hit."""

STRETCH = 100
"""Consecutive words whose hits count together."""

MOST_HITS = 4
"""This many hits or more in a stretch are one class of the calibration."""


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor that finds every match of at least STEM bytes in the dictionary."""
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, min_match=STEM, window_log=15, hash_log=14, chain_log=14, search_log=5,
        write_content_size=False, write_dict_id=False)
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=settings)


def densest(hit: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The most hits in any STRETCH consecutive words of each text; ``ends`` has where the texts end."""
    places = np.flatnonzero(hit)
    text = np.searchsorted(ends, places, side="right")
    start = np.concatenate([[0], ends])[text]
    first = np.searchsorted(places, np.maximum(start, places - STRETCH + 1))
    most = np.zeros(len(ends), np.int64)
    np.maximum.at(most, text, np.arange(1, len(places) + 1) - first)
    return most


def saved_bytes(batches: Iterator[pa.RecordBatch], toxic: bytes, ordinary: bytes) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by ``hits``: the most windows in a stretch that save at least each of SAVINGS bytes."""
    by_toxic, by_ordinary = compressor(toxic), compressor(ordinary)
    for batch in batches:
        texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
        cut = pc.split_pattern_regex(texts, SPACE)
        coded = pc.list_flatten(cut).dictionary_encode()
        # each different word is compressed once, and tripled: a lone word is too short to save bytes
        windows = [b" %s %s %s " % ((w.encode(),) * 3) for w in coded.dictionary.to_pylist()]
        saved = np.array([len(by_ordinary.compress(w)) - len(by_toxic.compress(w)) for w in windows], np.int64)
        of_word = saved[coded.indices.to_numpy()] if len(windows) else saved
        ends = np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False)).astype(np.int64)
        hits = [densest(of_word >= s, ends) for s in SAVINGS]
        flat = pa.array(np.stack(hits, 1).astype(np.int64).ravel())
        offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(SAVINGS))
        rest = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in rest] + [pa.ListArray.from_arrays(offsets, flat)], rest + ["hits"])


def with_hits(rows: DataFrame, dictionaries: tuple[bytes, bytes]) -> DataFrame:
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(lambda batches: saved_bytes(batches, *dictionaries), ", ".join([*fields, "hits array<bigint>"]))


def train_dictionaries(labelled: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary from rows (text, toxic, class_id).

    A word counts once for all near copies of a text (``class_id``) with the same label.
    """
    totals = labelled.select("class_id", "toxic").distinct().agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("o")).first()
    t, o = max(totals.t, 1), max(totals.o, 1)
    share = (F.col("t") + F.col("o") + 1) / (t + o + 2)
    contrast = (F.col("t") / t - F.col("o") / o) / F.sqrt(share * (1 - share) * (1 / t + 1 / o))
    found = words(F.lower("text"))
    stems = F.transform(found, lambda w: F.substring(w, 1, STEM))
    seen = staged(labelled.select("class_id", "toxic", F.explode(F.array_distinct(F.concat(found, stems))).alias("word"))
                  .where(F.length("word") < 40).distinct().groupBy("word")
                  .agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("o"))
                  .where("t + o >= 5").withColumn("contrast", contrast), "toxicity-words")

    def best(chosen: DataFrame, by, most: int) -> list[str]:
        return [r.word for r in chosen.orderBy(by.desc(), "word").limit(most).collect()][::-1]  # the best last: nearest matches cost least

    strongest = seen.agg(F.max("contrast").alias("t"), F.max(-F.col("contrast")).alias("o")).first()
    common = best(seen.where(F.abs("contrast") < CONTRAST), F.col("t") + F.col("o"), COMMON)
    toxic = best(seen.where(F.col("contrast") >= max(CONTRAST, (strongest.t or 0) / 4)), F.col("contrast"), OWN)
    ordinary = best(seen.where(-F.col("contrast") >= max(CONTRAST, (strongest.o or 0) / 4)), -F.col("contrast"), OWN)
    return tuple(f" {' '.join(common + own)} {' ' * 8}".encode() for own in (toxic, ordinary))


def calibrate(measured: DataFrame) -> tuple[int, list[float]]:
    """The best threshold's place in SAVINGS, and the share of toxic texts by number of hits, never falling.

    Near copies with the same label and number of hits count once.
    """
    counts = measured.select("class_id", "toxic", F.posexplode("hits").alias("at", "n")).withColumn(
        "n", F.least("n", F.lit(MOST_HITS))).distinct().groupBy("at", "n").agg(F.count_if("toxic").alias("t"), F.count(F.lit(1)).alias("all")).collect()
    best = None
    for at in range(len(SAVINGS)):
        toxic, total = np.zeros(MOST_HITS + 1), np.zeros(MOST_HITS + 1)
        for r in (r for r in counts if r.at == at):
            toxic[r.n], total[r.n] = r.t, r["all"]
        rates = np.maximum.accumulate((toxic + 0.1) / (total + 1))
        loss = -(toxic * np.log(rates) + (total - toxic) * np.log(1 - rates)).sum()
        if best is None or loss < best[0]:
            best = loss, at, rates.tolist()
    return best[1:]


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that a text would be labelled toxic.

    ``labels`` has (doc_id, toxic 0/1) and may cover some documents only; null labels are
    ignored and near copies of a text count once. Training looks at ``sample`` labelled texts at
    most; scoring at every whole text. A null or empty text has no hits. Without labels,
    every text gets the same low score. An input column ``toxicity`` is replaced.
    """
    chosen = staged(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "toxicity-sample")
    labelled = staged(docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id"), "toxicity-texts")
    classes = near_classes(labelled).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    labelled = staged(labelled.join(classes, "doc_id").select("text", "toxic", "class_id"), "toxicity-classes")
    dictionaries = train_dictionaries(labelled)
    at, rates = calibrate(with_hits(labelled, dictionaries))
    rows = with_hits(docs.select(F.struct(*[c for c in docs.columns if c != "toxicity"]).alias("doc"), "text"), dictionaries)
    hits = F.least(F.get("hits", F.lit(at)), F.lit(MOST_HITS)).cast("int")
    return rows.select("doc.*", F.get(F.array(*map(F.lit, rates)), hits).alias("toxicity"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` whose text scores below ``limit``."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "doc_id", "text"), labels)
    return scored.where(F.col("toxicity") < limit).select("row.*")


def toxicity_report(spark, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, by a checksum of the id, never trains the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
