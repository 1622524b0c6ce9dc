"""Join near-identical texts with a forest of MinHash prefix trees.

Texts are compared by their sets of five-word shingles (Jaccard similarity). Each tree
orders the texts by a signature of minimum hashes; two texts meet in a tree if their
signatures share a prefix. Prefixes are shortened until texts at the wanted similarity
meet in some tree with the wanted recall; everything that meets is then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm.blocks import STEP, hash_texts, mixed, window_hashes
from shardline.llm.text import staged
from shardline.sources.tables import read_table

SHINGLE, SIMILAR, RECALL = 5, 0.8, 0.9995
TREES, LONGEST_PREFIX = 16, 8

PART = 200_000
"""Shingles of one crowded tree node that a comparison takes from either side at most."""


def prefix_length(similar: float, recall: float) -> int:
    """The longest signature prefix at which texts of this similarity meet in some tree often enough."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similar ** length) ** TREES < recall:
        length -= 1
    return length


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, words per text, and the shingles (repeats included) with their texts' numbers.

    A text shorter than a shingle, but not empty, is one shingle as a whole.
    """
    words, counts = hash_texts(texts)
    ends = np.cumsum(counts)
    doc = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(words))
    full = at + SHINGLE <= ends[doc]
    found, owner = window_hashes(words, SHINGLE)[full], doc[full]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = np.array([int.from_bytes(key[:8], "little") for key in copy_keys(words, counts)], np.uint64)[short]
    order = np.argsort(np.concatenate([owner, short]), kind="stable")
    return words, counts, np.concatenate([found, whole])[order], np.concatenate([owner, short])[order]


def copy_keys(words: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """128 bits per text that only equal word sequences share."""
    full = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[full]
    place = (np.arange(len(words)) - np.repeat(starts, counts[full])).astype(np.uint64)
    out = np.zeros((len(counts), 2), np.uint64)
    for k, salt in enumerate((STEP, mixed(np.array([STEP]))[0] | np.uint64(1))):
        if len(words):
            out[full, k] = np.add.reduceat(mixed(words * salt + mixed((place + np.uint64(1)) * salt)), starts)
    return [row.tobytes() for row in out]


def signatures(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Replace texts by their copy key, number of shingles and node in every tree (none if empty)."""
    factors = mixed(np.arange(1, TREES * length + 1, dtype=np.uint64) * STEP) | np.uint64(1)
    for whole in batches:
        for start in range(0, len(whole), 256):
            batch = whole.slice(start, 256)
            words, counts, found, owner = shingles(batch.column("text"))
            size = np.bincount(owner, minlength=len(counts))
            full, firsts = np.flatnonzero(size), (np.cumsum(size) - size)[size > 0]
            nodes = np.zeros((len(full), TREES), np.uint64)
            for k, factor in enumerate(factors if len(full) else ()):
                nodes[:, k % TREES] = mixed(nodes[:, k % TREES] * STEP + np.minimum.reduceat(found * factor, firsts))
            offsets = np.concatenate([[0], np.cumsum(np.where(size > 0, TREES, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(copy_keys(words, counts), pa.binary()), pa.array(size.astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(nodes.ravel().view(np.int64)))], ["doc_id", "copy", "size", "nodes"])


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, len(whole), 256):
            batch = whole.slice(start, 256)
            words, counts, found, owner = shingles(batch.column("text"))
            sets = np.split(found, np.searchsorted(owner, np.arange(1, len(counts))))
            yield pa.RecordBatch.from_arrays([pa.array(copy_keys(words, counts), pa.binary()),
                                              pa.array([np.unique(s).tobytes() for s in sets], pa.binary())], ["copy", "shingles"])


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Exact Jaccard similarity of all sets in a comparison; only shingles that two sets share are multiplied."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    column, owner = (np.cumsum(times > 1) - 1)[column[shared]], owner[shared]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        own = slice(*np.searchsorted(column, [low, low + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[own], column[own] - low] = 1
        both += has @ has.T
    return both / np.maximum(sizes[:, None] + sizes[None] - both, 1)


def compare(rows: pa.Table, similar: float) -> pa.Table:
    """Links within the node parts of one task: per text their number and the smallest id it reaches."""
    data = rows.to_pandas()
    out = []
    for (tree, _, first, second), own in data.groupby(["tree", "node", "first", "second"], sort=False):
        ids, part = own["id"].to_numpy(), own["part"].to_numpy()
        nodes = np.stack(own["nodes"].to_numpy())
        near = similarities([np.frombuffer(s, np.uint64) for s in own["shingles"]]) >= similar
        near &= (part[:, None] != part[None]) if first != second else ~np.eye(len(ids), dtype=bool)
        met = np.zeros_like(near)
        for earlier in range(tree):  # each pair counts in the first tree where it meets
            met |= nodes[:, earlier][:, None] == nodes[:, earlier][None]
        reached, before = ids.copy(), None
        while before is None or (reached != before).any():
            before = reached
            reached = np.minimum(before, np.where(near, before[None], np.iinfo(np.int64).max).min(1))
        out.append((ids, reached, (near & ~met).sum(1)))
    ids, reached, links = map(np.concatenate, zip(*out))
    return pa.table({"id": ids, "reached": reached, "links": links.astype(np.int64)})


def components(edges: DataFrame) -> DataFrame:
    """Connected components of (a, b) edges: every id with the smallest id in reach, as (id, class_id).

    Each round renames every id to the first of its neighbours and itself in an order shuffled
    anew, and drops edges that closed up. The shuffling leaves a fraction of the ids in every
    round, so even a chain of n ids takes some log(n) rounds.
    """
    names, edges, turn = None, staged(edges.where("a <> b").distinct(), "near-edges"), 0
    while edges.limit(1).count():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        place = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("place"), F.col(c).alias("id"))
        renamed = staged(both.groupBy("a").agg(F.min(place("b")).alias("first"))
                         .select(F.col("a").alias("old"), F.least(F.col("first"), place("a")).getField("id").alias("new")), "near-names")
        if names is None:
            names = renamed.select(F.col("old").alias("id"), F.col("new").alias("class_id"))
        else:
            names = names.join(renamed, F.col("class_id") == F.col("old"), "left").select("id", F.coalesce("new", "class_id").alias("class_id"))
        names = staged(names, "near-classes")
        for end in ("a", "b"):
            edges = edges.join(renamed, F.col(end) == F.col("old")).withColumn(end, F.col("new")).drop("old", "new")
        edges = staged(edges.where("a <> b").distinct(), "near-edges")
    if names is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
    smallest = names.groupBy("class_id").agg(F.min("id").alias("smallest"))
    return names.join(smallest, "class_id").select("id", F.col("smallest").alias("class_id"))


def near_classes(docs: DataFrame, similar: float = SIMILAR, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and n_copies.

    A class is all texts connected by similarities of at least ``similar``; its id is its
    smallest doc_id. n_links is the number of different texts that are similar to this one,
    n_copies that of documents with the same words. Null and empty texts are alone in their
    class, and so are documents without an id. Repeated rows are copies.
    """
    length = prefix_length(similar, recall)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = staged(texts.mapInArrow(lambda b: signatures(b, length), "doc_id bigint, copy binary, size bigint, nodes array<bigint>"), "near-signatures")
    different = staged(signed.where("size > 0 and doc_id is not null").groupBy("copy").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n_copies"), F.any_value("size").alias("size"),
        F.any_value("nodes").alias("nodes")), "near-texts")

    entries = different.select("id", "copy", "size", "nodes", F.posexplode("nodes").alias("tree", "node"))
    crowded = (entries.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("weight"), F.bit_xor(F.xxhash64("id")).alias("who"))
               .where("n > 1").groupBy("who", "n").agg(F.min(F.struct("tree", "node", "weight")).alias("first")))  # the same texts need meeting once
    crowded = staged(crowded.select("first.*"), "near-nodes")
    total = crowded.agg(F.sum("weight")).first()[0] or 0
    parts = F.ceil(F.col("weight") / PART).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    members = (entries.join(crowded, ["tree", "node"])
               .select("id", "copy", "nodes", "tree", "node", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
               .select("id", "copy", "nodes", "tree", "node", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")))
    members = staged(members, "near-members")
    needed = staged(members.select(F.col("id").alias("doc_id")).distinct(), "near-needed")
    sets = (texts.join(needed, "doc_id", "left_semi").mapInArrow(shingle_sets, "copy binary, shingles binary")
            .groupBy("copy").agg(F.any_value("shingles").alias("shingles")))
    tasks = 32 + total // PART
    task = F.pmod(F.xxhash64("tree", "node", "first", "second"), F.lit(tasks))
    found = staged(members.join(sets, "copy").drop("copy").withColumn("task", task).groupBy("task")
                   .applyInArrow(lambda rows: compare(rows, similar), "id bigint, reached bigint, links bigint"), "near-links")
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    classes = components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    named = staged(different.select("copy", "id", "n_copies").join(links, "id", "left").join(classes, "id", "left")
                   .select("copy", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"), "near-named")
    known = F.when((F.col("size") > 0) & F.col("doc_id").isNotNull(), F.col("copy"))
    return (signed.select("doc_id", known.alias("copy")).join(named, "copy", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("n_copies", F.lit(1)).cast("bigint").alias("n_copies")))


def drop_near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``docs`` with one document of each class: that with the smallest doc_id. Repeated rows stay once."""
    classes = near_classes(docs, similar)
    dropped = staged(classes.where("doc_id <> class_id").select("doc_id").distinct(), "near-dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Near-duplicate class of every document, with the number of similar texts and of copies."""
    return near_classes(read_table(spark, folder, "documents"))
