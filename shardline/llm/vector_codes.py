"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by k-means over whole numbers, so results are exact and don't depend on
how the work is split. Vectors are staged in blocks, each with a metric tree for every part
(an anchors hierarchy, built from the middle outwards). Its balls keep the sum and the count of
their points. In every round the balls inherit the list of entries that may be nearest and
shorten it; once one entry is left, it takes the ball's sum and count without looking at a point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm.text import staged
from shardline.sources.tables import read_table

BLOCK = 8192
"""Vectors in a block at most; it bounds the memory of a task."""

LEAF = 32
"""Balls with more points than this are split."""

LARGEST = 1 << 22
"""Scaled components are held within this bound, so that squared distances stay exact."""


class Tree(NamedTuple):
    """The balls over the points of one part, parents first. Ball 0 holds all points."""

    order: np.ndarray
    """The points, those of each leaf together."""
    levels: np.ndarray
    """How many balls each depth has."""
    parent: np.ndarray
    first: np.ndarray
    """Where a leaf's points begin in ``order``; -1 for other balls."""
    count: np.ndarray
    sums: np.ndarray
    radius: np.ndarray


KINDS = {"points": "<i4", "order": "<i4", "levels": "<i4", "parent": "<i4", "first": "<i4", "count": "<i4", "sums": "<i8", "radius": "<f8"}


def places(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``first``, one run after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def balls(points: np.ndarray, order: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the runs' points, and the runs' largest distances from their means."""
    own, starts = points[order[places(first, size)]], np.cumsum(size) - size
    sums = np.add.reduceat(own, starts)
    away = own - np.repeat(sums / size[:, None], size, axis=0)
    return sums, np.sqrt(np.maximum.reduceat((away * away).sum(1), starts))


def split(points: np.ndarray, order: np.ndarray, first: np.ndarray, size: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Split every run around up to k anchors; sorts ``order`` and returns run, first and size of each part.

    The next anchor of a run is always its point farthest from the anchor it belongs to; the new
    anchor takes over the points that are closer to it.
    """
    at = places(first, size)
    own, starts, run = points[order[at]].astype(float), np.cumsum(size) - size, np.repeat(np.arange(len(size)), size)
    distance, anchor = np.full(len(at), np.inf), np.zeros(len(at), np.int64)
    chosen = starts
    for j in range(k):
        away = own - own[chosen][run]
        new = (away * away).sum(1)
        closer = new < distance
        distance[closer], anchor[closer] = new[closer], j
        farthest = np.flatnonzero(distance == np.maximum.reduceat(distance, starts)[run])
        chosen = farthest[np.searchsorted(run[farthest], np.arange(len(size)))]
    key = run * k + anchor
    by_anchor = np.argsort(key, kind="stable")
    order[at] = order[at][by_anchor]
    keys, begin, sizes = np.unique(key[by_anchor], return_index=True, return_counts=True)
    return keys // k, at[begin], sizes


def merge(sums: np.ndarray, count: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join balls upwards until one is left: parents of all balls, and sums, count and radius of the new ones.

    In each pass, any two balls that would make the smallest common ball for each other are joined.
    """
    parent, sums, count, radius = [-1] * len(count), list(sums), list(count), list(radius)
    top = np.arange(len(count))
    while len(top) > 1:
        centre = np.array([sums[i] / count[i] for i in top])
        reach = np.array([radius[i] for i in top])
        apart = np.sqrt(((centre[:, None] - centre[None]) ** 2).sum(2)) + reach[:, None] + reach[None]
        np.fill_diagonal(apart, np.inf)
        nearest = apart.argmin(1)
        pairs = [(i, j) for i, j in enumerate(nearest) if i < j and nearest[j] == i]
        for i, j in pairs:
            a, b = top[i], top[j]
            parent[a] = parent[b] = len(parent)
            parent.append(-1)
            sums.append(sums[a] + sums[b])
            count.append(count[a] + count[b])
            middle = sums[-1] / count[-1]
            radius.append(max(np.linalg.norm(middle - centre[i]) + reach[i], np.linalg.norm(middle - centre[j]) + reach[j]))
        gone = {k for pair in pairs for k in pair}
        top = np.array([t for k, t in enumerate(top) if k not in gone] + list(range(len(parent) - len(pairs), len(parent))))
    return np.array(parent), np.array(sums), np.array(count), np.array(radius)


def build_tree(points: np.ndarray) -> Tree:
    """Find the balls in the middle, join them upwards and split them downwards."""
    order = np.arange(len(points))
    _, first, size = split(points, order, np.array([0]), np.array([len(points)]), int(np.ceil(np.sqrt(len(points)))))
    n = len(size)
    sums, radius = balls(points, order, first, size)
    parent, sums, count, radius = merge(sums, size, radius)
    first = np.concatenate([first, np.full(len(parent) - n, -1)])
    ids = np.arange(n)
    while len(ids := ids[(count[ids] > LEAF) & (radius[ids] > 0)]):
        run, begin, size = split(points, order, first[ids], count[ids], 8)
        s, r = balls(points, order, begin, size)
        first[ids] = -1
        parent, ids = np.concatenate([parent, ids[run]]), np.arange(len(parent), len(parent) + len(run))
        first, sums, count, radius = (np.concatenate(x) for x in ((first, begin), (sums, s), (count, size), (radius, r)))
    depth, level = np.zeros(len(parent), np.int64), parent < 0
    for d in range(1, len(parent)):
        level = (parent >= 0) & level[parent]
        if not level.any():
            break
        depth[level] = d
    place = np.argsort(depth, kind="stable")
    new = np.empty_like(place)
    new[place] = np.arange(len(place))
    parent = np.where(parent[place] < 0, -1, new[parent[place]])
    return Tree(order, np.bincount(depth), parent, first[place], count[place], sums[place], radius[place])


def distances(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries; exact for whole numbers."""
    return (points * points).sum(1)[:, None] - 2 * (points @ book.T) + (book * book).sum(1)


def assign(tree: Tree, points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entry that owns each ball (-1: several do), and the points outside owned balls with their entries."""
    between = np.sqrt(distances(book, book).clip(0))
    maybe = np.zeros((len(tree.parent), len(book)), bool)
    owner = np.full(len(tree.parent), -1)
    end = 0
    for n in tree.levels:
        here = np.arange(end, end + n)
        end += n
        if here[0]:
            owner[here] = owner[tree.parent[here]]
            here = here[owner[here] < 0]
            maybe[here] = maybe[tree.parent[here]]
        else:
            maybe[0, np.unique(book, axis=0, return_index=True)[1]] = True  # of equal entries only the first can win
        far = distances(tree.sums[here] / tree.count[here, None], book)
        best = np.where(maybe[here], far, np.inf).argmin(1)
        nearest = far[np.arange(len(here)), best][:, None]
        rounding = 1e-9 * (1 + far + nearest + (book * book).sum(1).max())
        maybe[here] &= far - nearest <= 2 * tree.radius[here, None] * between[best] + rounding
        owner[here] = np.where(maybe[here].sum(1) == 1, best, -1)
    leaves = np.flatnonzero((owner < 0) & (tree.first >= 0))
    rest = tree.order[places(tree.first[leaves], tree.count[leaves])]
    open_to = np.repeat(maybe[leaves], tree.count[leaves], axis=0)
    return owner, rest, np.where(open_to, distances(points[rest].astype(float), book), np.inf).argmin(1)


def sums_of(tree: Tree, points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Per entry, the count of its points and their sum, mostly from the balls it owns."""
    owner, rest, codes = assign(tree, points, book)
    out = np.zeros((len(book), points.shape[1] + 1), np.int64)
    top = np.flatnonzero((owner >= 0) & ((tree.parent < 0) | (owner[tree.parent] < 0)))
    np.add.at(out, owner[top], np.column_stack([tree.count[top], tree.sums[top]]))
    np.add.at(out, codes, np.column_stack([np.ones(len(rest), np.int64), points[rest]]))
    return out


def codes_of(tree: Tree, points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every point's entry and its squared distance from it."""
    owner, rest, found = assign(tree, points, book)
    codes = np.zeros(len(points), np.int64)
    leaves = np.flatnonzero((owner >= 0) & (tree.first >= 0))
    codes[tree.order[places(tree.first[leaves], tree.count[leaves])]] = np.repeat(owner[leaves], tree.count[leaves])
    codes[rest] = found
    away = points - book[codes].astype(np.int64)
    return codes, (away * away).sum(1)


def kept_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the vectors without null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where((F.size("embedding") > 0) & finite)


def scaled(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """Whole-number components by part, vector and place; the last part is filled up with zeros."""
    whole = np.floor(vectors * scale).clip(-LARGEST, LARGEST).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


def stage_trees(vectors: DataFrame, length: int, parts: int, scale: int) -> DataFrame:
    """Blocks of vectors: their ids and labels, and for every part the points with their tree."""
    tree = f"struct<{', '.join(f'{name}: binary' for name in KINDS)}>"
    label = vectors.schema["label"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(at, BLOCK) for at in range(0, len(batch), BLOCK)):
                flat = block.column(2).flatten().to_numpy(zero_copy_only=False)
                trees = []
                for points in scaled(flat.reshape(-1, length), parts, scale):
                    arrays = {"points": points, **build_tree(points)._asdict()}
                    trees.append({name: np.ascontiguousarray(arrays[name], kind).tobytes() for name, kind in KINDS.items()})
                rows = pa.StructArray.from_arrays(block.columns[:2], ["vec_id", "label"])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                     pa.array([trees], pa.list_(pa.struct([(name, pa.binary()) for name in KINDS])))], ["vectors", "parts"])
    blocks = vectors.where(F.size("embedding") == length).mapInArrow(
        build, f"vectors array<struct<vec_id: bigint, label: {label}>>, parts array<{tree}>")
    return staged(blocks, "vector-trees")


def trees_of(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, list[tuple[Tree, np.ndarray]]]]:
    """Each block's vectors, and its trees with their points."""
    for i in range(len(batch)):
        parts = []
        for part in batch.column("parts")[i].as_py():
            arrays = {name: np.frombuffer(part[name], kind) for name, kind in KINDS.items()}
            points = arrays.pop("points").reshape(-1, width).astype(np.int64)
            parts.append((Tree(**{**arrays, "sums": arrays["sums"].reshape(-1, width)}), points))
        yield batch.column("vectors")[i].values, parts


def refine(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round of k-means: every entry becomes the mean of its points, rounded down; unused ones stay."""
    parts, entries, width = books.shape
    names = ["part", "entry", "n", *[f"s{i}" for i in range(width)]]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, trees in trees_of(batch, width):
                for part, (tree, points) in enumerate(trees):
                    total[part] += sums_of(tree, points, books[part].astype(float))
        part, entry = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (part, entry, *total[part, entry].T)], names)
    sums = (blocks.mapInArrow(add_up, ", ".join(f"{name} bigint" for name in names))
            .groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in names[2:]]))
    books = books.copy()
    for part, entry, n, *total in sums.collect():  # one row per entry of each part
        books[part, entry] = [s // n for s in total]
    return books


def encode_blocks(blocks: DataFrame, books: np.ndarray, label: str) -> DataFrame:
    """vec_id, label, code (two hexadecimal digits per part) and error (squared distance) of every vector."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vectors, trees in trees_of(batch, books.shape[2]):
                found = [codes_of(tree, points, book.astype(float)) for (tree, points), book in zip(trees, books)]
                codes = np.array([c for c, _ in found], np.uint8).T
                yield pa.RecordBatch.from_arrays([*vectors.flatten(), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                                                  pa.array(sum(e for _, e in found), pa.int64())], ["vec_id", "label", "code", "error"])
    return blocks.mapInArrow(encode, f"vec_id bigint, label {label}, code string, error bigint")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (vec_id, label, code, error) and the codebooks (part, entry, place in the part).

    ``vectors`` has vec_id, label and embedding; other columns are ignored. Components become
    floor(scale * x), held within LARGEST. Codebooks start from the vectors with the smallest
    vec_ids, of repeated ids the smallest vector first, null ids last. Equally near entries go
    to the lower number. Left out are null and empty vectors, those with null or non-finite
    components, and those not as long as the first start vector. Fewer vectors than entries
    make a smaller codebook; an empty table has no codes and an empty codebook.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hexadecimal digits per part, so a codebook has 1 to 256 entries")
    vectors = kept_vectors(vectors.withColumn("vec_id", F.col("vec_id").cast("bigint")))
    label = vectors.schema["label"].dataType.simpleString()
    start = [r.embedding for r in vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()]
    if not start:
        return vectors.sparkSession.createDataFrame([], f"vec_id bigint, label {label}, code string, error bigint"), np.zeros((parts, 0, 0), np.int64)
    length = len(start[0])
    books = scaled(np.array([v for v in start if len(v) == length]), parts, scale)
    blocks = stage_trees(vectors, length, parts, scale)
    for _ in range(rounds):
        books = refine(blocks, books)
    return encode_blocks(blocks, books, label), books


def vector_code_report(spark, folder: str) -> DataFrame:
    """Codes and errors of all embeddings, with the error of their label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = staged(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
