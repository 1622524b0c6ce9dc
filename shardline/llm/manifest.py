"""Hash trees over a table's rows: any row can be checked against one root hash.

Each group of rows (a language) has its own binary tree, whose leaves ascend by id; the groups'
roots are the leaves of a last tree. A leaf's place needs no sort: ids are merged into one bitmap
per group and range of ids, and a place is the number of bits before the id's own. The trees
then grow ten levels at a time, from arrays of 1,024 slots keyed by group and place.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.llm.text import staged

LEVELS = 10
"""Levels that one task reduces at once."""

BITS = 15
"""Ids that agree but for their last 15 bits share a bitmap (of 4 KB, as Spark's bitmap functions make them)."""

NODES = "tree bigint, place bigint, height int, digest string"
PATHS = "tree bigint, place bigint, digest string, path array<string>, subroot string"
CHECKED = "doc_id bigint, leaf string, subroot string, proof_sha256 string, folded_root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of all values in order: '-' for a null, else the value's length in bytes, ':' and the value."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def levels_of(leaves: list[str], height: int) -> list[list[str]]:
    """The leaves and up to LEVELS levels above them; a node without a neighbour is hashed alone."""
    levels = [leaves]
    for _ in range(min(height, LEVELS)):
        below = levels[-1]
        levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[str]:
    """Per level from the leaf at ``place`` up: the other node with L or R for its side; empty if there is none."""
    path = []
    for level in levels[:-1]:
        other = place ^ 1
        path.append(("RL"[place & 1] + level[other]) if other < len(level) else "")
        place >>= 1
    return path


def fold(node: str, path: list[str]) -> str:
    """The hash at the end of a path, from the node at its beginning."""
    for step in path:
        node = digest(step[1:], node) if step[:1] == "L" else digest(node, step[1:])
    return node


def slots(rows: pa.Table) -> list[str]:
    """The digests of a task's nodes by place; of different rows with one id, the smallest digest is the leaf."""
    found: dict[int, str] = {}
    for place, own in zip(rows["place"].to_pylist(), rows["digest"].to_pylist()):
        found[place] = min(own, found.get(place, own))
    return [found[place] for place in sorted(found)]


def climb(nodes: DataFrame) -> DataFrame:
    """The nodes up to LEVELS levels higher."""
    def reduce(rows: pa.Table) -> pa.Table:
        height = rows["height"][0].as_py()
        return pa.table({"tree": rows["tree"][:1], "place": pa.array([rows["place"][0].as_py() >> LEVELS], pa.int64()),
                         "height": pa.array([max(height - LEVELS, 0)], pa.int32()), "digest": [levels_of(slots(rows), height)[-1][0]]})
    return nodes.select("tree", "place", "height", "digest").groupBy("tree", F.shiftright("place", LEVELS)).applyInArrow(reduce, NODES)


def tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes and those of every LEVELS levels above them, up to the roots."""
    out = [nodes]
    for _ in range(0, height, LEVELS):
        out.append(staged(climb(out[-1]), "manifest-nodes"))
    return out


def descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The paths from nodes to the root, given those of the nodes ``above``."""
    def extend(rows: pa.Table, parent: pa.Table) -> pa.Table:
        levels, rest = levels_of(slots(rows), rows["height"][0].as_py()), parent["path"][0].as_py()
        paths = [siblings(levels, place & (1 << LEVELS) - 1) + rest for place in rows["place"].to_pylist()]
        return pa.table({"tree": rows["tree"], "place": rows["place"], "digest": rows["digest"], "path": pa.array(paths, pa.list_(pa.string())),
                         "subroot": pa.array([parent["subroot"][0].as_py()] * len(rows), pa.string())})
    return (nodes.groupBy("tree", F.shiftright("place", LEVELS)).cogroup(above.groupBy("tree", "place")).applyInArrow(extend, PATHS))


def check_leaves(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Fold every row's received digest through its siblings; see ``check_rows``."""
    def check(rows: pa.Table, parent: pa.Table) -> pa.Table:
        levels, rest = levels_of(slots(rows), rows["height"][0].as_py()), parent["path"][0].as_py()
        upper = "".join(step[1:] for step in rest)
        roots: dict[str, str] = {}
        proofs, folded = [], []
        for place, leaf, received in zip(*(rows[c].to_pylist() for c in ("place", "digest", "received"))):
            path = siblings(levels, place & (1 << LEVELS) - 1)
            proofs.append(digest(*[step[1:] for step in path], upper))
            node = fold(received or leaf, path)
            if node not in roots:
                roots[node] = fold(node, rest)
            folded.append(roots[node])
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": pa.array([parent["subroot"][0].as_py()] * len(rows), pa.string()),
                         "proof_sha256": proofs, "folded_root": folded})
    return leaves.groupBy("tree", F.shiftright("place", LEVELS)).cogroup(above.groupBy("tree", "place")).applyInArrow(check, CHECKED)


def sum_before(rows: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over all earlier rows. Sorted ranges are summed apart, then offset."""
    rows = staged(rows.orderBy(*order).withColumn("range", F.spark_partition_id()), "manifest-sums")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    offsets = rows.groupBy("range").agg(F.sum(value).alias("n")).select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("before", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(F.broadcast(offsets), "range")
            .withColumn("before", F.col("before") + F.col("offset")).drop("range", "offset"))


def place_leaves(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (doc_id, group, ...) with their tree, place and the tree's height; and the trees."""
    position = F.col("doc_id").bitwiseAND((1 << BITS) - 1)
    own = rows.withColumn("ids", F.shiftright("doc_id", BITS))
    bitmaps = own.groupBy("group", "ids").agg(F.bitmap_construct_agg(position).alias("bitmap")).withColumn("n", F.bitmap_count("bitmap"))
    directory = staged(sum_before(bitmaps, [F.col("group").asc_nulls_first(), F.col("ids")], "n"), "manifest-directory")
    groups = directory.groupBy("group").agg(F.min("before").alias("start"), F.sum("n").alias("leaves")).withColumn("one", F.lit(1))
    trees = staged(sum_before(groups, [F.col("group").asc_nulls_first()], "one").select(
        F.col("group").alias("of"), "start", F.col("before").alias("tree"),
        F.when(F.col("leaves") > 1, F.length(F.bin(F.col("leaves") - 1))).otherwise(0).alias("height")), "manifest-trees")
    directory = (directory.join(trees, F.col("group").eqNullSafe(F.col("of")))
                 .select("of", F.col("ids").alias("range"), "bitmap", "tree", "height", (F.col("before") - F.col("start")).alias("earlier")))
    byte = F.conv(F.hex(F.expr(f"substring(bitmap, cast((doc_id & {(1 << BITS) - 1}) div 8 as int) + 1, 1)")), 16, 10).cast("int")
    before = F.expr(f"bitmap_count(substring(bitmap, 1, cast((doc_id & {(1 << BITS) - 1}) div 8 as int)))")
    lower = F.expr("shiftleft(1, cast(doc_id & 7 as int)) - 1")
    placed = own.join(directory, F.col("group").eqNullSafe(F.col("of")) & (F.col("ids") == F.col("range"))).withColumn(
        "place", F.col("earlier") + before + F.bit_count(byte.bitwiseAND(lower)))
    return staged(placed.select(*rows.columns, "tree", "place", "height"), "manifest-leaves"), trees


def check_rows(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "lang",
               received: dict[str, Column] | None = None) -> DataFrame:
    """Build the trees over ``docs`` and check every row, as received, against their root.

    ``received`` gives columns whose values may have changed since; without it rows are checked
    as they are. Returns per row its leaf (of the original row), its group's root (subroot), the
    root, the digest of the siblings on its way to the root, the root that its received values
    lead to, and whether that is the root. Groups ascend bytewise, null first. A row without
    doc_id has no place in a tree: it gets a leaf only and isn't verified. Equal rows share a
    leaf; of different rows with one id in a group, the one with the smallest leaf stands in the
    tree and the others aren't verified. An empty table gives no rows. Other columns are ignored.
    """
    original = [F.col(c) for c in columns]
    now = [(received or {}).get(c, F.col(c)) for c in columns]
    changed = F.lit(False)
    for a, b in zip(original, now):
        if a is not b:
            changed = changed | ~a.eqNullSafe(b)
    rows = staged(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(group).cast("string").alias("group"),
                              row_digest(original).alias("digest"), F.when(changed, row_digest(now)).alias("received")), "manifest-rows")
    none = F.lit(None).cast("string")
    lost = rows.where("doc_id is null").select("doc_id", F.col("digest").alias("leaf"), none.alias("subroot"), none.alias("root"),
                                               none.alias("proof_sha256"), none.alias("folded_root"), F.lit(False).alias("verified"))
    leaves, trees = place_leaves(rows.where("doc_id is not null"))
    n, tallest = trees.agg(F.count(F.lit(1)), F.max("height")).first()
    if not n:
        return lost
    below = tiers(leaves, max(tallest, 1))
    height = (n - 1).bit_length()
    above = tiers(below[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(height).alias("height"), "digest"), height)
    root = above[-1].first()["digest"]
    paths = above[-1].select("tree", "place", "digest", F.array().cast("array<string>").alias("path"), none.alias("subroot"))
    for nodes in above[-2::-1]:
        paths = descend(nodes, paths)
    paths = paths.select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"), "path", F.col("digest").alias("subroot"))
    for nodes in below[-2:0:-1]:
        paths = descend(nodes, paths)
    checked = check_leaves(leaves, paths).withColumn("root", F.lit(root)).withColumn("verified", F.col("folded_root") == F.col("root"))
    return checked.select(*lost.columns).unionByName(lost)
