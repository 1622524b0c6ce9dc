import random
from hashlib import sha256

from pyspark.sql import functions as F

from shardline.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root over some leaves, and every leaf's siblings (side, hash) from below."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            if i ^ 1 < len(nodes):
                path.append((i & 1, nodes[i ^ 1]))
            else:
                path.append((0, ""))
        at, nodes = [i // 2 for i in at], [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain(rows):
    """Leaf, subroot, root and digest of siblings by doc_id; ``rows`` are (doc_id, lang, text)."""
    leaf = lambda row: h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    own = {v: sorted(r for r in rows if r[1] == v) for v in langs}
    trees = {v: tree([leaf(r) for r in own[v]]) for v in langs}
    root, above = tree([trees[v][0] for v in langs])
    return {r[0]: (leaf(r), trees[v][0], root, h(*(s for _, s in path + up)))
            for v, up in zip(langs, above) for r, path in zip(own[v], trees[v][1])}


def test_trees_match_a_plain_version(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-50, 4000), 2500) + [2 ** 40, -2 ** 62, 2 ** 62 + 1]
    rows = [(i, rng.choice([None, "de", "de", "de", "é", "z", ""]), rng.choice([None, "", "ü 漢", "x" * 50])) for i in ids] + [(9999, "one", "a")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, lang string, text string, place int, digest int").repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = manifest.check_rows(docs, ("doc_id", "lang", "text"), received={"text": changed}).collect()
    want = plain(rows)
    assert len(got) == len(rows) and {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want
    for r in got:
        intact = r.doc_id % 3 != 0 or dict((i, t) for i, _, t in rows)[r.doc_id] is None
        assert r.verified == intact == (r.folded_root == r.root)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (2, "a", "z"), (None, "a", "x"), (None, None, None)],
                                 "doc_id long, lang string, text string")
    got = manifest.check_rows(docs, ("doc_id", "lang", "text")).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, False), (0, False), (1, True), (1, True), (2, False), (2, True)]
    assert manifest.check_rows(docs.limit(0), ("doc_id", "lang", "text")).count() == 0
    assert manifest.check_rows(docs.where("doc_id is null"), ("doc_id", "lang", "text")).count() == 2
    one = manifest.check_rows(docs.where("text = 'y'"), ("doc_id", "lang", "text")).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == h("")


def test_groups_of_thousands_and_thousands_of_groups(spark):
    for rows in ([(i * 7, "a", None) for i in range(5000)], [(i, f"g{i:04}", None) for i in range(1500)]):
        got = manifest.check_rows(spark.createDataFrame(rows, "doc_id long, lang string, text string"), ("doc_id", "lang", "text")).collect()
        assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == plain(rows)
        assert all(r.verified for r in got)
