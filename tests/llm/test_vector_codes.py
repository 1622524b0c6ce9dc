import hashlib
import math
import random

import numpy as np
import pytest

from shardline.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by loops over whole numbers; ``vectors`` are (vec_id, label, embedding)."""
    whole = {v: [math.floor(256 * x) for x in e] for v, _, e in vectors}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda e, p: e[p * width:(p + 1) * width]
    codes, errors, books = {v: "" for v in whole}, dict.fromkeys(whole, 0), []
    for p in range(parts):
        book = [cut(whole[v], p) for v in sorted(whole)[:entries]]
        nearest = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
        for _ in range(rounds):
            own = [[] for _ in book]
            for e in whole.values():
                own[nearest(cut(e, p))[1]].append(cut(e, p))
            book = [[sum(c) // len(o) for c in zip(*o)] if o else e for o, e in zip(own, book)]
        for v, e in whole.items():
            error, i = nearest(cut(e, p))
            codes[v] += f"{i:02x}"
            errors[v] += error
        books.append(book)
    return codes, errors, books


@pytest.mark.parametrize("spread", [0.0, 0.004, 0.3])
def test_codes_match_plain_k_means(spark, spread):
    rng = random.Random(7)
    centres = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(9)]
    rows = [(i * 3 % 1000, rng.choice([None, 1, 2]), [c + rng.gauss(0, spread) for c in rng.choice(centres)]) for i in range(1000)]
    made = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<float>, code string").repartition(3)
    rows = [(r.vec_id, r.label, r.embedding) for r in made.collect()]
    codes, books = vector_codes.compress_vectors(made, parts=4, entries=20, rounds=2)
    want_codes, want_errors, want_books = plain(rows, 4, 20, 2)
    got = codes.collect()
    assert {r.vec_id: r.code for r in got} == want_codes and {r.vec_id: r.error for r in got} == want_errors
    assert books.tolist() == want_books and {(r.vec_id, r.label) for r in got} == {r[:2] for r in rows}


def test_balls_spare_most_distances():
    rng = np.random.default_rng(3)
    points = (rng.normal(0, 3, (8000, 4)) + rng.choice([-400, 0, 400], (8000, 4))).astype(np.int64)
    tree = vector_codes.build_tree(points)
    assert tree.count[0] == 8000 and (tree.sums[0] == points.sum(0)).all()
    assert sorted(tree.order) == list(range(8000)) and tree.count[tree.first >= 0].sum() == 8000
    _, rest, _ = vector_codes.assign(tree, points, points[:40].astype(float))
    assert len(rest) < 4000


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 1, [0.5] * 5), (1, 1, [0.5] * 5), (None, None, [1e30] * 5), (3, None, None), (4, 1, []), (5, 1, [nan] * 5), (6, 1, [inf] * 5),
            (7, 1, [None] * 5), (8, 1, [1.0] * 4), (9, 2, [-0.001] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    codes, books = vector_codes.compress_vectors(vectors, parts=2)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in codes.collect()) == [(0, "0303", 0), (1, "0000", 0), (1, "0000", 0), (9, "0202", 0)]
    assert books[0, 2].tolist() == [-1, -1, -1] and books[1, 2].tolist() == [-1, -1, 0]
    codes, books = vector_codes.compress_vectors(vectors.where("vec_id = 3"))
    assert codes.count() == 0 and books.size == 0


def test_report_of_the_given_embeddings(spark, folder):
    got = vector_codes.vector_code_report(spark, folder).collect()
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    codes, errors, books = plain(rows, 16, 64, 2)
    by_label = {}
    for v, label, _ in rows:
        by_label[label] = by_label.get(label, 0) + errors[v]
    label = {v: of for v, of, _ in rows}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {tuple(r) for r in got} == {(v, codes[v], errors[v], by_label[label[v]], digest) for v in codes} and len(got) == len(rows)
