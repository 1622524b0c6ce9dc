import random

from shardline.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, n_links string"


def by_hand(rows):
    """Classes and links by comparing all pairs of different texts."""
    sets = {}
    for i, t, *_ in rows:
        w = tuple((t or "").split())
        if w and i is not None:
            sets.setdefault(w, [{w[k:k + 5] for k in range(max(len(w) - 4, 1))}, []])[1].append(i)
    texts = list(sets)
    near = {a: [b for b in texts if a != b and len(sets[a][0] & sets[b][0]) >= 0.8 * len(sets[a][0] | sets[b][0])] for a in texts}
    label = {w: min(sets[w][1]) for w in texts}
    for _ in texts:
        label = {w: min([label[w], *(label[b] for b in near[w])]) for w in texts}
    out = []
    for i, t, *_ in rows:
        w = tuple((t or "").split())
        out.append((i, label[w], len(near[w]), len(sets[w][1])) if w and i is not None else (i, i, 0, 1))
    return out


def test_classes_match_all_pairs(spark, prose, monkeypatch):
    monkeypatch.setattr(nd, "PART", 3000)  # splits the crowded nodes
    rng, rows = random.Random(2), []
    for group in range(12):
        base = prose(rng.choice([12, 60, 300]), group).split()
        for _ in range(rng.choice([1, 2, 5, 40])):
            w = list(base)
            for _ in range(rng.randrange(0, 1 + len(w) // 40)):
                w[rng.randrange(len(w))] = f"new{rng.randrange(10 ** 6)}"
            rows.append(" ".join(w))
    rows += [None, "", "one two", "one two", "two one", "a b c d e", "a b c d e f", prose(9000, 77)]
    rows = [(i, t, "clash") for i, t in enumerate(rows)] + [(0, rows[0], None), (None, rows[0], None), (900, rows[5].replace(" ", "\n"), None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    key = lambda r: (str(r[0]), r[1] or -1)
    assert sorted(map(tuple, nd.near_classes(docs).collect()), key=key) == sorted(by_hand(rows), key=key)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    expected = {(i, t) for (i, t, _), (_, c, *_) in zip(rows, by_hand(rows)) if i is None or i == c}
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(str(r) for r in spark.createDataFrame(list(expected), "doc_id long, text string").collect())


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 200), (200, 150), (7, 7)]
    got = {r.id: r.class_id for r in nd.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {100: 100, 150: 100, 200: 100}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds, staged = [], nd.staged
    monkeypatch.setattr(nd, "staged", lambda rows, name: rounds.append(name) or staged(rows, name))
    chain = spark.range(1000).selectExpr("id as a", "id + 1 as b").coalesce(1)
    assert {tuple(r) for r in nd.components(chain).collect()} == {(i, 0) for i in range(1001)}
    assert rounds.count("near-names") <= 20


def test_empty_table(spark):
    assert nd.near_classes(spark.createDataFrame([], SCHEMA)).count() == 0
