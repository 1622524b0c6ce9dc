import random

import pytest

from shardline.llm import blocks, substrings

SCHEMA = "doc_id long, text string, kept string, source string"


def by_hand(rows, n):
    """For every row, the words that stay; windows are compared as tuples."""
    first = {}
    texts = [(t or "").split() for _, t, *_ in rows]
    ids = [float("inf") if i is None else i for i, *_ in rows]
    for i, words in zip(ids, texts):
        for at in range(len(words) - n + 1):
            key = tuple(words[at:at + n])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in zip(ids, texts):
        gone, seen = set(), set()
        for at in range(len(words) - n + 1):
            key = tuple(words[at:at + n])
            if first[key] < i or key in seen:
                gone |= set(range(at, at + n))
            seen.add(key)
        out.append(" ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("n", [20, 50])
def test_repeats_match_a_plain_search(spark, prose, monkeypatch, n):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 7)
    rng = random.Random(n)
    passages = [prose(k, k) for k in (19, 20, 21, 35, 49, 50, 51, 90)]
    texts = [" ".join(part for k in range(4) for part in (prose(rng.randrange(1, 40), i * 10 + k), rng.choice(passages))) for i in range(50)]
    texts += [None, "", "few words", "a " * 75, "a " * 60 + "b", "x y " * 40, "x x x y " * 20, texts[0], texts[0], texts[3].replace(" ", "\n"), prose(3000, 5)]
    rows = [(i, t, "clash", "s") for i, t in enumerate(texts)]
    rows += [(None, texts[1], None, None), (2, texts[2], None, None), (2, texts[9], None, None)]
    rng.shuffle(rows)
    got = substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), n).collect()
    key = lambda r: (str(r[0]), str(r[1]), r[2])
    expected = [(r[0], r[1], kept) for r, kept in zip(rows, by_hand(rows, n))]
    assert sorted(((r.doc_id, r.text, r.kept) for r in got), key=key) == sorted(expected, key=key)
    assert all(r.n_words - r.n_removed == len(r.kept.split()) for r in got)


def test_passages_between_runs_of_unequal_length(spark, prose, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    rows = []
    for i in range(300):
        cell, first, last = f"{i % 10} ", prose(13, i), prose(13, 1000 + i)  # with 7 cells, one window of 20 words
        rows += [(i, f"{cell * 7}{first} end{i} {last} {cell * 7}", None, None),
                 (1000 + i, f"{cell * 9}{first} stop{i} {last} {cell * 9}", None, None)]
    rows.sort()  # a passage and its copy are in different blocks
    got = substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.kept for r in got} == dict(zip([r[0] for r in rows], by_hand(rows, 20)))


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
