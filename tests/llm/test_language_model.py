import math
import zlib
from collections import Counter

import pytest

from shardline.llm import blocks, language_model

SCHEMA = "doc_id long, text string, score string"


def test_counts_and_base_match_a_plain_count(spark, prose, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 9)
    rows = [(i, prose(5 + i * 3, i), None) for i in range(60)] + [(60, None, None), (61, "", None), (62, "AMBER1 É\tx", None), (3, "x", None)]
    tokens = lambda t: [w.lower() if w.isascii() else w for w in (t or "").split()] + [None]
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    seen = Counter(w for i, t, _ in rows if not held(i) for w in tokens(t))
    total, known = sum(seen.values()), len(seen)
    got = language_model.score_texts(spark.createDataFrame(rows, SCHEMA).repartition(2)).collect()
    key = lambda r: (r[0], r[1])
    expected = sorted((i, len(tokens(t)), held(i), sum(seen[w] > 0 for w in tokens(t)),
                       sum(math.log10((seen[w] + 1) / (total + known + 1)) for w in tokens(t))) for i, t, _ in rows)
    for r, (i, n, out, n_known, base) in zip(sorted(got, key=lambda r: (r.doc_id, r.n_tokens)), expected, strict=True):
        assert (r.doc_id, r.n_tokens, r.held_out, r.n_known, r.train_tokens) == (i, n, out, n_known, total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0


def test_model_beats_single_words_on_held_out_texts(spark):
    # made-up language in which each word fixes the next but for a choice of two
    def text(i):
        w, out = i % 50, []
        for k in range(80):
            out.append(f"w{w}")
            w = (w * 7 + 3 + (zlib.crc32(f"{i} {k}".encode()) & 1)) % 50
        return " ".join(out)
    got = language_model.score_texts(spark.createDataFrame([(i, text(i), None) for i in range(300)], SCHEMA)).collect()
    held_out = [r for r in got if r.held_out]
    assert held_out and sum(r.score for r in held_out) > 0.4 * sum(r.base_score for r in held_out)


def test_empty_table(spark):
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
