import os
from collections import defaultdict

import numpy as np
import pytest

from shardline.llm import packing


def packed(pieces):
    """Pieces by document in order of start, and by sequence in order of offset."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.start, p.offset)):
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    return documents, {s: sorted(own, key=lambda p: p.offset) for s, own in sequences.items()}


def check(pieces, limits):
    documents, sequences = packed(pieces)
    for own in documents.values():
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == own[0].doc_tokens
    for own in sequences.values():
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        n = sum(p.length for p in own)
        assert n == limits.tokens or n & (n - 1) == 0
        assert n <= limits.tokens and len(own) <= limits.segments and sum(p.loss_tokens for p in own) <= limits.loss_tokens
    return documents, sequences


def test_every_id_lies_in_one_piece(spark, prose):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "a", "  \n\n x", "é 漢字  ", prose(5000, 1), " " * 1_200_000 + "b"] + [prose(7 * i % 400, i) for i in range(300)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    documents, sequences = check(packing.pack_texts(rows).collect(), packing.Limits())
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in documents[i]])
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    short = [s for s in sequences.values() if sum(p.length for p in s) < 1024]
    assert len(short) <= 3 * 10


def test_all_limits_hold_at_once(spark, prose):
    rows = [(i, prose(1 + i * 13 % 90, i), prose(i * 29 % 200, -i)) for i in range(400)] + [(None, "x", None), (1000, None, prose(900, 5))]
    examples = spark.createDataFrame(rows, "doc_id long, text string, question string").coalesce(2)
    limits = packing.Limits(tokens=512, segments=4, loss_tokens=150)
    documents, sequences = check(packing.pack_texts(examples, limits, prompt="question").collect(), limits)
    encode = packing.text_ids()
    for i, text, _ in rows:
        assert sum(p.loss_tokens for p in documents[i]) == len(encode(text or "")) + 1
    full = sum(sum(p.length for p in s) == 512 for s in sequences.values())
    assert full > 0.5 * sum(p.length for own in documents.values() for p in own) / 512


def test_tiny_texts_and_empty_tables(spark):
    tiny = spark.createDataFrame([(i, "") for i in range(1000)], "doc_id long, text string").coalesce(1)
    _, sequences = check(packing.pack_texts(tiny).collect(), packing.Limits())
    assert len(sequences) == 1000 // 64 + 2  # 15 of 64 ends, then 32 and 8
    assert packing.pack_texts(tiny.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack_texts(tiny, packing.Limits(segments=0))
