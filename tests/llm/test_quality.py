import re
from collections import Counter

from shardline.llm import quality

SCHEMA = "doc_id long, text string, n_words string"


def by_hand(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark, prose):
    texts = [None, "", " \n\t", "one", "a b c a b c", "a a a a a", "x y\nx y\n\nx y \nz", "é # ** |ü| b",
             prose(400, 1, ["fir", "oak"]), prose(3000, 2), "same line\n" * 40]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = quality.measure(spark.createDataFrame(rows, SCHEMA)).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(r.text), r.text


def test_junk_is_told_from_prose_without_labels(spark, prose):
    good = [(i, prose(150, i) + "\n" + prose(150, i + 1000) + "\n" + prose(90, i + 500), None) for i in range(60)]
    # made-up junk: words marked with symbols, and one line over and over
    junk = [(100 + i, " ".join(w + "%%%" for w in prose(200, i).split()), None) for i in range(8)]
    junk += [(200 + i, (prose(12, i) + "\n") * 20, None) for i in range(8)]
    scored = quality.score_quality(spark.createDataFrame(good + junk + good[:3], SCHEMA)).collect()
    assert len(scored) == 79
    assert all((r.good >= 0.5) == (r.doc_id < 100) for r in scored)


def test_empty_table(spark):
    assert quality.score_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_report_rules(spark, folder):
    for r in quality.quality_report(spark, folder).collect():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed and r.good >= 0.5)
