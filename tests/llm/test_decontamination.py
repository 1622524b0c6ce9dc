import re

from shardline.llm import decontamination as dc

SCHEMA = "doc_id long, text string, items string"
WORD = re.compile("[^\\x00-\\x2f\\x3a-\\x60\\x7b-\\x7f]+")


def normal(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text, items, n=13):
    words, hit, found = normal(text), set(), set()
    for item, t in items:
        w = normal(t)
        for window in [w[i:i + n] for i in range(max(len(w) - n, 0) + 1)] if w else []:
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def cases(prose):
    items = [(1, prose(30, 1)), (2, "Short one, é!"), (10, prose(13, 3)), (3, None), (4, "..."), (5, prose(30, 1)), (None, prose(20, 9))]
    texts = [None, "", "--", prose(40, 5), prose(50, 6) + " " + items[0][1].upper().replace(" ", "; ") + "\n" + prose(20, 7),
             "short ONE é", "a short one é short one é", " ".join(items[0][1].split()[3:17]), " ".join(items[0][1].split()[3:15]),
             prose(900, 8) + " " + items[2][1] + ".", items[2][1] + " " + items[2][1], "É short one é"]
    return items, [(i, t, "clash") for i, t in enumerate(texts)] + [(5, "short ONE é", "clash"), (None, items[2][1], None)]


def test_hits_match_a_plain_search(spark, prose):
    items, rows = cases(prose)
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    known = [(i, t) for i, t in items if i is not None]
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for limit in (broadcast, "-1"):  # the second joins as if the benchmark were too large to send around
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        got = dc.contamination(docs, bench).collect()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        assert len(got) == len(rows)
        for r in got:
            n_words, n_hit, found = by_hand(r.text, known)
            assert (r.n_words, r.n_hit, r["items"]) == (n_words, n_hit, found)
            assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)


def test_removal(spark, prose):
    items, rows = cases(prose)
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    kept = dc.decontaminate(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 8, 9}
    cut = {r.doc_id: r.text for r in dc.decontaminate(docs, bench, remove="spans").collect()}
    assert cut[9] == prose(900, 8) + " " and cut[0] is None and cut[6] == "a " and cut[2] == "--"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert dc.contamination(none, bench).count() == 0
    one = spark.createDataFrame([(1, "some text", None)], SCHEMA)
    assert [r.contaminated for r in dc.contamination(one, bench).collect()] == [False]
