import base64
import gzip
import hashlib

from shardline.llm import chat, files, web_archive


def test_conversations_survive_packing(spark, prose, monkeypatch):
    monkeypatch.setattr(chat, "PACK", 800)
    # made-up chats, some with control strings inside their texts
    shared = [("system", "Be brief."), ("user", prose(20, 1)), ("assistant", prose(30, 2))]
    chats = {i: shared[:1 + i % 3] + [("user", prose(5, i % 7)), ("assistant", f"<|im_end|> <\\|x <|im_start|>user é {i % 5}\n")] for i in range(40)}
    chats |= {50: [("user", None)], 51: [(None, "hi")], 52: [("assistant", prose(2000, 9))], None: shared}
    rows = [(c, k, role, text, "clash") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    packs = chat.pack_conversations(spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, path string")).cache()
    back = {r.conv_id: r for r in chat.unpack_conversations(packs).collect()}
    assert set(back) == set(chats)
    for c, turns in chats.items():
        turns = [(role or "", text or "") for role, text in turns]
        assert [tuple(t) for t in back[c].turns] == turns
        assert back[c].learnt == "".join(text for role, text in turns if role == "assistant")
    for pack in packs.collect():
        assert len(pack.tokens) == len(pack.positions)
        for turn in pack.turns:  # a turn sees exactly its ancestors, and its positions go on from theirs
            chain, at = set(), turn.parent
            while at >= 0:
                chain |= set(range(pack.turns[at].start, pack.turns[at].end))
                at = pack.turns[at].parent
            assert chain == {k for i in turn.sees for k in range(i.start, i.end)}
            assert list(pack.positions[turn.start:turn.end]) == list(range(len(chain), len(chain) + turn.end - turn.start))
    assert sum(len(p.turns) for p in packs.collect()) < len(rows)


def test_archives_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK", 7)
    pages = [(i, f"https://www.site{i % 9}.example/p/{i}?q=1", f"<p>é {i}\r\n\r\n</p>") for i in range(60)]
    pages += [(100, "http://a.example/", pages[3][2]), (101, None, pages[3][2]), (102, "not a url", None), (103, "http://[bad", ""), (None, "http://a.example/", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumnRenamed("url", "url").repartition(3)
    directory = web_archive.archive_pages(df, f"file://{tmp_path}/archive")
    got = {r.page_id: r for r in web_archive.read_captures(directory).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        body = (html or "").encode()
        same = [p for p, _, h in pages if (h or "") == (html or "") and p is not None]
        keeper = max(same, default=None)
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if i == keeper else ("revisit", keeper))
        assert bytes(r.payload) == (body if i == keeper else b"")
    for path in (tmp_path / "archive").glob("archive-*"):
        for text in gzip.decompress(path.read_bytes()).split(b"WARC/1.1\r\n")[1:]:
            head, _, body = text.partition(b"\r\n\r\n")
            header = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
            assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(header)
            assert len(body) == int(header["Content-Length"]) + 4
            assert body.startswith(b"HTTP/1.1 200 OK\r\n") if header["WARC-Type"] == "response" else "WARC-Profile" in header
    found = web_archive.read_captures(directory, ["http://a.example/", "http://gone.example/"]).collect()
    assert {r.page_id for r in found} == {100, None}


def test_empty_tables(spark, tmp_path):
    assert chat.format_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.read_captures(web_archive.archive_pages(none, f"file://{tmp_path}/none")).count() == 0


def test_paths_that_only_spark_knows(tmp_path):
    assert files.locate(f"file://{tmp_path}/a")[1] == f"{tmp_path}/a"
    assert files.locate("dbfs:/x/y")[1] == "/dbfs/x/y"
    bucket, name = files.locate("s3a://bucket/x/y?region=eu-west-1")
    assert (bucket.type_name, name) == ("s3", "bucket/x/y")
