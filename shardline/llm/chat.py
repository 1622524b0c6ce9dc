"""Format conversations for training as packed prefix trees.

Conversations that share their first turns share those tokens: turns form a tree, every turn
is written once, depth first, and conversations end at some turn. Each turn carries position
ids that go on from its parent turn, and the token intervals of its ancestors, which are all
that it may attend to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm.lengths import encode, load_encoding

START, END = "<|im_start|>", "<|im_end|>"
LEARNT = "assistant"

PACK = 32_768
"""A pack is closed once it has this many tokens; a single conversation may exceed it."""

INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
PACKS = pa.schema([
    ("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())),
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()),
                                  ("learn", INTERVAL), ("sees", pa.list_(INTERVAL))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])))])
PACKS_SQL = """tokens array<int>, positions array<int>,
    turns array<struct<start: int, end: int, parent: int, learn: struct<start: int, end: int>, sees: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: bigint, last_turn: int>>"""


def escape(text: str) -> str:
    """Control strings lose their meaning: a backslash goes into every ``<|``, also into one escaped before."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class Pack:
    """One packed sequence under construction."""

    def __init__(self, encoding):
        self.encoding, self.special = encoding, encoding.n_vocab
        self.row = {name: [] for name in PACKS.names}
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        """Write what the conversation doesn't share with the one before it, which the sorting put next to it."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            self.write(role, text)
        self.row["conversations"].append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def write(self, role: str, text: str) -> None:
        tokens, turns = self.row["tokens"], self.row["turns"]
        parent = self.path[-1][1] if self.path else -1
        sees = [dict(i) for i in turns[parent]["sees"]] if self.path else []
        if self.path:
            own = {"start": turns[parent]["start"], "end": turns[parent]["end"]}
            if sees and sees[-1]["end"] == own["start"]:
                sees[-1]["end"] = own["end"]
            else:
                sees.append(own)
        start = len(tokens)
        tokens += [self.special, *encode(self.encoding, escape(role).replace("\n", " ") + "\n")]
        learn = len(tokens)
        tokens += encode(self.encoding, escape(text))
        learnt = {"start": learn, "end": len(tokens) if role == LEARNT else learn}
        tokens += [self.special + 1, *encode(self.encoding, "\n")]
        first = sum(i["end"] - i["start"] for i in sees)
        self.row["positions"] += range(first, first + len(tokens) - start)
        self.path.append(((role, text), len(turns)))
        turns.append({"start": start, "end": len(tokens), "parent": parent, "learn": learnt, "sees": sees})


def pack_sorted(batches: Iterator[pa.RecordBatch], ranks_file: str | None) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(ranks_file)
    pack = Pack(encoding)
    for batch in batches:
        for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
            pack.add(conv_id, [(t["role"], t["text"]) for t in turns])
            if max(len(pack.row["tokens"]), len(pack.row["conversations"])) >= PACK:
                yield from pa.Table.from_pylist([pack.row], PACKS).to_batches()
                pack = Pack(encoding)
    if pack.row["turns"]:
        yield from pa.Table.from_pylist([pack.row], PACKS).to_batches()


def pack_conversations(rows: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Packed sequences from rows (conv_id, turn, role, text); other columns are ignored.

    One row per pack: tokens; positions; turns, with their token interval, parent turn, the
    interval to learn from (an assistant's text, else empty) and the intervals they may see;
    and the conversations, each with its last turn. Start and end marks are the two ids after
    the vocabulary. Conversations are ordered by their turns' hashes and then by id, so those
    with equal beginnings are neighbours, and a beginning that very many share is simply
    repeated in several packs. Rows without conv_id form one conversation; null roles and
    texts are empty; rows of the same turn stay in order of role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    path = F.aggregate("turns", F.array().cast("array<bigint>"), lambda done, t: F.concat(
        done, F.array(F.xxhash64(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)), t.role, t.text))))
    joined = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).withColumn("path", path)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (joined.repartitionByRange(tasks, "path", "conv_id").sortWithinPartitions("path", "conv_id").select(F.col("conv_id").cast("bigint"), "turns")
            .mapInArrow(lambda batches: pack_sorted(batches, ranks_file), PACKS_SQL))


def unpack(batches: Iterator[pa.RecordBatch], ranks_file: str | None) -> Iterator[pa.RecordBatch]:
    """Read every turn of a pack once, and join up the turns of each conversation."""
    encoding = load_encoding(ranks_file)
    marks = {encoding.n_vocab: START.encode(), encoding.n_vocab + 1: END.encode()}
    turn = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.S)
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("learnt", pa.string()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    for batch in batches:
        for pack in batch.to_pylist():
            decode = lambda i: b"".join(marks.get(t) or encoding.decode_single_token_bytes(t) for t in pack["tokens"][i["start"]:i["end"]]).decode()
            read = []
            for t in pack["turns"]:
                formatted = decode(t)
                role, said = map(unescape, turn.fullmatch(formatted).groups())
                read.append((formatted, unescape(decode(t["learn"])), {"role": role, "text": said}))
            out = []
            for conversation in pack["conversations"]:
                path, at = [], conversation["last_turn"]
                while at >= 0:
                    path.append(read[at])
                    at = pack["turns"][at]["parent"]
                formatted, learnt, turns = zip(*path[::-1])
                out.append({"conv_id": conversation["conv_id"], "formatted": "".join(formatted), "learnt": "".join(learnt), "turns": turns})
                if len(out) == 1000:
                    yield from pa.Table.from_pylist(out, schema).to_batches()
                    out = []
            yield from pa.Table.from_pylist(out, schema).to_batches()


def unpack_conversations(packs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Read packs back: per conversation its formatted text, the text learnt from, and the turns (role, text)."""
    return packs.mapInArrow(lambda batches: unpack(batches, ranks_file),
                            "conv_id bigint, formatted string, learnt string, turns array<struct<role: string, text: string>>")


def format_report(conversations: DataFrame) -> DataFrame:
    """Per conversation, what reading the packs back gives: turns, text learnt from and formatted length."""
    back = unpack_conversations(pack_conversations(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
