"""Find benchmark texts inside training documents, and remove them.

A benchmark item is cut into windows of consecutive normalised words. Each window
is looked up by its longest word, so that scanning a document costs one hash
lookup per word; a hit is then verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.llm.text import staged
from shardline.sources.tables import read_table

WINDOW = 13

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
BETWEEN = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"
"""Words are runs of ASCII digits and letters and of anything beyond ASCII."""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: str) -> Column:
    """Words with A-Z in lower case; none for a null text."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN), "")


def benchmark_windows(benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """One row per different window: its words, the longest of them (``anchor``) with its offset, and the items.

    An item shorter than a window, but not empty, is one window.
    """
    cut = F.expr(f"transform(sequence(0, greatest(size(_words) - {n}, 0)), i -> slice(_words, i + 1, {n}))")
    longest = F.array_max(F.transform("words", lambda w, i: F.struct(F.length(w).alias("n"), w.alias("word"), i.alias("at"))))
    return (benchmark.select("item_id", normal_words("text").alias("_words")).where(F.size("_words") > 0)
            .select("item_id", F.explode(cut).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .withColumn("longest", longest)
            .select("words", "items", F.col("longest.word").alias("anchor"), F.col("longest.at").alias("offset")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """Per document text with any hit: doc_id, ``text_hash``, hit positions (0-based words) and items.

    The whole text is scanned once, for words that are some window's longest; their surroundings
    are then compared with the windows. Spark knows the sizes of both staged tables and sends
    them to every executor only if they are small. Rows repeating both id and text share one
    result row.
    """
    windows = staged(benchmark_windows(benchmark, n), "benchmark-windows")
    anchors = staged(windows.select("anchor").distinct(), "benchmark-anchors")
    first = F.greatest(F.col("at") - n, F.lit(0))
    found = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normal_words("text").alias("_words"))
             .select("*", F.posexplode("_words").alias("at", "word")).join(anchors, F.col("word") == F.col("anchor"), "left_semi")
             .select("doc_id", "text_hash", "word", "at", first.alias("first"), F.slice("_words", first + 1, 2 * n).alias("near")))
    start = F.col("at") - F.col("offset")
    same = F.when(start >= 0, F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("words")) == F.col("words"))
    found = (found.join(windows, (F.col("word") == F.col("anchor")) & same)
             .select("doc_id", "text_hash", start.alias("start"), F.size("words").alias("length"), "items"))
    spans = F.transform(F.collect_set(F.struct("start", "length")), lambda s: F.sequence(s.start, s.start + s.length - 1))
    return found.groupBy("doc_id", "text_hash").agg(
        F.array_distinct(F.flatten(spans)).alias("positions"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def judge(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated if at least a twentieth of its words are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """Every document row with n_words, n_hit, items (found, sorted as strings), positions and contaminated.

    Input columns of these names are replaced. A null or empty text has no words and no hits;
    repeated rows get the same verdict; without documents or benchmark items there are no hits.
    """
    hits = staged(benchmark_hits(docs, benchmark, n), "benchmark-hits").alias("h")
    new = {"n_words", "n_hit", "items", "positions", "contaminated"}
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in new]).alias("doc"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("hash"), F.size(normal_words("text")).cast("bigint").alias("n_words"))
    n_hit = F.coalesce(F.size("h.positions"), F.lit(0)).cast("bigint")
    items = F.sort_array(F.transform(F.coalesce("h.items", F.array()), lambda x: x.cast("string")))
    return (rows.join(hits, F.col("id").eqNullSafe(F.col("h.doc_id")) & (F.col("hash") == F.col("h.text_hash")), "left")
            .select("doc.*", "n_words", n_hit.alias("n_hit"), items.alias("items"), F.col("h.positions").alias("positions"),
                    judge(n_hit, F.col("n_words")).alias("contaminated")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, remove: str = "documents") -> DataFrame:
    """``docs`` without contaminated documents, or (``remove="spans"``) with the hit words cut from every text."""
    marked = contamination(docs.select(F.struct("*").alias("row"), "doc_id", "text"), benchmark, n)
    if remove == "documents":
        return marked.where(~F.col("contaminated")).select("row.*")
    head = F.regexp_extract("text", f"^{BETWEEN}", 0)
    pieces = F.regexp_extract_all("text", F.lit(f"({WORD}(?:{BETWEEN})?)"))
    kept = F.filter(pieces, lambda _, i: ~F.array_contains("positions", i))
    cut = F.when(F.col("n_hit") > 0, F.concat(head, F.array_join(kept, ""))).otherwise(F.col("text"))
    return marked.withColumn("row", F.col("row").withField("text", cut)).select("row.*")


def contamination_report(spark, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark, in which items, and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = contamination(docs, read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
