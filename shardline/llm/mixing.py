"""Mix sources to target weights by capped water-filling.

Every source gets a share of the budget by its weight. A source whose share is
above ``max_epochs`` times its own size is clamped there and the excess goes to
the others by weight, until none is above. A source is then taken whole as many
times as its target holds it, and the rest of the target is filled with a seeded
sample of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.llm.text import staged, word_count
from shardline.sources.tables import read_table

CELL_BITS = 12
"""A sample is cut in two steps, each over 2**12 ranges of the documents' random tickets."""

NEAR = 0.01
"""A sample that misses at most this share of its target is completed by one last document only."""

RESULT = ("size", "source_size", "target", "repeats")


def ticket(seed: int) -> Column:
    """A document's place in its source's random order: 24 bits from id and seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - 2 * CELL_BITS)


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights repeating ``cycle`` over the sources by code point, null last.

    ``sources`` has one row per source, so the ordering window is as small as their list.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows (source, source_size, weight): the capped water-filling.

    The level is the budget per unit of weight among sources not clamped yet. It only
    rises, so each pass clamps those whose cap lies below it and shares the rest anew.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        state = sources.agg(F.count_if(full).alias("clamped"), F.sum(F.when(full, cap)).alias("held"),
                            F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if state.clamped == clamped or not state.open:
            break
        clamped, level = state.clamped, (budget - (state.held or 0.0)) / state.open
    share = cap if not state.open else F.least(cap, F.lit(level) * F.col("weight"))
    return sources.withColumn("target", share.cast("double"))


def in_sample(parts: str, ticket: Column, size: Column) -> Column:
    """Whether a document lies in one of the ranges of tickets and is no larger than what was missing there."""
    return F.exists(parts, lambda p: (ticket >= p["start"]) & (ticket < p["end"]) & (size <= p["most"]) & (p["most"] > 0))


def sample_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: ``whole`` repetitions, and the ``parts`` of the random order that come once more.

    Sizes are summed per range of tickets, so no source is ever sorted in one task:
    the first step finds the range in which the sample fills up, the second looks
    inside it. Documents larger than what is missing are passed over, and where one stops
    the sample early, the next part goes on behind it with those that still fit. One more
    document, ``extra``, is the one whose size comes nearest to what is still missing, if it helps.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = (targets.withColumn("whole", whole.cast("bigint"))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("cut", F.lit(0).cast("bigint"))
            .withColumn("parts", F.expr("cast(array() as array<struct<start: bigint, end: bigint, most: double>>)")))
    end, unfinished = 1 << (2 * CELL_BITS), True
    while unfinished:
        cuts = cuts.withColumn("start", F.col("cut")).withColumn("most", F.col("rest"))
        for step in (1, 0):
            cuts = next_cut(sized, cuts, step)
        part = F.struct("start", F.col("cut").alias("end"), "most")
        cuts = cuts.select("source", "source_size", "target", "whole", "rest", (F.col("cut") + 1).alias("cut"),
                           F.concat("parts", F.array(part)).alias("parts"))
        unfinished = not cuts.where((F.col("rest") > NEAR * F.col("target")) & (F.col("cut") < end)).isEmpty()
    t, c = sized.alias("t"), cuts.alias("c")
    miss = F.abs(F.col("t.size") - F.col("c.rest"))
    left = F.col("t.source").eqNullSafe(F.col("c.source")) & (miss < F.col("c.rest"))
    extra = (t.join(c, left).where(~in_sample("c.parts", F.col("t.ticket"), F.col("t.size"))).groupBy("c.source")
             .agg(F.min_by("t.ticket", F.struct(miss, F.col("t.ticket"))).alias("extra"))).alias("e")
    return staged(c.join(extra, F.col("c.source").eqNullSafe(F.col("e.source")), "left").select("c.*", "e.extra"), "mix-cuts")


def next_cut(sized: DataFrame, cuts: DataFrame, step: int) -> DataFrame:
    """Move every ``cut`` to the range of tickets, or the ticket (step 0), in which ``rest`` is used up."""
    width = 1 << (CELL_BITS * step)
    t, c = sized.alias("t"), cuts.alias("c")
    inside = (F.col("t.source").eqNullSafe(F.col("c.source")) & (F.col("t.ticket") >= F.col("c.cut"))
              & (F.col("t.size") <= F.col("c.most")) & (F.col("c.most") > 0))
    if step == 0:
        inside &= F.col("t.ticket") < F.col("c.cut") + (1 << CELL_BITS)
    cells = (t.join(c, inside).groupBy("c.source", "c.rest", (F.floor(F.col("t.ticket") / width) * width).alias("cell"))
             .agg(F.sum("t.size").alias("size")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
    taken = (cells.withColumn("fits", upto <= F.col("rest")).groupBy("source")
             .agg(F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0)).alias("got"),
                  F.min(F.when(~F.col("fits"), F.col("cell"))).alias("opened")))
    k = taken.alias("k")
    behind = F.greatest(F.col("c.cut"), F.coalesce(F.col("k.opened"), F.lit(1 << (2 * CELL_BITS))))  # a range may open before the cut
    return staged(c.join(k, F.col("c.source").eqNullSafe(F.col("k.source")), "left").select(
        "c.source", "c.source_size", "c.target", "c.whole", "c.parts", "c.start", "c.most",
        (F.col("c.rest") - F.coalesce(F.col("k.got"), F.lit(0))).alias("rest"), behind.cast("bigint").alias("cut")), "mix-cuts")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, budget: float | None = None,
                max_epochs: float = 3.0, seed: int = 23) -> DataFrame:
    """Documents with how often the mix takes each.

    ``docs`` needs doc_id, source and text. ``weights`` has (source, weight > 0), one row
    per source, and defaults to 5, 2, 1 repeating over the sorted sources; sources it leaves
    out get nothing. ``budget`` is in words and defaults to the size of all documents.

    Adds size (words), source_size, target (of its source, in words) and repeats; input
    columns of these names are replaced. A null source is a source of its own; a null or
    empty text has size 0; repeated rows count each; rows sharing doc_id and size are taken alike;
    an empty table gives an empty result. The same input and seed give the same mix.
    """
    sized = staged(docs.select("source", word_count("text").alias("size"), ticket(seed).alias("ticket")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = cycled_weights(sources)
    else:
        s, w = sources.alias("s"), weights.alias("w")
        sources = s.join(w, F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", F.col("w.weight").cast("double"))
    sources = staged(sources, "mix-sources")
    if budget is None:
        budget = float(sized.agg(F.sum("size")).first()[0] or 0)
    cuts = sample_cuts(sized, fill_targets(sources, budget, max_epochs)).alias("c")
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in RESULT]).alias("doc"), F.col("source").alias("of"),
                       word_count("text").alias("size"), ticket(seed).alias("ticket"))
    once_more = in_sample("c.parts", F.col("ticket"), F.col("size")) | F.col("ticket").eqNullSafe(F.col("c.extra"))
    repeats = F.col("c.whole") + once_more.cast("bigint")
    return (rows.join(cuts, F.col("of").eqNullSafe(F.col("c.source")), "left")
            .select("doc.*", "size", F.coalesce("c.source_size", F.lit(0)).cast("bigint").alias("source_size"),
                    F.coalesce("c.target", F.lit(0.0)).alias("target"), F.coalesce(repeats, F.lit(0)).cast("bigint").alias("repeats")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, with the input's columns."""
    mixed = mix_sources(docs, **settings)
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("repeats")))
    keep = [F.col(c) for c in docs.columns if c in mixed.columns]
    return mixed.where(F.col("repeats") > 0).select(*keep, copies.alias("_copy")).drop("_copy")


def mix_report(spark, folder: str) -> DataFrame:
    """Words that a full-budget mix takes from every document, with its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("repeats")).alias("taken"))
