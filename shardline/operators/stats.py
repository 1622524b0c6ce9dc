"""Statistics of a prepared data set: sizes, vocabularies, item frequencies and weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.arrays import pad_item_set
from shardline.schema import DEFAULT_ROLES, DEFAULT_SETTINGS, Roles, Settings
from shardline.sources.examples import as_doubles


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def item_count(item_dictionary: DataFrame) -> int:
    """M: the number of rows of the item dictionary, repeats included."""
    return int(item_dictionary.count())


def item_count_frame(item_dictionary: DataFrame) -> DataFrame:
    """One row: items = M and vocabulary_size = M + 1 (id M is unknown and padding)."""
    return item_dictionary.agg(F.count(F.lit(1)).alias("items")).select(
        F.col("items").cast("bigint"), (F.col("items") + 1).cast("bigint").alias("vocabulary_size"))


def known(label: Column, m: int) -> Column:
    """A label is known when it is a real item id, 0 <= label < M; null is unknown."""
    return F.coalesce(label.between(F.lit(0), F.lit(m - 1)), F.lit(False))


def known_label(valid: DataFrame, m: int, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return valid.select(roles.index, roles.label, known(F.col(roles.label), m).alias("known"))


def with_all_splits(per_split: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                    zero_fill: tuple[str, ...] = ()) -> DataFrame:
    """Right-join a per-split aggregate to the split names so every split has a row."""
    spark = _spark(per_split)
    names = spark.createDataFrame([(n, i) for i, n in enumerate(settings.split_names)],
                                  "split string, split_order int")
    out = F.broadcast(names).join(per_split, "split", "left")
    for c in zero_fill:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast(per_split.schema[c].dataType))
    return out


def split_sizes(split: DataFrame, m: int, roles: Roles = DEFAULT_ROLES,
                settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    agg = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(known(F.col(roles.label), m)).cast("bigint").alias("known_labels"))
    return with_all_splits(agg, settings, ("rows", "known_labels")).select("split", "rows", "known_labels")


def example_stats(split: DataFrame, m: int, roles: Roles = DEFAULT_ROLES,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    s = F.col(roles.item_set)
    n = F.coalesce(F.size(s), F.lit(0))
    n = F.when(s.isNull(), F.lit(0)).otherwise(n)
    agg = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~known(F.col(roles.label), m)).cast("bigint").alias("unknown_labels"),
        F.count_if(n == 0).cast("bigint").alias("empty_sets"),
        F.count_if(n > settings.set_truncate).cast("bigint").alias("long_sets"),
        F.max(n).cast("int").alias("longest_set"))
    return with_all_splits(agg, settings, ("rows", "unknown_labels", "empty_sets", "long_sets", "longest_set")).select(
        "split", "rows", "unknown_labels", "empty_sets", "long_sets", "longest_set")


def categorical_values(df: DataFrame, roles: Roles = DEFAULT_ROLES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Long form (…keep, feature, position, value) of the categorical columns, nulls kept."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"),
                               F.col(c).cast("bigint").alias("value"))
                      for i, c in enumerate(roles.categoricals)])
    return df.select(*keep, F.inline(pairs))


def feature_spec(train: DataFrame, m: int, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Vocabulary size, embedding width, largest index and input offset of each model input.

    Categorical vocabularies are the distinct non-null train values plus one
    unknown bucket. The distinct count runs as a two-level aggregation on the
    (feature, value) pairs, so the partial aggregate is bounded by the
    vocabularies, not by the rows.
    """
    spark = _spark(train)
    agg = (categorical_values(train, roles).where(F.col("value").isNotNull())
           .select("feature", "value").distinct()
           .groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_values"), F.max("value").alias("max_index")))
    rows, offset = [], 0
    for i, (c, w) in enumerate(zip(roles.categoricals, roles.categorical_widths)):
        rows.append((i, c, w, offset, "categorical"))
        offset += w
    pos = len(roles.categoricals)
    for s, w in zip(roles.item_sets, roles.item_set_widths):
        rows.append((pos, s, w, offset, "item_set"))
        offset += w
        pos += 1
    rows.append((pos, "numeric_features", len(roles.numerics), offset, "numeric"))
    spec = spark.createDataFrame(rows, "position int, feature string, embedding_width int, input_offset int, kind string")
    out = F.broadcast(spec).join(agg, "feature", "left")
    vocab = (F.when(F.col("kind") == "categorical", F.coalesce(F.col("distinct_values"), F.lit(0)) + 1)
             .when(F.col("kind") == "item_set", F.lit(m + 1)))
    max_index = (F.when(F.col("kind") == "categorical", F.col("max_index"))
                 .when(F.col("kind") == "item_set", F.lit(m)))
    return out.select("position", "feature", vocab.cast("bigint").alias("vocabulary_size"), "embedding_width",
                      max_index.cast("bigint").alias("max_index"), "input_offset")


def category_coverage(split: DataFrame, roles: Roles = DEFAULT_ROLES,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Values of validation and test that never occur in train, per feature and split."""
    spark = _spark(split)
    train_name, others = settings.split_names[0], settings.split_names[1:]
    long = categorical_values(split, roles, keep=("split",)).where(F.col("value").isNotNull())
    train_vals = long.where(F.col("split") == train_name).select("feature", "value").distinct()
    max_train = train_vals.groupBy("feature").agg(F.max("value").alias("max_train_value"))
    unseen = (long.where(F.col("split").isin(*others))
              .join(train_vals, ["feature", "value"], "left_anti")
              .groupBy("feature", "split")
              .agg(F.count(F.lit(1)).alias("unseen_rows"), F.count_distinct("value").alias("unseen_values")))
    grid = spark.createDataFrame([(c, s) for c in roles.categoricals for s in others], "feature string, split string")
    return (F.broadcast(grid).join(unseen, ["feature", "split"], "left").join(max_train, "feature", "left")
            .select("feature", "split",
                    F.coalesce("unseen_rows", F.lit(0)).cast("bigint").alias("unseen_rows"),
                    F.coalesce("unseen_values", F.lit(0)).cast("bigint").alias("unseen_values"),
                    F.col("max_train_value").cast("bigint")))


def set_elements(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Every non-null element of the stored item sets (of all item-set columns), duplicates kept, as ``item``."""
    sets = [F.coalesce(s, F.array().cast("array<bigint>")) for s in roles.item_sets]
    return df.select(F.explode(F.concat(*sets)).alias("item")).where(F.col("item").isNotNull())


def item_frequency(train: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Occurrences n of each item in the untruncated train sets (labels are not counted)."""
    return set_elements(train, roles).groupBy("item").agg(F.count(F.lit(1)).alias("n"))


def item_cooccurrence(train: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """item_a < item_b, sets: in how many train sets both items occur, however often in each.

    Pairs are made row by row within a set and counted before the shuffle, so an
    item found in most sets is spread like any other.
    """
    items = F.array_sort(F.array_distinct(F.array_compact(roles.item_set)))
    firsts = train.select(items.alias("items")).select("items", F.posexplode("items").alias("at", "item_a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    return (firsts.select("item_a", F.explode(later).alias("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("sets")))


def balanced_weights(frequency: DataFrame) -> DataFrame:
    """w = T / (K * n): T total occurrences, K distinct items; unseen items get no row."""
    totals = frequency.agg(F.sum("n").alias("T"), F.count(F.lit(1)).alias("K"))
    return (frequency.crossJoin(F.broadcast(totals))
            .select("item", "n", (F.col("T").cast("double") / (F.col("K") * F.col("n"))).alias("weight")))


def normalized_weights(balanced: DataFrame) -> DataFrame:
    """(w - min w) / (max w - min w); the rarest item gets 1, the most frequent 0; equal weights give 1."""
    bounds = balanced.agg(F.min("weight").alias("lo"), F.max("weight").alias("hi"))
    w = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(
        (F.col("weight") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return balanced.crossJoin(F.broadcast(bounds)).select("item", "n", w.alias("weight"))


def item_weights(train: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return normalized_weights(balanced_weights(item_frequency(train, roles)))


def attach_weights(examples: DataFrame, weights: DataFrame, m: int, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Loss weight per example: its label's item weight, 1 if known without one, 0 if unknown.

    The weight table has one row per item seen, so it is bounded by the item
    vocabulary; adaptive execution broadcasts it once its size is measured.
    """
    lab = F.col(roles.label)
    w = weights.select(F.col("item").alias("_item"), F.col("weight").alias("_w"))
    joined = examples.join(w, lab == F.col("_item"), "left")
    weight = F.when(known(lab, m), F.coalesce(F.col("_w"), F.lit(1.0))).otherwise(F.lit(0.0))
    return joined.withColumn("weight", weight).drop("_item", "_w")


def assemble_numeric(valid: DataFrame, roles: Roles = DEFAULT_ROLES, out: str = "numeric_features") -> Column:
    """The numerics as one array<double> in declared order; a null is an error."""
    vals = [F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null numeric in {c}"))).otherwise(F.col(c).cast("double"))
            for c in roles.numerics]
    return F.array(*vals).alias(out)


def assemble_columns(df: DataFrame, columns: list[str], out: str = "numeric_features") -> DataFrame:
    """``df`` with the entries of all columns, numbers or feature vectors, one after another in one array.

    The array is null where any column is null. Other column types raise RoleError.
    """
    return df.withColumn(out, F.concat(*[as_doubles(df, c) for c in columns]))


def prepared(valid_split: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """index, categoricals, item set, label, numeric array and split, in that order."""
    return valid_split.select(roles.index, *roles.categoricals, *roles.item_sets, roles.label,
                              assemble_numeric(valid_split, roles), "split")


def padded_sets(m: int, roles: Roles = DEFAULT_ROLES, settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    """The padded item sets: ``item_set`` if there is one column of them, else each under its own name."""
    names = ["item_set"] if len(roles.item_sets) == 1 else roles.item_sets
    return [pad_item_set(F.col(s), m, settings.set_truncate, settings.set_length).alias(n) for s, n in zip(roles.item_sets, names)]


def model_inputs(valid: DataFrame, m: int, roles: Roles = DEFAULT_ROLES,
                 settings: Settings = DEFAULT_SETTINGS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed model inputs: bigint categoricals, padded item sets, float numerics, label (null is M)."""
    return valid.select(
        *keep,
        F.col(roles.index).cast("bigint").alias(roles.index),
        *[F.col(c).cast("bigint").alias(c) for c in roles.categoricals],
        *padded_sets(m, roles, settings),
        F.array(*[F.col(c).cast("float") for c in roles.numerics]).alias("numeric"),
        F.coalesce(F.col(roles.label).cast("bigint"), F.lit(m).cast("bigint")).alias(roles.label))


def label_share(split: DataFrame, m: int, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """split, label, rows, share: the label distribution of each split (null and unknown labels as M)."""
    lab = F.when(known(F.col(roles.label), m), F.col(roles.label)).otherwise(F.lit(m)).cast("bigint")
    per = split.groupBy("split", lab.alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    tot = split.groupBy("split").agg(F.count(F.lit(1)).alias("_n"))
    return per.join(F.broadcast(tot), "split").select("split", "label", "rows", (F.col("rows") / F.col("_n")).alias("share"))
