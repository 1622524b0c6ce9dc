"""Reading the example table and separating valid rows from quarantined ones."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.schema import DEFAULT_ROLES, Roles


class RoleError(ValueError):
    """A role column is missing or has a type the model cannot take."""


def _is_integral(t: T.DataType) -> bool:
    return isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def check_roles(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> None:
    """Raise RoleError naming the first role column that is missing or mistyped."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for c in roles.columns:
        if c not in fields:
            raise RoleError(f"missing role column: {c}")
    for c in roles.numerics:
        if not isinstance(fields[c], (T.NumericType, VectorUDT)):
            raise RoleError(f"numeric column {c} is {fields[c].simpleString()}, not numeric")
    for c in (*roles.categoricals, roles.label, roles.index):
        if not _is_integral(fields[c]):
            raise RoleError(f"column {c} is {fields[c].simpleString()}, not integral")
    for c in roles.item_sets:
        t = fields[c]
        if not (isinstance(t, T.ArrayType) and _is_integral(t.elementType)):
            raise RoleError(f"item-set column {c} is {t.simpleString()}, not an array of integers")


def as_double(df: DataFrame, name: str) -> Column:
    """A numeric column as double; scalers leave theirs as vectors of one number."""
    if not isinstance(df.schema[name].dataType, VectorUDT):
        return F.col(name).cast("double")
    parts = F.when(F.col(name).isNotNull(), vector_to_array(F.col(name)))
    return F.when(F.size(parts) > 1, F.raise_error(F.lit(f"{name} holds vectors of several numbers"))).otherwise(F.get(parts, F.lit(0)))


def as_doubles(df: DataFrame, name: str) -> Column:
    """A number or a feature vector of any length as an array of doubles; null stays null."""
    kind = df.schema[name].dataType
    if isinstance(kind, VectorUDT):
        return F.when(F.col(name).isNotNull(), vector_to_array(F.col(name)))
    if isinstance(kind, T.NumericType):
        return F.when(F.col(name).isNotNull(), F.array(F.col(name).cast("double")))
    raise RoleError(f"column {name} is {kind.simpleString()}, neither a number nor a feature vector")


def select_roles(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Exactly the role columns in role order, with canonical types; values unchanged."""
    check_roles(df, roles)
    cols = [F.col(roles.index).cast("bigint").alias(roles.index)]
    cols += [as_double(df, c).alias(c) for c in roles.numerics]
    cols += [F.col(c).cast("bigint").alias(c) for c in roles.categoricals]
    cols += [F.col(c).cast("array<bigint>").alias(c) for c in roles.item_sets]
    cols += [F.col(roles.label).cast("bigint").alias(roles.label)]
    return df.select(*cols)


def read_examples(spark, path: str, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Read the example table, keeping only its role columns (pruned at the scan)."""
    return select_roles(spark.read.parquet(path), roles)


def numerics_present(roles: Roles = DEFAULT_ROLES) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in roles.numerics])


def distinct_examples(df: DataFrame) -> DataFrame:
    """Identical repeated rows count once."""
    return df.distinct()


def valid_examples(df: DataFrame, roles: Roles = DEFAULT_ROLES, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct role rows whose numerics are all present: the rows that may enter training.

    ``columns`` keeps only the index, the numerics and those role columns. Rows
    sharing an index are copies of one another, so de-duplicating the narrower
    rows gives the same examples while wide columns (long item sets) never
    enter the shuffle.
    """
    rows = select_roles(df, roles)
    if columns is not None:
        keep = [roles.index, *roles.numerics, *[c for c in roles.columns if c in columns and c != roles.index
                                                  and c not in roles.numerics]]
        rows = rows.select(*keep)
    return distinct_examples(rows.where(numerics_present(roles)))


def quarantined_examples(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Distinct role rows held back because a numeric is missing, with the reason."""
    return (distinct_examples(select_roles(df, roles))
            .where(~numerics_present(roles))
            .withColumn("reasons", F.array(F.lit("null_numeric"))))
