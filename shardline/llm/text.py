"""Words of a text as SQL expressions, and tables staged in the session's work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.session import work_folder

SPACE = r"[ \t-\r]+"
"""Blank, tab, line feed, vertical tab, form feed and carriage return part words; nothing else does."""


def words(text: str | Column) -> Column:
    """The words of a text in order, unchanged; none for a null text."""
    return F.array_remove(F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), SPACE), "")


def word_count(text: str | Column) -> Column:
    """Number of words as a bigint; 0 for a null text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once in the shared work folder and read them back.

    This cuts the lineage (a lost executor costs a re-read, not a recomputation)
    and gives the planner the true size, so that it broadcasts only small tables.
    """
    path = work_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
