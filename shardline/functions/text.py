"""Text cleaning for categorical values and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed as surrounding white space: space, tab, newline, carriage
# return, form feed and vertical tab.
_WS_CLASS = r"\s"


def trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_WS_CLASS}+|{_WS_CLASS}+$", "")


def clean_category(c: Column) -> Column:
    """Trim, lower-case and turn each run of white space or '_' into one '_'; empty is null."""
    v = F.regexp_replace(F.lower(trim_ws(c)), rf"({_WS_CLASS}|_)+", "_")
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def clean_product_type(c: Column) -> Column:
    """Trim, lower-case, and each run of spaces becomes '_'; null stays null."""
    return F.regexp_replace(F.lower(trim_ws(c)), r" +", "_")


def clean_status(c: Column) -> Column:
    return F.lower(trim_ws(c))


def after_last(c: Column, sep: str) -> Column:
    """Text after the last ``sep``; null when missing or when nothing follows it."""
    v = F.substring_index(c, sep, -1)
    return F.when(F.instr(c, sep) == 0, F.lit(None).cast("string")).when(v == "", F.lit(None).cast("string")).otherwise(v)


def clean_email(c: Column) -> Column:
    return F.lower(trim_ws(c))


def email_domain(email: Column) -> Column:
    return after_last(clean_email(email), "@")


def domain_suffix(domain: Column) -> Column:
    return after_last(domain, ".")
