"""Column expressions for name lists: delimited strings to arrays and back, sets."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_names() -> Column:
    """An empty list of names, typed array<string>."""
    return F.array().cast("array<string>")


def split_names(text: Column, sep: str = ",", drop_empty: bool = False) -> Column:
    """A delimited string as a list, in stored order; null or '' gives [].

    With ``drop_empty``, empty pieces are dropped; otherwise they are kept, as
    are repeats."""
    pieces = F.split(text, re.escape(sep), -1)
    if drop_empty:
        pieces = F.filter(pieces, lambda x: x != "")
    return F.when(text.isNull() | (text == ""), empty_names()).otherwise(pieces)


def join_names(names: Column, sep: str = ",") -> Column:
    """A list exported as one delimited string; an empty list gives ''."""
    return F.coalesce(F.array_join(names, sep), F.lit(""))


def name_set(names: Column) -> Column:
    """Sorted (code point) distinct names, null treated as empty."""
    return F.sort_array(F.array_distinct(F.coalesce(names, empty_names())))


def single_name_set(name: Column) -> Column:
    """A name as a one-element set; null as the empty set."""
    return F.when(name.isNull(), empty_names()).otherwise(F.array(name))


def sorted_set_of(values: Column) -> Column:
    """Aggregate: the sorted distinct non-null values of a column."""
    return F.sort_array(F.collect_set(values))
