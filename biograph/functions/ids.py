"""Column expressions over qualified ids (``{Kind}::{local id}``) and typed ids.

All but ``normal_ref`` are built-in Spark expressions, so they stay inside whole-stage codegen.
Ids are cut with literal string searches (``instr``, ``substring_index``), which
allocate no arrays per row and never index out of range, so a malformed id
never raises under ANSI mode.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"

# Unicode White_Space, as Java's (?U)\s defines it: ASCII blanks, tabs and line
# breaks, NEL, no-break and other wide spaces. The zero-width space U+200B is
# not white space and stays.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _sep() -> Column:
    return F.lit(SEPARATOR)


def _after_first(text: Column) -> Column:
    return F.substring(text, F.instr(text, SEPARATOR) + F.lit(len(SEPARATOR)), F.lit(2 ** 31 - 1))


def prefix(qualified: Column) -> Column:
    """Text before the first '::' (the kind a qualified id names); the whole
    text if there is none."""
    return F.substring_index(qualified, SEPARATOR, 1)


def local_id(qualified: Column) -> Column:
    """Text between the first and the second '::' (everything after a second
    '::' is dropped, so 'Compound::DB1::salt' gives 'DB1'); '' without '::'.
    Separators are found left to right without overlap, so 'Gene:::1' gives ':1'.
    Built from string searches, no arrays are allocated per row."""
    return F.when(has_separator(qualified), F.substring_index(_after_first(qualified), SEPARATOR, 1)).otherwise(
        F.when(qualified.isNotNull(), F.lit("")))


def has_separator(text: Column) -> Column:
    return F.instr(text, SEPARATOR) > 0


def has_single_separator(text: Column) -> Column:
    """True if the text holds '::' exactly once (left to right, no overlap)."""
    return has_separator(text) & (F.instr(_after_first(text), SEPARATOR) == 0)


def qualify(kind: Column, local: Column) -> Column:
    """The qualified id kind + '::' + local id."""
    return F.concat(kind, _sep(), local)


def strip_space(text: Column) -> Column:
    """Removes leading and trailing Unicode white space (not zero-width space)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def clean_ref(text: Column) -> Column:
    """A typed disease id with edge white space removed; blank gives null."""
    stripped = strip_space(text)
    return F.when(stripped != "", stripped)


def _compatible(texts: pd.Series) -> pd.Series:
    def plain(text: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFKC", text) if unicodedata.category(c) != "Cf")
    return texts.map(plain, na_action="ignore")


def normal_ref(text: Column) -> Column:
    """A typed disease id without what users vary: letter width, white space,
    invisible characters, case and a leading 'Disease::'."""
    compatible = F.pandas_udf(_compatible, "string")(text)
    return F.regexp_replace(F.lower(F.regexp_replace(compatible, r"(?U)\s+", "")), "^disease::", "")
