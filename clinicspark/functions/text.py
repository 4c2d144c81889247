"""Text helpers: white space, blanks and search patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, so tabs and the ideographic space count too
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, _EDGE_WS, "")


def is_blank(col: Column) -> Column:
    """NULL, empty, or only white space."""
    return col.isNull() | (strip_ws(col) == F.lit(""))


def strip_param(value: str | None) -> str | None:
    """Strip a search parameter; empty results count as not given."""
    if value is None:
        return None
    value = value.strip()
    return value or None


def like_fragment(term: str) -> str:
    """A LIKE pattern for "contains term".

    '%' and '_' in the term stay wildcards, as in the clinic's search forms;
    a backslash is doubled because it is Spark's LIKE escape character.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def contains_pattern(col: Column, term: str, ignore_case: bool = False) -> Column:
    """``col`` contains ``term`` with LIKE semantics; NULL never matches."""
    if ignore_case:
        return F.coalesce(F.lower(col).like(like_fragment(term.lower())), F.lit(False))
    return F.coalesce(col.like(like_fragment(term)), F.lit(False))
