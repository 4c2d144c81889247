"""Parsing of the order tokens posted with consultation saves.

A medication token is ``drug_id:quantity``: exactly two integers around one
':' (white space around each allowed). An examination token is an item id,
optionally followed by ':' and anything. The literal ``none`` is a placeholder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = "none"

# an optionally signed run of ASCII digits, with optional Unicode white space around it
_INT = r"(?U)^\s*([+-]?[0-9]+)\s*$"


def parse_int(text: Column, type_name: str) -> Column:
    """The integer ``text`` holds, or NULL when malformed or out of range."""
    digits = F.regexp_extract(text, _INT, 1)
    return F.when(text.rlike(_INT), digits.try_cast(type_name))


def parse_medication_token(token: Column) -> Column:
    """Struct(status, item_id, quantity) for a medication token.

    status is 'NONE' for the placeholder, 'OK' for exactly two integers joined
    by one ':' that fit BIGINT and INT, else 'MALFORMED' (NULL tokens too).
    """
    parts = F.split(token, ":", -1)
    two = F.size(parts) == 2
    item = F.when(two, parse_int(F.get(parts, 0), "bigint"))
    qty = F.when(two, parse_int(F.get(parts, 1), "int"))
    ok = token.isNotNull() & two & item.isNotNull() & qty.isNotNull()
    status = F.when(token == PLACEHOLDER, "NONE").when(ok, "OK").otherwise("MALFORMED")
    return F.struct(
        status.alias("status"),
        F.when(status == "OK", item).alias("item_id"),
        F.when(status == "OK", qty).alias("quantity"),
    )


def parse_check_token(token: Column) -> Column:
    """Struct(status, item_id, quantity) for an examination token; quantity is 1."""
    head = F.substring_index(token, ":", 1)
    item = parse_int(head, "bigint")
    ok = token.isNotNull() & item.isNotNull()
    status = F.when(token == PLACEHOLDER, "NONE").when(ok, "OK").otherwise("MALFORMED")
    return F.struct(
        status.alias("status"),
        F.when(status == "OK", item).alias("item_id"),
        F.when(status == "OK", F.lit(1)).alias("quantity"),
    )
