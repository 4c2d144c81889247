"""Stock and balances used by requests in order, with one key's requests spread over many tasks.

A request takes ``q`` units from what is left of its key's capacity if that is at least ``q``; a rejected request takes
nothing, so a later, smaller one may still pass (10 units asked for 6, 5 and 4 give accept, reject, accept). This is
no running sum, and it seems to need all requests of a key in one task. But what a stretch of requests does to the
amount left is a function of the amount it meets, and such functions compose:

1. Rows are cut into ranges of about equal row counts along key and order. Only keys that reach over a cut need more.
2. While a key's running sum stays within its capacity everything is accepted, so the amount left at a cut is known.
3. For each later stretch its function is built: how much it takes, by the amount it meets. The function is
   constant between a few breakpoints, so its size follows the requests, not the stock or the balance.
4. Per key the functions are applied one after the other, which gives the amount left at every cut. Then each range is
   replayed from there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicspark.operators.ordering import BUCKET, in_ranges
from clinicspark.session import cut_lineage

ACCEPTED, LOW, BAD = "ACCEPTED", "LOW", "BAD_QUANTITY"

# a function with more breakpoints than this is handed on, and the next one starts after it
MOST_BREAKPOINTS = 10_000
_ENTRY = pa.schema([("key", pa.int64()), (BUCKET, pa.int64()), ("meets", pa.int64())])


class Taken:
    """What a stretch of requests takes, by the amount it meets (``low`` to ``high``).

    From ``starts[i]`` up to the next start it takes ``takes[i]``.
    """

    def __init__(self, low: int, high: int):
        self.low, self.high = low, high
        self.starts, self.takes = np.array([low]), np.array([0])

    def request(self, q: int) -> None:
        """Add a request for ``q`` units at the end; ``q`` isn't negative."""
        ends = np.append(self.starts[1:] - 1, self.high)
        granted = self.starts - self.takes >= q
        divided = ~granted & (ends - self.takes >= q)  # enough is left for some of these amounts only
        cuts, above = self.takes[divided] + q, self.takes[divided] + q
        self.takes = self.takes + q * granted
        if len(cuts):
            order = np.argsort(starts := np.append(self.starts, cuts), kind="stable")
            takes = np.append(self.takes, above)[order]
            new = np.append(True, takes[1:] != takes[:-1])
            self.starts, self.takes = starts[order][new], takes[new]


def _functions(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The functions of each key's rows in a range, in order; ``next`` is the key's next range."""
    at, held, part = None, None, 0

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"key": at[0], "next": at[1], "part": part, "starts": held.starts.tolist(),
                                            "takes": held.takes.tolist()}])

    for batch in batches:
        for key, following, low, high, q in zip(*(c.to_pylist() for c in batch.columns)):
            if (key, following) != at:
                if held:
                    yield result()
                at, held, part = (key, following), Taken(low, high), 0
            if q is not None and q <= high:
                held.request(q)
                if len(held.starts) > most:
                    yield result()
                    held, part = Taken(min(low, 0), high), part + 1
    if held:
        yield result()


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The amount that each range of a key meets, from the functions of the ranges before it."""
    at, left = (None, None), 0
    for batch in batches:
        met = []
        for row in batch.to_pylist():
            if (row["key"], row["next"]) != at and at[0] is not None:
                met.append((*at, left))
            if row["key"] != at[0]:
                left = row["starts"][0]  # the first range meets a known amount
            at = row["key"], row["next"]
            left -= row["takes"][np.searchsorted(row["starts"], left, "right") - 1]
        yield _entries(met)
    if at[0] is not None:
        yield _entries([(*at, left)])


def _entries(met: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_ENTRY.names, row)) for row in met], _ENTRY)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with whether it was granted and what is left after it; the last three columns say where to start."""
    at, left = None, 0
    for batch in batches:
        granted, after = [], []
        for key, meets, q in zip(*(c.to_pylist() for c in batch.columns[-3:])):
            if key != at:
                at, left = key, meets
            passes = None if q is None else left >= q
            if passes:
                left -= q
            granted.append(passes)
            after.append(left)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(granted, pa.bool_()), pa.array(after, pa.int64())],
                                         [*batch.schema.names[:-3], "granted", "after"])


def consume_in_order(rows: DataFrame, key: str, order: Sequence[str], quantity: str, capacity: str,
                     ranges: int | None = None, breakpoints: int = MOST_BREAKPOINTS) -> DataFrame:
    """``rows`` with ``granted`` and ``after``, the units of ``key`` that are left after each row.

    Every row names its key's ``capacity``, the same for all rows of a key. ``quantity`` is not negative; a row without
    one asks for nothing and is told what is left. ``order`` is a total order within a key. ``ranges`` is the number of
    ranges to cut the rows into (Spark's choice if not given), ``breakpoints`` the most that one function holds. The
    result is stored in the checkpoint folder.
    """
    cut = in_ranges(rows, [key], [F.col(c) for c in order], ranges)
    whole = Window.partitionBy(key)
    along = whole.orderBy(BUCKET)
    used = F.coalesce(F.sum("_sum").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # a key that reaches over a cut is the last or the first of its range, so these are two rows a range at most
    parts = cut_lineage(
        cut.groupBy(key, BUCKET).agg(F.coalesce(F.sum(quantity), F.lit(0)).alias("_sum"), F.max(quantity).alias("_most"),
                                     F.max(capacity).alias("_cap"))
        .withColumns({"_parts": F.count(F.lit(1)).over(whole), "_used": used, "_most": F.max("_most").over(whole),
                      "_next": F.lead(BUCKET).over(along)}).where("_parts > 1"))
    known = F.col("_used") <= F.col("_cap")
    meets = F.col("_cap") - F.col("_used")
    # once a request was refused, less than the largest quantity is left
    asked = parts.where((F.col("_used") + F.col("_sum") > F.col("_cap")) & F.col("_next").isNotNull()).select(
        key, BUCKET, "_next", F.when(known, meets).otherwise(F.least("_cap", F.lit(0))).alias("_low"),
        F.when(known, meets).otherwise(F.least("_cap", "_most")).alias("_high"))
    functions = cut.join(F.broadcast(asked), [key, BUCKET]).sortWithinPartitions(key, *order).select(
        key, "_next", "_low", "_high", F.col(quantity).cast("long")).mapInArrow(
        lambda batches: _functions(batches, breakpoints), "key long, next long, part long, starts array<long>, takes array<long>")
    later = functions.repartition("key").sortWithinPartitions("key", "next", "part").mapInArrow(
        _compose, f"key long, {BUCKET} long, meets long")
    entries = cut_lineage(parts.where(known).select(F.col(key).alias("key"), F.col(BUCKET).cast("long"), meets.alias("meets"))
                          .unionByName(later).withColumnsRenamed({"key": key, "meets": "_meets"}))
    schema = T.StructType([*rows.schema.fields, T.StructField("granted", T.BooleanType()),
                           T.StructField("after", T.LongType())])
    return cut_lineage(
        cut.join(F.broadcast(entries), [key, BUCKET], "left").sortWithinPartitions(key, *order).select(
            *rows.columns, F.col(key).alias("_key"), F.coalesce("_meets", capacity).cast("long").alias("_meets"),
            F.col(quantity).cast("long").alias("_quantity")).mapInArrow(_replay, schema))


def greedy_consume(lines: DataFrame, capacity: DataFrame, key: str, order: Sequence[str], qty: str, cap: str,
                   ranges: int | None = None, breakpoints: int = MOST_BREAKPOINTS) -> DataFrame:
    """Outcome of every line consuming integer capacity per ``key`` in ``order``.

    ``capacity`` has ``key`` and integer ``cap`` (NULL counts as 0); lines whose key has no capacity row must be removed
    by the caller. Adds ``outcome`` (ACCEPTED, LOW when less than the quantity is left, BAD_QUANTITY when the quantity
    is not positive) and ``after`` (capacity left after the line).
    """
    caps = capacity.select(key, F.coalesce(F.col(cap), F.lit(0)).cast("long").alias("_capacity"))
    asks = lines.join(caps, key).withColumn("_asks", F.when(F.col(qty) > 0, F.col(qty)))
    outcome = F.when(F.col("granted"), ACCEPTED).when(F.col("after") < F.col(qty), LOW).otherwise(BAD)
    return consume_in_order(asks, key, order, "_asks", "_capacity", ranges, breakpoints).select(
        *lines.columns, outcome.alias("outcome"), "after")
