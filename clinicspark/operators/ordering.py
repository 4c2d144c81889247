"""Ranks and running counts that stay parallel when one group is huge.

A plain ``row_number().over(Window.partitionBy(k).orderBy(o))`` sends every row
of a key to one task. When one key holds a large share of the data (one admin
sees every visit; one rush session gets a fifth of all bookings) that task
becomes the whole job. The helpers here compute the same numbers in two levels:

1. rows are cut into buckets that follow the order (ranges of about equal row
   counts, or a day or first letter), and only the small table of counts per
   (key, bucket) is windowed to get each bucket's offset;
2. the exact rank inside a bucket is a window partitioned by (key, bucket).

A bucket must never decrease along the requested order within a key. Ranges are
sorted partitions already, so there a count runs along the rows as they stand:
whole rows are shuffled once, and only keys that reach over a cut need offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicspark.session import cut_lineage

BUCKET = "_bucket"
_B, _N, _OFF = BUCKET, "_bucket_rows", "_bucket_offset"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _join_ranges(df: DataFrame, ranges: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    names = {k: f"_of_{k}" for k in (*keys, _B)}
    found = ranges.withColumnsRenamed(names)
    return df.join(found, [F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()], how).drop(*names.values())


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """``df`` with a ``BUCKET`` for each range of about equal row counts along ``keys`` and ``order``.

    Splitters come from a sample, so a rush on one key is cut wherever it is dense. The rows are stored, because
    other splitters would be drawn if they were computed again. Each range is one partition of the result. Spark
    chooses how many there are, unless ``ranges`` says so.
    """
    by = [*_cols(keys), *order]
    cut = df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by)
    return cut_lineage(cut.withColumn(_B, F.spark_partition_id()), partitions=True)


def _new_key(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before it; nulls are equal."""
    now, before = column[1:], column[:-1]
    same = pc.fill_null(pc.equal(now, before), False).to_numpy(zero_copy_only=False)
    return ~(same | (now.is_null().to_numpy(zero_copy_only=False) & before.is_null().to_numpy(zero_copy_only=False)))


def _run_along(batches: Iterator[pa.RecordBatch], keys: Sequence[str], name: str) -> Iterator[pa.RecordBatch]:
    """Sorted rows with the sum of ``_v`` over the earlier rows of the same keys in this partition."""
    at, total = None, 0
    for rows in batches:
        if not rows.num_rows:
            continue
        value = pc.fill_null(rows.column("_v"), 0).to_numpy()
        new = np.zeros(len(value), bool)
        for key in keys:
            new[1:] |= _new_key(rows.column(key))
        first, last = ([rows.column(key)[i].as_py() for key in keys] for i in (0, len(value) - 1))
        earlier = np.cumsum(value) - value
        starts = np.append(0, np.flatnonzero(new))
        lengths = np.diff(np.append(starts, len(value)))
        sums = earlier - np.repeat(earlier[starts], lengths)
        if first == at:
            sums[:lengths[0]] += total
        at, total = last, int(sums[-1] + value[-1])
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(sums)], [*rows.schema.names, name])


def _sum_in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, name: str,
                   inclusive: bool) -> DataFrame:
    by = [*_cols(keys), *order]
    cut = df.withColumn("_v", value.cast("long")).repartitionByRange(*by).withColumn(_B, F.spark_partition_id())
    schema = T.StructType([*cut.schema.fields, T.StructField(name, T.LongType())])
    b = cut_lineage(cut.sortWithinPartitions(*by).mapInArrow(lambda batches: _run_along(batches, keys, name), schema))
    # a key that reaches over a cut is the last or the first of its range, so these are two rows a range at most
    near = b
    if keys:
        key = F.struct(*keys)
        edges = b.groupBy(_B).agg(F.array_distinct(F.array(F.min(key), F.max(key))).alias("_edges")).select(_B, F.inline("_edges"))
        near = _join_ranges(b, F.broadcast(edges), keys)
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = near.groupBy(*keys, _B).agg(F.sum("_v").alias(_N)).select(
        *keys, _B, F.sum(_N).over(before).alias(_OFF)).where(F.col(_OFF) != 0)
    out = _join_ranges(b, F.broadcast(offsets), keys, "left")
    own = F.coalesce("_v", F.lit(0)) if inclusive else F.lit(0)
    return out.withColumn(name, F.col(name) + F.coalesce(_OFF, F.lit(0)) + own).drop(_B, _OFF, "_v")


def join_known(left: DataFrame, right: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join on ``key``; rows of ``left`` without a key are dealt by ``spread`` instead of meeting in one task."""
    keyed = left.withColumns({"_on": F.coalesce(key, spread), "_keyed": F.col(key).isNotNull()})
    found = right.withColumnRenamed(key, "_on").withColumn("_keyed", F.lit(True))
    return keyed.join(found, ["_on", "_keyed"], "left").drop("_on", "_keyed")


def bucketed_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column | None = None,
                  name: str = "row_rank") -> DataFrame:
    """Add ``name`` = row_number() over (partition by keys order by order), from 1.

    ``bucket`` is a sortable Column, ascending along ``order``, never NULL; without it the rows are cut into ranges.
    """
    if bucket is None:
        return _sum_in_ranges(df, keys, order, F.lit(1), name, inclusive=True).withColumn(name, F.col(name).cast("int"))
    b = df.withColumn(_B, bucket)
    counts = b.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias(_N))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _B, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF))
    ranked = _join_ranges(b, offsets, keys)
    inner = Window.partitionBy(*keys, _B).orderBy(*order)
    return ranked.withColumn(name, (F.col(_OFF) + F.row_number().over(inner)).cast("int")).drop(_B, _OFF)


def bucketed_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, name: str,
                         inclusive: bool = False) -> DataFrame:
    """Add ``name`` = sum(value) over the rows of the same keys that come earlier; ``value`` is a whole number.

    With ``inclusive`` the row itself is counted too. ``order`` must be a total
    order within a key (end it with a unique column) so the sum is exact.
    """
    return _sum_in_ranges(df, keys, order, value, name, inclusive)


def largest_key(existing: DataFrame, key: str) -> Column:
    """The largest stored key as a constant, 0 for an empty table."""
    return F.lit(int(existing.agg(F.max(key).alias("_top")).first()["_top"] or 0)).cast("long")


def with_new_keys(rows: DataFrame, existing: DataFrame, key: str, order: list) -> DataFrame:
    """Give ``rows`` keys above every stored key, numbered in ``order``.

    The largest stored key is one scalar; the numbering is a bucketed rank
    (above), so no single task sees all rows.
    """
    ranked = bucketed_rank(rows, [], order, name="_seq")
    return ranked.withColumn(key, largest_key(existing, key) + F.col("_seq")).drop("_seq")


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket of a timestamp in whole ``seconds``; NULL times go last."""
    epoch = F.unix_micros(ts.cast("timestamp"))
    return F.coalesce(F.floor(epoch / F.lit(seconds * 1_000_000)), F.lit(2**62))


def desc_time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket for ordering a timestamp descending with NULLs last."""
    epoch = F.unix_micros(ts.cast("timestamp"))
    return F.coalesce(-F.floor(epoch / F.lit(seconds * 1_000_000)), F.lit(2**62))


def first_char_bucket(text: Column) -> Column:
    """Bucket for ordering text ascending (binary order) with NULLs first."""
    return F.coalesce(F.concat(F.lit("1"), F.substring(text, 1, 1)), F.lit("0"))
