"""Shards along a Hilbert curve through several metadata columns, so that each file covers a small box of them."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from clinicspark.session import work_dir

BITS = 10


def hilbert_index(cells: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with coordinates below 2**bits, one array for each dimension.

    Walks from the highest bit down: each level's quadrant decides how lower bits are mirrored and swapped.
    """
    x = [np.asarray(c, np.int64).copy() for c in cells]
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] & q) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            index = (index << 1) | (((c ^ flip) >> level) & 1)
    return index


def _cells(docs: DataFrame, column: str, bits: int) -> Column:
    """Cell of a column's value: the share of rows below it for text, equal-height ranges for numbers.

    Both look at every row. Metadata columns such as a source or a language have few values; of a text column with
    more than 2**bits of them, the values that open a new cell bound the ranges.
    """
    size = 1 << bits
    if dict(docs.dtypes)[column] == "string":
        counts = docs.where(F.col(column).isNotNull()).groupBy(column).count()
        upto = F.sum("count").over(Window.orderBy(column)) - F.col("count")
        total = F.sum("count").over(Window.partitionBy())
        cells = counts.select(column, F.floor(upto * (size - 1) / total).cast("int").alias("cell"))
        bounds = [r["bound"] for r in cells.groupBy("cell").agg(F.min(column).alias("bound")).orderBy("bound").collect()]
    else:
        shares = [i / size for i in range(1, size)]
        found = docs.agg(F.percentile_approx(F.col(column).cast("double"), shares, 10 * size)).first()[0] or []
        bounds = sorted({v for v in found if v is not None})
    if not bounds:
        return F.lit(0)
    step = max(1, size // (len(bounds) + 1))  # few values still spread over the whole side

    @F.arrow_udf("int")
    def place(values: pa.Array) -> pa.Array:
        known = np.array(bounds, dtype=object if isinstance(bounds[0], str) else float)
        filled = values.fill_null("" if isinstance(bounds[0], str) else float("-inf")).to_numpy(zero_copy_only=False)
        return pa.array((np.searchsorted(known, filled, "right") * step).clip(0, size - 1).astype(np.int32))

    return place(F.col(column) if isinstance(bounds[0], str) else F.col(column).cast("double"))


def shard_by_hilbert(docs: DataFrame, dimensions: list[str], ties: list[str], shards: int = 40,
                     partitions: int | None = None, bits: int = BITS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) in curve order.

    Shards differ by one row at most. Rows in the same cell follow ``ties``, which should end in a unique column so
    that a rerun gives the same shards. Spark samples splitters and sorts ranges, so a cell that holds most rows is
    still split. Nulls take the lowest cell. Repeated rows get slots of their own. An empty table gives no rows.
    Columns already named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")

    @F.arrow_udf("bigint")
    def curve(*cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([c.to_numpy(zero_copy_only=False) for c in cells], bits))

    place, keys = "_curve_index", ["_curve_index", *ties]
    placed = docs.withColumn(place, curve(*[_cells(docs, c, bits) for c in dimensions]))
    ranged = placed.repartitionByRange(partitions, *keys) if partitions else placed.repartitionByRange(*keys)
    path = work_dir(spark, "hilbert-order")
    (ranged.sortWithinPartitions(*keys).drop(place)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))  # range number, then row number in it
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    counts = {r[0]: r[1] for r in rows.groupBy("_part").count().collect()}  # one row for each range
    total, before, offsets = sum(counts.values()), 0, {}
    for part in sorted(counts):
        offsets[part], before = before, before + counts[part]
    if not total:
        return rows.drop("_part", "_at").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("bigint")})
    starts = spark.createDataFrame(list(offsets.items()), "_part bigint, _before bigint")
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    # shard s holds the ranks from floor(s * total / shards) on
    shard = F.expr(f"int(((_rank + 1) * {shards} - 1) div {total})")
    first = F.expr(f"(shard * bigint({total})) div {shards}")
    return (rows.join(F.broadcast(starts), "_part").withColumn("_rank", rank).withColumn("shard", shard)
            .withColumn("slot", F.col("_rank") - first).drop("_part", "_at", "_before", "_rank"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, rows in slot order, so that readers can skip files by their column ranges."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
