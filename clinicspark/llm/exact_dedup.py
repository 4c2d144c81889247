"""Exact duplicates by sorting the texts: equal texts become neighbours and are compared whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from clinicspark.session import work_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ROWS = pa.schema([("id", pa.int64()), ("text_sha256", pa.string()), ("part", pa.int32()), ("run", pa.int64()),
                   ("last_in_run", pa.bool_()), ("run_size", pa.int64()), ("run_least", pa.int64()),
                   ("run_most", pa.int64()), ("edge_text", pa.string())])
_DDL = ("id bigint, text_sha256 string, part int, run bigint, last_in_run boolean, run_size bigint, "
        "run_least bigint, run_most bigint, edge_text string")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in a sorted partition and sum up each.

    Only the first and the last run of a partition can go on in another one, so only they keep their text.
    """
    from pyspark import TaskContext

    part, run, text, digest, ids, done = TaskContext.get().partitionId(), -1, None, "", [], []

    def close(last: bool = False) -> None:
        known = [i for i in ids if i is not None]
        least, most = min(known, default=None), max(known, default=None)
        for k, i in enumerate(ids):
            end = k == len(ids) - 1
            done.append((i, digest, part, run, end, len(ids), least, most, text if end and (last or run == 0) else None))
        ids.clear()

    def batch() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), _ROWS)], schema=_ROWS)
        done.clear()
        return out

    for rows in batches:
        for i, t in zip(rows.column(0).to_pylist(), rows.column(1)):
            t = t.as_py()
            if t != text:
                if ids:
                    close()
                run, text, digest = run + 1, t, hashlib.sha256(t.encode()).hexdigest()
            ids.append(i)
        if done:
            yield batch()
    if ids:
        close(last=True)
        yield batch()


def mark_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest",
                          partitions: int | None = None) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the compared text.

    Texts are equal when they are the same after lower-casing A-Z. Spark samples splitters, cuts the texts
    into ranges and sorts each on disk where needed; a group of copies may span many ranges. The driver holds the
    samples, so splitters are the first 64 characters, a 64-bit hash and the id, never whole texts. Neighbours are
    compared in full, and the few runs at the edges of ranges are joined up afterwards. Only where a range ends among
    different texts that share both beginning and hash could a group stay in two parts; different texts never join. ``keep`` is ``smallest`` or ``largest``.

    Null texts count as empty. Rows that share both text and id are one group, of which exactly one row is kept.
    A row without an id stays only if its group has no id at all. An empty table gives no rows; columns other than
    the two named are ignored.
    """
    spark = docs.sparkSession
    order = F.col("id").desc_nulls_first() if keep == "smallest" else F.col("id").asc_nulls_first()
    normal = docs.select(F.col(doc_id).cast("bigint").alias("id"),
                         F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER).alias("text"))
    normal = normal.withColumns({"head": F.substring("text", 1, 64), "print": F.xxhash64("text")})
    keys = (F.col("head"), F.col("print"), order)
    ranged = normal.repartitionByRange(partitions, *keys) if partitions else normal.repartitionByRange(*keys)
    path = work_dir(spark, "exact-duplicates")
    ranged.sortWithinPartitions("head", "print", "text", order).select("id", "text").mapInArrow(_compare_neighbours, _DDL).write.parquet(path)
    rows = spark.read.parquet(path)

    in_order = Window.orderBy("part", "run")
    edges = (rows.where("edge_text is not null")  # two rows for each range at most
             .select("part", "run", "edge_text", "run_size", "run_least", "run_most")
             .withColumn("starts", F.coalesce(F.col("edge_text") != F.lag("edge_text").over(in_order), F.lit(True)))
             .withColumn("group", F.sum(F.col("starts").cast("int")).over(in_order)))
    whole = Window.partitionBy("group")
    edges = edges.select("part", "run", F.sum("run_size").over(whole).alias("all_size"),
                         F.min("run_least").over(whole).alias("all_least"),
                         F.max("run_most").over(whole).alias("all_most"),
                         (F.row_number().over(whole.orderBy(F.desc("part"), F.desc("run"))) == 1).alias("final"))
    chosen = F.coalesce("all_least", "run_least") if keep == "smallest" else F.coalesce("all_most", "run_most")
    return rows.join(F.broadcast(edges), ["part", "run"], "left").select(
        F.col("id").alias(doc_id), chosen.alias("keep_id"), F.coalesce("all_size", "run_size").alias("group_size"),
        (F.col("last_in_run") & F.coalesce("final", F.lit(True))).alias("kept"), "text_sha256")
