"""Integer vectors in blocks: how searches that compare many vectors with all vectors read and hold them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from clinicspark.session import work_dir

QUERY_ROWS = 256
EXACT = 2 ** 53  # whole numbers up to here are exact as doubles
LARGEST = 2 ** 63 - 1


def whole_vectors(vectors: pa.Array, scale: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows of a list column that can be used, and their components x as floor(scale * x).

    Null vectors and those with a null, infinite or NaN component can't. Shorter vectors are filled up with zeros,
    which changes no product; an empty vector is all zeros.
    """
    length = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    cells = np.zeros((len(length), int(length.max(initial=0))))
    at = np.arange(len(flat)) - np.repeat(np.cumsum(length) - length, length)
    with np.errstate(over="ignore"):
        cells[np.repeat(np.arange(len(length)), length), at] = np.floor(flat * scale) + 0.0
    keep = np.flatnonzero(np.isfinite(cells).all(axis=1) & vectors.is_valid().to_numpy(zero_copy_only=False))
    return keep, cells[keep]


def pack(cells: np.ndarray) -> bytes:
    """A matrix of whole numbers as bytes, in the smaller of two float types that holds them exactly."""
    small = np.abs(cells).max(initial=0) < 2 ** 24
    return (b"f" if small else b"d") + cells.astype(np.float32 if small else np.float64).tobytes()


def unpack(data: bytes, rows: int) -> np.ndarray:
    """The matrix of ``rows`` rows that ``pack`` was given, as doubles."""
    cells = np.frombuffer(data, data[:1].decode(), offset=1)
    return cells.reshape(rows, len(cells) // max(1, rows)).astype(np.float64)


def store(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read again, so that nothing computes them twice."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def store_blocks(rows: DataFrame, vec_id: str, vector: str, label: str | None = None, size: int = 10_000,
                 scale: int = 256) -> DataFrame:
    """``rows`` in blocks of at most ``size`` vectors, written to the shared folder and read again.

    Columns: ``block`` (its number), ``ids`` and ``labels`` (64-bit integers as bytes) and ``cells`` (see ``pack``).
    Rows that ``whole_vectors`` can't use, or without an id or a wanted label, are left out. Vectors of a block follow
    their ids.
    """
    wanted = [vec_id] + ([label] if label else [])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, cells = whole_vectors(batch.column(0), scale)
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False)[keep] for c in (1, -1))
            order = np.argsort(ids, kind="stable")
            for i in range(0, len(order), size):
                part = order[i:i + size]
                yield pa.RecordBatch.from_pydict({"ids": [ids[part].tobytes()], "labels": [labels[part].tobytes()],
                                                  "cells": [pack(cells[part])]})

    return store(rows.select(vector, *[F.col(c).cast("bigint") for c in wanted]).dropna()
                 .mapInArrow(block, "ids binary, labels binary, cells binary")
                 .withColumn("block", F.monotonically_increasing_id()), "vectors")


def store_queries(rows: DataFrame, vec_id: str, vector: str, label: str | None = None, scale: int = 256) -> DataFrame:
    """``rows`` as blocks of ``QUERY_ROWS`` vectors, gathered so that few blocks are only part full."""
    parts = max(1, rows.count() // (8 * QUERY_ROWS))
    return store_blocks(rows.repartition(parts), vec_id, vector, label, QUERY_ROWS, scale)


def block_pairs(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """Every block of queries beside every block of rows, the columns of queries named ``query_*``.

    This is the whole comparison of a stated set of queries with all rows. Spark sends the queries to every task only
    if they are below its broadcast limit, and pairs partitions of both sides otherwise.
    """
    return queries.select([F.col(c).alias(f"query_{c}") for c in queries.columns]).crossJoin(
        rows.select("ids", "labels", "cells"))


def read_pair(row: dict, side: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and components of one side of a pair of blocks: ``query_`` or the rows."""
    ids = np.frombuffer(row[f"{side}ids"], np.int64)
    return ids, np.frombuffer(row[f"{side}labels"], np.int64), unpack(row[f"{side}cells"], len(ids))


def whole(cells: np.ndarray) -> np.ndarray:
    """Whole numbers held as doubles, as integers of any length."""
    return np.array([int(c) for c in cells.ravel()], object).reshape(cells.shape)


def to_long(scores: np.ndarray) -> np.ndarray:
    """Scores as 64-bit integers; one that doesn't fit becomes the nearest that does."""
    return (np.clip(scores, -LARGEST, LARGEST) if scores.dtype == object else scores).astype(np.int64)


def leading(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores of every group, equal ones by smaller id."""
    if not len(group):
        return np.zeros(0, np.int64)
    order = np.lexsort((ids, -score, group))
    first = np.append(True, np.diff(group[order]) != 0)
    rank = np.arange(len(order)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    return order[rank < most]


class Leaders:
    """The best matches that a task has seen for each query of one block, as columns group, id, score."""

    def __init__(self, most: int):
        self.most, self.held = most, [np.zeros(0, np.int64)] * 3

    def least(self, groups: int) -> np.ndarray:
        """The score to beat in each group: its worst if it is full."""
        group, _, score = self.held
        least = np.where(np.bincount(group, minlength=groups) == self.most, np.inf, -np.inf)
        np.minimum.at(least, group, score)
        return least

    def add(self, group: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        group, ids, score = (np.concatenate(c) for c in zip(self.held, (group, ids, score)))
        best = leading(group, score, ids, self.most)
        self.held = [group[best], ids[best], score[best]]


def best_of_tasks(found: DataFrame, group: list[str], score: str, vec_id: str, most: int) -> DataFrame:
    """The ``most`` best rows of each group over all tasks, with their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
