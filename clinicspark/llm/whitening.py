"""Whitening of vectors along their leading components, found by Chebyshev-filtered subspace iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clinicspark.llm.vectors import pack, store, to_long, unpack, whole, whole_vectors

DEGREE = 16
TOLERANCE = 1e-11


def _distinct_blocks(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """Each distinct vector of whole numbers once, in blocks of ``count`` vectors written to the shared folder."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found = whole_vectors(batch.column(0), scale)
            # trailing zeros go, so that a vector filled up with zeros equals one that has them
            inside = np.maximum.accumulate((found != 0)[:, ::-1], axis=1)[:, ::-1]
            ends = np.append(0, np.cumsum(inside.sum(axis=1) * 8)).astype(np.int32)
            data = [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(found[inside].tobytes())]
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(found), data)], ["x"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_py()) for x in batch.column(0)]
            matrix = np.zeros((len(found), max(map(len, found), default=0)))
            for at, x in enumerate(found):
                matrix[at, :len(x)] = x
            yield pa.RecordBatch.from_pydict({"count": [len(found)], "cells": [pack(matrix)]})

    return store(rows.select(vector).mapInArrow(cells, "x binary").distinct().mapInArrow(
        block, "count bigint, cells binary"), "distinct-vectors")


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(block)``, a list of numbers, over all blocks, added up on the executors."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for row in (r for b in batches for r in b.to_pylist() if r["count"]):
            new = part(unpack(row["cells"], row["count"]))
            total, new = (np.pad(x, (0, max(len(total), len(new)) - len(x))) for x in (total, new))
            total = total + new
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    found = blocks.mapInArrow(parts, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("v")).toArrow()
    total = np.zeros(found.num_rows)
    total[found["at"].to_numpy()] = found["v"].to_numpy()
    return total


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int,
                       guard: int = 28) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors (columns) of a covariance.

    ``multiply(Q)`` returns the covariance times Q, for which it reads all vectors once. A block of ``guard`` more
    vectors than wanted is filtered by a Chebyshev polynomial that stays small between 0 and the block's smallest
    eigenvalue and grows beyond it; then QR and a Rayleigh-Ritz step separate the vectors. This repeats until the
    error of every wanted vector, its residual over the distance to the next eigenvalue, is below ``TOLERANCE``, or
    until residuals are as small as rounding lets them get, as with equal eigenvalues.
    """
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, wanted + guard))))[0]
    last = np.inf
    while True:
        image = multiply(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image - basis * values, axis=0)[:wanted]
        apart = np.abs(values[:wanted, None] - values + np.where(np.eye(wanted, len(values)), np.inf, 0)).min(axis=1)
        worst = residual.max()
        if (residual <= TOLERANCE * apart).all() or worst <= 1e-12 * values[0] and worst > last / 2 or values[0] <= 0:
            return values[:wanted], basis[:, :wanted]
        last = worst
        half = max(values[-1], values[0] * 1e-6) / 2
        before, now = basis, image / half - basis
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (multiply(now) / half - now) - before
        basis = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]


def whiten(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 4,
           scale: int = 256) -> DataFrame:
    """One row per vector and leading component: the vector's whitened value and how the component was fitted.

    Components x of the vectors become floor(scale * x). The fit counts each distinct vector once: ``n`` vectors with
    sums S. ``component`` k is the unit eigenvector of their covariance with the k-th largest eigenvalue e, and
    ``whitened`` is x - S/n projected on it, over the root of e. ``deviation`` is the sum of (n * x - S)² over the
    dimensions, ``explained`` is e over the covariance's trace, and ``identity_error`` the largest entry by which the
    covariance of the whitened fit vectors differs from the identity.

    Vectors that are null or hold null or non-finite components are left out; shorter ones are filled up with zeros.
    Repeated rows are each returned, also without an id. Components without variance are left out, so equal vectors,
    a single one or none give no rows. A deviation beyond 64 bits counts as the largest value that fits.
    """
    blocks = _distinct_blocks(rows, vector, scale)
    schema = (f"`{vec_id}` bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    n = blocks.agg(F.sum("count")).first()[0] or 0
    sums = _summed(blocks, lambda x: x.sum(axis=0))
    width = len(sums)
    if not n or not width:
        return rows.sparkSession.createDataFrame([], schema)
    mean = sums / n

    def centred(x: np.ndarray) -> np.ndarray:
        return np.pad(x, ((0, 0), (0, width - x.shape[1]))) - mean

    def multiply(basis: np.ndarray) -> np.ndarray:
        return _summed(blocks, lambda x: ((c := centred(x)).T @ (c @ basis)).ravel()).reshape(basis.shape) / n

    trace = _summed(blocks, lambda x: np.array([(centred(x) ** 2).sum()]))[0] / n
    values, vectors = leading_components(multiply, width, min(components, width))
    used = values > 1e-12 * trace
    values, turn = values[used], vectors[:, used] / np.sqrt(values[used])
    k = len(values)
    spread = _summed(blocks, lambda x: ((w := centred(x) @ turn).T @ w).ravel()).reshape(k, k) / n
    error = np.abs(spread - np.eye(k)).max(initial=0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, x = whole_vectors(batch.column(1), scale)
            x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
            exact = width * (2 * n * np.abs(x).max(initial=0) + 2 * np.abs(sums).max()) ** 2 < 2 ** 62
            apart = n * x.astype(np.int64) - sums.astype(np.int64) if exact else n * whole(x) - whole(sums)
            yield pa.RecordBatch.from_pydict({
                vec_id: batch.column(0).take(pa.array(np.repeat(keep, k))),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(keep)),
                "n": np.full(k * len(keep), n), "deviation": np.repeat(to_long((apart * apart).sum(axis=1)), k),
                "whitened": ((x - mean) @ turn).ravel(), "explained": np.tile(values / trace, len(keep)),
                "identity_error": np.full(k * len(keep), error)})

    return rows.select(F.col(vec_id).cast("bigint"), vector).mapInArrow(project, schema)
