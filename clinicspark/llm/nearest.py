"""Exact nearest vectors: bounds from segment statistics, coarse to fine, then products of what is left."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from clinicspark.llm.vectors import EXACT, LARGEST, Leaders, best_of_tasks, block_pairs, read_pair, store_blocks, \
    store_queries, to_long, whole

LEVELS = (4, 16, 32)
SEEDS = 20


def segment_statistics(cells: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of every segment of each vector, weighted by the root of the segment's length.

    Vectors are cut into ``segments`` runs of components of nearly equal length. The distance between two vectors is
    never less than the distance between their statistics, and both have the same length. So the product of two
    rows of statistics is never less than the product of the vectors.
    """
    edges = np.linspace(0, cells.shape[1], min(segments, cells.shape[1]) + 1).astype(int)
    length = np.diff(edges)
    total = np.add.reduceat(cells, edges[:-1], axis=1)
    squares = np.add.reduceat(cells * cells, edges[:-1], axis=1)
    return np.hstack([total / np.sqrt(length), np.sqrt(np.maximum(squares - total * total / length, 0))])


def _scores(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact products of one query with rows of whole numbers."""
    if len(query) * np.abs(query).max(initial=0) * np.abs(rows).max(initial=0) < EXACT:
        return (rows @ query).astype(np.int64)
    return to_long(whole(rows) @ whole(query))


def _survivors(query: np.ndarray, rows: np.ndarray, least: np.ndarray, levels: tuple[int, ...],
               own: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the rows that may still reach its ``most`` best, with their exact scores.

    ``least`` is the score that a row must reach so far. Rows that no query of the block can use leave it after each
    level.
    """
    left, bound = np.arange(len(rows)), np.full(own.shape, np.inf)
    size = np.sqrt((query ** 2).sum(axis=1))[:, None]
    for level in levels:
        stats = segment_statistics(rows[left], level)
        bound = segment_statistics(query, level) @ stats.T
        bound += 1e-9 * size * np.sqrt((stats ** 2).sum(axis=1))  # more than rounding can take away
        open_rows = (bound >= least[:, None]).any(axis=0)
        left, bound = left[open_rows], bound[:, open_rows]
    bound[own[:, left]] = -np.inf
    for at in range(len(query)):
        hits = np.flatnonzero(bound[at] >= max(least[at], -LARGEST))
        if len(hits) > SEEDS * most:  # the most promising rows give a score that the others must reach
            first = hits[np.argpartition(-bound[at, hits], SEEDS * most)[:SEEDS * most]]
            hits = hits[bound[at, hits] >= _cut(_scores(query[at], rows[left[first]]), most)]
        scores = _scores(query[at], rows[left[hits]])
        best = scores >= _cut(scores, most)
        yield at, left[hits[best]], scores[best]


def _cut(scores: np.ndarray, most: int) -> int:
    """The worst of the ``most`` best scores, or less if there are fewer."""
    return np.partition(scores, -most)[-most] if len(scores) > most else -LARGEST


def nearest_vectors(rows: DataFrame, queries: Column, vec_id: str = "vec_id", vector: str = "embedding",
                    most: int = 5, scale: int = 256, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """``query_id``, ``rank``, id and ``score`` of the ``most`` best rows for every row that ``queries`` names.

    The score is the product of two vectors whose components x became floor(scale * x); equal ones go by smaller id.
    A distance d and a score s of vectors a and b are tied by d² = |a|² + |b|² - 2s, so lower bounds of distances are
    upper bounds of scores. They come from segment means and deviations, first of ``levels[0]`` long segments, then
    of more and shorter ones; only rows that could still be among the best get an exact score.

    Rows without an id, and vectors that are null or hold null or non-finite components, take no part. Rows that share
    the id of a query count as the query itself; several queries with one id are answered each. A score beyond 64 bits
    counts as the nearest value that fits. Queries with fewer other rows get all of them.
    """
    asked = store_queries(rows.where(queries), vec_id, vector, scale=scale)
    others = store_blocks(rows, vec_id, vector, scale=scale)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[Leaders, np.ndarray]] = {}
        for pair in (p for b in batches for p in b.to_pylist()):
            (ids, _, cells), (near_ids, _, near) = read_pair(pair, "query_"), read_pair(pair)
            width = min(cells.shape[1], near.shape[1])  # components beyond the shorter vector meet zeros
            best, _ = seen.setdefault(pair["query_block"], (Leaders(most), ids))
            found = list(_survivors(cells[:, :width], near[:, :width], best.least(len(ids)), levels if width else (),
                                    ids[:, None] == near_ids, most))
            best.add(np.concatenate([np.full(len(hits), at) for at, hits, _ in found]),
                     near_ids[np.concatenate([hits for _, hits, _ in found])],
                     np.concatenate([scores for *_, scores in found]))
        for block, (best, ids) in seen.items():
            group, near_ids, score = best.held
            yield pa.RecordBatch.from_pydict({"block": np.full(len(group), block), "at": group,
                                              "query_id": ids[group], vec_id: near_ids, "score": score})

    found = block_pairs(asked, others).mapInArrow(
        search, f"block bigint, at bigint, query_id bigint, `{vec_id}` bigint, score bigint")
    return best_of_tasks(found, ["block", "at"], "score", vec_id, most).select("query_id", "rank", vec_id, "score")
