"""Hard negatives for contrastive training, by exact products of several rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from clinicspark.llm.vectors import EXACT, Leaders, best_of_tasks, block_pairs, read_pair, store, \
    store_blocks, store_queries, to_long, whole

_NONE = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact product of every anchor with every row, both matrices of whole numbers.

    All components are first raised above zero. Then several rows share one wide integer, each in a field of bits that
    no product can leave, so one multiplication for each component of an anchor serves all of them. As many fields
    are used as a double holds exactly, which lets a matrix product do the work; components too large for one
    field go into integers of any length.
    """
    width = min(anchors.shape[1], rows.shape[1])  # components beyond the shorter vector meet zeros
    anchors, rows = anchors[:, :width], rows[:, :width]
    if not width or not len(anchors) or not len(rows):
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = min(0, int(anchors.min())), min(0, int(rows.min()))
    bits = (width * (int(anchors.max()) - low_a) * (int(rows.max()) - low_r)).bit_length()
    fields = (EXACT.bit_length() - 1) // max(bits, 1) or 4
    wide = bits * fields >= EXACT.bit_length()
    if wide:
        anchors, rows = whole(anchors), whole(rows)
    raised = np.zeros((-(-len(rows) // fields) * fields, width), rows.dtype)
    raised[:len(rows)] = rows - low_r
    step = 2 ** bits if wide else 2.0 ** bits
    packed = raised[::fields]
    for field in range(1, fields):
        packed = packed + raised[field::fields] * step ** field
    left = (anchors - low_a) @ packed.T
    scores = np.zeros((len(anchors), len(raised)), object if wide else np.int64)
    for field in range(fields):
        above = left // step if wide else np.floor(left / step)
        scores[:, field::fields] = left - above * step
        left = above
    scores = scores[:, :len(rows)]
    of_anchors, of_rows = (m.sum(axis=1).astype(scores.dtype) for m in (anchors, rows))
    return to_long(scores + low_r * of_anchors[:, None] + low_a * of_rows - width * low_a * low_r)


def _result(block: int, held: Leaders, queries: np.ndarray, each: int) -> pa.RecordBatch:
    """What a task found for one block; a group is a query, or one of the ``each`` positives of a query."""
    group, ids, score = held.held
    return pa.RecordBatch.from_pydict({
        "block": np.full(len(group), block), "at": group // each, "choice": group % each,
        "anchor_id": queries[group // each], "id": ids, "score": score})


_FOUND = "block bigint, at bigint, choice bigint, anchor_id bigint, id bigint, score bigint"


def mine_hard_negatives(rows: DataFrame, anchors: Column, vec_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores, for every row that ``anchors`` names.

    A score is the product of two vectors whose components x became floor(scale * x). The positives of an anchor are
    its best ``positives`` other rows with the same label. For each of them come the best ``negatives`` rows with
    another label that score at most as high as the positive and at least ``percent`` percent of it, ranked from 1.
    Equal scores go by smaller id.

    Rows without an id or label, and vectors that are null or hold null or non-finite components, take no part.
    Rows that share an id with an anchor count as the anchor itself; each of several anchors with one id gets its own
    positives and negatives. A score beyond 64 bits counts as the nearest value that fits. Without anchors, positives
    or negatives there are no rows.
    """
    queries = store_queries(rows.where(anchors), vec_id, vector, label, scale)
    others = store_blocks(rows, vec_id, vector, label, scale=scale)

    def same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[Leaders, np.ndarray]] = {}
        for pair in (p for b in batches for p in b.to_pylist()):
            (ids, labels, cells), (near_ids, near_labels, near) = read_pair(pair, "query_"), read_pair(pair)
            scores = packed_products(cells, near)
            scores[(labels[:, None] != near_labels) | (ids[:, None] == near_ids)] = _NONE
            worst = max(0, scores.shape[1] - positives)
            least = np.partition(scores, worst, axis=1)[:, worst]
            at, near_at = np.nonzero((scores >= least[:, None]) & (scores > _NONE))
            best, _ = seen.setdefault(pair["query_block"], (Leaders(positives), ids))
            best.add(at, near_ids[near_at], scores[at, near_at])
        for block, (best, ids) in seen.items():
            yield _result(block, best, ids, 1)

    found = best_of_tasks(block_pairs(queries, others).mapInArrow(same_label, _FOUND), ["block", "at"], "score", "id",
                          positives)
    chosen = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "rank", "id", "score"))).alias("p"))
    queries = store(queries.join(chosen, "block").select(
        *queries.columns, *[F.col(f"p.{c}").alias(f"positive_{c}") for c in ("at", "rank", "id", "score")]), "anchors")

    def other_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[Leaders, np.ndarray]] = {}
        for pair in (p for b in batches for p in b.to_pylist()):
            (ids, labels, cells), (near_ids, near_labels, near) = read_pair(pair, "query_"), read_pair(pair)
            scores = packed_products(cells, near)
            most = np.full((positives, len(ids)), _NONE)
            least = np.full((positives, len(ids)), np.iinfo(np.int64).max)
            choice = np.array(pair["query_positive_rank"]) - 1
            most[choice, pair["query_positive_at"]] = pair["query_positive_score"]
            least[choice, pair["query_positive_at"]] = [-(-percent * s // 100) for s in pair["query_positive_score"]]
            at, near_at = np.nonzero((scores <= most.max(axis=0)[:, None]) & (scores >= least.min(axis=0)[:, None])
                                     & (labels[:, None] != near_labels))
            score = scores[at, near_at]
            best, _ = seen.setdefault(pair["query_block"], (Leaders(negatives), ids))
            for k in range(positives):
                fits = (score <= most[k, at]) & (score >= least[k, at])
                best.add(at[fits] * positives + k, near_ids[near_at[fits]], score[fits])
        for block, (best, ids) in seen.items():
            yield _result(block, best, ids, positives)

    found = best_of_tasks(block_pairs(queries, others).mapInArrow(other_label, _FOUND), ["block", "at", "choice"],
                          "score", "id", negatives)
    named = queries.select("block", F.explode(F.arrays_zip("positive_at", "positive_rank", "positive_id",
                                                           "positive_score")).alias("p")).select(
        "block", F.col("p.positive_at").alias("at"), (F.col("p.positive_rank") - 1).cast("bigint").alias("choice"),
        F.col("p.positive_id").alias("positive_id"), F.col("p.positive_score").alias("positive_score"))
    return found.join(named, ["block", "at", "choice"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
