"""Score documents by stupid backoff over word pairs, with exact counts of all words and pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clinicspark.llm.words import hashed_words, mix

COMMON = 1e-6
BACKOFF = 0.4
GROUP_BYTES = 16_000_000
_ROW_BYTES = 100  # so that groups of short or empty texts stay small too
_STEP = np.uint64(0xD6E8FEB86659FD93)
_TOTAL = np.int64(0)  # the key that counts all words


def _keys(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row of each word, key of each word, row of each pair, place of its first word, key of each pair)."""
    rows, words = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    first = 0
    for chunk in texts.chunks:
        for start, row, hashes in hashed_words(chunk):
            rows.append(row + start + first)
            words.append(hashes)
        first += len(chunk)
    row, word = np.concatenate(rows), np.concatenate(words)
    at = np.flatnonzero(row[1:] == row[:-1])
    pair = mix(word[at] * _STEP + word[at + 1]) >> np.uint64(1)
    return row, (word >> np.uint64(1)).view(np.int64), row[at], at, ~pair.view(np.int64)  # pairs are below zero


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", common: float = COMMON,
                    backoff: float = BACKOFF) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_pairs``, ``log_score`` (natural, summed) and ``mean_log_score``.

    Counts cover all words of all documents, however rare. A pair seen twice or more scores count(pair) / count(first
    word); a pair seen only here proves nothing and backs off to ``backoff`` times the share of its second word.

    Documents are dealt into groups of about ``GROUP_BYTES``. Each group sends every word and pair that it holds once,
    with its count there, and gets the count in all documents back in the same order. So a frequent pair is one entry
    a group, and no table of all pairs is stored. ``common`` is accepted for existing callers and changes nothing: all
    words are counted in the same way.

    Null texts and those of fewer than two words have no pairs and a null mean. Repeated rows are scored each. An empty
    table gives no rows; other columns are ignored.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + _ROW_BYTES)).first()[0] or 0
    parts = 1 + size // GROUP_BYTES
    kind = docs.schema[doc_id].dataType.simpleString()
    grouped = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.pmod(
        F.xxhash64(doc_id, text), F.lit(parts)).alias("part")).repartition(parts, "part")

    def count(rows: pa.Table) -> pa.Table:
        """The group's words and pairs, in a list for each slice of all keys."""
        _, word, _, _, pair = _keys(rows.column("text"))
        key, n = np.unique(np.concatenate([word, pair]), return_counts=True)
        key, n = np.append(key, _TOTAL), np.append(n, len(word))
        order = np.argsort(key % parts, kind="stable")
        held, lengths = np.unique(key % parts, return_counts=True)
        ends = np.cumsum(lengths)
        return pa.table({"part": pa.array(np.full(len(held), rows.column("part")[0].as_py())), "slice": pa.array(held),
                         "keys": _lists(key[order], ends), "n": _lists(n[order], ends)})

    def add_up(rows: pa.Table) -> pa.Table:
        """The same lists with each key's count in all groups."""
        rows = rows.combine_chunks()
        keys, n = (rows.column(c).combine_chunks() for c in ("keys", "n"))
        _, at = np.unique(keys.flatten().to_numpy(), return_inverse=True)
        sums = np.bincount(at, n.flatten().to_numpy()).astype(np.int64)
        ends = np.cumsum(keys.value_lengths().to_numpy())
        return pa.table({"part": rows.column("part"), "slice": rows.column("slice"), "n": _lists(sums[at], ends)})

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        row, word, pair_row, first, pair = _keys(rows.column("text"))
        key, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
        key = np.append(key, _TOTAL)
        uses = np.empty(len(key), np.int64)
        uses[np.argsort(key % parts, kind="stable")] = counts.sort_by("slice").column("n").combine_chunks().flatten().to_numpy()
        n, word_uses = uses[at[len(word):]], uses[at[:len(word)]]
        scores = np.where(n > 1, np.log(n / word_uses[first]), np.log(backoff * word_uses[first + 1] / max(uses[-1], 1)))
        size = rows.num_rows
        return pa.table({"id": rows.column("id"), "n_words": pa.array(np.bincount(row, minlength=size)),
                         "n_pairs": pa.array(np.bincount(pair_row, minlength=size)),
                         "log_score": pa.array(np.bincount(pair_row, scores, size))})

    counts = (grouped.groupBy("part").applyInArrow(count, "part bigint, slice bigint, keys array<bigint>, n array<bigint>")
              .repartition(parts, "slice").groupBy("slice").applyInArrow(add_up, "part bigint, slice bigint, n array<bigint>"))
    scored = grouped.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(
        score, f"id {kind}, n_words bigint, n_pairs bigint, log_score double")
    return scored.select(F.col("id").alias(doc_id), "n_words", "n_pairs", "log_score",
                         F.when(F.col("n_pairs") > 0, F.col("log_score") / F.col("n_pairs")).alias("mean_log_score"))
