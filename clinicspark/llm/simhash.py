"""Near duplicates by SimHash, found through an inverted index on the bytes of the fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from clinicspark.llm.components import connected_components
from clinicspark.llm.words import LOWER, mix
from clinicspark.session import work_dir

_LOWER = LOWER.tobytes()
SHORT_LIST = 64
LIST_ENTRIES = 4_000_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash over the XXH64 (seed 42) of all word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[min(shingle, len(words)) - 1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 100_000):
        block = hashes[i:i + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few pairs as connect what the pairs (a, b) connect."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low, old = np.minimum(root[a], root[b]), root.copy()
        for ends in (a, b, old[a], old[b]):
            np.minimum.at(root, ends, low)
        root = root[root]
        if (root == old).all():
            hung = root != np.arange(len(nodes))
            return nodes[root[hung]], nodes[hung]


def _long_list(prints: np.ndarray, free: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``distance`` in one long list, without comparing all pairs.

    Two fingerprints are within twice a radius exactly if some value lies within the radius of both, so each one is
    entered under every value near it; an odd distance enters one side at the larger radius.
    """
    near, far = distance // 2, distance - distance // 2
    flips = [np.bitwise_or.reduce(np.array(c, np.uint64)) if c else np.uint64(0)
             for r in range(far + 1) for c in combinations(free, r)]
    inner = sum(1 for r in range(near + 1) for _ in combinations(free, r)) * len(prints)
    parts = np.uint64(-(-len(prints) * len(flips) // LIST_ENTRIES))  # a part of the values at a time, to bound memory
    heads, tails = [], []
    for part in range(int(parts)):
        held = [np.flatnonzero(mix(prints ^ f) % parts == part) for f in flips]
        values = np.concatenate([prints[h] ^ f for h, f in zip(held, flips)])
        entry = np.concatenate([h + k * len(prints) for k, h in enumerate(held)])
        order = np.argsort(values, kind="stable")  # entries of the inner radius stay first
        values, entry = values[order], entry[order]
        first = np.concatenate([[True], values[1:] != values[:-1]])
        head = entry[np.flatnonzero(first)[np.cumsum(first) - 1]]
        linked = ~first & (head < inner)
        heads.append(prints[head[linked] % len(prints)])
        tails.append(prints[entry[linked] % len(prints)])
    return np.concatenate(heads), np.concatenate(tails)


def _indexed(distance: int):
    """Enter each fingerprint under every choice of as many byte positions as a link is sure to share."""
    chosen = list(combinations(range(8), 8 - distance))
    masks = np.array([sum(0xFF << 8 * p for p in c) for c in chosen], np.uint64)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            prints = rows.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, mask in enumerate(masks):
                key = mix((prints & mask) + mix(np.uint64([k + 1])))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.full(len(key), k, np.int16)),
                                                  pa.array(prints.view(np.int64))], ["key", "choice", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy() for c in rows.columns] for rows in batches if rows.num_rows]
        if not columns:
            return
        key, choice, prints = (np.concatenate(c) for c in zip(*columns))
        order = np.lexsort((choice, key))
        key, choice, prints = key[order], choice[order], prints[order].view(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (choice[1:] != choice[:-1])]))
        length = np.diff(np.append(starts, len(key)))
        size, found = np.repeat(length, length), []
        left = np.repeat(starts + length, length) - np.arange(len(key))  # rows to the end of the list
        for step in range(1, min(SHORT_LIST, int(length.max()))):
            i = np.flatnonzero((left > step) & (size <= SHORT_LIST))
            differ = prints[i] ^ prints[i + step]
            shared = sum(((differ >> np.uint64(8 * p)) & np.uint64(0xFF)) == 0 for p in range(8))
            i = i[(shared >= 8 - distance) & (np.bitwise_count(differ) <= distance)]
            found.append((prints[i], prints[i + step]))
        for s, n in zip(starts[length > SHORT_LIST], length[length > SHORT_LIST]):
            mask = int(masks[choice[s]])
            free = np.array([1 << b for b in range(64) if not mask >> b & 1], np.uint64)
            found.append(_long_list(prints[s:s + n], free, distance))
        a, b = (np.concatenate(c) for c in zip(*found)) if found else (prints[:0], prints[:0])
        if len(a):
            a, b = _forest(a, b)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return index, link


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``, the smallest id reachable.

    Two documents are linked if their fingerprints differ in at most ``distance`` (0 to 7) of 64 bits. Then at least
    8 - ``distance`` of the 8 bytes are equal at the same positions, so the index holds each distinct fingerprint
    under every such choice of positions; pairs found there are tallied and their bits compared. A long list of close
    fingerprints is linked through shared near values instead of all its pairs, which loses no connection.

    Texts without words have fingerprint 0 and are linked like others. Rows that share an id are each listed, with
    their own fingerprint. A row without an id follows its fingerprint; its component has no id if none is known.
    """
    spark = docs.sparkSession

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    path = work_dir(spark, "fingerprints")
    docs.select(F.col(doc_id).cast("bigint").alias("id"), prints(text).alias("print")).write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("print").agg(F.min("id").alias("least"))
    index, link = _indexed(distance)
    entries = distinct.select("print").mapInArrow(index, "key bigint, choice smallint, print bigint")
    links = entries.repartition("key").mapInArrow(link, "a bigint, b bigint")
    nodes = connected_components(links)
    known = distinct.join(nodes.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    placed = known.join(least, "root").select("print", "component_id")
    return rows.join(placed, "print").select(F.col("id").alias(doc_id), F.col("print").alias("fingerprint"),
                                             "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                         distance: int = 4) -> DataFrame:
    """``docs`` with one row of each component, the first of those with the smallest id. Rows without an id stay.

    Rows are told apart by a stored number, so those that share an id are judged each by its own text.
    """
    path = work_dir(docs.sparkSession, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    placed = near_duplicates(rows, "_row", text, shingle, distance).join(
        rows.where(F.col(doc_id).isNotNull()).select("_row", F.col(doc_id).alias("_id")), "_row")
    kept = placed.groupBy("component_id").agg(F.min(F.struct("_id", "_row")).alias("first")).select("first._row")
    gone = placed.select("_row").join(kept, "_row", "left_anti")
    return rows.join(gone, "_row", "left_anti").select(docs.columns)
