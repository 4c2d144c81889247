"""Find passages of benchmark items in a corpus with one Aho-Corasick automaton."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

WINDOW_WORDS = 13
MAX_BENCHMARK_BYTES = 64_000_000
# lower-cases A-Z and turns every ASCII character but letters and digits into a space
_NORMALISE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,spans:array<struct<start:int,end:int>>>"
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
                    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMALISE).split()


def _joined(words: list[bytes]) -> str:
    """Words between single spaces, one character a byte, so that matches start and end at words."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def build_automaton(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """One automaton over every window of ``window`` words of all (id, text) items; shorter items are one window."""
    owners: dict[str, set[str]] = {}
    for item_id, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(_joined(words[i:i + window]), set()).update([] if item_id is None else [item_id])
    automaton = ahocorasick.Automaton()
    for passage, ids in owners.items():
        automaton.add_word(passage, (len(passage), tuple(ids)))
    if owners:
        automaton.make_automaton()
    return automaton


def _search(automaton: ahocorasick.Automaton, text: str | None) -> dict:
    words = _words(text)
    if not words or not len(automaton):
        return {"n_words": len(words), "n_hit": 0, "item_ids": [], "spans": []}
    joined, ids, runs = _joined(words), set(), []
    for last, (length, owners) in automaton.iter(joined):
        ids.update(owners)
        start = last - length + 1
        while runs and start < runs[-1][1]:  # windows of different lengths may start before an earlier one
            start = min(start, runs.pop()[0])
        runs.append((start, last))
    if not runs:
        return {"n_words": len(words), "n_hit": 0, "item_ids": [], "spans": []}
    places = [m.span() for m in _WORD.finditer(text)]
    spans, hit, at, seen = [], 0, 0, 0
    for start, last in runs:
        seen += joined.count(" ", at, start)
        n = joined.count(" ", start, last)
        spans.append({"start": places[seen][0], "end": places[seen + n - 1][1]})
        hit, at = hit + n, start
    return {"n_words": len(words), "n_hit": hit, "item_ids": sorted(ids), "spans": spans}


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", result: str = "benchmark_hits",
                            window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``result``: number of words, words inside benchmark passages, items found, and spans in the original text.

    The items are read into one automaton that every executor gets. That is safe only for a small benchmark, so
    more than ``MAX_BENCHMARK_BYTES`` of item text is refused; split such a benchmark and search once for each part.
    Null and empty texts have no words and no hits. An item without words is never found; one without an id marks
    words but is not listed. Repeated rows are judged alike. A column already named ``result`` is replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {MAX_BENCHMARK_BYTES} fit one automaton")
    items = [tuple(r) for r in benchmark.select(F.col(item_id).cast("string"), item_text).collect()]
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(items, window))

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([_search(shared.value, t.as_py()) for t in texts], _FOUND)

    return docs.withColumn(result, search(F.col(text)))


def contaminated(hits: str = "benchmark_hits", share: int = 20):
    """True where at least one word in ``share`` lies inside benchmark passages."""
    return (F.col(f"{hits}.n_hit") > 0) & (share * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))
