"""Recover the turns of plain-text chat transcripts with a hidden Markov model over their lines."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

ROLES = ("system", "user", "assistant")
# what people and tools write before a turn
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "q", "question", "customer", "me"),
    "assistant": ("assistant", "ai", "a", "answer", "bot", "agent"),
}
_MARKER = re.compile(r"^\s*(?:#+\s*|\*\*|<\|?|\[)?([A-Za-z]{1,12})(?:\|?>|\]|\*\*)?\s*(?::\**|(?<=[>\]]))\s*")
_ROLE = {word: role for role, words in MARKERS.items() for word in words}
TURNS = "array<struct<role:string,text:string>>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def line_features(line: str) -> tuple[str | None, str]:
    """The role that a speaker marker names, if any, and the kind of line: its length class and whether it asks."""
    found = _MARKER.match(line)
    role = _ROLE.get(found[1].lower()) if found else None
    body = line[found.end():] if role else line
    return role, f"{min(9, len(body).bit_length())}{'?' if body.rstrip().endswith('?') else ''}"


@dataclass
class LineModel:
    """Log probabilities; a state is a role with 1 for the first line of a turn and 0 for a later one."""

    start: dict[str, float]
    follow: dict[tuple[str, str], float]  # from role to role at a new turn
    more: dict[str, float]  # that a turn goes on for another line
    lines: dict[tuple[str, int, str], float]  # kind of line in a state
    marked: float = 0.9  # share of first lines with a right marker, where a transcript has markers

    def states(self, lines: list[str]) -> list[tuple[str, int]]:
        """The likeliest state of every line, by Viterbi's algorithm."""
        rare, best, back = math.log(1e-4), {}, []
        right, wrong, none, stray = math.log(self.marked), math.log(0.01), math.log(0.09), math.log(0.001)
        for n, line in enumerate(lines):
            marker, kind = line_features(line)
            now, came = {}, {}
            for role in ROLES:
                for first in (1, 0):
                    if n == 0:
                        options = [(self.start.get(role, rare), None)] if first else []
                    elif first:
                        options = [(p + math.log1p(-math.exp(self.more.get(r, -0.7))) + self.follow.get((r, role), rare), (r, f))
                                   for (r, f), p in best.items()]
                    else:
                        options = [(best[role, f] + self.more.get(role, -0.7), (role, f)) for f in (0, 1) if (role, f) in best]
                    if options:
                        p, came[role, first] = max(options, key=lambda o: o[0])
                        seen = (right if marker == role else wrong if marker else none) if first else (stray if marker else 0.0)
                        now[role, first] = p + seen + self.lines.get((role, first, kind), rare)
            best = now
            back.append(came)
        path = [max(best, key=best.get)] if best else []
        for came in reversed(back[1:]):
            path.append(came[path[-1]])
        return path[::-1]

    def turns(self, transcript: str | None) -> list[dict]:
        """Roles and texts of the turns, without speaker markers."""
        lines = (transcript or "").split("\n")
        if not any(line.strip() for line in lines):
            return []
        turns: list[dict] = []
        for line, (role, first) in zip(lines, self.states(lines)):
            if first:
                marker, _ = line_features(line)
                turns.append({"role": role, "text": [line[_MARKER.match(line).end():] if marker else line]})
            else:
                turns[-1]["text"].append(line)
        return [{"role": t["role"], "text": "\n".join(t["text"]).strip()} for t in turns]


def train_line_model(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                     text: str = "text") -> LineModel:
    """Count, over all turns with a known role, which role opens, follows another, and what its lines look like.

    Spark counts; the driver gets one number for each combination of role and line kind. The turn before is found by
    joining on the turn number, so a conversation may be of any length.
    """
    known = turns.where(F.col(role).isin(*ROLES)).select(
        F.col(conversation).alias("c"), F.col(turn).alias("t"), F.col(role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    before = known.select("c", (F.col("t") + 1).alias("t"), F.col("role").alias("before")).distinct()
    steps = known.join(before, ["c", "t"], "left").groupBy("before", "role").count().collect()
    lines = known.select("role", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    size = F.least(F.lit(9), F.length(F.regexp_replace(F.bin(F.length("line")), "^0$", "")))
    kind = F.concat(size.cast("string"), F.when(F.rtrim("line").endswith("?"), "?").otherwise(""))
    kinds = lines.groupBy("role", (F.col("at") == 0).cast("int").alias("first"), kind.alias("kind")).count().collect()

    def logs(counts: dict, over) -> dict:
        totals: dict = {}
        for key, n in counts.items():
            totals[over(key)] = totals.get(over(key), 0) + n
        return {k: math.log(n / totals[over(k)]) for k, n in counts.items()}

    of, first = {}, {}
    for r in kinds:
        of[r["role"]] = of.get(r["role"], 0) + r["count"]
        first[r["role"]] = first.get(r["role"], 0) + r["count"] * r["first"]
    return LineModel(
        start=logs({r["role"]: r["count"] for r in steps if r["before"] is None}, lambda k: 0),
        follow=logs({(r["before"], r["role"]): r["count"] for r in steps if r["before"]}, lambda k: k[0]),
        more={r: math.log(max(1, n - first[r]) / (n + 1)) for r, n in of.items()},
        lines=logs({(r["role"], r["first"], r["kind"]): r["count"] for r in kinds}, lambda k: k[:2]))


def parse_transcripts(transcripts: DataFrame, model: LineModel, text: str = "transcript", result: str = "turns") -> DataFrame:
    """Add ``result``: the turns of each transcript, as role and text.

    Null and blank transcripts have no turns. Repeated rows are parsed alike. A column already named ``result`` is
    replaced.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)  # a few hundred numbers

    @F.arrow_udf(TURNS)
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.turns(t.as_py()) for t in texts], _TURNS)

    return transcripts.withColumn(result, parse(F.col(text)))


def render_turns(turns: Column) -> Column:
    """Canonical form: every turn as <|role|>, its text and <|end|>, one after the other."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>"))), "\n")
