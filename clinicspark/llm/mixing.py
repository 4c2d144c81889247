"""Mix sources to target weights: words are dealt one by one to sources, and to parts of them, by highest quotients."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window, functions as F

GROUPS = 1024
_WORD = r"[^\x20\x09-\x0D]+"
_WORD_ENDS = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Words wanted of each source: ``share`` of all words by weight, none above ``most`` times its own words.

    Weights repeat over the sources in code-point order, null last. What a full source can't give goes to the
    others by their weights.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    wanted, open_, left = {}, names, share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] >= most * sizes[s]]
        if not full:
            return wanted | {s: unit * weight[s] for s in open_}
        wanted |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in wanted]
    return wanted


def apportion(claims: list[float], seats: int) -> list[int]:
    """Sainte-Laguë: each seat goes to the highest quotient claim / (2 * seats held + 1); ties to the earlier claim."""
    total, n = sum(claims), len(claims)
    if total <= 0 or seats <= 0:
        return [0] * n
    # a divisor that can't deal out too many seats gives nearly all of them at once
    start = max(0.0, seats - n / 2) / total
    held = [int(c * start + 0.5) if c * start >= 0.5 else 0 for c in claims]
    queue = [(-c / (2 * h + 1), i) for i, (c, h) in enumerate(zip(claims, held)) if c > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        _, i = queue[0]
        held[i] += 1
        heapq.heapreplace(queue, (-claims[i] / (2 * held[i] + 1), i))
    return held


def apportion_within(claims: list[float], rooms: list[int], seats: int) -> list[int]:
    """As ``apportion``, but none gets more than its room; what a full one can't take goes to the others."""
    held, open_ = [0] * len(claims), list(range(len(claims)))
    while open_:
        dealt = dict(zip(open_, apportion([claims[i] for i in open_], seats)))
        full = [i for i in open_ if dealt[i] > rooms[i]]
        for i in full or open_:
            held[i] = min(dealt[i], rooms[i])
            seats -= held[i]
        open_ = [i for i in open_ if dealt[i] <= rooms[i]] if full else []
    return held


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7,
             rows_per_group: int = 100_000) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` (both of the source) and ``taken``: words the mix takes.

    Sources, then hashed groups of each source's documents, get whole numbers of words by highest quotients, so
    every source meets its target to the word at any size. In a group the documents form one stream in seeded order;
    its quota runs over the stream, again from the start where the source is repeated. So at most one document of a
    group is taken in part. A source has groups by its share of all words, a small one has one. Reruns give the same mix.

    Null and empty texts have no words and nothing is taken of them. Rows without a source are one source. Repeated
    rows count each time. An empty table gives no rows. Columns named like the added ones are replaced.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    sized = docs.drop("source_size", "target", "taken").withColumn(
        "size", F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")).withColumn("_source", key)
    spread = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(doc_id)), F.lit(1 << 20))

    # One row for each source, the list that the weights are written for, and later one for each group. The driver
    # has both at hand, and they are as small when sent back: a row for each source and every 100,000 documents, and GROUPS.
    found = sized.groupBy("_source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["_source"][1:] if r["_source"] else None: r["words"] for r in found}
    targets = source_targets(sizes, weights, share, most)
    names = list(targets)
    quotas = dict(zip(names, apportion_within(
        [targets[s] for s in names], [int(most * sizes[s]) for s in names], round(sum(targets.values())))))
    total = max(1, sum(sizes.values()))
    groups = {r["_source"]: max(1, -(-GROUPS * r["words"] // total), -(-r["n"] // rows_per_group)) for r in found}
    plan = spark.createDataFrame(
        [("" if s is None else "=" + s, groups["" if s is None else "=" + s], sizes[s], float(targets[s]))
         for s in names], "_source string, _groups bigint, source_size bigint, target double")
    grouped = sized.join(F.broadcast(plan), "_source").withColumn("_group", spread % F.col("_groups"))

    members: dict[str, list] = {}
    for r in grouped.groupBy("_source", "_group").agg(F.sum("size").alias("words")).collect():
        members.setdefault(r["_source"], []).append((r["_group"], r["words"]))
    dealt = []
    for s, parts in members.items():
        parts.sort()
        seats = apportion_within([float(w) for _, w in parts], [int(most * w) for _, w in parts], quotas[s[1:] if s else None])
        dealt += [(s, g, w, q) for (g, w), q in zip(parts, seats)]
    quota = spark.createDataFrame(dealt, "_source string, _group bigint, _words bigint, _quota bigint")

    stream = Window.partitionBy("_source", "_group").orderBy(
        F.xxhash64(F.lit(seed), F.col(doc_id)), F.col(doc_id), F.col("size"))
    before = F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.expr("_quota % nullif(_words, 0)") - F.col("_before")))
    return (grouped.join(F.broadcast(quota), ["_source", "_group"]).withColumn("_before", before)
            .withColumn("taken", F.when(F.col("_words") > 0, F.expr("_quota div _words") * F.col("size") + part)
                        .otherwise(0).cast("bigint"))
            .drop("_source", "_groups", "_group", "_words", "_quota", "_before"))


def take_mix(planned: DataFrame, text: str = "text") -> DataFrame:
    """The mixed rows: a document once for each time it is taken whole, and once more cut to what is taken in part.

    Documents of which nothing is taken go. A part ends after its last whole word.
    """
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = planned.where("taken > 0").withColumn("_time", F.explode(F.sequence(F.lit(1), times)))
    rest = (F.col("taken") - (F.col("_time") - 1) * F.col("size")).cast("int")
    cut = F.array_join(F.slice(F.split(text, _WORD_ENDS), F.lit(1), rest), "")
    return rows.withColumn(text, F.when(rest < F.col("size"), cut).otherwise(F.col(text))).drop("_time")
