"""Find personal data, and the words that give a protected entity away because they keep its company."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from clinicspark.session import work_dir

KINDS = ("email", "ip", "card", "phone")
# Java patterns that start where a run of matching characters starts, so long runs cost linear time
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_OCTETS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
_TERM = r"\p{L}{3,}"
MAX_BROADCAST_TERMS = 1_000_000
MAX_LISTED_TERMS = 2_000


def matches(text: Column, pattern: Column | str, kind: str) -> Column:
    """Spans of all matches, leftmost first, in characters: gaps between matches give their places."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(gaps, hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(pairs, start, add, lambda s: s["spans"])


def personal_data(text: Column) -> Column:
    """Spans of mail and network addresses, payment cards and phone numbers that pass their checks, by kind and place."""
    def digits(v: Column) -> Column:
        return F.regexp_replace(v, "[^0-9]", "")

    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(_OCTETS),
        "card": lambda s: F.length(digits(s["value"])).between(13, 19) & F.call_function("luhn_check", digits(s["value"])),
        "phone": lambda s: F.length(digits(s["value"])).between(9, 15),
    }
    possible = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    none = F.array().cast(_SPANS)
    return F.concat(*[
        F.when(possible.get(k, F.lit(True)) & text.rlike(PATTERNS[k]), F.filter(matches(text, PATTERNS[k], k), valid[k]))
        .otherwise(none) for k in KINDS])


def entities(found: Column) -> Column:
    """What personal data may recur by: whole values, mail domains, names in addresses, and number prefixes."""
    def parts(s: Column) -> Column:
        value, digits = F.lower(s["value"]), F.regexp_replace(s["value"], "[^0-9]", "")
        names = F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit(_TERM), F.lit(0))
        return F.concat(F.array(F.when(s["kind"].isin("card", "phone"), digits).otherwise(value)), F.when(
            s["kind"] == "email", F.concat(F.array(F.concat(F.lit("@"), F.substring_index(value, "@", -1))), names))
            .when(s["kind"] == "ip", F.array(F.concat(F.substring_index(value, ".", 3), F.lit("."))))
            .when(s["kind"] == "card", F.array(F.substring(digits, 1, 6)))
            .otherwise(F.array(F.regexp_replace(digits, "[0-9]{4}$", ""))))

    def named(s: Column) -> Column:
        return F.transform(parts(s), lambda v: F.concat(s["kind"], F.lit(":"), v))

    return F.array_distinct(F.flatten(F.transform(found, named)))


def _terms(text: Column) -> Column:
    """Distinct words of a text outside its mail addresses; other personal data has no letters."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(plain), F.lit(_TERM), F.lit(0)))


def find_private_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", support: int = 3,
                      disclosure: float = 0.9, chance: float = 0.05) -> DataFrame:
    """One row per document: its id, ``found`` (personal data) and ``revealing`` (spans of words that give it away).

    A protected entity is a value of personal data or a part of it that recurs, see ``entities``. The information a
    word gives about it is their pointwise mutual information over the different texts; a word reveals the entity if
    that is at least ``disclosure`` of the entity's own information content. Both must meet in ``support`` different
    texts, so copies prove nothing, and more often than chance explains: over all pairs of an entity and a word, less
    than ``chance`` such finds are expected among unrelated ones (Chernoff's bound). Revealing words are reported in
    every document, for they disclose the entity also where it isn't named, unless they lie inside personal data.

    Null and empty texts have no spans. Rows are judged one by one, repeated ids and rows too. An empty table gives
    no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    path = work_dir(spark, "private-data")
    (docs.select(F.col(doc_id), body.alias("text")).withColumn("found", personal_data(F.col("text")))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)

    holders = rows.where(F.size("found") > 0).select(
        "row", F.xxhash64("text").alias("print"), F.explode(entities(F.col("found"))).alias("entity"))
    known = holders.groupBy("entity").agg(F.count_distinct("print").alias("held")).where(F.col("held") >= support)
    held = holders.join(known, "entity").groupBy("row").agg(F.collect_set("entity").alias("entities"))
    together = (rows.join(held, "row").select("entities", F.xxhash64("text").alias("print"), _terms(F.col("text")).alias("terms"))
                .dropDuplicates(["print"]).withColumn("term", F.explode("terms"))
                .select("term", F.explode("entities").alias("entity"))
                .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= support))
    path = work_dir(spark, "company")
    together.join(known, "entity").write.parquet(path)
    together = spark.read.parquet(path)
    terms = together.select("term").distinct()
    if not together.isEmpty():
        small = terms.count() <= MAX_BROADCAST_TERMS
        spoken = rows.select("row", F.xxhash64("text").alias("print"), F.explode(_terms(F.col("text"))).alias("term"))
        uses = (spoken.join(F.broadcast(terms) if small else terms, "term")
                .groupBy("term").agg(F.approx_count_distinct("print", 0.02).alias("used")))
        texts, words = spoken.agg(F.approx_count_distinct("print", 0.01), F.approx_count_distinct("term", 0.01)).first()
        total, pairs = F.lit(float(texts)), float(words) * known.count()
        used = F.greatest("used", "both")
        information = F.log2(F.col("both") * total / (used * F.col("held")))
        share, usual = F.col("both") / used, F.col("held") / total
        surprise = used * (share * F.log(share / usual) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0))
        path = work_dir(spark, "revealing")
        (together.join(uses, "term").where(F.col("held") < total)
         .where(information >= disclosure * F.log2(total / F.col("held")))
         .where(surprise >= math.log(pairs / chance)).select("term").distinct().write.parquet(path))
        revealing = spark.read.parquet(path)
        listed = [t for t, in revealing.limit(MAX_LISTED_TERMS + 1).collect()]
        if len(listed) <= MAX_LISTED_TERMS:  # looked up where the texts are, which moves none of them
            held = F.array_intersect(_terms(F.col("text")), F.split(F.lit(" ".join(listed)), " "))
            rows = rows.withColumn("terms", F.when(F.size(held) > 0, held))
        else:
            told = (spoken.join(F.broadcast(revealing) if small else revealing, "term").groupBy("row")
                    .agg(F.collect_list("term").alias("terms")))
            rows = rows.join(told, "row", "left")
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
        outside = F.filter(matches(F.col("text"), pattern, "term"), lambda t: ~F.exists(
            "found", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
        revealed = F.when(F.col("terms").isNotNull(), outside).otherwise(F.array().cast(_SPANS))
    else:
        revealed = F.array().cast(_SPANS)
    return rows.select(doc_id, "found", revealed.alias("revealing"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind, such as [EMAIL]; revealing words become [TERM]."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        fresh = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            fresh, F.concat(state["out"], kept, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
