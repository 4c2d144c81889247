"""Searches, catalogues and directory lists.

Search parameters are driver-side values; they are stripped and checked in
Python and become literal predicates, so Catalyst pushes the equality and
LIKE filters into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.functions.labels import check_category, check_code, drug_code, patient_code, percent
from clinicspark.functions.text import contains_pattern, is_blank, strip_param
from clinicspark.operators.ordering import bucketed_rank, first_char_bucket
from clinicspark.sources.tables import KEYS, ClinicTables


def _id_or_name(id_col: str, name_col: str, term: str) -> Column:
    """All digits: id equality; otherwise a case-sensitive name fragment."""
    if term.isdigit() and term.isascii():
        return F.col(id_col) == F.lit(int(term))
    return contains_pattern(F.col(name_col), term)


def search_doctors(db: ClinicTables, search: str | None = None, department: str | None = None,
                   title: str | None = None, status: str | None = None) -> DataFrame:
    """Doctors matching the id-or-name search and exact department, title and status."""
    df = db.doctor
    search, department, title, status = map(strip_param, (search, department, title, status))
    if search is not None:
        df = df.filter(_id_or_name("doctor_id", "name", search))
    for col, value in (("department", department), ("title", title), ("status", status)):
        if value is not None:
            df = df.filter(F.col(col) == F.lit(value))
    return df


def search_patients(db: ClinicTables, search: str | None = None, id_card: str | None = None,
                    insurance_card: str | None = None) -> DataFrame:
    """Patients matching the id-or-name search and card-number fragments."""
    df = db.patient
    search, id_card, insurance_card = map(strip_param, (search, id_card, insurance_card))
    if search is not None:
        df = df.filter(_id_or_name("patient_id", "name", search))
    if id_card is not None:
        df = df.filter(contains_pattern(F.col("id_card"), id_card))
    if insurance_card is not None:
        df = df.filter(contains_pattern(F.col("insurance_card"), insurance_card))
    return df


def _catalog_search(df: DataFrame, key: str, by: str, query: str | None) -> DataFrame:
    if query is None:
        return df
    if query == "":
        return df.filter(F.lit(False))
    if by == "id":
        q = query.strip()
        if not (q.lstrip("+-").isdigit() and q.isascii()):
            return df.filter(F.lit(False))
        return df.filter(F.col(key) == F.lit(int(q)))
    return df.filter(contains_pattern(F.col("name"), query, ignore_case=True))


def search_drugs(db: ClinicTables, by: str = "name", query: str | None = None) -> DataFrame:
    """Drugs whose name contains ``query`` in any case, or the drug with that id.

    A NULL query returns every drug and an empty one none; status is ignored.
    """
    hits = _catalog_search(db.drug, "drug_id", by, query)
    return hits.select("drug_id", "name", "specification", "stock", "price", "insurance_rate")


def search_check_items(db: ClinicTables, by: str = "name", query: str | None = None) -> DataFrame:
    """Examination items whose name contains ``query`` in any case, or the item with that id."""
    hits = _catalog_search(db.check_item, "item_id", by, query)
    return hits.select("item_id", "name", "department", "price", "insurance_rate")


# the tables that staff search by name or id, and those whose names match in any case
SEARCHED = ("doctor", "patient", "drug", "check_item")
ANY_CASE = ("drug", "check_item")
GRAM = 3


def _runs(text: Column, size: int) -> Column:
    """All runs of ``size`` characters."""
    starts = F.sequence(F.lit(1), F.length(text) - (size - 1))
    return F.when(F.length(text) < size, F.array().cast("array<string>")).otherwise(
        F.transform(starts, lambda at: F.substring(text, at, F.lit(size))))


def _term_grams(term: Column) -> Column:
    """Runs of characters that every name matching ``term`` holds; '' if the term is wildcards alone."""
    parts = F.filter(F.split(term, "[%_]"), lambda p: p != "")
    found = F.flatten(F.transform(parts, lambda p: F.when(F.length(p) < GRAM, F.array(p)).otherwise(_runs(p, GRAM))))
    return F.when(F.size(parts) == 0, F.array(F.lit(""))).otherwise(F.array_distinct(found))


def answer_searches(db: ClinicTables, searches: DataFrame) -> DataFrame:
    """``searches`` (kind, by, term) with the ``row_key`` of every row that each finds.

    ``kind`` is the table searched. With ``by`` = 'id' the term is a key in digits. With 'name' it is a fragment of the
    name, in which '%' stands for any text and '_' for any character; drugs and examinations match in any case. Terms
    are taken as they are, equal searches answered once, and empty ones not at all.

    Instead of comparing every term with every name, each term is looked up under one run of its characters, the one
    that the fewest names hold, and only the names found there are matched.
    """
    asked = searches.select("kind", "by", "term").where("term <> ''").distinct()
    names = reduce(DataFrame.unionByName, [
        db.table(kind).select(F.lit(kind).alias("kind"), F.col(KEYS[kind]).alias("row_key"),
                              (F.lower("name") if kind in ANY_CASE else F.col("name")).alias("name")) for kind in SEARCHED])
    by_id = asked.where(F.col("by") == "id").withColumn("row_key", F.expr("try_cast(term AS bigint)")).join(
        names.select("kind", "row_key"), ["kind", "row_key"])

    held = F.array_distinct(F.concat(F.array(F.lit("")), *[_runs(F.col("name"), n) for n in range(1, GRAM + 1)]))
    index = names.where(F.col("name").isNotNull()).withColumn("gram", F.explode(held))
    sizes = index.groupBy("kind", "gram").agg(F.count(F.lit(1)).alias("n"))
    wanted = F.when(F.col("kind").isin(*ANY_CASE), F.lower("term")).otherwise(F.col("term"))
    terms = asked.where(F.col("by") == "name").withColumn("wanted", wanted)
    rarest = terms.withColumn("gram", F.explode(_term_grams(F.col("wanted")))).join(sizes, ["kind", "gram"], "left").groupBy(
        "kind", "by", "term", "wanted").agg(F.min_by("gram", F.coalesce("n", F.lit(0))).alias("gram"))
    pattern = F.concat(F.lit("%"), F.replace("wanted", F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    matches = F.when(F.col("wanted").rlike("[%_]"), F.like("name", pattern)).otherwise(F.contains("name", "wanted"))
    by_name = rarest.join(index, ["kind", "gram"]).where(matches)
    return by_name.select("kind", "by", "term", "row_key").unionByName(by_id.select("kind", "by", "term", "row_key"))


def search_hits_json(hits: DataFrame, key: str) -> DataFrame:
    """One JSON object per search hit, holding every column of the hit."""
    return hits.select(key, F.to_json(F.struct(*hits.columns), {"ignoreNullFields": "false"}).alias("json"))


def distinct_values(df: DataFrame, column: str, drop_blank: bool = False) -> DataFrame:
    """Sorted distinct values without NULL or '' (and without blanks if asked), with sort_rank."""
    keep = F.col(column).isNotNull() & (F.col(column) != "")
    if drop_blank:
        keep = keep & ~is_blank(F.col(column))
    values = df.select(column).filter(keep).distinct()
    return bucketed_rank(values, [], [F.col(column)], first_char_bucket(F.col(column)), name="sort_rank")


def active_doctors(db: ClinicTables) -> DataFrame:
    """Active doctors ranked by name, with the two labels booking and roster forms show."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("None"))
    rows = db.doctor.filter(F.col("status") == codes.ACTIVE).select(
        "doctor_id", "name",
        F.concat(text("name"), F.lit(" ("), text("department"), F.lit(")")).alias("short_label"),
        F.concat_ws(" | ", text("name"), text("department"), text("title")).alias("long_label"),
    )
    return bucketed_rank(rows, [], [F.col("name"), F.col("doctor_id")], first_char_bucket(F.col("name")),
                         name="name_rank")


def department_doctors(db: ClinicTables) -> DataFrame:
    """Doctors of each examination department, of any status; has_doctors marks those with any."""
    depts = db.check_item.select("department").filter(F.col("department").isNotNull()).distinct()
    docs = db.doctor.select("department", "doctor_id", F.col("name").alias("doctor_name"))
    # department ids are never NULL, so a NULL doctor_id marks a department without doctors
    return depts.join(docs, "department", "left").select(
        "department", "doctor_id", "doctor_name", F.col("doctor_id").isNotNull().alias("has_doctors"))


def drug_catalog(db: ClinicTables, role: str = codes.ROLE_DOCTOR) -> DataFrame:
    """The drug catalogue with display code, percent covered and remark placeholder.

    Only admin and doctor roles see stock; other roles get NULL.
    """
    stock = F.col("stock") if role in (codes.ROLE_ADMIN, codes.ROLE_DOCTOR) else F.lit(None).cast("int")
    remark = F.when(F.col("remark").isNull() | (F.col("remark") == ""), F.lit(codes.NONE_RESULT)) \
        .otherwise(F.col("remark"))
    return db.drug.select(
        "drug_id", drug_code(F.col("drug_id")).alias("display_code"), "name", "specification", "price",
        percent(F.col("insurance_rate")).alias("percent_covered"), stock.alias("stock"),
        remark.alias("remark_label"), "status",
    )


def check_catalog(db: ClinicTables) -> DataFrame:
    """The examination catalogue with category and display codes and percent covered."""
    return db.check_item.select(
        "item_id", check_category(F.col("item_id")).alias("category_code"),
        check_code(F.col("item_id")).alias("display_code"), "name", "price", "department",
        percent(F.col("insurance_rate")).alias("percent_covered"),
    )


def patient_directory(db: ClinicTables) -> DataFrame:
    """Patients with their display code."""
    p = db.patient
    return p.select("patient_id", patient_code(F.col("patient_id")).alias("patient_code"),
                    *[c for c in p.columns if c != "patient_id"])
