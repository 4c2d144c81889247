"""Data quality: form rules per row, table constraints, and the raw-load quarantine.

The clinic enforced its rules in web forms and in the database. Here the same
rules are whole-table checks: every row gets the list of rules it breaks, and
every constraint violation becomes a report row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.functions.text import is_blank
from clinicspark.session import cut_lineage
from clinicspark.sources.tables import KEYS, REFERENCES, REQUIRED, STORED_TABLES, ClinicTables


@dataclass(frozen=True)
class Field:
    """One form field: required or optional, and its length or range limits."""

    name: str
    required: bool = True
    max_len: int | None = None
    min_value: float | None = None
    max_value: float | None = None
    allowed: tuple[str, ...] | None = None
    number: bool = False
    length: int | None = None


def _text(name: str, max_len: int, required: bool = True) -> Field:
    return Field(name, required=required, max_len=max_len)


def _num(name: str, lo: float | None = None, hi: float | None = None, required: bool = True) -> Field:
    return Field(name, required=required, min_value=lo, max_value=hi, number=True)


# form rules of each kind of row; a number in a text field is its maximum length
FORM_RULES: dict[str, tuple[Field, ...]] = {
    "drug": (
        _text("name", 100), _text("specification", 100), _num("price", 0), _text("usage", 50),
        _text("frequency", 50), _num("stock", 0), _text("remark", 200, required=False),
        _text("status", 20), _num("insurance_rate", 0, 1),
    ),
    "check_item": (_text("name", 100), _num("price", 0), _text("department", 50), _num("insurance_rate", 0, 1)),
    "doctor": (
        _text("name", 50), _text("gender", 10), _text("title", 50), _text("department", 50),
        _text("phone", 20), _text("status", 20),
    ),
    "patient": (
        _text("name", 50), _text("gender", 10), Field("birth_date"), _text("contact", 20),
        _text("id_card", 20), _text("insurance_card", 20), _num("insurance_balance"),
    ),
    "account": (_text("username", 64), Field("password_hash")),
    "sign_up": (_text("username", 64), Field("password_hash"), Field("id_card", length=18)),
    "schedule": (
        _num("doctor_id"), Field("date"), Field("time_slot", allowed=codes.SLOTS),
        _text("room_address", 100), _num("reg_fee", 0), _num("total_slots", 1),
    ),
}


def _violation(f: Field, c: Column, dtype: str) -> Column:
    if f.number:
        missing = c.isNull() | (c == 0)
    elif dtype == "string":
        missing = is_blank(c)
    else:
        missing = c.isNull()
    bad: Column | None = None
    kind = "range"
    if f.max_len is not None:
        bad, kind = F.length(c) > f.max_len, "too_long"
    elif f.length is not None:
        bad, kind = F.length(c) != f.length, "length"
    elif f.allowed is not None:
        bad = ~c.isin(*f.allowed)
    elif f.min_value is not None or f.max_value is not None:
        bad = F.lit(False)
        if f.min_value is not None:
            bad = bad | (c < f.min_value)
        if f.max_value is not None:
            bad = bad | (c > f.max_value)
    out = F.when(missing & F.lit(f.required), F.lit(f"{f.name}:required"))
    if bad is not None:
        guard = ~missing if f.required else c.isNotNull()
        out = out.when(guard & bad, F.lit(f"{f.name}:{kind}"))
    return out


def violations(df: DataFrame, kind: str, active_doctors: DataFrame | None = None) -> Column:
    """Sorted array of 'column:rule' strings the row breaks; empty when it passes.

    For sessions, pass ``active_doctors`` joined as column ``_doctor_active``
    (see :func:`validate_rows`).
    """
    parts = [_violation(f, F.col(f.name), df.schema[f.name].dataType.simpleString()) for f in FORM_RULES[kind]]
    if kind == "schedule":
        doc = F.col("doctor_id")
        not_active = ~F.coalesce(F.col("_doctor_active"), F.lit(False))
        parts[0] = F.when(doc.isNull() | (doc == 0), F.lit("doctor_id:required")) \
            .when(not_active, F.lit("doctor_id:range"))
    return F.array_sort(F.array_compact(F.array(*parts)))


def posted_violations(df: DataFrame, rules: str, form: str) -> Column:
    """Like :func:`violations`, for the fields of the struct column ``form``; a missing form lacks every field."""
    types = df.schema[form].dataType
    return F.array_compact(F.array(*[_violation(f, F.col(form)[f.name], types[f.name].dataType.simpleString())
                                     for f in FORM_RULES[rules]]))


def with_active_doctor(df: DataFrame, doctors: DataFrame) -> DataFrame:
    """Mark rows whose doctor_id names a doctor with status exactly ACTIVE."""
    active = (doctors.filter(F.col("status") == codes.ACTIVE).select("doctor_id")
              .distinct().withColumn("_doctor_active", F.lit(True)))
    return df.join(active, "doctor_id", "left")


def validate_rows(df: DataFrame, kind: str, doctors: DataFrame | None = None) -> DataFrame:
    """Add ``violations`` to every row of ``df`` by the form rules of ``kind``."""
    if kind == "schedule":
        df = with_active_doctor(df, doctors)
        return df.withColumn("violations", violations(df, kind)).drop("_doctor_active")
    return df.withColumn("violations", violations(df, kind))


def validate_catalog_rows(db: ClinicTables) -> DataFrame:
    """Form-rule violations of every drug and examination item."""
    d = validate_rows(db.drug, "drug").select(F.lit("drug").alias("kind"), F.col("drug_id").alias("row_key"),
                                              "violations")
    c = validate_rows(db.check_item, "check_item").select(F.lit("check_item").alias("kind"),
                                                          F.col("item_id").alias("row_key"), "violations")
    return d.unionByName(c)


def validate_people_rows(db: ClinicTables) -> DataFrame:
    """Form-rule violations of every doctor and patient."""
    d = validate_rows(db.doctor, "doctor").select(F.lit("doctor").alias("kind"),
                                                  F.col("doctor_id").alias("row_key"), "violations")
    p = validate_rows(db.patient, "patient").select(F.lit("patient").alias("kind"),
                                                    F.col("patient_id").alias("row_key"), "violations")
    return d.unionByName(p)


def validate_schedule_rows(db: ClinicTables) -> DataFrame:
    """Form-rule violations of every session, including that its doctor is active."""
    return validate_rows(db.schedule, "schedule", db.doctor).select(
        F.col("schedule_id").alias("row_key"), "violations")


def _claims(db: ClinicTables, table: str) -> DataFrame:
    """What each row of a table claims, from one scan: the values it owns, those it refers to, and what it lacks.

    ``owner`` names the table whose key the ``value`` is (or "username"); ``row`` is the claiming row's own key.
    """
    key = F.col(KEYS[table]).cast("string")

    def claim(kind: str, column: str, owner: str | None = None) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(owner).cast("string").alias("owner"),
                        F.col(column).cast("string").alias("value"), F.lit(column).alias("column_name"), key.alias("row"))

    found = [F.when(key.isNotNull(), claim("OWNS", KEYS[table], table)).otherwise(claim("NULL_KEY", KEYS[table]))]
    found += [F.when(F.col(c).isNull(), claim("NULL_REQUIRED", c)) for c in REQUIRED.get(table, ())]
    found += [F.when(F.col(c).isNotNull(), claim("REFERS", c, parent)) for child, c, parent, _ in REFERENCES if child == table]
    if table == "sys_user":
        found.append(F.when(F.col("username").isNotNull(), claim("OWNS", "username", "username")))
    held = F.filter(F.array(*found), lambda c: c.isNotNull())
    return db.table(table).select(F.lit(table).alias("table_name"), F.explode(held).alias("c")).select("table_name", "c.*")


def check_constraints(db: ClinicTables) -> DataFrame:
    """Every broken key, uniqueness, required-column and reference constraint.

    One row per distinct (table_name, rule, column_name, value). Each table is read once for all its constraints. One
    grouping then counts who owns each value, whoever refers to it, and only the values owned twice or by nobody are
    looked up again among the stored claims.
    """
    claims = cut_lineage(reduce(DataFrame.unionByName, [_claims(db, t) for t in STORED_TABLES]))
    lacking = claims.where(F.col("kind").startswith("NULL")).select(
        "table_name", F.col("kind").alias("rule"), "column_name", F.col("row").alias("value"))
    owners = claims.where("owner is not null").groupBy("owner", "value").agg(
        F.count(F.when(F.col("kind") == "OWNS", 1)).alias("owners")).where("owners <> 1")
    twice = F.when(F.col("owner") == "username", "DUPLICATE_USERNAME").otherwise("DUPLICATE_KEY")
    broken = claims.join(owners, ["owner", "value"]).where(
        F.when(F.col("kind") == "OWNS", F.col("owners") > 1).otherwise(F.col("owners") == 0)).select(
        "table_name", F.when(F.col("kind") == "OWNS", twice).otherwise("DANGLING").alias("rule"), "column_name",
        F.when(F.col("kind") == "OWNS", F.col("value")).otherwise(F.col("row")).alias("value"))
    return lacking.unionByName(broken).distinct()


def duplicate_patients_by_id_card(db: ClinicTables) -> DataFrame:
    """Identity card numbers held by two or more patients, with the patients."""
    return (db.patient.filter(F.col("id_card").isNotNull()).groupBy("id_card")
            .agg(F.count(F.lit(1)).alias("patients"), F.array_sort(F.collect_list("patient_id")).alias("patient_ids"))
            .filter(F.col("patients") > 1))


def quarantine_rules(df: DataFrame, table: str) -> DataFrame:
    """Split a stored table's rows into kept rows and quarantined rows with their rule.

    A row is quarantined if its key is NULL, its key is on more than one row,
    a required column is NULL, or (accounts) its username is on two accounts.
    Returns ``df`` with a ``_rule`` column, NULL for rows that pass.
    """
    key = KEYS[table]
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows"))
    out = df.join(counts, key, "left")
    rule = F.when(F.col(key).isNull(), F.lit("NULL_KEY")).when(F.col("_key_rows") > 1, F.lit("DUPLICATE_KEY"))
    for col in REQUIRED.get(table, ()):
        rule = rule.when(F.col(col).isNull(), F.lit(f"NULL_REQUIRED:{col}"))
    if table == "sys_user":
        names = df.filter(F.col("username").isNotNull()).groupBy("username") \
            .agg(F.count(F.lit(1)).alias("_name_rows"))
        out = out.join(names, "username", "left")
        rule = rule.when(F.col("_name_rows") > 1, F.lit("DUPLICATE_USERNAME"))
    cols = [F.col(c) for c in df.columns]
    return out.select(*cols, rule.alias("_rule"))


def quarantine_requests(log: DataFrame) -> DataFrame:
    """Collapse exact copies in the request log and quarantine conflicting rows.

    Rows identical in every column are kept once. Rows sharing a request_id
    but differing anywhere are all quarantined, as are rows with a NULL
    request_id, request_time, logged_at or action. Returns one row per
    distinct row, with ``_copies`` (how many times it occurred) and ``_rule``
    (NULL when it is kept). Grouping on every column is exact; no hash stands
    in for equality.
    """
    cols = log.columns
    grouped = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    variants = grouped.groupBy("request_id").agg(F.count(F.lit(1)).alias("_variants"))
    out = grouped.join(variants, grouped["request_id"].eqNullSafe(variants["request_id"]), "left") \
        .drop(variants["request_id"])
    rule = (F.when(F.col("request_id").isNull(), "NULL_REQUIRED:request_id")
            .when(F.col("request_time").isNull(), "NULL_REQUIRED:request_time")
            .when(F.col("logged_at").isNull(), "NULL_REQUIRED:logged_at")
            .when(F.col("action").isNull(), "NULL_REQUIRED:action")
            .when(F.col("_variants") > 1, "CONFLICTING_COPIES"))
    return out.select(*cols, "_copies", rule.alias("_rule"))
