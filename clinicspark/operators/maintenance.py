"""Master-data maintenance: adds, edits, deletes and account links, as batch requests.

Each operator takes a DataFrame of requests (one per form post, with
``request_id`` and, for edits, ``request_time``) and returns the outcome per
request and the next version of the tables it changes. "First wins"
uniqueness rules are windows over the unique value; "last wins" edits take
the latest valid request per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.functions.text import is_blank
from clinicspark.operators.applied import Applied
from clinicspark.operators.ordering import with_new_keys
from clinicspark.operators.quality import FORM_RULES, violations
from clinicspark.sources.tables import KEYS, SCHEMAS, ClinicTables


def _form_fields(kind: str) -> list[str]:
    return [f.name for f in FORM_RULES[kind]]


def _unique_outcome(req: DataFrame, ok: Column, stored_values: DataFrame, column: str, taken: str) -> DataFrame:
    """INVALID, ``taken`` or ACCEPTED where the first valid request per value wins.

    A value is taken when a stored row holds it (exact match) or an earlier
    valid request that was not itself taken holds it; requests are in
    request_id order.
    """
    stored = stored_values.select(column).filter(F.col(column).isNotNull()).distinct() \
        .withColumn("_stored", F.lit(True))
    r = req.withColumn("_ok", ok).join(stored, column, "left")
    first = Window.partitionBy(column, "_ok", "_stored").orderBy("request_id")
    r = r.withColumn("_n", F.row_number().over(first))
    outcome = (F.when(~F.col("_ok"), "INVALID").when(F.col("_stored").isNotNull(), taken)
               .when(F.col("_n") > 1, taken).otherwise("ACCEPTED"))
    return r.withColumn("outcome", outcome).drop("_n", "_stored")


def add_doctors(db: ClinicTables, req: DataFrame) -> Applied:
    """Insert doctors unless their phone is on file; the first valid request per phone wins.

    Accepted doctors get new keys and no account.
    """
    ok = F.size(violations(req, "doctor")) == 0
    r = _unique_outcome(req, ok, db.doctor, "phone", "DUPLICATE_PHONE")
    acc = r.filter(F.col("outcome") == "ACCEPTED")
    new = with_new_keys(acc, db.doctor, "doctor_id", [F.col("request_id")])
    new = new.select(*[c for c in SCHEMAS["doctor"].fieldNames() if c != "user_id"],
                     F.lit(None).cast("long").alias("user_id"))
    return Applied(r.select("request_id", "outcome"), {"doctor": db.doctor.unionByName(new)})


def link_accounts(db: ClinicTables, patients: DataFrame | None = None) -> Applied:
    """Point the lowest-id account carrying each patient's id_card at that patient.

    Patients apply in patient_id order, so when patients share an id_card the
    highest patient_id wins. Returns the accounts whose link changes
    (user_id, old_patient_id, new_patient_id) and the new sys_user table.
    """
    patients = db.patient if patients is None else patients
    target = (patients.filter(F.col("id_card").isNotNull()).groupBy("id_card")
              .agg(F.max("patient_id").alias("_new")))
    first_acc = (db.sys_user.filter(F.col("id_card").isNotNull()).groupBy("id_card")
                 .agg(F.min("id").alias("id")))
    links = first_acc.join(target, "id_card").select("id", "_new")
    users = db.sys_user.join(links, "id", "left")
    changes = users.filter(F.col("_new").isNotNull() & ~F.col("patient_id").eqNullSafe(F.col("_new"))).select(
        F.col("id").alias("user_id"), F.col("patient_id").alias("old_patient_id"),
        F.col("_new").alias("new_patient_id"))
    sys_user = users.withColumn("patient_id", F.coalesce("_new", "patient_id")).drop("_new") \
        .select(*SCHEMAS["sys_user"].fieldNames())
    return Applied(changes, {"sys_user": sys_user})


def add_patients(db: ClinicTables, req: DataFrame) -> Applied:
    """Insert patients unless their id_card is on file, then link the first account with it.

    linked_user_id is the lowest account id whose id_card equals the new
    patient's; that account's link is overwritten.
    """
    ok = F.size(violations(req, "patient")) == 0
    r = _unique_outcome(req, ok, db.patient, "id_card", "DUPLICATE_ID_CARD")
    acc = r.filter(F.col("outcome") == "ACCEPTED")
    new = with_new_keys(acc.drop("patient_id"), db.patient, "patient_id", [F.col("request_id")])
    first_acc = (db.sys_user.filter(F.col("id_card").isNotNull()).groupBy("id_card")
                 .agg(F.min("id").alias("linked_user_id")))
    new = new.join(first_acc, "id_card", "left")
    out = r.join(new.select("request_id", "linked_user_id"), "request_id", "left").select(
        "request_id", "outcome", "linked_user_id")
    patient = db.patient.unionByName(new.select(*SCHEMAS["patient"].fieldNames()))
    link = new.filter(F.col("linked_user_id").isNotNull()).select(
        F.col("linked_user_id").alias("id"), F.col("patient_id").alias("_new"))
    sys_user = (db.sys_user.join(link, "id", "left").withColumn("patient_id", F.coalesce("_new", "patient_id"))
                .select(*SCHEMAS["sys_user"].fieldNames()))
    return Applied(out, {"patient": patient, "sys_user": sys_user})


def add_catalog_rows(db: ClinicTables, req: DataFrame) -> Applied:
    """Append drugs and examination items that pass the form rules; no duplicate check.

    ``req`` has request_id, kind ('drug' or 'check_item') and the union of
    both kinds' fields (absent fields NULL).
    """
    outs, tables = [], {}
    for kind in ("drug", "check_item"):
        part = req.filter(F.col("kind") == kind)
        checked = part.withColumn("outcome", F.when(F.size(violations(part, kind)) == 0, "ACCEPTED")
                                  .otherwise("INVALID"))
        outs.append(checked.select("kind", "request_id", "outcome"))
        key = KEYS[kind]
        acc = checked.filter(F.col("outcome") == "ACCEPTED").drop(key)
        new = with_new_keys(acc, db.table(kind), key, [F.col("request_id")])
        tables[kind] = db.table(kind).unionByName(new.select(*SCHEMAS[kind].fieldNames()))
    return Applied(outs[0].unionByName(outs[1]), tables)


def _username_ok(username: Column) -> Column:
    return ~is_blank(username) & (F.length(username) <= 64)


def register_accounts(db: ClinicTables, req: DataFrame) -> Applied:
    """Create patient accounts unless the username is taken; link the first patient with the id_card.

    INVALID: username NULL, blank or longer than 64, or id_card not exactly
    18 characters. Several accounts may share a patient.
    """
    ok = F.coalesce(_username_ok(F.col("username")) & (F.length("id_card") == 18), F.lit(False))
    r = _unique_outcome(req, ok, db.sys_user, "username", "USERNAME_TAKEN")
    first_pat = (db.patient.filter(F.col("id_card").isNotNull()).groupBy("id_card")
                 .agg(F.min("patient_id").alias("linked_patient_id")))
    r = r.join(first_pat, "id_card", "left").withColumn(
        "linked_patient_id", F.when(F.col("outcome") == "ACCEPTED", F.col("linked_patient_id")))
    acc = r.filter(F.col("outcome") == "ACCEPTED")
    new = with_new_keys(acc, db.sys_user, "id", [F.col("request_id")]).select(
        "id", "username", F.coalesce("password_hash", F.lit("")).alias("password_hash")
        if "password_hash" in acc.columns else F.lit("").alias("password_hash"),
        F.lit(codes.ROLE_PATIENT).alias("role"), "id_card", F.col("linked_patient_id").alias("patient_id"))
    return Applied(r.select("request_id", "outcome", "linked_patient_id"),
                   {"sys_user": db.sys_user.unionByName(new)})


def create_doctor_accounts(db: ClinicTables, req: DataFrame) -> Applied:
    """Create doctor accounts unless the username is taken, pointing each doctor at its new account.

    ``req``: request_id, doctor_id, username. The last accepted request per
    doctor sets doctor.user_id.
    """
    r = _unique_outcome(req, F.lit(True), db.sys_user, "username", "USERNAME_TAKEN")
    acc = r.filter(F.col("outcome") == "ACCEPTED")
    new = with_new_keys(acc, db.sys_user, "id", [F.col("request_id")])
    accounts = new.select("id", "username", F.lit("").alias("password_hash"), F.lit(codes.ROLE_DOCTOR).alias("role"),
                          F.lit(None).cast("string").alias("id_card"), F.lit(None).cast("long").alias("patient_id"))
    last = Window.partitionBy("doctor_id").orderBy(F.col("request_id").desc())
    point = (new.withColumn("_n", F.row_number().over(last)).filter("_n = 1")
             .select("doctor_id", F.col("id").alias("_uid")))
    doctor = db.doctor.join(point, "doctor_id", "left").withColumn("user_id", F.coalesce("_uid", "user_id")) \
        .select(*SCHEMAS["doctor"].fieldNames())
    return Applied(r.select("request_id", "doctor_id", "outcome"),
                   {"sys_user": db.sys_user.unionByName(accounts), "doctor": doctor})


def update_rows(db: ClinicTables, req: DataFrame, kind: str) -> Applied:
    """Apply edits to doctors, patients, drugs or check items; the latest valid edit wins.

    ``req``: request_id, request_time, the row key and the kind's form
    fields. Invalid edits change nothing; there is no duplicate check.
    Returns per edited row its new values and ``valid_edits``.
    """
    key = KEYS[kind]
    fields = _form_fields(kind)
    checked = req.withColumn("_ok", F.size(violations(req, kind)) == 0)
    last = Window.partitionBy(key).orderBy(F.col("request_time").desc(), F.col("request_id").desc())
    latest = (checked.filter("_ok").withColumn("_n", F.row_number().over(last)).filter("_n = 1")
              .select(key, F.lit(True).alias("_edited"), *[F.col(c).alias(f"_new_{c}") for c in fields]))
    counts = checked.groupBy(key).agg(F.sum(F.col("_ok").cast("int")).cast("int").alias("valid_edits"))
    t = db.table(kind).join(latest, key, "left")
    new = t.select(*[F.when(F.col("_edited"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                     if c in fields else F.col(c) for c in SCHEMAS[kind].fieldNames()])
    report = new.join(counts, key)
    return Applied(report, {kind: new})


def edit_patients(db: ClinicTables, req: DataFrame) -> Applied:
    """Apply patient edits (last valid one wins), then re-link accounts by id_card.

    One row per request: INVALID or APPLIED, the resulting balance, and the
    lowest-id account whose id_card equals the edited patient's, now linked.
    """
    applied = update_rows(db, req, "patient")
    patient = applied.tables["patient"]
    edited = req.where(F.size(violations(req, "patient")) == 0).select("patient_id").distinct()
    relinked = link_accounts(db, patient.join(edited, "patient_id", "left_semi"))
    first_acc = (db.sys_user.filter(F.col("id_card").isNotNull()).groupBy("id_card")
                 .agg(F.min("id").alias("_uid")))
    ok = F.size(violations(req, "patient")) == 0
    r = req.select("request_id", "patient_id", ok.alias("_ok")).join(
        patient.select("patient_id", "insurance_balance", "id_card"), "patient_id", "left").join(
        first_acc, "id_card", "left")
    out = r.select("request_id", F.when(F.col("_ok"), "APPLIED").otherwise("INVALID").alias("outcome"),
                   "insurance_balance", F.when(F.col("_ok"), F.col("_uid")).alias("linked_user_id"))
    return Applied(out, {"patient": patient, **relinked.tables})


# children whose reference becomes NULL when a parent row is deleted
_CHILDREN = {
    "doctor": (("schedule", "doctor_id"),),
    "patient": (("registration", "patient_id"), ("sys_user", "patient_id")),
    "schedule": (("registration", "schedule_id"),),
}


def delete_rows(db: ClinicTables, req: DataFrame, kind: str) -> Applied:
    """Delete doctors, patients or sessions; children keep their rows with a NULL reference.

    ``req`` has the key column of ``kind``. Returns per deleted existing row
    the number of rows orphaned in its first child table, and the new tables.
    """
    key = KEYS[kind]
    gone = req.select(key).filter(F.col(key).isNotNull()).distinct().join(db.table(kind).select(key), key)
    mark = gone.withColumn("_gone", F.lit(True))
    tables = {kind: db.table(kind).join(gone, key, "left_anti")}
    counts = None
    for child, col in _CHILDREN[kind]:
        c = db.table(child).join(mark.withColumnRenamed(key, col), col, "left")
        if counts is None:
            counts = (c.filter(F.col("_gone")).groupBy(col).agg(F.count(F.lit(1)).alias("orphaned"))
                      .withColumnRenamed(col, key))
        tables[child] = c.withColumn(col, F.when(F.col("_gone"), F.lit(None).cast("long")).otherwise(F.col(col))) \
            .select(*SCHEMAS[child].fieldNames())
    out = gone.join(counts, key, "left").select(key, F.coalesce("orphaned", F.lit(0)).cast("long").alias("orphaned"))
    return Applied(out, tables)
