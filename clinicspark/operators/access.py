"""Role-scoped views and access decisions, answered for every account at once.

Scoping is a union of one equi-join per role rather than one join with an OR
of role conditions, which Spark could only run as a nested loop. Admin
accounts see whole tables: their rows are the admin list times the table, the
one place where the answer itself is a product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.functions.labels import date_text
from clinicspark.functions.text import contains_pattern
from clinicspark.operators.ordering import bucketed_rank, desc_time_bucket, join_known
from clinicspark.sources.tables import ClinicTables

# tables are cut into this many parts, so that pairing them with admins is spread over tasks
ADMIN_PARTS = 64


def first_doctor_per_account(db: ClinicTables) -> DataFrame:
    """Per non-null doctor.user_id: the lowest doctor_id and how many doctors link to it."""
    return (db.doctor.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min("doctor_id").alias("doctor_id"), F.count(F.lit(1)).alias("doctors_linked")))


def accounts(db: ClinicTables) -> DataFrame:
    """Every account with its effective role and resolved doctor.

    role_class is 'admin', 'doctor' or 'patient' (anything else, NULL too,
    counts as patient); doctor_id is the account's lowest linked doctor.
    """
    role = F.col("role")
    cls = (F.when(role == codes.ROLE_ADMIN, codes.ROLE_ADMIN)
           .when(role == codes.ROLE_DOCTOR, codes.ROLE_DOCTOR).otherwise(codes.ROLE_PATIENT))
    docs = first_doctor_per_account(db).select(F.col("user_id").alias("id"), "doctor_id")
    return (db.sys_user.select("id", "role", "patient_id").withColumn("role_class", cls)
            .join(docs, "id", "left").withColumnRenamed("id", "user_id"))


def fan_out_admins(admins: DataFrame, rows: DataFrame) -> DataFrame:
    """Every admin account paired with every row (admins see whole tables).

    Rows are dealt to parts by a hash, and each part is a join key that every
    admin has, so the pairs are spread over tasks whatever the sizes.
    """
    side = admins.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(ADMIN_PARTS - 1))))
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(ADMIN_PARTS)).cast("int")
    return rows.withColumn("_part", part).join(side, "_part").drop("_part")


def _scoped(acc: DataFrame, rows: DataFrame, doctor_col: str | None, patient_col: str | None,
            admin: bool = True) -> DataFrame:
    """Union of the rows each account may see: admin all, doctor own, patient own."""
    parts = []
    if admin:
        admins = acc.filter(F.col("role_class") == codes.ROLE_ADMIN).select("user_id")
        parts.append(fan_out_admins(admins, rows))
    if doctor_col:
        docs = (acc.filter((F.col("role_class") == codes.ROLE_DOCTOR) & F.col("doctor_id").isNotNull())
                .select("user_id", F.col("doctor_id").alias(doctor_col)))
        parts.append(rows.join(docs, doctor_col))
    if patient_col:
        pats = (acc.filter((F.col("role_class") == codes.ROLE_PATIENT) & F.col("patient_id").isNotNull())
                .select("user_id", F.col("patient_id").alias(patient_col)))
        parts.append(rows.join(pats, patient_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _visit_rows(db: ClinicTables) -> DataFrame:
    p = db.patient.select("patient_id", F.col("name").alias("patient_name"))
    s = db.schedule.select("schedule_id", F.col("doctor_id").alias("session_doctor_id"), "date", "time_slot")
    d = db.doctor.select(F.col("doctor_id").alias("session_doctor_id"), F.col("name").alias("doctor_name"),
                         "department")
    return (db.registration.join(p, "patient_id", "left").join(s, "schedule_id", "left")
            .join(d, "session_doctor_id", "left"))


def _newest() -> list[Column]:
    return [F.col("reg_time").desc_nulls_last(), F.col("registration_id").desc()]


def _newest_first(df: DataFrame) -> DataFrame:
    """row_rank per account: reg_time descending (NULLs last), then registration_id descending."""
    return bucketed_rank(df, ["user_id"], _newest(), desc_time_bucket(F.col("reg_time"), 86_400))


def list_registrations(db: ClinicTables) -> DataFrame:
    """For every account, the registrations it may see, newest first, with labels.

    Admin sees all, a doctor those on its sessions, a patient its own;
    cancelled visits included.
    """
    acc, rows = accounts(db), _visit_rows(db)
    own = _newest_first(_scoped(acc, rows, "session_doctor_id", "patient_id", admin=False))
    # all admins see the same list, so it is ranked once, before it is paired with them
    ranked = bucketed_rank(rows, [], _newest(), desc_time_bucket(F.col("reg_time"), 86_400))
    seen = own.unionByName(fan_out_admins(acc.filter(F.col("role_class") == codes.ROLE_ADMIN).select("user_id"), ranked))
    return seen.select(
        "user_id", "registration_id", "patient_name",
        F.coalesce("doctor_name", F.lit(codes.UNKNOWN_DOCTOR)).alias("doctor_name"),
        F.coalesce("department", F.lit(codes.NO_DEPARTMENT)).alias("department"),
        F.coalesce(date_text(F.col("date")), F.lit(codes.UNKNOWN_DATE)).alias("session_date"),
        F.coalesce("time_slot", F.lit(codes.UNKNOWN_SLOT)).alias("time_slot"),
        "visit_status", "reg_time", "row_rank",
    )


def list_schedules(db: ClinicTables, date: str | None = None) -> DataFrame:
    """For every account, the sessions it may see with their doctor.

    Admin all, doctor its own, patient none. An unparsable ``date`` means no
    date filter.
    """
    d = db.doctor.select("doctor_id", F.col("name").alias("doctor_name"), "department")
    rows = db.schedule.join(d, "doctor_id", "left")
    if date is not None:
        parsed = F.try_to_date(F.lit(date), "yyyy-M-d")
        rows = rows.filter(parsed.isNull() | (F.col("date") == parsed))
    seen = _scoped(accounts(db), rows, "doctor_id", None)
    return seen.select("user_id", "schedule_id", "doctor_id", "doctor_name", "department", "date",
                       "time_slot", "room_address", "reg_fee", "total_slots", "remain_slots")


def _live(col: str = "visit_status") -> Column:
    """Non-cancelled visit; a NULL status counts as not live, as SQL's != does."""
    return F.col(col).isNotNull() & (F.col(col) != codes.CANCELLED)


def consult_worklist(db: ClinicTables, as_of: str, patient: str | None = None,
                     date: str | None = None) -> DataFrame:
    """Each doctor's live visits on sessions dated ``as_of``; admins see all live visits.

    ``patient`` filters by id (all digits) or name fragment; ``date`` by session date.
    """
    p = db.patient.select("patient_id", F.col("name").alias("patient_name"))
    s = db.schedule.select("schedule_id", "doctor_id", "date", "time_slot")
    rows = db.registration.filter(_live()).join(p, "patient_id", "left").join(s, "schedule_id", "left")
    if patient is not None and patient.strip():
        term = patient.strip()
        rows = rows.filter(F.col("patient_id") == int(term)) if term.isdigit() else \
            rows.filter(contains_pattern(F.col("patient_name"), term))
    if date is not None:
        parsed = F.try_to_date(F.lit(date), "yyyy-M-d")
        rows = rows.filter(parsed.isNull() | (F.col("date") == parsed))
    acc = accounts(db)
    admins = acc.filter(F.col("role_class") == codes.ROLE_ADMIN).select("user_id")
    docs = (acc.filter((F.col("role_class") == codes.ROLE_DOCTOR) & F.col("doctor_id").isNotNull())
            .select("user_id", "doctor_id"))
    today = rows.filter(F.col("date") == F.lit(as_of).cast("date"))
    out = fan_out_admins(admins, rows).unionByName(today.join(docs, "doctor_id"))
    return out.select("user_id", "registration_id", "patient_id", "patient_name", "date", "time_slot",
                      "visit_status")


def patient_history(db: ClinicTables) -> DataFrame:
    """For each account linked to an existing patient, that patient's live visits, newest first."""
    acc = db.sys_user.filter(F.col("patient_id").isNotNull()).select(F.col("id").alias("user_id"),
                                                                     "patient_id")
    p = db.patient.select("patient_id", F.col("name").alias("patient_name"))
    s = db.schedule.select("schedule_id", "doctor_id", "date", "time_slot")
    d = db.doctor.select("doctor_id", F.col("name").alias("doctor_name"), "department")
    visits = (db.registration.filter(_live()).join(s, "schedule_id", "left").join(d, "doctor_id", "left"))
    rows = acc.join(p, "patient_id").join(visits, "patient_id")
    rows = rows.select("user_id", "registration_id", "patient_name", "reg_time", "visit_status", "date",
                       "time_slot", "department", "doctor_name")
    return _newest_first(rows)


# actions that need no target, and the target column each other action names
TARGETS = {
    "book": "schedule_id",
    "cancel": "registration_id", "save": "registration_id", "consult": "registration_id",
    "view_record": "registration_id", "view_history": "registration_id",
    "view_confirmation": "registration_id", "invoice": "registration_id",
    "pay": "payment_id", "view_payment": "payment_id",
}


def _targets(db: ClinicTables) -> DataFrame:
    """Everything that a request can name, by kind and id, with the patient and the doctor's account of its visit."""
    doctors = db.schedule.join(db.doctor.select("doctor_id", F.col("user_id").alias("_visit_doctor")), "doctor_id", "left")
    visits = db.registration.select("registration_id", F.col("patient_id").alias("_visit_patient"), "schedule_id")
    kinds = {
        "registration_id": visits.join(doctors.select("schedule_id", "_visit_doctor"), "schedule_id", "left"),
        "payment_id": db.payment.select("payment_id", "registration_id").join(visits, "registration_id", "left"),
        "schedule_id": db.schedule.select("schedule_id"),
    }
    none = F.lit(None).cast("long")
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(key[:1]).alias("_kind"), F.col(key).alias("_target"), F.lit(True).alias("_found"), *[
            (F.col(c) if c in rows.columns else none).alias(c) for c in ("_visit_patient", "_visit_doctor")])
        for key, rows in kinds.items()])


def authorize(db: ClinicTables, req: DataFrame) -> DataFrame:
    """Allowed or denied for every (user_id, action, target) request.

    Denied when the account is NULL or unknown or a named target is missing.
    'Own' for a patient means the account's patient_id equals the visit's; for a
    doctor that the session's doctor has doctor.user_id = the account. NULL
    never matches NULL. An account without a role has none of the three roles.
    Any account with a patient on file may book.
    """
    acc = db.sys_user.select(
        F.col("id").alias("user_id"),
        F.coalesce("role", F.lit("")).alias("_role"),
        F.col("patient_id").alias("_acc_patient"),
    ).join(db.patient.select(F.col("patient_id").alias("_acc_patient"), F.lit(True).alias("_patient_found")),
           "_acc_patient", "left")
    a = F.col("action")
    # an action has one target at most, so one join finds the targets of all kinds
    kind, target = F.lit(None).cast("string"), F.lit(None).cast("long")
    for action, column in TARGETS.items():
        kind, target = F.when(a == action, column[:1]).otherwise(kind), F.when(a == action, F.col(column)).otherwise(target)
    r = req.select("request_id", "user_id", "action", target.alias("_target"), kind.alias("_kind")).select(
        "request_id", "user_id", "action", F.coalesce("_target", "request_id").alias("_target"),
        F.when(F.col("_target").isNotNull(), F.col("_kind")).otherwise("").alias("_kind"))
    r = join_known(r.join(_targets(db), ["_kind", "_target"], "left"), acc, "user_id", "request_id")

    role = F.col("_role")
    is_admin, is_doctor, is_patient = (role == codes.ROLE_ADMIN), (role == codes.ROLE_DOCTOR), \
        (role == codes.ROLE_PATIENT)
    own_patient = F.col("_acc_patient").isNotNull() & (F.col("_acc_patient") == F.col("_visit_patient"))
    own_doctor = F.col("_visit_doctor").isNotNull() & (F.col("_visit_doctor") == F.col("user_id"))
    known = F.col("_role").isNotNull()
    target_ok = F.col("_found").isNotNull() | a.isin("maintain", "view_calendar")
    rule = (
        F.when(a == "view_record", is_admin | (is_patient & own_patient))
        .when(a == "view_history", is_patient & own_patient)
        .when(a == "view_confirmation", own_patient)
        .when(a == "book", F.col("_patient_found").isNotNull())
        .when(a.isin("cancel", "invoice"), ~is_patient | own_patient)
        .when(a.isin("consult", "save"), is_doctor & own_doctor)
        .when(a.isin("pay", "view_payment"), is_patient & own_patient)
        .when(a == "maintain", is_admin)
        .when(a == "view_calendar", F.lit(True))
        .otherwise(F.lit(False))
    )
    allowed = F.coalesce(F.col("user_id").isNotNull() & known & target_ok & rule, F.lit(False))
    return r.select("request_id", "user_id", "action", allowed.alias("allowed"))
