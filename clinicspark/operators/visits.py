"""Visit records: headers, totals, lines and nested per-visit records.

The clinic's stored procedure returned four result sets for one visit; here
each is computed for every visit at once. Child tables are aggregated per
registration *before* joining, so the join side is one row per visit and the
aggregation runs partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.functions.labels import date_text, weekday_label
from clinicspark.sources.tables import RECORD_FIELDS, ClinicTables


def visit_header(db: ClinicTables) -> DataFrame:
    """Header of every visit whose patient, session and doctor all exist.

    registration ⋈ patient ⋈ schedule ⋈ doctor, inner joins, values as stored.
    """
    r, p, s, d = db.registration, db.patient, db.schedule, db.doctor
    return (
        r.join(p, "patient_id")
        .join(s.select("schedule_id", "doctor_id"), "schedule_id")
        .join(d.select("doctor_id", F.col("name").alias("doctor_name"), "department"), "doctor_id")
        .select(
            "registration_id", "patient_id", F.col("name").alias("patient_name"), "gender",
            "birth_date", "id_card", "contact", "reg_time", "doctor_name", "department",
            "visit_status",
        )
    )


def payment_sums(db: ClinicTables) -> DataFrame:
    """Insured and self-paid sums per registration over payments of any status."""
    return db.payment.groupBy("registration_id").agg(
        F.sum("insurance_amount").alias("total_insurance"),
        F.sum("self_pay_amount").alias("total_self_pay"),
    )


def _with_totals(visits: DataFrame, db: ClinicTables) -> DataFrame:
    joined = visits.join(payment_sums(db), "registration_id", "left")
    ins = F.coalesce(F.col("total_insurance"), F.lit(0.0))
    own = F.coalesce(F.col("total_self_pay"), F.lit(0.0))
    return (joined.withColumn("total_insurance", ins).withColumn("total_self_pay", own)
            .withColumn("total_fee", F.col("total_insurance") + F.col("total_self_pay")))


def visit_totals(db: ClinicTables) -> DataFrame:
    """total_insurance, total_self_pay and total_fee of every registration; 0 without payments."""
    return _with_totals(db.registration.select("registration_id"), db)


def visit_bill_report(db: ClinicTables) -> DataFrame:
    """The visit header with the totals of all the visit's payments."""
    return _with_totals(visit_header(db), db)


def medication_lines(db: ClinicTables) -> DataFrame:
    """Prescription lines with the drug's current name, price, subtotal and rate."""
    drug = db.drug.select("drug_id", F.col("name").alias("drug_name"), "specification", "price",
                          "insurance_rate")
    return db.medication_detail.join(drug, "drug_id").select(
        "detail_id", "registration_id", "drug_name", "specification", "price", "quantity",
        (F.col("price") * F.col("quantity")).alias("subtotal"), "insurance_rate",
    )


def check_lines(db: ClinicTables) -> DataFrame:
    """Examination lines with the item's current name, price, subtotal and rate."""
    item = db.check_item.select("item_id", F.col("name").alias("item_name"), "price", "insurance_rate")
    return db.check_detail.join(item, "item_id").select(
        "check_id", "registration_id", "item_name", "price", "quantity",
        (F.col("price") * F.col("quantity")).alias("subtotal"), "insurance_rate",
    )


def visit_record(db: ClinicTables) -> DataFrame:
    """One nested record per visit: medical record fields and sorted child lists.

    Each child table is grouped per registration first (arrays sorted by the
    child key, which leads each struct) and then left-joined, so a visit's
    lists are built where its children are, never on the driver.
    """
    drug = db.drug.select("drug_id", F.col("name").alias("_dn"), "specification", "usage", "frequency",
                          F.lit(True).alias("_found"))
    meds = (
        db.medication_detail.where("registration_id is not null").join(drug, "drug_id", "left")
        .groupBy("registration_id")
        .agg(F.array_sort(F.collect_list(F.struct(
            "detail_id",
            F.when(F.col("_found"), F.col("_dn")).otherwise(F.lit(codes.MISSING_DRUG)).alias("drug_name"),
            "specification", "quantity", "usage", "frequency",
        ))).alias("medications"))
    )
    item = db.check_item.select("item_id", F.col("name").alias("item_name"))
    result_label = F.when(F.col("result").isNull() | (F.col("result") == ""), F.lit(codes.UNFINISHED)) \
        .otherwise(F.col("result"))
    checks = (
        db.check_detail.where("registration_id is not null").join(item, "item_id", "left")
        .groupBy("registration_id")
        .agg(F.array_sort(F.collect_list(F.struct("check_id", "item_name",
                                                  result_label.alias("result_label")))).alias("checks"))
    )
    pays = db.payment.where("registration_id is not null").groupBy("registration_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "payment_id", "fee_type", "insurance_amount", "self_pay_amount", "pay_status", "pay_time",
        ))).alias("payments")
    )
    rec = db.medical_record.select("registration_id", "visit_time", *RECORD_FIELDS)
    out = (
        db.registration.select("registration_id")
        .join(rec, "registration_id", "left")
        .join(meds, "registration_id", "left")
        .join(checks, "registration_id", "left")
        .join(pays, "registration_id", "left")
    )
    empty = F.array()
    return out.select(
        "registration_id", "visit_time", *RECORD_FIELDS,
        F.coalesce("medications", empty.cast(meds.schema["medications"].dataType)).alias("medications"),
        F.coalesce("checks", empty.cast(checks.schema["checks"].dataType)).alias("checks"),
        F.coalesce("payments", empty.cast(pays.schema["payments"].dataType)).alias("payments"),
    )


def booking_summary(db: ClinicTables) -> DataFrame:
    """Confirmation summary of every booking with fallback labels for missing parents."""
    p = db.patient.select("patient_id", F.col("name").alias("patient_name"))
    s = db.schedule.select("schedule_id", "doctor_id", "date", "time_slot", "room_address", "reg_fee")
    d = db.doctor.select("doctor_id", F.col("name").alias("doctor_name"), "department")
    v = (db.registration.join(p, "patient_id", "left").join(s, "schedule_id", "left")
         .join(d, "doctor_id", "left"))
    return v.select(
        "registration_id", "patient_name",
        F.coalesce("doctor_name", F.lit(codes.UNKNOWN_DOCTOR)).alias("doctor_name"),
        F.coalesce("department", F.lit(codes.NO_DEPARTMENT)).alias("department"),
        F.coalesce(date_text(F.col("date")), F.lit(codes.UNKNOWN_DATE)).alias("session_date"),
        weekday_label(F.col("date")).alias("weekday"),
        F.coalesce("time_slot", F.lit(codes.UNKNOWN_SLOT)).alias("time_slot"),
        "room_address", "reg_fee", "visit_status",
    )


def missing_records(db: ClinicTables) -> DataFrame:
    """Visited registrations without a medical record, with their department."""
    visited = db.registration.filter(F.col("visit_status") == codes.VISITED)
    missing = visited.join(db.medical_record.select("registration_id"), "registration_id", "left_anti")
    s = db.schedule.select("schedule_id", "doctor_id")
    d = db.doctor.select("doctor_id", "department")
    return (missing.join(s, "schedule_id", "left").join(d, "doctor_id", "left")
            .select("registration_id", "patient_id", "schedule_id", "department"))


def lookup(keys: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Fetch rows by key; ``found`` is false for keys the table lacks."""
    marked = table.withColumn("found", F.lit(True))
    return keys.join(marked, key, "left").withColumn("found", F.coalesce("found", F.lit(False)))


def lookup_registrations(db: ClinicTables) -> DataFrame:
    """The registration named by each distinct request target, or found = false."""
    keys = (db.request_log.select("registration_id").filter(F.col("registration_id").isNotNull())
            .distinct())
    reg = db.registration.select("registration_id", "patient_id", "schedule_id", "reg_time", "visit_status")
    return lookup(keys, reg, "registration_id").select(
        "registration_id", "found", "patient_id", "schedule_id", "reg_time", "visit_status")
