"""Operational reports over the clinic tables: revenue, fill, demand, workload, log health.

All are group-bys with partial (map-side) aggregation; child tables are
reduced to one row per parent before any join, so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.operators.visits import payment_sums
from clinicspark.sources.tables import ClinicTables


def _live(col: str = "visit_status"):
    return F.col(col).isNotNull() & (F.col(col) != codes.CANCELLED)


def department_daily_revenue(db: ClinicTables) -> DataFrame:
    """Charges per (department, session date, fee type, payment status)."""
    r = db.registration.select("registration_id", "schedule_id")
    s = db.schedule.select("schedule_id", "doctor_id", "date")
    d = db.doctor.select("doctor_id", "department")
    p = db.payment.join(r, "registration_id").join(s, "schedule_id").join(d, "doctor_id")
    return p.groupBy("department", "date", "fee_type", "pay_status").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("insurance_amount").alias("insurance_amount"),
        F.sum("self_pay_amount").alias("self_pay_amount"),
    ).withColumn("total_amount", F.col("insurance_amount") + F.col("self_pay_amount"))


def session_fill_reconciliation(db: ClinicTables) -> DataFrame:
    """Stored remaining slots against what each session's live bookings imply."""
    live = (db.registration.filter(_live()).groupBy("schedule_id")
            .agg(F.count(F.lit(1)).alias("live_bookings")))
    s = db.schedule.select("schedule_id", "total_slots", "remain_slots").join(live, "schedule_id", "left")
    booked = F.coalesce(F.col("live_bookings"), F.lit(0))
    expected = F.col("total_slots") - booked
    return s.select(
        "schedule_id", "total_slots", "remain_slots", booked.cast("long").alias("live_bookings"),
        expected.cast("long").alias("expected_remain"),
        F.coalesce(F.col("remain_slots") != expected, F.lit(True)).alias("mismatch"),
        F.coalesce(F.col("remain_slots") > F.col("total_slots"), F.lit(False)).alias("over_total"),
    )


def drug_demand_vs_stock(db: ClinicTables) -> DataFrame:
    """Per drug: prescription lines, units prescribed and current stock."""
    m = db.medication_detail.groupBy("drug_id").agg(F.count(F.lit(1)).alias("lines"),
                                                    F.sum("quantity").alias("units"))
    return db.drug.select("drug_id", "name", "stock").join(m, "drug_id", "left").select(
        "drug_id", "name", "stock", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"))


def patient_balance_exposure(db: ClinicTables) -> DataFrame:
    """Per patient with open charges: insured amount still owed against the balance."""
    r = db.registration.filter(F.col("patient_id").isNotNull()).select("registration_id", "patient_id")
    open_ = db.payment.filter(F.col("pay_status").isin(codes.PENDING, codes.UNPAID)).join(r, "registration_id")
    g = open_.groupBy("patient_id").agg(F.count(F.lit(1)).alias("open_charges"),
                                        F.sum("insurance_amount").alias("open_insurance"))
    p = db.patient.select("patient_id", F.col("insurance_balance").alias("balance"))
    out = g.join(p, "patient_id")
    return out.select("patient_id", "open_charges", "open_insurance", "balance",
                      F.when(F.col("balance").isNotNull(),
                             F.greatest(F.lit(0.0), F.col("open_insurance") - F.col("balance")))
                      .alias("shortfall"))


def doctor_workload(db: ClinicTables) -> DataFrame:
    """Per doctor: sessions held, visits by status and medical records written."""
    sessions = db.schedule.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("sessions"))
    rec = db.medical_record.select("registration_id").distinct().withColumn("_rec", F.lit(1))
    st = F.col("visit_status")
    visits = (db.registration.join(db.schedule.select("schedule_id", "doctor_id"), "schedule_id")
              .join(rec, "registration_id", "left")
              .groupBy("doctor_id").agg(
                  F.sum(F.when(st == codes.WAITING, 1).otherwise(0)).alias("waiting"),
                  F.sum(F.when(st == codes.VISITED, 1).otherwise(0)).alias("visited"),
                  F.sum(F.when(st == codes.CANCELLED, 1).otherwise(0)).alias("cancelled"),
                  F.sum(F.when(st.isNull() | ~st.isin(codes.WAITING, codes.VISITED, codes.CANCELLED), 1)
                        .otherwise(0)).alias("other_status"),
                  F.sum(F.coalesce("_rec", F.lit(0))).alias("records")))
    out = db.doctor.select("doctor_id").join(sessions, "doctor_id", "left").join(visits, "doctor_id", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select("doctor_id", z("sessions"), z("waiting"), z("visited"), z("cancelled"),
                      z("other_status"), z("records"))


def booking_demand_by_session(db: ClinicTables) -> DataFrame:
    """Per requested session: booking requests, distinct accounts and the rush's first and last request."""
    book = db.requests("book").filter(F.col("schedule_id").isNotNull())
    return book.groupBy("schedule_id").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("user_id").alias("accounts"),
        F.min("request_time").alias("first_request"), F.max("request_time").alias("last_request"))


def request_log_lag(db: ClinicTables) -> DataFrame:
    """Per action: rows, distinct requests, repeats, and how late requests reached the log."""
    log = db.request_log
    rows = log.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
    lag = (F.unix_micros(F.col("logged_at").cast("timestamp"))
           - F.unix_micros(F.col("request_time").cast("timestamp"))) / F.lit(1e6)
    reqs = db.requests().withColumn("_lag", lag).groupBy("action").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("_lag") > 3600, 1).otherwise(0)).cast("long").alias("late_requests"),
        F.max("_lag").alias("max_lag_seconds"))
    return rows.join(reqs, "action").select(
        "action", "rows", "requests", (F.col("rows") - F.col("requests")).alias("repeated"), "late_requests",
        "max_lag_seconds")


def _live_visits_with_department(db: ClinicTables) -> DataFrame:
    s = db.schedule.select("schedule_id", "doctor_id", "date")
    d = db.doctor.select("doctor_id", "department")
    return db.registration.join(s, "schedule_id").join(d, "doctor_id")


def approx_distinct_patients_by_department(db: ClinicTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients with live visits per department and month.

    HyperLogLog++ sketches (``approx_count_distinct``) merge across partitions
    in fixed memory; at a relative standard deviation of 1% the estimate stays
    well inside 5%, and small groups fall in the sketch's linear-counting
    range, where the error is a fraction of one patient.
    """
    v = (_live_visits_with_department(db).filter(F.col("patient_id").isNotNull() & _live())
         .withColumn("month", F.trunc("date", "month")))
    return v.groupBy("department", "month").agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_estimate"))


def visit_charges(db: ClinicTables) -> DataFrame:
    """Each visit whose session and doctor exist, with its department and total charge."""
    sums = payment_sums(db)
    v = _live_visits_with_department(db).select("registration_id", "department") \
        .join(sums, "registration_id", "left")
    return v.select("registration_id", "department",
                    (F.coalesce("total_insurance", F.lit(0.0)) + F.coalesce("total_self_pay", F.lit(0.0)))
                    .alias("charge"))


def approx_fee_quantiles_by_department(db: ClinicTables, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of visit charges per department.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose rank
    error is at most n / accuracy, far inside 1% of n at the default.
    """
    v = visit_charges(db)
    return v.groupBy("department").agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile_approx("charge", 0.5, accuracy).alias("p50"),
        F.percentile_approx("charge", 0.9, accuracy).alias("p90"))


def bill_reconciliation(db: ClinicTables) -> DataFrame:
    """Per visit and fee type: what was due at current prices, what was billed, and how they compare.

    A null price or fee leaves the amount due unknown. Drug lines count their quantity, examinations are one unit,
    those with result '无' were not performed, and cancelled visits owe no registration fee.
    """
    live = db.registration.where(F.col("visit_status").isNotNull() & (F.col("visit_status") != codes.CANCELLED))
    fees = live.join(db.schedule, "schedule_id").select("registration_id", F.lit(codes.FEE_REGISTRATION).alias("fee_type"), F.col("reg_fee").alias("cost"))
    drugs = db.medication_detail.join(db.drug, "drug_id").select(
        "registration_id", F.lit(codes.FEE_DRUG).alias("fee_type"), (F.col("price") * F.col("quantity")).alias("cost"))
    done = db.check_detail.where(~F.col("result").eqNullSafe(codes.NONE_RESULT))
    checks = done.join(db.check_item, "item_id").select("registration_id", F.lit(codes.FEE_CHECK).alias("fee_type"), F.col("price").alias("cost"))
    key = ["registration_id", "fee_type"]
    due = fees.unionByName(drugs).unionByName(checks).where("registration_id is not null").groupBy(*key).agg(
        F.when(F.count("cost") == F.count(F.lit(1)), F.sum("cost")).alias("due"), F.lit(True).alias("_charged"))
    kinds = [codes.FEE_REGISTRATION, codes.FEE_DRUG, codes.FEE_CHECK]
    billed = db.payment.where(F.col("registration_id").isNotNull() & F.col("fee_type").isin(*kinds)).groupBy(*key).agg(
        F.sum(F.col("insurance_amount") + F.col("self_pay_amount")).alias("billed"), F.count(F.lit(1)).alias("payments"))
    both = due.join(billed, key, "full").select(
        *key, F.when(F.col("_charged"), F.col("due")).otherwise(0.0).alias("due"),
        F.coalesce("billed", F.lit(0.0)).alias("billed"), F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"))
    finding = (F.when(F.col("due").isNull(), "UNPRICED").when(F.abs(F.col("due") - F.col("billed")) < 0.005, "MATCH")
               .when(F.col("payments") == 0, "UNBILLED").when(F.col("billed") < F.col("due"), "UNDERBILLED")
               .otherwise("OVERBILLED"))
    return both.withColumn("finding", finding)


def weekly_diagnoses(db: ClinicTables) -> DataFrame:
    """Per week, department and diagnosis: the visits whose record names it, and their patients.

    A record may name several diagnoses, parted by either semicolon. Records of visits whose department isn't known
    count under '-'.
    """
    def stripped(column) -> Column:
        return F.regexp_replace(column, r"^[\s\u3000]+|[\s\u3000]+$", "")

    named = db.medical_record.select(
        "registration_id", F.date_trunc("week", "visit_time").cast("date").alias("week"),
        F.explode(F.array_distinct(F.transform(F.split("diagnosis", "[；;]"), stripped))).alias("diagnosis")).where("diagnosis != ''")
    visits = (db.registration.select("registration_id", "patient_id", "schedule_id")
              .join(db.schedule.select("schedule_id", "doctor_id"), "schedule_id", "left")
              .join(db.doctor.select("doctor_id", stripped(F.col("department")).alias("department")), "doctor_id", "left"))
    return (named.join(visits, "registration_id", "left")
            .withColumn("department", F.when(F.col("department") != "", F.col("department")).otherwise("-"))
            .groupBy("week", "department", "diagnosis")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("patients")))
