"""Settling charges and cancelling visits, applied in request order.

Settlement debits the insured part of a charge from the patient's insurance
balance. A rejected request uses nothing, so a later, smaller one may pass;
``folds`` decides this with a patient's requests spread over many tasks.
Money is compared in whole millionths: sums of doubles would depend on the
order in which they are added, and an exact fit could fail.

Cancellation has a closed form: per registration only the first authorized
request can succeed, because a successful one makes the visit no longer
waiting and a past-date rejection stays past-date for later requests.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.operators.applied import Applied
from clinicspark.operators.folds import consume_in_order
from clinicspark.session import cut_lineage, reuse
from clinicspark.sources.tables import ClinicTables

UNITS = 1_000_000
ORDER = ["request_time", "request_id"]


def settlement_context(db: ClinicTables, req: DataFrame) -> DataFrame:
    """Each payment request with its charge, visit, patient and balance, and the outcome that stored rows alone give it."""
    pay = db.payment.select("payment_id", "registration_id", "insurance_amount",
                            F.col("pay_status").alias("_stored_status"))
    reg = db.registration.select("registration_id", F.col("patient_id").alias("_reg_patient"),
                                 F.lit(True).alias("_reg_found"))
    acc = db.sys_user.select(F.col("id").alias("user_id"), F.col("role").alias("_role"),
                             F.col("patient_id").alias("_acc_patient"))
    pat = db.patient.select(F.col("patient_id").alias("_reg_patient"), F.col("insurance_balance").alias("_b0"),
                            F.lit(True).alias("_pat_found"))
    r = (req.select("request_id", "request_time", "user_id", "payment_id")
         .join(pay, "payment_id", "left").join(reg, "registration_id", "left")
         .join(acc, "user_id", "left").join(pat, "_reg_patient", "left"))
    forbidden = (F.col("_role").isNull() | (F.col("_role") != codes.ROLE_PATIENT)
                 | F.col("_acc_patient").isNull() | (F.col("_acc_patient") != F.col("_reg_patient")))
    static = (F.when(F.col("registration_id").isNull() | F.col("_reg_found").isNull(), "NOT_FOUND")
              .when(F.coalesce(forbidden, F.lit(True)), "FORBIDDEN")
              .when(F.col("_stored_status") == codes.PAID, "ALREADY_PAID")
              .when(F.col("_b0").isNull(), "BAD_DATA"))
    resolved = F.col("_pat_found").isNotNull() & ~F.coalesce(F.col("_static").isin("NOT_FOUND", "FORBIDDEN"),
                                                              F.lit(False))
    return (r.withColumn("_static", static)
            .withColumn("patient_id", F.when(resolved, F.col("_reg_patient")))
            .withColumn("_amt", F.col("insurance_amount")))


def units(amount: str) -> Column:
    """An amount of money in whole millionths; NULL counts as 0."""
    return F.coalesce(F.round(F.col(amount) * UNITS), F.lit(0)).cast("long")


def _settle_patient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Requests of whole patients one after the other, remembering only the patient at hand and the charges paid."""
    patient, balance, paid = None, 0, set()
    for rows in batches:
        found = []
        for r in rows.itertuples(index=False):
            if r.patient_id != patient:
                patient, balance, paid = r.patient_id, r.balance, set()
            outcome = r.fixed
            if outcome is None:
                outcome = "ALREADY_PAID" if r.payment_id in paid else "LOW_BALANCE" if balance < r.amount else "ACCEPTED"
            if outcome == "ACCEPTED":
                balance -= r.amount
                paid.add(r.payment_id)
            found.append((r.request_id, outcome, balance))
        yield pd.DataFrame(found, columns=["request_id", "outcome", "after"])


def _settle(live: DataFrame, ranges: int | None) -> DataFrame:
    """``request_id``, ``outcome`` and balance ``after`` of requests by patients with a balance.

    Balances only fall, so a charge that was refused once is refused again, and one request for each charge decides.
    A charge below zero would raise a balance; patients with such charges are walked request by request.
    """
    live = reuse(live.select("request_id", "request_time", "patient_id", "payment_id", F.col("_static").alias("fixed"),
                             units("_amt").alias("amount"), units("_b0").alias("balance")))
    credited = live.where("amount < 0").select("patient_id").distinct()
    walked = live.join(credited, "patient_id", "left_semi").repartition("patient_id").sortWithinPartitions(
        "patient_id", *ORDER).mapInPandas(_settle_patient, "request_id long, outcome string, after long")
    rest = live.join(credited, "patient_id", "left_anti")
    first = rest.where("fixed is null").groupBy("payment_id").agg(F.min(F.struct(*ORDER)).alias("_first"))
    asks = F.col("fixed").isNull() & (F.struct(*ORDER) == F.col("_first"))
    judged = consume_in_order(rest.join(first, "payment_id", "left").withColumn("_asks", F.when(asks, F.col("amount"))),
                              "patient_id", ORDER, "_asks", "balance", ranges)
    granted = judged.where("granted").select("payment_id", F.lit(True).alias("_paid"))
    again = F.when(F.col("_paid"), "ALREADY_PAID").otherwise("LOW_BALANCE")
    outcome = F.coalesce("fixed", F.when(F.col("granted"), "ACCEPTED").otherwise(again))
    found = cut_lineage(judged.join(granted, "payment_id", "left").select("request_id", outcome.alias("outcome"), "after")
                        .unionByName(walked))
    live.unpersist()
    return found


def settle_payments(db: ClinicTables, req: DataFrame | None = None, ranges: int | None = None) -> Applied:
    """Apply payment requests in (request_time, request_id) order.

    Outcomes, first that applies: NOT_FOUND (no payment or registration),
    FORBIDDEN (not a patient account of that visit's patient), ALREADY_PAID
    (stored or paid earlier in the batch), BAD_DATA (NULL balance),
    LOW_BALANCE (balance below the insured part), ACCEPTED (balance debited by
    the insured part; the charge becomes PAID by insurance at request_time).
    Self-pay parts are never debited. ``ranges`` is the number of tasks that share the requests (Spark's choice if not
    given).
    """
    ctx = reuse(settlement_context(db, db.requests("pay") if req is None else req))
    # requests for charges stored as paid take part too: they are told the balance at their time
    decided = _settle(ctx.where("patient_id is not null and _b0 is not null"), ranges)
    out = cut_lineage(ctx.join(decided, "request_id", "left").select(
        "request_id", F.coalesce("outcome", "_static").alias("outcome"), "payment_id", "patient_id",
        (F.col("after") / UNITS).alias("balance_after"), "request_time", "_amt"))
    ctx.unpersist()
    return Applied(out.drop("request_time", "_amt"), settlement_tables(db, out))


def settlement_tables(db: ClinicTables, out: DataFrame) -> dict[str, DataFrame]:
    """Patients and charges after the accepted payments of ``out``."""
    acc = out.filter(F.col("outcome") == "ACCEPTED")
    debit = acc.groupBy("patient_id").agg(F.sum(units("_amt")).alias("_debit"))
    patient = db.patient.join(debit, "patient_id", "left").withColumn("insurance_balance", F.when(
        F.col("_debit").isNull(), F.col("insurance_balance")).otherwise(
        (units("insurance_balance") - F.col("_debit")) / UNITS)).drop("_debit")
    paid = acc.select("payment_id", F.col("request_time").alias("_paid_at"))
    payment = db.payment.join(paid, "payment_id", "left").select(
        "payment_id", "registration_id", "fee_type", "insurance_amount", "self_pay_amount",
        F.when(F.col("_paid_at").isNotNull(), F.lit(codes.METHOD_INSURANCE)).otherwise(F.col("pay_method"))
        .alias("pay_method"),
        F.coalesce("_paid_at", "pay_time").alias("pay_time"),
        F.when(F.col("_paid_at").isNotNull(), F.lit(codes.PAID)).otherwise(F.col("pay_status")).alias("pay_status"))
    return {"patient": patient, "payment": payment}


def cancel_registrations(db: ClinicTables, req: DataFrame | None = None) -> Applied:
    """Apply cancellation requests in (request_time, request_id) order.

    Outcomes, first that applies: NOT_FOUND (no registration, or NULL or
    unknown account), FORBIDDEN (a patient account cancelling another
    patient's visit), NOT_WAITING, BAD_DATA (no session), PAST_DATE (session before
    the request's date; one without a date never is), ACCEPTED: the visit is cancelled, the slot
    returned (no cap; unknown slots stay unknown), and its lowest PAID registration charge deleted with
    the insured part refunded to an existing patient.
    """
    return _cancel_effects(db, decide_cancellations(db, db.requests("cancel") if req is None else req))


def decide_cancellations(db: ClinicTables, req: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Outcome of every cancellation request, with its visit's patient and session.

    ``saved`` (registration_id, visited_at) marks visits saved in the same run by the (request_time, request_id) of
    their first save: a later cancellation finds the visit no longer waiting.
    """
    reg = db.registration.select("registration_id", F.col("patient_id").alias("_reg_patient"), "schedule_id",
                                 "visit_status", F.lit(True).alias("_reg_found"))
    acc = db.sys_user.select(F.col("id").alias("user_id"), F.col("role").alias("_role"),
                             F.col("patient_id").alias("_acc_patient"), F.lit(True).alias("_acc_found"))
    sch = db.schedule.select("schedule_id", F.col("date").alias("_date"), F.lit(True).alias("_sch_found"))
    r = (req.select("request_id", "request_time", "user_id", "registration_id")
         .join(reg, "registration_id", "left").join(acc, "user_id", "left").join(sch, "schedule_id", "left"))
    if saved is not None:
        late = F.col("visited_at") < F.struct("request_time", "request_id")
        r = r.join(saved, "registration_id", "left").withColumn(
            "visit_status", F.when(late, F.lit(codes.VISITED)).otherwise(F.col("visit_status"))).drop("visited_at")
    not_found = F.col("_reg_found").isNull() | F.col("_acc_found").isNull()
    forbidden = (F.col("_role") == codes.ROLE_PATIENT) & (
        F.col("_acc_patient").isNull() | ~F.coalesce(F.col("_acc_patient") == F.col("_reg_patient"), F.lit(False)))
    gate = F.when(not_found, "NOT_FOUND").when(F.coalesce(forbidden, F.lit(False)), "FORBIDDEN")
    own = (F.when(F.coalesce(F.col("visit_status"), F.lit("")) != codes.WAITING, "NOT_WAITING")
           .when(F.col("_sch_found").isNull(), "BAD_DATA")
           .when(F.col("_date") < F.to_date("request_time"), "PAST_DATE")
           .otherwise("ACCEPTED"))
    r = r.withColumn("_gate", gate).withColumn("_own", own)
    order = [F.col("request_time"), F.col("request_id")]
    w = Window.partitionBy("registration_id").orderBy(*order)
    passed = r.filter(F.col("_gate").isNull())
    passed = passed.withColumn("_first_own", F.first("_own").over(w.rowsBetween(Window.unboundedPreceding,
                                                                                 Window.unboundedFollowing)))
    passed = passed.withColumn("_n", F.row_number().over(w))
    outcome = (F.when(F.col("_n") == 1, F.col("_own"))
               .when(F.col("_first_own") == "ACCEPTED", "NOT_WAITING")
               .otherwise(F.col("_own")))
    decided = passed.select("request_id", outcome.alias("outcome"))
    return cut_lineage(r.join(decided, "request_id", "left").withColumn("outcome", F.coalesce("_gate", "outcome")))


def _cancel_effects(db: ClinicTables, r: DataFrame) -> Applied:
    acc = r.filter(F.col("outcome") == "ACCEPTED")
    fee = (db.payment.filter((F.col("fee_type") == codes.FEE_REGISTRATION) & (F.col("pay_status") == codes.PAID))
           .groupBy("registration_id").agg(F.min_by("payment_id", "payment_id").alias("_pay_id"),
                                           F.min_by("insurance_amount", "payment_id").alias("_refund")))
    pats = db.patient.select(F.col("patient_id").alias("_reg_patient"), F.lit(True).alias("_pat_found"))
    acc = acc.join(fee, "registration_id", "left").join(pats, "_reg_patient", "left")
    refund = F.when(F.col("_pat_found").isNotNull(), F.coalesce(F.col("_refund"), F.lit(0.0))).otherwise(F.lit(0.0))
    acc = acc.withColumn("refund", refund)
    outcomes = r.join(acc.select("request_id", "refund"), "request_id", "left").select(
        "request_id", "outcome", "registration_id",
        F.when(F.col("outcome") == "ACCEPTED", F.coalesce(F.col("refund"), F.lit(0.0))).alias("refund"))
    return Applied(outcomes, cancellation_tables(db, acc))


def cancellation_tables(db: ClinicTables, acc: DataFrame) -> dict[str, DataFrame]:
    """Visits, sessions, charges and patients after accepted cancellations with their refund and deleted charge."""
    cancelled = acc.select("registration_id").withColumn("_cancel", F.lit(True))
    registration = db.registration.join(cancelled, "registration_id", "left").withColumn(
        "visit_status", F.when(F.col("_cancel"), F.lit(codes.CANCELLED)).otherwise(F.col("visit_status"))
    ).drop("_cancel")
    back = acc.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("_back"))
    schedule = db.schedule.join(back, "schedule_id", "left").withColumn(
        "remain_slots", (F.col("remain_slots") + F.coalesce("_back", F.lit(0))).cast("int")).drop("_back")
    gone = acc.filter(F.col("_pay_id").isNotNull()).select(F.col("_pay_id").alias("payment_id"))
    payment = db.payment.join(gone, "payment_id", "left_anti")
    credit = (acc.filter(F.col("_reg_patient").isNotNull()).groupBy("_reg_patient")
              .agg(F.sum("refund").alias("_credit")).withColumnRenamed("_reg_patient", "patient_id"))
    patient = db.patient.join(credit, "patient_id", "left").withColumn(
        "insurance_balance", F.col("insurance_balance") + F.coalesce(F.col("_credit"), F.lit(0.0))).drop("_credit")
    return {"registration": registration, "schedule": schedule, "payment": payment, "patient": patient}
