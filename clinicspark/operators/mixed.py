"""A mixed log of bookings, saves, payments and cancellations, applied in one request order.

A logged request can only mean visits and charges that are stored: rows that a run creates get their keys at its
end, so nobody has seen them. Whatever the order of the log, the kinds then depend on each other one way only:

* saves need stock, which only saves use;
* cancellations need a visit's status, which saves and cancellations change;
* payments need balances and charges, which payments and cancellations change;
* bookings need free slots, live visits and balances, which all of them change.

So each kind is decided once, in this order, and every request sees the others' effects as of its own time: a slot
freed by a cancellation is there for later bookings only, and a refund funds later payments only.

Money is compared in whole millionths, so sums don't depend on the order in which tasks add them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.operators import booking, consultation, payments
from clinicspark.operators.applied import Applied
from clinicspark.operators.ordering import bucketed_rank, bucketed_running_sum
from clinicspark.operators.payments import ORDER, UNITS, units
from clinicspark.session import cut_lineage
from clinicspark.sources.tables import ClinicTables


def _walk_accounts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Payments and refunds of each account in order; only the account at hand is remembered, never its rows."""
    account, balance, paid, gone = None, 0, set(), set()
    for rows in batches:
        found = []
        for r in rows.itertuples(index=False):
            if r.account != account:
                account, balance, paid, gone = r.account, r.balance, set(), set()
            outcome, change, removed = r.fixed, 0, None
            if r.charges is not None:
                held = [c for c in r.charges if c["paid"] or c["payment_id"] in paid]
                if held:
                    first = min(held, key=lambda c: c["payment_id"])
                    removed, change = first["payment_id"], first["amount"]
                    gone.add(removed)
            elif r.payment_id in gone:
                outcome = "NOT_FOUND"
            elif outcome is None:
                if r.payment_id in paid:
                    outcome = "ALREADY_PAID"
                elif balance < r.amount:
                    outcome = "LOW_BALANCE"
                else:
                    outcome, change = "ACCEPTED", -r.amount
                    paid.add(r.payment_id)
            balance += change
            found.append((outcome, change, removed))
        named = pd.DataFrame(found, columns=["outcome", "change", "removed"], index=rows.index).astype({"removed": "Int64"})
        yield rows[["request_id", "request_time", "account", "payment_id"]].join(named)


def _settle(db: ClinicTables, cancelled: DataFrame) -> DataFrame:
    """Outcome of every payment request and effect of every accepted cancellation on balances and charges.

    ``change`` is what the patient's balance gains, in millionths; ``removed`` is the charge a cancellation deletes.
    ``account`` is the patient of every accepted payment.
    """
    pays = payments.settlement_context(db, db.requests("pay"))
    charge = F.struct("payment_id", units("insurance_amount").alias("amount"),
                      F.coalesce(F.col("pay_status") == codes.PAID, F.lit(False)).alias("paid"))
    charges = (db.payment.where(F.col("fee_type") == codes.FEE_REGISTRATION).join(
        cancelled.select("registration_id"), "registration_id", "left_semi")
        .groupBy("registration_id").agg(F.collect_list(charge).alias("charges")))
    balances = db.patient.select(F.col("patient_id").alias("_reg_patient"), F.col("insurance_balance").alias("_b0"))
    refunds = (cancelled.select(*ORDER, "registration_id", "_reg_patient").join(charges, "registration_id")
               .join(balances, "_reg_patient", "left"))
    # visits without a patient and requests without a visit have an account each, so that they don't meet in one task
    account = F.coalesce("_reg_patient", -1 - F.col("registration_id"), -1 - F.col("request_id")).alias("account")
    shared = [account, *ORDER, units("_b0").alias("balance")]
    rows = pays.select(
        *shared, F.coalesce("payment_id", F.lit(-1)).alias("payment_id"), units("insurance_amount").alias("amount"), F.col("_static").alias("fixed"),
        F.lit(None).cast(charges.schema["charges"].dataType).alias("charges")).unionByName(refunds.select(
            *shared, F.lit(-1).cast("long").alias("payment_id"), F.lit(0).cast("long").alias("amount"),
            F.lit(None).cast("string").alias("fixed"), "charges"))
    return cut_lineage(rows.repartition("account").sortWithinPartitions("account", *ORDER).mapInPandas(
        _walk_accounts, "request_id long, request_time timestamp_ntz, account long, payment_id long, outcome string, "
                        "change long, removed long"))


def _live_visits(db: ClinicTables, saved: DataFrame, cancelled: DataFrame) -> DataFrame:
    """When a patient holds a live stored visit of a session: always, until a cancellation, or from a save on."""
    live = F.coalesce(F.col("visit_status") != codes.CANCELLED, F.lit(False))
    left = cancelled.select("registration_id", F.struct(*ORDER).alias("_left"))
    return (db.registration.join(left, "registration_id", "left").join(saved, "registration_id", "left")
            .where("patient_id is not null and schedule_id is not null").groupBy("patient_id", "schedule_id")
            .agg(F.max(live & F.col("_left").isNull()).alias("_always"), F.max(F.when(live, F.col("_left"))).alias("_until"),
                 F.min("visited_at").alias("_from")))


def _walk_sessions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bookings that get a slot. A session's memory is the patients it accepted, at most its slots."""
    session, taken = None, set()
    for rows in batches:
        found = []
        for r in rows.itertuples(index=False):
            if r.schedule_id != session:
                session, taken = r.schedule_id, set()
            found.append(r.slots > len(taken) and r.patient_id not in taken)
            if found[-1]:
                taken.add(r.patient_id)
        yield rows.loc[found, ["schedule_id", *ORDER, "patient_id"]]


def _book(db: ClinicTables, live: DataFrame, changes: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Outcome of every booking, given what balances gained and which slots came back before it.

    Between two returned slots a session only fills up. So of each such stretch, only the first eligible request of
    as many patients as the session ever had slots can be accepted. Those few are walked in order, however large the
    rush; all other outcomes follow from running counts.
    """
    order = [F.col(c) for c in ORDER]
    at = F.struct(*ORDER)
    price = F.round(F.col("reg_fee") * codes.REGISTRATION_RATE * UNITS).cast("long")
    held = F.coalesce(F.col("_always") | (at < F.col("_until")), F.lit(False)) | F.coalesce(at > F.col("_from"), F.lit(False))
    # whole rows are shuffled for every running sum, so they have only what outcomes need
    asked = booking.booking_facts(db, db.requests("book")).join(live, ["patient_id", "schedule_id"], "left").select(
        *ORDER, "patient_id", "schedule_id", "reg_fee", "_static", (units("insurance_balance") - price).alias("_spare"),
        F.col("remain_slots").cast("long").alias("_slots"), held.alias("_live"), F.lit(True).alias("_asked"))
    moves = changes.select(*ORDER, "patient_id", "change")
    funded = bucketed_running_sum(asked.unionByName(moves, allowMissingColumns=True), ["patient_id"], order,
                                  F.coalesce("change", F.lit(0)), "_gained").where("_asked").withColumn(
        "_afford", F.coalesce(F.col("_spare") + F.col("_gained") >= 0, F.lit(False))).drop("change", "_spare", "_gained")
    back = cancelled.select(*ORDER, "schedule_id", F.lit(1).alias("_back"))
    counted = bucketed_running_sum(funded.unionByName(back, allowMissingColumns=True), ["schedule_id"], order,
                                   F.coalesce("_back", F.lit(0)), "_returned").where("_asked").drop("_back", "_asked")
    ready = counted.withColumn("_slots", F.coalesce(F.col("_slots") + F.col("_returned"), F.lit(0)))

    stretch = ["schedule_id", "_returned"]
    first = F.row_number().over(Window.partitionBy(*stretch, "patient_id").orderBy(*order))
    able = ready.where(F.col("_static").isNull() & F.col("_afford") & ~F.col("_live")).select(
        *ORDER, "patient_id", *stretch, "_slots").withColumn("_n", first).where("_n = 1").drop("_n")
    near = bucketed_rank(able, stretch, order, name="_place").where(
        F.col("_place") <= F.greatest(F.col("_slots"), F.col("_returned")))
    taken = cut_lineage(near.select("schedule_id", *ORDER, "patient_id", F.col("_slots").alias("slots"))
                        .repartition("schedule_id").sortWithinPartitions("schedule_id", *ORDER)
                        .mapInPandas(_walk_sessions, "schedule_id long, request_time timestamp_ntz, request_id long, patient_id long"))
    holders = taken.select("schedule_id", "patient_id", at.alias("_since"))
    # a slot that a request takes is gone for later requests only, so it comes after the request itself
    took = taken.select("schedule_id", *ORDER, F.lit(1).alias("_took"))
    filled = bucketed_running_sum(ready.drop("_returned").unionByName(took, allowMissingColumns=True), ["schedule_id"],
                                  [*order, F.col("_took")], F.coalesce("_took", F.lit(0)), "_gone").where("_took is null")
    again = F.col("_live") | F.coalesce(at > F.col("_since"), F.lit(False))
    outcome = (F.when(F.col("_static").isNotNull(), F.col("_static")).when(F.col("_slots") <= F.col("_gone"), "FULL")
               .when(again, "DUPLICATE").when(~F.col("_afford"), "LOW_BALANCE").otherwise("ACCEPTED"))
    return cut_lineage(filled.join(holders, ["schedule_id", "patient_id"], "left").select(
        *ORDER, "patient_id", "schedule_id", "reg_fee", outcome.alias("outcome")))


@dataclass
class Decided:
    """A decided mixed log: its saves, and the payments, cancellations and bookings that were accepted.

    ``paid`` has the patient and ``change`` of the balance in millionths, ``cancelled`` the refund likewise and the
    charge it deletes (``_pay_id``). ``bookings`` has all booking requests. ``outcomes`` is one row per request.
    """

    outcomes: DataFrame
    saves: consultation.Saves
    paid: DataFrame
    cancelled: DataFrame
    bookings: DataFrame


def decide_mixed_requests(db: ClinicTables) -> Decided:
    """Outcome of every booking, save, payment and cancellation, without building tables."""
    saves = consultation.decide_saves(db)
    saved = cut_lineage(saves.saved.groupBy("registration_id").agg(F.min(F.struct(*ORDER)).alias("visited_at")))
    asked = payments.decide_cancellations(db, db.requests("cancel"), saved)
    cancelled = asked.where("outcome = 'ACCEPTED'")
    settled = _settle(db, cancelled)

    paid = settled.where("outcome = 'ACCEPTED'").withColumnRenamed("account", "patient_id").withColumn(
        "_amt", -F.col("change") / UNITS)
    refunded = cut_lineage(cancelled.join(settled.select("request_id", "change", F.col("removed").alias("_pay_id")),
                                          "request_id", "left"))
    changes = paid.select(*ORDER, "patient_id", "change").unionByName(
        refunded.where("change <> 0").select(*ORDER, F.col("_reg_patient").alias("patient_id"), "change"))
    booked = _book(db, _live_visits(db, saved, cancelled), changes, cancelled)

    kinds = {"book": booked, "save": saves.outcomes, "pay": settled.where("outcome is not null"), "cancel": asked}
    outcomes = reduce(DataFrame.unionByName, [
        decided.select(F.lit(action).alias("action"), "request_id", "outcome") for action, decided in kinds.items()])
    return Decided(outcomes, saves, paid, refunded, booked)


def apply_mixed_requests(db: ClinicTables) -> Applied:
    """Outcome of every booking, save, payment and cancellation, and all tables they change.

    Outcomes are those of the single kinds (see ``book_appointments``, ``save_consultations``, ``settle_payments`` and
    ``cancel_registrations``), with one row per request: action, request_id, outcome. A visit saved after its
    cancellation counts as visited again. A session whose remaining slots are unknown takes no booking and keeps them
    unknown. New rows get keys above the stored ones.
    """
    decided = decide_mixed_requests(db)
    changed = consultation.save_tables(db, decided.saves)
    after = db.replace(**changed)
    after = after.replace(**payments.settlement_tables(after, decided.paid))
    refunds = decided.cancelled.withColumn("refund", F.coalesce(F.col("change") / UNITS, F.lit(0.0)))
    after = after.replace(**payments.cancellation_tables(after, refunds))
    again = refunds.join(decided.saves.saved, "registration_id", "left_semi").select(
        "registration_id", F.lit(True).alias("_again"))
    visits = after.registration.join(again, "registration_id", "left").withColumn(
        "visit_status", F.when(F.col("_again"), F.lit(codes.VISITED)).otherwise(F.col("visit_status"))).drop("_again")
    after = after.replace(registration=visits)
    after = after.replace(**booking.booking_tables(after, decided.bookings))
    names = sorted({*changed, "patient", "payment", "registration", "schedule"})
    return Applied(decided.outcomes, {name: after.table(name) for name in names})
