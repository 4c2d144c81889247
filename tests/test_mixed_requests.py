"""Mixed requests: each sees what earlier ones of any kind did, and nothing of later ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clinicspark import ClinicTables, codes
from clinicspark.operators import mixed
from clinicspark.sources.tables import SCHEMAS
from tests import sequential


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def _compare(db):
    applied = mixed.apply_mixed_requests(db)
    rows = applied.outcomes.collect()
    saved = {r.request_id for r in rows if r.action == "save" and r.outcome == "SAVED"}
    log = db.requests().where(F.col("action").isin("book", "save", "pay", "cancel")).select(
        "action", "request_id", "request_time", "user_id", "schedule_id", "registration_id", "payment_id").toPandas()
    want, remain, status, balance, charges = sequential.mixed(
        _by(db.sys_user, "id"), _by(db.patient, "patient_id"), _by(db.schedule, "schedule_id"),
        _by(db.registration, "registration_id"), _by(db.payment, "payment_id"), log, saved)
    got = {r.request_id: r.outcome for r in rows if r.action != "save"}
    assert len(rows) == len(log)
    assert got == want
    after = applied.tables
    assert {r.schedule_id: r.remain_slots for r in after["schedule"].collect()} == remain
    visits = _by(after["registration"], "registration_id")
    assert {k: visits[k].visit_status for k in status} == status
    assert len(visits) == len(status) + sum(r.action == "book" and r.outcome == "ACCEPTED" for r in rows)
    for r in after["patient"].collect():
        assert r.insurance_balance == pytest.approx(None if balance[r.patient_id] is None else balance[r.patient_id] / 1e6)
    paid = _by(after["payment"], "payment_id")
    stored = {r.payment_id for r in db.payment.select("payment_id").collect()}
    assert {k: paid[k].pay_status == codes.PAID for k in stored if k in paid} == {k: c[3] for k, c in charges.items()}
    return got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_log_equals_a_plain_loop(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    _compare(ClinicTables.load(spark, root))


def test_freed_slots_and_refunds_reach_later_requests_only(spark):
    # made-up clinic: one full session, two patients, a refund of 80 that pays a charge of 60
    day = dt.datetime(2026, 3, 2, 8)

    def table(name, *rows):
        fields = SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])

    def request(n, action, **target):
        return {"request_id": n, "request_time": day + dt.timedelta(minutes=n), "action": action, **target}

    db = ClinicTables.from_frames(
        spark,
        sys_user=table("sys_user", *[{"id": n, "role": "patient", "patient_id": n} for n in (1, 2)]),
        patient=table("patient", {"patient_id": 1, "insurance_balance": 0.0}, {"patient_id": 2, "insurance_balance": 80.0}),
        schedule=table("schedule", {"schedule_id": 1, "date": dt.date(2026, 3, 3), "reg_fee": 100.0, "remain_slots": 0}),
        registration=table("registration", *[{"registration_id": n, "patient_id": 1, "schedule_id": n, "visit_status": s}
                                             for n, s in ((1, codes.WAITING), (2, codes.VISITED))]),
        payment=table("payment", {"payment_id": 1, "registration_id": 1, "fee_type": codes.FEE_REGISTRATION,
                                  "insurance_amount": 80.0, "self_pay_amount": 20.0, "pay_status": codes.PAID},
                      {"payment_id": 2, "registration_id": 2, "fee_type": codes.FEE_DRUG, "insurance_amount": 60.0,
                       "self_pay_amount": 0.0, "pay_status": codes.PENDING}),
        request_log=table("request_log", request(1, "book", user_id=2, schedule_id=1), request(2, "pay", user_id=1, payment_id=2),
                          request(3, "cancel", user_id=1, registration_id=1), request(4, "book", user_id=2, schedule_id=1),
                          request(5, "pay", user_id=1, payment_id=2), request(6, "pay", user_id=1, payment_id=1),
                          request(7, "book", user_id=1, schedule_id=1)))
    assert _compare(db) == {1: "FULL", 2: "LOW_BALANCE", 3: "ACCEPTED", 4: "ACCEPTED", 5: "ACCEPTED", 6: "NOT_FOUND", 7: "FULL"}
