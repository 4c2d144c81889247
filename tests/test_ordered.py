"""Order-dependent operators against hand-worked cases and a plain sequential loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinicspark.operators import consultation, folds, payments
from clinicspark.operators.ordering import bucketed_rank, bucketed_running_sum
from tests import sequential
from tests.builders import day, tables, ts

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _req(i, **kw):
    return {"request_id": i, "request_time": T0 + dt.timedelta(seconds=i), "logged_at": T0 + dt.timedelta(seconds=i),
            **kw}


def test_settle_golden(spark):
    users = [{"id": 1, "username": "u1", "password_hash": "x", "role": "patient", "patient_id": 1},
             {"id": 2, "username": "d", "password_hash": "x", "role": "doctor", "patient_id": 1}]
    pats = [{"patient_id": 1, "insurance_balance": 100.0}]
    regs = [{"registration_id": 5, "patient_id": 1, "schedule_id": 9, "visit_status": "已就诊"}]
    pays = [{"payment_id": p, "registration_id": 5, "fee_type": "药品费", "insurance_amount": a, "self_pay_amount": 1.0,
             "pay_method": "待支付", "pay_time": ts("2026-03-01 10:00:00"), "pay_status": "待支付"}
            for p, a in ((1, 72.0), (2, 56.0), (3, 20.0))]
    log = [_req(1, user_id=1, action="pay", payment_id=1), _req(2, user_id=1, action="pay", payment_id=2),
           _req(3, user_id=1, action="pay", payment_id=3), _req(4, user_id=1, action="pay", payment_id=1),
           _req(5, user_id=2, action="pay", payment_id=2), _req(6, user_id=1, action="pay", payment_id=99)]
    db = tables(spark, sys_user=users, patient=pats, registration=regs, payment=pays, request_log=log)
    applied = payments.settle_payments(db)
    got = {r.request_id: (r.outcome, None if r.balance_after is None else round(r.balance_after, 6))
           for r in applied.outcomes.collect()}
    assert got == {1: ("ACCEPTED", 28.0), 2: ("LOW_BALANCE", 28.0), 3: ("ACCEPTED", 8.0),
                   4: ("ALREADY_PAID", 8.0), 5: ("FORBIDDEN", None), 6: ("NOT_FOUND", None)}
    assert round(applied.tables["patient"].first().insurance_balance, 6) == 8.0
    status = {r.payment_id: r.pay_status for r in applied.tables["payment"].collect()}
    assert status == {1: "已支付", 2: "待支付", 3: "已支付"}


def _patients_with_charges(spark, balances, amounts, asked):
    """Patients 1, 2, ... with one visit each; charge i belongs to patient i % patients + 1; requests name charges."""
    n = len(balances)
    return tables(
        spark, sys_user=[{"id": p, "username": f"u{p}", "password_hash": "x", "role": "patient", "patient_id": p}
                         for p in range(1, n + 1)],
        patient=[{"patient_id": p, "insurance_balance": b} for p, b in enumerate(balances, 1)],
        registration=[{"registration_id": p, "patient_id": p, "schedule_id": 9, "visit_status": "已就诊"}
                      for p in range(1, n + 1)],
        payment=[{"payment_id": i, "registration_id": i % n + 1, "fee_type": "药品费", "insurance_amount": a,
                  "self_pay_amount": 1.0, "pay_method": "待支付", "pay_time": T0,
                  "pay_status": "已支付" if i % 17 == 5 else "待支付"} for i, a in enumerate(amounts)],
        request_log=[_req(k, user_id=i % n + 1, action="pay", payment_id=i) for k, i in enumerate(asked)])


def _settled_one_by_one(db):
    def by(table, key):
        return {r[key]: r for r in table.collect()}
    return sequential.settle(by(db.sys_user, "id"), by(db.patient, "patient_id"), by(db.registration, "registration_id"),
                             by(db.payment, "payment_id"), db.requests("pay").toPandas())


def test_charges_that_use_up_a_balance_exactly(spark):
    db = _patients_with_charges(spark, [0.6], [0.1, 0.2, 0.3, 0.000001], [0, 1, 2, 3])
    applied = payments.settle_payments(db)
    got = {r.request_id: (r.outcome, r.balance_after) for r in applied.outcomes.collect()}
    assert got == {0: ("ACCEPTED", 0.5), 1: ("ACCEPTED", 0.3), 2: ("ACCEPTED", 0.0), 3: ("LOW_BALANCE", 0.0)}
    assert applied.tables["patient"].first().insurance_balance == 0.0


def test_one_patient_over_many_tasks(spark):
    """Patient 1 posts most requests, charges are asked for again, and patient 3 has charges below zero."""
    rng = random.Random(4)
    amounts = [round(rng.choice([3, 40, 200]) * rng.random(), 2) for _ in range(900)]
    amounts[2::60] = [-5.25] * 15
    asked = [rng.randrange(0, 900, 3) if rng.random() < 0.8 else rng.randrange(900) for _ in range(1500)]
    db = _patients_with_charges(spark, [400.0, -1.5, 30.0], amounts, asked)
    got = {r.request_id: (r.outcome, sequential.units(r.balance_after))
           for r in payments.settle_payments(db, ranges=9).outcomes.collect()}
    want = _settled_one_by_one(db)
    assert got == want
    assert {o for o, _ in want.values()} == {"ACCEPTED", "ALREADY_PAID", "LOW_BALANCE"}


def test_what_a_stretch_takes():
    """What a stretch takes equals a loop for every amount it can meet."""
    rng = random.Random(1)
    asked = [rng.randint(0, 90) for _ in range(200)]
    taken = folds.Taken(-3, 400)
    for q in asked:
        taken.request(q)
    for meets in range(-3, 401):
        left = meets
        for q in asked:
            left -= q if left >= q else 0
        at = taken.starts.searchsorted(meets, "right") - 1
        assert meets - taken.takes[at] == left


def test_a_session_without_a_date_can_be_cancelled(spark):
    db = tables(spark, sys_user=[{"id": 1, "username": "u", "password_hash": "x", "role": "patient", "patient_id": 1}],
                patient=[{"patient_id": 1, "insurance_balance": 1.0}], schedule=[{"schedule_id": 9, "remain_slots": 0}],
                registration=[{"registration_id": r, "patient_id": 1, "schedule_id": s, "visit_status": "待就诊"}
                              for r, s in ((1, 9), (2, 8))], payment=[],
                request_log=[_req(r, user_id=1, action="cancel", registration_id=r) for r in (1, 2)])
    applied = payments.cancel_registrations(db)
    assert {r.request_id: r.outcome for r in applied.outcomes.collect()} == {1: "ACCEPTED", 2: "BAD_DATA"}
    assert applied.tables["schedule"].first().remain_slots == 1


def _sequential(lines, caps):
    left = dict(caps)
    out = {}
    for key, i, q in sorted(lines, key=lambda x: x[1]):
        s = left[key]
        if s < q:
            out[i] = ("LOW", s)
        elif q <= 0:
            out[i] = ("BAD_QUANTITY", s)
        else:
            left[key] = s - q
            out[i] = ("ACCEPTED", s - q)
    return out


@pytest.mark.parametrize("breakpoints", [2, folds.MOST_BREAKPOINTS])
@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-2, 9)), min_size=1, max_size=60),
       st.lists(st.integers(-1, 25), min_size=3, max_size=3))
def test_greedy_consume_equals_sequential_loop(spark, breakpoints, draws, caps):
    # with two breakpoints a function is handed on again and again
    # few lines in seven ranges, so that most keys reach over several of them
    lines = [(k, i, q) for i, (k, q) in enumerate(draws)]
    cap = {k: c for k, c in enumerate(caps)}
    df = spark.createDataFrame(
        [(k, i, T0 + dt.timedelta(seconds=37 * i), q) for k, i, q in lines],
        "key long, request_id long, request_time timestamp_ntz, qty int")
    capacity = spark.createDataFrame(list(cap.items()), "key long, cap int")
    got = folds.greedy_consume(df, capacity, "key", ["request_time", "request_id"], "qty", "cap", 7, breakpoints)
    result = {r.request_id: (r.outcome, r.after) for r in got.collect()}
    assert result == _sequential(lines, cap)


def test_dispense_golden(spark):
    drug = [{"drug_id": 1, "name": "d", "price": 10.0, "stock": 10, "insurance_rate": 0.5}]
    log = [_req(i, user_id=1, action="save", registration_id=1, medications=[f"1:{q}"])
           for i, q in ((1, 6), (2, 5), (3, 4), (4, 0))]
    log.append(_req(5, user_id=1, action="save", registration_id=1, medications=["none", "2:1", "1:x"]))
    db = tables(spark, drug=drug, request_log=log)
    applied = consultation.dispense_stock(db)
    got = {(r.request_id, r.position): (r.outcome, r.stock_after) for r in applied.outcomes.collect()}
    assert got == {(1, 0): ("ACCEPTED", 4), (2, 0): ("LOW_STOCK", 4), (3, 0): ("ACCEPTED", 0),
                   (4, 0): ("BAD_QUANTITY", 0), (5, 1): ("UNKNOWN_DRUG", None)}
    assert applied.tables["drug"].first().stock == 0


def test_save_twice_uses_stock_twice_and_bills_twice(spark):
    users = [{"id": 7, "username": "doc", "password_hash": "x", "role": "doctor"}]
    doctor = [{"doctor_id": 3, "name": "n", "user_id": 7, "status": "在职"}]
    sch = [{"schedule_id": 9, "doctor_id": 3, "date": day("2026-03-09"), "time_slot": "上午", "reg_fee": 40.0}]
    regs = [{"registration_id": 5, "patient_id": 1, "schedule_id": 9, "visit_status": "待就诊"}]
    drug = [{"drug_id": 2, "name": "d2", "price": 45.0, "stock": 50, "insurance_rate": 0.8}]
    item = [{"item_id": 1, "name": "c1", "price": 50.0, "insurance_rate": 0.8},
            {"item_id": 3, "name": "c3", "price": 80.0, "insurance_rate": 0.7}]
    rec = {"chief_complaint": "cough", "present_illness": None, "past_history": None, "allergy_history": None,
           "physical_exam": None, "diagnosis": "cold", "suggestion": None}
    log = [_req(1, user_id=7, action="save", registration_id=5, record=rec, medications=["2:2"],
                checks=["none", "1", "3"], check_results=["x", "正常"]),
           _req(2, user_id=7, action="save", registration_id=5, record=rec, medications=["2:2"]),
           _req(3, user_id=7, action="save", registration_id=5, record=rec, medications=["2:1", "2:x"]),
           _req(4, user_id=8, action="save", registration_id=5, record=rec, medications=["2:1"])]
    db = tables(spark, sys_user=users, doctor=doctor, schedule=sch, registration=regs, drug=drug, check_item=item,
                request_log=log, medical_record=[], medication_detail=[], check_detail=[], payment=[])
    applied = consultation.save_consultations(db)
    got = {r.request_id: r for r in applied.outcomes.collect()}
    assert [got[i].outcome for i in (1, 2, 3, 4)] == ["SAVED", "SAVED", "MALFORMED", "FORBIDDEN"]
    assert (round(got[1].drug_insurance, 6), round(got[1].drug_self_pay, 6)) == (72.0, 18.0)
    # check 1 pairs with result '正常', check 3 gets no result and is not billed
    assert (round(got[1].check_insurance, 6), round(got[1].check_self_pay, 6)) == (40.0, 10.0)
    t = applied.tables
    assert t["drug"].first().stock == 46
    assert t["medication_detail"].count() == 1
    assert t["check_detail"].count() == 0
    assert t["payment"].filter(F.col("fee_type") == "药品费").count() == 2
    assert t["registration"].first().visit_status == "已就诊"
    assert t["medical_record"].count() == 1


@pytest.mark.parametrize("keys", [["k"], ["k", "t"], []])
def test_running_sums_shuffle_whole_rows_once(spark, keys):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 1, 1, 2, rng.randrange(30)]), rng.choice(["a", None]), i, rng.choice([None, 0, 1, -2]))
            for i in range(900)]
    want, sums, ranks = {}, {}, {}
    for row in rows:
        key = row[:len(keys)]
        want[row[2]] = sums.get(key, 0), ranks.get(key, 0) + 1
        sums[key], ranks[key] = sums.get(key, 0) + (row[3] or 0), ranks.get(key, 0) + 1
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    held = spark.conf.get(name)
    spark.conf.set(name, "false")  # small rows in many ranges
    try:
        shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "k long, t string, i long, x long")
        summed = bucketed_running_sum(shuffled, keys, [F.col("i")], F.col("x"), "before")
        ranked = bucketed_rank(shuffled, keys, [F.col("i")], name="place")
        assert {r.i: r.before for r in summed.collect()} == {i: s for i, (s, _) in want.items()}
        assert {r.i: r.place for r in ranked.collect()} == {i: n for i, (_, n) in want.items()}
    finally:
        spark.conf.set(name, held)
    for found in (summed, ranked):  # only the few sums of keys that reach over a cut need a window
        assert found._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
