"""Jobs write the tables they change; invoices and shortfalls, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from clinicspark.operators import consultation, maintenance, scheduling
from clinicspark.sources.tables import load_exports, load_table
from tests.builders import frame, tables

DAY = dt.date(2026, 3, 2)
DOCTOR = {"doctor_id": 1, "name": "李", "department": "内科", "status": "在职"}


def test_accepted_sessions_get_new_keys(spark):
    db = tables(spark, doctor=[DOCTOR], schedule=[{"schedule_id": 7, "doctor_id": 1, "date": DAY, "time_slot": "上午",
                                                   "reg_fee": 5.0, "room_address": "r", "total_slots": 3, "remain_slots": 1}])
    asked = [(1, 1, DAY, "上午", "r", 5.0, 3), (2, 1, DAY, "下午", "r", 5.0, 4), (3, 1, DAY, "晚上", "r", 0.0, 4)]
    req = spark.createDataFrame(asked, "request_id long, doctor_id long, date date, time_slot string, room_address string, "
                                       "reg_fee double, total_slots int")
    applied = scheduling.add_schedules(db, req)
    assert {r.request_id: r.outcome for r in applied.outcomes.collect()} == {1: "DOCTOR_CONFLICT", 2: "ACCEPTED", 3: "INVALID"}
    stored = {r.schedule_id: (r.time_slot, r.remain_slots) for r in applied.tables["schedule"].collect()}
    assert stored == {7: ("上午", 1), 8: ("下午", 4)}
    refused = scheduling.add_schedules(db, req, "statement")  # one conflict refuses the whole statement
    assert refused.tables["schedule"].count() == 1


def test_invalid_patient_edit_changes_no_table(spark):
    card = "11010119900101123X"
    db = tables(spark, patient=[{"patient_id": 1, "name": "王", "id_card": card, "insurance_balance": 1.0}],
                sys_user=[{"id": 5, "username": "u", "password_hash": "x", "id_card": card, "patient_id": None}])
    edit = frame(spark, "patient", [{"patient_id": 1, "name": "", "id_card": card, "insurance_balance": 9.0}])
    applied = maintenance.edit_patients(db, edit.selectExpr("1L request_id", "timestamp_ntz'2026-03-02 08:00:00' request_time", "*"))
    assert [r.outcome for r in applied.outcomes.collect()] == ["INVALID"]
    assert applied.tables["patient"].collect() == db.patient.collect()
    assert applied.tables["sys_user"].collect() == db.sys_user.collect()


def test_old_exports_get_defaults_and_nulls_stay(spark, scratch_dir):
    rows = frame(spark, "medication_detail", [{"detail_id": 1, "quantity": None}, {"detail_id": 2, "quantity": 3}])
    rows.write.parquet(f"{scratch_dir}/new/medication_detail.parquet")
    rows.drop("quantity").write.parquet(f"{scratch_dir}/old/medication_detail.parquet")
    assert [r.quantity for r in load_table(spark, f"{scratch_dir}/old", "medication_detail").collect()] == [1, 1]
    both = load_exports(spark, [f"{scratch_dir}/old", f"{scratch_dir}/new"], "medication_detail")
    assert sorted((r.detail_id, r.quantity or 0) for r in both.collect()) == [(1, 0), (1, 1), (2, 1), (2, 3)]


def test_shortfall_counts_refused_lines_whole(spark):
    def save(i: int, token: str) -> dict:
        at = dt.datetime(2026, 3, 2, 8, i)
        return {"request_id": i, "request_time": at, "logged_at": at, "action": "save", "medications": [token]}

    db = tables(spark, drug=[{"drug_id": 1, "name": "a", "stock": 5}, {"drug_id": 2, "name": "b", "stock": None}],
                request_log=[save(1, "1:4"), save(2, "1:3"), save(2, "1:3"), save(3, "1:1"), save(4, "1:0"), save(5, "9:1")])
    found = {r.drug_id: (r.short_lines, r.short_units, r.first_short, r.stock_left) for r in consultation.dispense_shortfall(db).collect()}
    assert found == {1: (1, 3, dt.datetime(2026, 3, 2, 8, 2), 0), 2: (0, 0, None, 0)}
