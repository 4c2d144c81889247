"""Rosters, conflicts, session edits, form rules and constraint checks on built rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clinicspark.operators import quality, scheduling
from clinicspark.operators.ordering import with_new_keys
from tests.builders import day, frame, tables

DOCTORS = [
    {"doctor_id": 1, "name": "甲", "department": "外科", "status": "在职", "phone": "1"},
    {"doctor_id": 2, "name": "乙", "department": "内科", "status": "在职", "phone": "2"},
    {"doctor_id": 3, "name": "丙", "department": "外科", "status": "离职", "phone": "3"},
]


def _session(i, doc, date, slot, room="R1", remain=5, total=10, fee=40.0):
    return {"schedule_id": i, "doctor_id": doc, "date": day(date), "time_slot": slot, "room_address": room,
            "reg_fee": fee, "total_slots": total, "remain_slots": remain}


def test_department_calendar_grid(spark):
    sch = [_session(1, 1, "2026-03-16", "上午"), _session(2, 3, "2026-03-16", "上午"),
           _session(3, 1, "2026-03-17", "中午"), _session(4, 1, "2026-03-18", "下午", remain=0),
           _session(5, 2, "2026-03-22", "晚上")]
    db = tables(spark, doctor=DOCTORS, schedule=sch)
    cal = scheduling.department_calendar(db, "2026-03-16")
    assert cal.count() == 42
    cells = {(r.department, str(r.date), r.time_slot): list(r.schedule_ids) for r in cal.collect()}
    assert cells[("外科", "2026-03-16", "上午")] == [1, 2]
    assert cells[("外科", "2026-03-18", "下午")] == []
    assert cells[("内科", "2026-03-22", "晚上")] == [5]
    labels = {str(r.date): r.day_label for r in cal.filter(F.col("department") == "内科").collect()}
    assert labels["2026-03-16"] == "今天" and labels["2026-03-17"] == "周二"


def test_rosters_skip_existing_and_rerun_creates_nothing(spark):
    sch = [_session(1, 1, "2026-04-07", "下午")]
    db = tables(spark, doctor=DOCTORS, schedule=sch)
    templates = spark.createDataFrame(
        [(10, "外科", "甲", [1, 3], "下午", "R-1", 20.0, 15)],
        "template_id long, department string, doctor_name string, days_of_week array<int>, time_slot string, "
        "room_address string, reg_fee double, total_slots int")
    created, counts = scheduling.generate_schedules(db, templates, "2026-04-06", "2026-04-19")
    rows = created.collect()
    # doctor 1: Tuesdays and Thursdays in two weeks, less the stored one; doctor 2: ten weekday mornings
    assert sum(1 for r in rows if r.doctor_id == 1) == 3
    assert sum(1 for r in rows if r.doctor_id == 2) == 10
    assert all(r.remain_slots == r.total_slots for r in rows)
    assert counts.first().created == 13
    stored = frame(spark, "schedule", sch).unionByName(
        with_new_keys(created, db.schedule, "schedule_id", [F.col("doctor_id"), F.col("date")]).select(*db.schedule.columns))
    again, _ = scheduling.generate_schedules(db.replace(schedule=stored), templates, "2026-04-06", "2026-04-19")
    assert again.count() == 0


def test_conflicts_and_row_versus_statement_inserts(spark):
    sch = [_session(1, 1, "2026-03-16", "上午", room="A"), _session(2, 1, "2026-03-16", "上午", room="B"),
           _session(3, 2, "2026-03-16", "上午", room="A"), _session(4, None, "2026-03-16", "上午", room="A")]
    db = tables(spark, doctor=DOCTORS + [{"doctor_id": 4, "name": "丁", "status": "在职"}], schedule=sch)
    clash = {r.schedule_id: r.clash_count for r in scheduling.doctor_slot_conflicts(db.schedule).collect()}
    assert clash == {1: 1, 2: 1}
    rooms = {r.schedule_id: r.other_doctors for r in scheduling.room_conflicts(db.schedule).collect()}
    assert rooms == {1: 1, 3: 1}
    # two new doctors wanting the same free room: row mode rejects the second, statement mode takes both
    req = spark.createDataFrame(
        [(10, 2, day("2026-03-20"), "下午", "Z", 30.0, 10), (11, 4, day("2026-03-20"), "下午", "Z", 30.0, 10),
         (12, 3, day("2026-03-20"), "下午", "Y", 30.0, 10), (13, 1, day("2026-03-16"), "上午", "C", 30.0, 10)],
        "request_id long, doctor_id long, date date, time_slot string, room_address string, reg_fee double, "
        "total_slots int")
    row = {r.request_id: r.outcome for r in scheduling.add_schedules(db, req, "row").outcomes.collect()}
    assert row == {10: "ACCEPTED", 11: "ROOM_CONFLICT", 12: "INVALID", 13: "DOCTOR_CONFLICT"}
    stmt = {r.request_id: r.outcome for r in scheduling.add_schedules(db, req, "statement").outcomes.collect()}
    assert stmt == {10: "BATCH_REJECTED", 11: "BATCH_REJECTED", 12: "INVALID", 13: "DOCTOR_CONFLICT"}


def test_session_edits_never_raise_remaining_slots(spark):
    sch = [_session(1, 1, "2026-03-16", "上午", remain=8, total=10)]
    db = tables(spark, doctor=DOCTORS, schedule=sch)
    base = {k: v for k, v in sch[0].items() if k not in ("total_slots", "remain_slots")}
    req = frame(spark, "schedule", [{**base, "total_slots": 5}, {**base, "total_slots": 20}]).select(
        F.monotonically_increasing_id().alias("request_id"), "*")
    req = req.withColumn("request_time", F.when(F.col("total_slots") == 5, F.lit("2026-03-16 09:00:00"))
                         .otherwise(F.lit("2026-03-16 10:00:00")).cast("timestamp_ntz"))
    report, new = scheduling.edit_schedules(db, req)
    r = report.first()
    assert (r.total_slots, r.remain_slots, r.valid_edits) == (20, 5, 2)


def test_form_rules(spark):
    drugs = [{"drug_id": 1, "name": "a", "specification": "s", "price": 0.0, "usage": "u", "frequency": "f",
              "stock": 3, "status": "在售", "insurance_rate": 1.2, "remark": "r" * 201},
             {"drug_id": 2, "name": " 　", "specification": "s" * 101, "price": 1.0, "usage": "u",
              "frequency": "f", "stock": -1, "status": "在售", "insurance_rate": 0.5}]
    db = tables(spark, drug=drugs, check_item=[], doctor=DOCTORS, patient=[
        {"patient_id": 1, "name": "p", "gender": "男", "birth_date": day("1990-01-01"), "contact": "1",
         "id_card": "x", "insurance_card": "y", "insurance_balance": -5.0},
        {"patient_id": 2, "name": "p", "gender": "男", "birth_date": None, "contact": "1",
         "id_card": "x", "insurance_card": "y", "insurance_balance": 0.0}])
    got = {r.row_key: list(r.violations) for r in quality.validate_catalog_rows(db).collect()}
    assert got[1] == ["insurance_rate:range", "price:required", "remark:too_long"]
    assert got[2] == ["name:required", "specification:too_long", "stock:range"]
    people = {(r.kind, r.row_key): list(r.violations) for r in quality.validate_people_rows(db).collect()}
    assert people[("patient", 1)] == []
    assert people[("patient", 2)] == ["birth_date:required", "insurance_balance:required"]
    assert people[("doctor", 1)] == ["gender:required", "title:required"]


def test_constraint_report_finds_planted_breaks(spark):
    db = tables(
        spark,
        sys_user=[{"id": 1, "username": "a", "password_hash": "h"}, {"id": 2, "username": "a", "password_hash": None}],
        doctor=[{"doctor_id": 1, "user_id": 99}], patient=[{"patient_id": 1}, {"patient_id": 1}],
        schedule=[{"schedule_id": 1, "doctor_id": 5}], registration=[{"registration_id": None}],
        medical_record=[], drug=[], check_item=[], payment=[], check_detail=[],
        medication_detail=[{"detail_id": 1, "registration_id": 4, "drug_id": 6, "quantity": 1}])
    got = {(r.table_name, r.rule, r.column_name, r.value) for r in quality.check_constraints(db).collect()}
    assert got == {
        ("sys_user", "DUPLICATE_USERNAME", "username", "a"), ("sys_user", "NULL_REQUIRED", "password_hash", "2"),
        ("doctor", "DANGLING", "user_id", "1"), ("patient", "DUPLICATE_KEY", "patient_id", "1"),
        ("schedule", "DANGLING", "doctor_id", "1"), ("registration", "NULL_KEY", "registration_id", None),
        ("medication_detail", "DANGLING", "registration_id", "1"), ("medication_detail", "DANGLING", "drug_id", "1"),
    }


def test_crowded_proposals_equal_a_loop(spark):
    """Few doctors, rooms and days made up so that chains of proposals wait for each other."""
    rng = random.Random(2)
    stored = [{"schedule_id": i, "doctor_id": rng.randint(1, 6), "date": day("2026-03-09"), "time_slot": "上午",
               "room_address": f"r{i}", "reg_fee": 5.0, "total_slots": 3} for i in range(3)]
    asked = [(i, rng.randint(1, 7), day(f"2026-03-0{rng.randint(8, 9)}"), rng.choice(["上午", "下午"]), f"r{rng.randint(0, 7)}", 5.0,
              rng.choice([3, 3, 3, 0])) for i in range(200)]
    doctors = [{"doctor_id": i, "name": "n", "status": "在职"} for i in range(1, 7)]
    held = {(s["doctor_id"], s["date"], s["time_slot"]) for s in stored}
    rooms = {(s["room_address"], s["date"], s["time_slot"]): {s["doctor_id"]} for s in stored}
    want = {}
    for i, doctor, date, slot, room, _, slots in asked:
        if doctor == 7 or not slots:
            want[i] = "INVALID"
        elif (doctor, date, slot) in held:
            want[i] = "DOCTOR_CONFLICT"
        elif rooms.get((room, date, slot), set()) - {doctor}:
            want[i] = "ROOM_CONFLICT"
        else:
            want[i] = "ACCEPTED"
            held.add((doctor, date, slot))
            rooms.setdefault((room, date, slot), set()).add(doctor)
    req = spark.createDataFrame(asked, "request_id long, doctor_id long, date date, time_slot string, room_address string, "
                                       "reg_fee double, total_slots int").repartition(5)
    applied = scheduling.add_schedules(tables(spark, doctor=doctors, schedule=stored), req)
    assert {r.request_id: r.outcome for r in applied.outcomes.collect()} == want
    assert applied.tables["schedule"].count() == 3 + list(want.values()).count("ACCEPTED")
