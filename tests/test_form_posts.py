"""Posted forms give the outcomes and tables that applying them one by one gives."""

from __future__ import annotations

import os

import pytest

from clinicspark.operators import forms
from clinicspark.sources.tables import ClinicTables
from tests.builders import tables, ts

LIMITS = {
    "account": {"username": 64, "password_hash": None},
    "doctor": {"name": 50, "gender": 10, "title": 50, "department": 50, "phone": 20, "status": 20},
    "patient": {"name": 50, "gender": 10, "birth_date": None, "contact": 20, "id_card": 20, "insurance_card": 20, "insurance_balance": None},
    "drug": {"name": 100, "specification": 100, "price": (0, None), "usage": 50, "frequency": 50, "stock": (0, None), "remark": 200,
             "status": 20, "insurance_rate": (0, 1)},
    "check_item": {"name": 100, "price": (0, None), "department": 50, "insurance_rate": (0, 1)},
}
KEY = {"sys_user": "id", "doctor": "doctor_id", "patient": "patient_id", "drug": "drug_id", "check_item": "item_id",
       "schedule": "schedule_id", "registration": "registration_id"}


def broken(form: dict | None, kind: str) -> list[str]:
    found = []
    for name, limit in LIMITS[kind].items():
        v = (form or {}).get(name)
        if v is None or v == 0 or (isinstance(v, str) and not v.strip()):
            found += [] if name == "remark" else [f"{name}:required"]
        elif isinstance(limit, int) and len(v) > limit:
            found.append(f"{name}:too_long")
        elif isinstance(limit, tuple) and (v < limit[0] or (limit[1] is not None and v > limit[1])):
            found.append(f"{name}:range")
    return found


def violations(post: dict) -> list[str]:
    action = post["action"]
    if action == "sign_up":
        card = (post["account"] or {}).get("id_card")
        rest = ["id_card:required"] if card is None or not card.strip() else ["id_card:length"] if len(card) != 18 else []
        return sorted(broken(post["account"], "account") + rest)
    if action == "add_doctor_account":
        return sorted(broken(post["account"], "account") + broken(post["doctor"], "doctor"))
    return sorted(broken(post[action.split("_", 1)[1]], action.split("_", 1)[1]))


def one_by_one(stored: dict[str, list[dict]], posts: list[dict]):
    t = {n: {r[KEY[n]]: r for r in rows} for n, rows in stored.items()}
    known = {n: set(rows) for n, rows in t.items()}
    outcomes = {}
    for p in sorted({p["post_id"]: p for p in posts}.values(), key=lambda p: (p["posted_at"], p["post_id"])):
        verb, kind = p["action"].split("_", 1)
        kind = "doctor" if kind == "doctor_account" else kind
        user = t["sys_user"].get(p["user_id"]) if p["user_id"] in known["sys_user"] else None
        target = p[KEY[kind]] if kind in KEY else None

        def add(table: str, row: dict) -> int:
            key = max([0, *t[table], *known[table]]) + 1
            t[table][key] = {**dict.fromkeys(stored[table][0]), **row, KEY[table]: key}
            return key

        def hold(table: str, column: str, value: str) -> list[int]:
            return sorted(k for k, r in t[table].items() if r[column] is not None and r[column] == value)

        def judge() -> tuple[str, bool | None]:
            if p["action"] != "sign_up" and (user is None or user["role"] != "admin"):
                return "FORBIDDEN", None
            if (verb in ("edit", "delete") or p["action"] == "add_doctor_account") and (target not in t[kind] or target not in known[kind]):
                return "NOT_FOUND", None
            if verb != "delete" and violations(p):
                return "INVALID", None
            unique = {"sign_up": ("sys_user", "username", "account"), "add_doctor_account": ("sys_user", "username", "account"),
                      "add_doctor": ("doctor", "phone", "doctor"), "add_patient": ("patient", "id_card", "patient")}.get(p["action"])
            if unique and hold(unique[0], unique[1], p[unique[2]][unique[1]]):
                return "DUPLICATE", None
            if p["action"] == "sign_up":
                owner = hold("patient", "id_card", p["account"]["id_card"])
                add("sys_user", {**p["account"], "role": "patient", "patient_id": owner[0] if owner else None})
                return "APPLIED", bool(owner)
            if p["action"] == "add_doctor_account":
                t["doctor"][target]["user_id"] = add("sys_user", {**p["account"], "id_card": None, "role": "doctor"})
            elif verb == "delete":
                del t[kind][target]
                for child in ("schedule",) if kind == "doctor" else ("registration", "sys_user"):
                    for r in t[child].values():
                        r[KEY[kind]] = None if r[KEY[kind]] == target else r[KEY[kind]]
            else:
                if verb == "edit":
                    t[kind][target].update(p[kind])
                else:
                    target_ = add(kind, p[kind])
                if kind == "patient":
                    first = hold("sys_user", "id_card", p[kind]["id_card"])[:1]
                    for k in first:
                        t["sys_user"][k]["patient_id"] = target if verb == "edit" else target_
                    return "APPLIED", bool(first)
            return "APPLIED", None

        outcomes[p["post_id"]] = (p["action"], *judge())
    return outcomes, t


def plain(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def same_as_one_by_one(db: ClinicTables) -> dict:
    outcomes, after = one_by_one({n: plain(db.table(n)) for n in KEY}, plain(db.form_log))
    applied = forms.apply_form_posts(db)
    assert {r.post_id: (r.action, r.outcome, r.linked) for r in applied.outcomes.collect()} == outcomes
    for name, table in applied.tables.items():
        assert {r[KEY[name]]: r for r in plain(table)} == after[name], name
    return outcomes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_log(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    db = ClinicTables.load(spark, root)
    same_as_one_by_one(db)
    want = {p["post_id"]: (p["action"], violations(p)) for p in plain(db.form_log) if not p["action"].startswith("delete_")}
    found = forms.validate_form_posts(db)
    assert found.columns == ["post_id", "action", "violations"]
    assert {r.post_id: (r.action, r.violations) for r in found.collect()} == want


def test_values_freed_and_taken_again(spark):
    """Made-up posts: an edit frees a phone, a deletion frees a card, and a later post takes each."""
    doctor = {"name": "李", "gender": "女", "title": "t", "department": "内科", "phone": "1", "status": "在职"}
    patient = {"name": "王", "gender": "女", "birth_date": ts("1990-01-01").date(), "contact": "5", "id_card": "c" * 18,
               "insurance_card": "i", "insurance_balance": 1.0}
    steps = [
        {"action": "add_doctor", "doctor": doctor}, {"action": "edit_doctor", "doctor_id": 1, "doctor": {**doctor, "phone": "2"}},
        {"action": "add_doctor", "doctor": doctor}, {"action": "add_doctor", "doctor": doctor},
        {"action": "add_patient", "patient": patient}, {"action": "sign_up", "account": {"username": "u", "password_hash": "x", "id_card": "c" * 18}},
        {"action": "delete_patient", "patient_id": 1}, {"action": "edit_patient", "patient_id": 1, "patient": patient},
        {"action": "add_patient", "patient": patient}, {"action": "delete_doctor", "doctor_id": 1}, {"action": "delete_doctor", "doctor_id": 1},
        {"action": "sign_up", "account": {"username": "u", "password_hash": "x", "id_card": "c" * 18}},
        {"action": "add_doctor", "doctor": None}]
    db = tables(spark, sys_user=[{"id": 1, "username": "a", "password_hash": "x", "role": "admin"}],
                doctor=[{"doctor_id": 1, **doctor}], patient=[{"patient_id": 1, **patient}], drug=[{"drug_id": 1}], check_item=[{"item_id": 1}],
                schedule=[{"schedule_id": 1, "doctor_id": 1}], registration=[{"registration_id": 1, "patient_id": 1}],
                form_log=[{"post_id": i, "posted_at": ts("2026-03-02 08:00:00"), "user_id": 1, **s} for i, s in enumerate(steps)])
    got = [o[1] for _, o in sorted(same_as_one_by_one(db).items())]
    assert got == ["DUPLICATE", "APPLIED", "APPLIED", "DUPLICATE", "DUPLICATE", "APPLIED", "APPLIED", "NOT_FOUND", "APPLIED", "APPLIED",
                   "NOT_FOUND", "DUPLICATE", "INVALID"]
