"""Plain sequential loops that apply logged requests one by one, as the clinic's system did.

They are the specification the Spark operators are checked against on whole tables.
"""

from __future__ import annotations

import re

import pandas as pd

LIVE_CANCELLED = "已取消"
_INT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")


def _id(v):
    return None if v is None or pd.isna(v) else int(v)


def book(users, pats, sch, regs, requests):
    remain = {k: (0 if v.remain_slots is None else v.remain_slots) for k, v in sch.items()}
    live = {(r.patient_id, r.schedule_id) for r in regs
            if r.visit_status is not None and r.visit_status != LIVE_CANCELLED}
    out = {}
    for r in requests.sort_values(["request_time", "request_id"]).itertuples():
        sid, uid = _id(r.schedule_id), _id(r.user_id)
        if sid not in sch:
            out[r.request_id] = ("NO_SCHEDULE", None)
            continue
        acc = users.get(uid)
        pid = acc.patient_id if acc else None
        if pid is None or pid not in pats:
            out[r.request_id] = ("NO_PATIENT", remain[sid])
            continue
        fee, bal = sch[sid].reg_fee, pats[pid].insurance_balance
        if fee is None or bal is None:
            out[r.request_id] = ("BAD_DATA", remain[sid])
            continue
        if remain[sid] <= 0:
            o = "FULL"
        elif (pid, sid) in live:
            o = "DUPLICATE"
        elif bal < fee * 0.8:
            o = "LOW_BALANCE"
        else:
            o = "ACCEPTED"
            remain[sid] -= 1
            live.add((pid, sid))
        out[r.request_id] = (o, remain[sid])
    return out


def units(v):
    """Money in whole millionths, so that an exact fit doesn't hang on how doubles add up."""
    return None if v is None else round(v * 1_000_000)


def settle(users, pats, regs, pays, requests):
    bal = {k: units(v.insurance_balance) for k, v in pats.items()}
    paid = {k for k, v in pays.items() if v.pay_status == "已支付"}
    out = {}
    for r in requests.sort_values(["request_time", "request_id"]).itertuples():
        p = pays.get(_id(r.payment_id))
        rg = regs.get(p.registration_id) if p else None
        if p is None or rg is None:
            out[r.request_id] = ("NOT_FOUND", None)
            continue
        acc = users.get(_id(r.user_id))
        if acc is None or acc.role != "patient" or acc.patient_id is None or acc.patient_id != rg.patient_id:
            out[r.request_id] = ("FORBIDDEN", None)
            continue
        pt = rg.patient_id
        b, amount = bal.get(pt), units(p.insurance_amount)
        if p.payment_id in paid:
            o = "ALREADY_PAID"
        elif b is None:
            o = "BAD_DATA"
        elif b < amount:
            o = "LOW_BALANCE"
        else:
            o = "ACCEPTED"
            bal[pt] = b - amount
            paid.add(p.payment_id)
        out[r.request_id] = (o, bal.get(pt))
    return out


def cancel(users, sch, regs, requests):
    status = {k: v.visit_status for k, v in regs.items()}
    out = {}
    for r in requests.sort_values(["request_time", "request_id"]).itertuples():
        rid = _id(r.registration_id)
        rg, acc = regs.get(rid), users.get(_id(r.user_id))
        if rg is None or acc is None:
            out[r.request_id] = "NOT_FOUND"
        elif acc.role == "patient" and (acc.patient_id is None or acc.patient_id != rg.patient_id):
            out[r.request_id] = "FORBIDDEN"
        elif status[rid] != "待就诊":
            out[r.request_id] = "NOT_WAITING"
        elif sch.get(rg.schedule_id) is None:
            out[r.request_id] = "BAD_DATA"
        elif sch[rg.schedule_id].date is not None and sch[rg.schedule_id].date < r.request_time.date():
            out[r.request_id] = "PAST_DATE"
        else:
            out[r.request_id] = "ACCEPTED"
            status[rid] = LIVE_CANCELLED
    return out


def parse_int(text, bits):
    m = _INT.match(text) if text is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -2 ** (bits - 1) <= v < 2 ** (bits - 1) else None


def dispense(stock, lines):
    left = {k: (0 if v is None else v) for k, v in stock.items()}
    out = {}
    for r in lines.sort_values(["request_time", "request_id", "position"]).itertuples():
        if r.drug_id not in left:
            out[(r.request_id, r.position)] = ("UNKNOWN_DRUG", None)
            continue
        s = left[r.drug_id]
        if s < r.quantity:
            o = "LOW_STOCK"
        elif r.quantity <= 0:
            o = "BAD_QUANTITY"
        else:
            o = "ACCEPTED"
            left[r.drug_id] = s - r.quantity
        out[(r.request_id, r.position)] = (o, left[r.drug_id])
    return out


def mixed(users, pats, sch, regs, pays, requests, saved):
    """Bookings, payments and cancellations in one order with the saves ``saved`` (request ids that succeeded)."""
    remain = {k: v.remain_slots for k, v in sch.items()}
    status = {k: v.visit_status for k, v in regs.items()}
    visits = {}
    for k, v in regs.items():
        visits.setdefault((v.patient_id, v.schedule_id), []).append(k)
    balance = {k: units(v.insurance_balance) for k, v in pats.items()}
    charges = {k: [v.registration_id, v.fee_type, units(v.insurance_amount), v.pay_status == "已支付"] for k, v in pays.items()}
    by_visit = {}
    for k, c in charges.items():
        by_visit.setdefault(c[0], []).append(k)
    booked, out = set(), {}

    def book_one(r):
        sid, acc = _id(r.schedule_id), users.get(_id(r.user_id))
        if sid not in sch:
            return "NO_SCHEDULE"
        pid = acc.patient_id if acc else None
        if pid is None or pid not in pats:
            return "NO_PATIENT"
        if sch[sid].reg_fee is None or balance[pid] is None:
            return "BAD_DATA"
        if remain[sid] is None or remain[sid] <= 0:
            return "FULL"
        if (pid, sid) in booked or any(status[k] not in (None, LIVE_CANCELLED) for k in visits.get((pid, sid), ())):
            return "DUPLICATE"
        if balance[pid] < units(sch[sid].reg_fee * 0.8):
            return "LOW_BALANCE"
        remain[sid] -= 1
        booked.add((pid, sid))
        return "ACCEPTED"

    def pay_one(r):
        charge, acc = charges.get(_id(r.payment_id)), users.get(_id(r.user_id))
        visit = regs.get(charge[0]) if charge else None
        if visit is None:
            return "NOT_FOUND"
        if acc is None or acc.role != "patient" or acc.patient_id is None or acc.patient_id != visit.patient_id:
            return "FORBIDDEN"
        if charge[3]:
            return "ALREADY_PAID"
        if balance.get(visit.patient_id) is None:
            return "BAD_DATA"
        if balance[visit.patient_id] < charge[2]:
            return "LOW_BALANCE"
        balance[visit.patient_id] -= charge[2]
        charge[3] = True
        return "ACCEPTED"

    def cancel_one(r):
        rid, acc = _id(r.registration_id), users.get(_id(r.user_id))
        visit = regs.get(rid)
        if visit is None or acc is None:
            return "NOT_FOUND"
        if acc.role == "patient" and (acc.patient_id is None or acc.patient_id != visit.patient_id):
            return "FORBIDDEN"
        if status[rid] != "待就诊":
            return "NOT_WAITING"
        session = sch.get(visit.schedule_id)
        if session is None:
            return "BAD_DATA"
        if session.date is not None and session.date < r.request_time.date():
            return "PAST_DATE"
        status[rid] = LIVE_CANCELLED
        if remain[visit.schedule_id] is not None:
            remain[visit.schedule_id] += 1
        fees = [k for k in by_visit.get(rid, ()) if k in charges and charges[k][1] == "挂号费" and charges[k][3]]
        if fees:
            fee = charges.pop(min(fees))[2]
            if balance.get(visit.patient_id) is not None:
                balance[visit.patient_id] += fee
        return "ACCEPTED"

    for r in requests.sort_values(["request_time", "request_id"]).itertuples():
        if r.action == "save":
            if r.request_id in saved:
                status[_id(r.registration_id)] = "已就诊"
        else:
            out[r.request_id] = {"book": book_one, "pay": pay_one, "cancel": cancel_one}[r.action](r)
    return out, remain, status, balance, charges
