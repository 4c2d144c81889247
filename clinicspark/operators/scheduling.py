"""Sessions: booking calendar, roster generation, conflicts, inserts and edits.

Conflicts are found by grouping on the conflict key, never by pairing
sessions, so a crowded date and slot costs one aggregation row per key. The
only order-dependent step, inserting proposals one by one where each accepted
proposal blocks later ones, is done in rounds that decide all proposals without
an earlier open rival at once.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.functions.labels import day_label
from clinicspark.operators.applied import Applied
from clinicspark.operators.ordering import with_new_keys
from clinicspark.operators.quality import violations, with_active_doctor
from clinicspark.session import cut_lineage
from clinicspark.sources.tables import ClinicTables

# the catalogue is cut into this many parts, so that pairing it with departments is spread over tasks
CATALOG_PARTS = 64


def department_calendar(db: ClinicTables, as_of: str, days: int = 7) -> DataFrame:
    """Per department, a days x 3 grid of sessions with free slots.

    The grid is a fixed 21-cell array exploded per department (no join); open
    sessions are grouped per cell and left-joined onto it. Empty cells stay
    with an empty list; unknown slot values are dropped.
    """
    start = _dt.date.fromisoformat(as_of)
    cells = [
        F.struct(F.lit((start + _dt.timedelta(days=i)).isoformat()).cast("date").alias("date"),
                 F.lit(slot).alias("time_slot"), F.lit(k + 1).alias("slot_order"))
        for i in range(days) for k, slot in enumerate(codes.SLOTS)
    ]
    depts = (db.doctor.select("department").filter(F.col("department").isNotNull() & (F.col("department") != ""))
             .distinct())
    grid = depts.select("department", F.explode(F.array(*cells)).alias("c")).select("department", "c.*")
    end = start + _dt.timedelta(days=days - 1)
    s = db.schedule.filter(
        F.col("date").between(F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date"))
        & F.col("time_slot").isin(*codes.SLOTS) & (F.col("remain_slots") > 0))
    d = db.doctor.select("doctor_id", "department").filter(F.col("department").isNotNull())
    open_ = (s.join(d, "doctor_id").groupBy("department", "date", "time_slot")
             .agg(F.array_sort(F.collect_list("schedule_id")).alias("schedule_ids")))
    out = grid.join(open_, ["department", "date", "time_slot"], "left")
    return out.select(
        "department", "date", "time_slot", day_label(F.col("date"), start).alias("day_label"), "slot_order",
        F.coalesce("schedule_ids", F.array().cast("array<bigint>")).alias("schedule_ids"))


@dataclass(frozen=True)
class RosterDefault:
    """Sessions given to active doctors that no template names."""

    days_of_week: tuple[int, ...] = (0, 1, 2, 3, 4)
    time_slot: str = codes.MORNING
    room_address: str = codes.DEFAULT_ROOM
    reg_fee: float = 15.0
    total_slots: int = 10


def roster_candidates(db: ClinicTables, templates: DataFrame, start: str, end: str,
                      default: RosterDefault | None = RosterDefault()) -> DataFrame:
    """Candidate sessions from weekday templates over an inclusive date range.

    ``templates``: template_id, department, doctor_name, days_of_week
    (array<int>, Monday = 0), time_slot, room_address, reg_fee, total_slots.
    Each template goes to the lowest ACTIVE doctor with exactly that
    department and name; every other ACTIVE doctor gets ``default``.
    """
    active = db.doctor.filter(F.col("status") == codes.ACTIVE).select(
        "doctor_id", "department", F.col("name").alias("doctor_name"))
    target = active.groupBy("department", "doctor_name").agg(F.min("doctor_id").alias("doctor_id"))
    assigned = templates.join(target, ["department", "doctor_name"]).select(
        "template_id", "doctor_id", "days_of_week", "time_slot", "room_address", "reg_fee", "total_slots")
    parts = [assigned]
    if default is not None:
        rest = active.select("doctor_id").join(assigned.select("doctor_id"), "doctor_id", "left_anti")
        parts.append(rest.select(
            F.lit(None).cast("long").alias("template_id"), "doctor_id",
            F.array(*[F.lit(d) for d in default.days_of_week]).alias("days_of_week"),
            F.lit(default.time_slot).alias("time_slot"), F.lit(default.room_address).alias("room_address"),
            F.lit(float(default.reg_fee)).alias("reg_fee"), F.lit(int(default.total_slots)).alias("total_slots")))
    plans = parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
    lo, hi = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    if hi < lo:
        return plans.select("doctor_id").limit(0)
    span = F.sequence(F.lit(lo.isoformat()).cast("date"), F.lit(hi.isoformat()).cast("date"))
    cand = plans.select("*", F.explode(span).alias("date")).filter(
        F.array_contains(F.col("days_of_week"), F.weekday(F.col("date"))))
    return cand.select("template_id", "doctor_id", "date", "time_slot", "room_address",
                       F.col("reg_fee").cast("double").alias("reg_fee"),
                       F.col("total_slots").cast("int").alias("total_slots"))


def generate_schedules(db: ClinicTables, templates: DataFrame, start: str, end: str,
                       default: RosterDefault | None = RosterDefault()) -> tuple[DataFrame, DataFrame]:
    """New sessions from templates, skipping (doctor, date, slot) that exist or repeat.

    Returns (created sessions with remain = total, one-row counts of created
    and skipped). Among candidates repeating a (doctor, date, slot), the
    template listed first wins; the default comes last. Running it again on
    the updated schedule creates nothing.
    """
    cand = roster_candidates(db, templates, start, end, default)
    key = ["doctor_id", "date", "time_slot"]
    existing = db.schedule.select(*key).filter(F.col("doctor_id").isNotNull()).distinct()
    fresh = cand.join(existing, key, "left_anti")
    w = Window.partitionBy(*key).orderBy(F.col("template_id").asc_nulls_last())
    created = (fresh.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1)
               .select(*key, "room_address", "reg_fee", "total_slots",
                       F.col("total_slots").alias("remain_slots")))
    counts = cand.agg(F.count(F.lit(1)).alias("candidates")).crossJoin(
        created.agg(F.count(F.lit(1)).alias("created"))).select(
        "created", (F.col("candidates") - F.col("created")).alias("skipped"))
    return created, counts


def doctor_slot_conflicts(schedule: DataFrame) -> DataFrame:
    """Sessions sharing (doctor_id, date, time_slot) with another session."""
    key = ["doctor_id", "date", "time_slot"]
    s = schedule.filter(F.col("doctor_id").isNotNull() & F.col("date").isNotNull() & F.col("time_slot").isNotNull())
    g = s.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return s.join(g, key).select("schedule_id", *key, (F.col("_n") - 1).alias("clash_count"))


def room_conflicts(schedule: DataFrame) -> DataFrame:
    """Sessions whose room is held at the same date and slot by a different doctor.

    other_doctors = distinct doctors holding that room then, less the session's own.
    """
    key = ["date", "time_slot", "room_address"]
    s = schedule.filter(F.col("doctor_id").isNotNull() & F.col("date").isNotNull()
                        & F.col("time_slot").isNotNull() & F.col("room_address").isNotNull())
    g = s.groupBy(*key).agg(F.countDistinct("doctor_id").alias("_d")).filter(F.col("_d") > 1)
    return s.join(g, key).select("schedule_id", "doctor_id", *key,
                                 (F.col("_d") - 1).cast("long").alias("other_doctors"))


def _stored_conflicts(db: ClinicTables, props: DataFrame) -> DataFrame:
    """Mark proposals that collide with stored sessions (by doctor slot, then by room)."""
    s = db.schedule
    doc_key = ["doctor_id", "date", "time_slot"]
    held = (s.filter(F.col("doctor_id").isNotNull()).select(*doc_key).distinct()
            .withColumn("_doc_held", F.lit(True)))
    room_key = ["date", "time_slot", "room_address"]
    rooms = (s.filter(F.col("doctor_id").isNotNull()).groupBy(*room_key)
             .agg(F.collect_set("doctor_id").alias("_room_doctors")))
    out = props.join(held, doc_key, "left").join(rooms, room_key, "left")
    other = F.coalesce(F.size(F.array_remove(F.col("_room_doctors"), F.col("doctor_id"))), F.lit(0)) > 0
    room_taken = F.when(F.col("doctor_id").isNull(), F.coalesce(F.size("_room_doctors"), F.lit(0)) > 0) \
        .otherwise(other)
    return out.withColumn("_doc_held", F.coalesce("_doc_held", F.lit(False))) \
        .withColumn("_room_held", room_taken).drop("_room_doctors")


# what two proposals can both want: a doctor's time, and a room
DOCTOR_SLOT = ("doctor_id", "date", "time_slot")
ROOM_SLOT = ("room_address", "date", "time_slot")


def _accept_in_rounds(free: DataFrame) -> DataFrame:
    """The proposals among ``free`` that no earlier accepted one stands in the way of, by request_id.

    In each round every proposal without an earlier open rival is accepted, and its rivals are out. That decides most
    of them at once; only chains of rivals, each waiting for the one before, take more rounds.
    """
    open_rows, accepted = cut_lineage(free.select("request_id", "doctor_id", "room_address", "date", "time_slot")), []
    while not open_rows.isEmpty():
        first = [F.min("request_id").over(Window.partitionBy(*key)) == F.col("request_id") for key in (DOCTOR_SLOT, ROOM_SLOT)]
        ready = open_rows.withColumn("_ready", first[0] & first[1])
        out = [F.max("_ready").over(Window.partitionBy(*key)) for key in (DOCTOR_SLOT, ROOM_SLOT)]
        judged = cut_lineage(ready.withColumn("_out", out[0] | out[1]))
        accepted.append(judged.where("_ready").select("request_id"))
        open_rows = judged.where("not _out").drop("_ready", "_out")
    return reduce(DataFrame.unionByName, accepted, open_rows.select("request_id"))


def append_sessions(db: ClinicTables, sessions: DataFrame) -> DataFrame:
    """The schedule table with new sessions added under new keys, numbered by date, doctor and slot."""
    keyed = with_new_keys(sessions, db.schedule, "schedule_id", [F.col("date"), F.col("doctor_id"), F.col("time_slot")])
    return db.schedule.unionByName(keyed.select(*db.schedule.columns))


def _inserted(db: ClinicTables, req: DataFrame, outcomes: DataFrame) -> Applied:
    accepted = req.join(outcomes.where("outcome = 'ACCEPTED'").select("request_id"), "request_id", "left_semi")
    return Applied(outcomes, {"schedule": append_sessions(
        db, accepted.withColumn("remain_slots", F.col("total_slots")).drop("request_id"))})


def add_schedules(db: ClinicTables, req: DataFrame, mode: str = "row") -> Applied:
    """Insert proposed sessions; outcomes and the schedule table with the accepted ones.

    ``req``: request_id, doctor_id, date, time_slot, room_address, reg_fee,
    total_slots. First outcome that applies: INVALID (form rules, active
    doctor), DOCTOR_CONFLICT, ROOM_CONFLICT, else ACCEPTED. ``mode='row'``
    also checks earlier accepted proposals, in request order. ``mode='statement'`` checks stored sessions only and, if
    any valid proposal conflicts, rejects the others as BATCH_REJECTED.
    """
    checked = with_active_doctor(req, db.doctor)
    checked = checked.withColumn("invalid", F.size(violations(checked, "schedule")) > 0).drop("_doctor_active")
    marked = _stored_conflicts(db, checked)
    if mode == "statement":
        base = (F.when(F.col("invalid"), "INVALID").when(F.col("_doc_held"), "DOCTOR_CONFLICT")
                .when(F.col("_room_held"), "ROOM_CONFLICT"))
        flagged = marked.withColumn("_base", base)
        any_conflict = flagged.agg(F.max(F.col("_base").isin("DOCTOR_CONFLICT", "ROOM_CONFLICT"))
                                   .alias("_any"))
        out = flagged.crossJoin(F.broadcast(any_conflict)).withColumn(
            "outcome", F.coalesce(F.col("_base"),
                                  F.when(F.coalesce("_any", F.lit(False)), "BATCH_REJECTED").otherwise("ACCEPTED")))
        return _inserted(db, req, out.select("request_id", "outcome", "doctor_id", "date", "time_slot"))
    accepted = _accept_in_rounds(marked.where("not (invalid or _doc_held or _room_held)")).withColumn("_in", F.lit(True))
    earlier = F.min(F.when(F.col("_in"), F.col("request_id"))).over(Window.partitionBy(*DOCTOR_SLOT)) < F.col("request_id")
    outcome = (F.when(F.col("invalid"), "INVALID").when(F.col("_in"), "ACCEPTED")
               .when(F.col("_doc_held") | F.coalesce(earlier, F.lit(False)), "DOCTOR_CONFLICT").otherwise("ROOM_CONFLICT"))
    outcomes = marked.join(accepted, "request_id", "left").select("request_id", outcome.alias("outcome"), *DOCTOR_SLOT)
    return _inserted(db, req, cut_lineage(outcomes))


def edit_schedules(db: ClinicTables, req: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply session edits; remain = min(remain, new total), never raised back.

    ``req``: request_id, request_time, schedule_id and the session's form
    fields. Invalid edits change nothing. The last valid edit per session sets
    the fields; remain_slots ends at the minimum of the stored remain and
    every valid new total. Returns (per edited session: total_slots,
    remain_slots, valid_edits; the new schedule table).
    """
    checked = with_active_doctor(req, db.doctor)
    checked = checked.withColumn("_ok", F.size(violations(checked, "schedule")) == 0).drop("_doctor_active")
    valid = checked.filter("_ok")
    last = Window.partitionBy("schedule_id").orderBy(F.col("request_time").desc(), F.col("request_id").desc())
    fields = ["doctor_id", "date", "time_slot", "room_address", "reg_fee", "total_slots"]
    latest = (valid.withColumn("_n", F.row_number().over(last)).filter("_n = 1")
              .select("schedule_id", *[F.col(c).alias(f"_new_{c}") for c in fields]))
    low = valid.groupBy("schedule_id").agg(F.min("total_slots").alias("_min_total"))
    counts = checked.groupBy("schedule_id").agg(F.sum(F.col("_ok").cast("int")).alias("valid_edits"))
    s = db.schedule.join(latest, "schedule_id", "left").join(low, "schedule_id", "left")
    new = s.select(
        "schedule_id",
        *[F.when(F.col("_min_total").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in fields],
        F.when(F.col("_min_total").isNotNull(), F.least("remain_slots", "_min_total"))
        .otherwise(F.col("remain_slots")).alias("remain_slots"))
    report = new.join(counts, "schedule_id").select("schedule_id", "total_slots", "remain_slots",
                                                    F.col("valid_edits").cast("int"))
    return report, new


def formulary_options(db: ClinicTables, formulary: DataFrame) -> DataFrame:
    """Items each department may order, by formulary name; unlisted pairs get the whole catalogue.

    ``formulary``: department, kind ('drug' or 'check'), item_name.
    Departments are those of doctors. The whole-catalogue fallback pairs
    departments with the catalogue part by part, each part a join key.
    """
    catalog = (db.drug.select(F.lit("drug").alias("kind"), F.col("drug_id").alias("item_id"), "name")
               .unionByName(db.check_item.select(F.lit("check").alias("kind"), "item_id", "name")))
    depts = db.doctor.select("department").filter(F.col("department").isNotNull()).distinct()
    listed_pairs = formulary.select("department", "kind").distinct()
    listed = (formulary.join(depts, "department")
              .join(catalog, (formulary["kind"] == catalog["kind"]) & (formulary["item_name"] == catalog["name"]))
              .select("department", formulary["kind"], "item_id"))
    kinds = depts.select("department", F.explode(F.array(F.lit("drug"), F.lit("check"))).alias("kind"))
    unlisted = kinds.join(listed_pairs, ["department", "kind"], "left_anti")
    parts = unlisted.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CATALOG_PARTS - 1))))
    whole = parts.join(catalog.withColumn("_part", F.pmod("item_id", F.lit(CATALOG_PARTS)).cast("int")), ["kind", "_part"]).select("department", "kind", "item_id")
    return listed.unionByName(whole).distinct()
