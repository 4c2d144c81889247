"""What each day of a mixed request log changes, row by row.

The whole log is decided once, in a fixed number of jobs however many days it has. Its effects are then cut by day: of
each row only the state at the end of a day counts, and a day that leaves a row as it was changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.operators import booking, consultation
from clinicspark.operators.mixed import Decided
from clinicspark.operators.payments import ORDER, UNITS, units
from clinicspark.sources.tables import KEYS, SCHEMAS, ClinicTables

INSERTED, UPDATED, DELETED = "inserted", "updated", "deleted"


def _day(time: str = "request_time") -> Column:
    return F.to_date(time).alias("changed_on")


def _recounted(db: ClinicTables, name: str, column: str, moves: DataFrame, value: Column) -> DataFrame:
    """Rows whose number ``column`` has moved by the end of a day; ``value`` makes it from the sum ``_moved`` so far.

    ``moves`` has the key, ``changed_on`` and ``by``. Unknown numbers stay unknown, so such rows don't change.
    """
    key = KEYS[name]
    days = moves.groupBy(key, "changed_on").agg(F.sum("by").alias("_by"))
    so_far = Window.partitionBy(key).orderBy("changed_on")
    days = days.withColumn("_moved", F.sum("_by").over(so_far)).where("_by <> 0")
    return days.join(db.table(name).where(F.col(column).isNotNull()), key).withColumn(column, value).select(
        "changed_on", F.lit(UPDATED).alias("change"), *SCHEMAS[name].fieldNames())


def _digest(*columns: str) -> Column:
    """32 bytes that tell long texts apart, so that stored ones needn't be shuffled to be compared."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])), 256))


def _rewritten(db: ClinicTables, name: str, versions: DataFrame, value: Callable[..., Column] = F.struct) -> DataFrame:
    """Rows that are new, other or gone at the end of a day.

    ``versions`` has the key, ``at`` (the order of changes), ``gone``, and the columns that changes set, as each left
    them; a row's other columns stay as stored. ``value`` makes of these columns what is compared.
    """
    key, columns = KEYS[name], SCHEMAS[name].fieldNames()
    own = [c for c in columns if c in versions.columns and c != key]
    last = versions.groupBy(key, F.to_date("at.request_time").alias("changed_on")).agg(
        F.max_by(F.struct("gone", *own), "at").alias("v")).select(key, "changed_on", "v.*").withColumn("_now", value(*own))
    stored = db.table(name).select(key, value(*own).alias("_was"), F.lit(True).alias("_stored"),
                                   *[c for c in columns if c not in own and c != key])
    before = Window.partitionBy(key).orderBy("changed_on")
    held = F.coalesce(~F.lag("gone").over(before), "_stored", F.lit(False))
    same = F.coalesce(F.lag("_now").over(before), "_was").eqNullSafe(F.col("_now"))
    change = (F.when(held & F.col("gone"), DELETED).when(~held & ~F.col("gone"), INSERTED)
              .when(held & ~F.col("gone") & ~same, UPDATED))
    return last.join(stored, key, "left").withColumn("change", change).where("change is not null").select(
        "changed_on", "change", *columns)


def _replaced_lines(db: ClinicTables, name: str, days: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines that a day's last save of a visit adds, and those of its earlier saves or of the table that go."""
    columns = SCHEMAS[name].fieldNames()
    added = lines.join(days.select("request_id", "changed_on", "next_day"), "request_id")
    stored = db.table(name).join(days.where("n = 1").select("registration_id", "changed_on"), "registration_id")
    parts = [(added, "changed_on", INSERTED), (added.where("next_day is not null"), "next_day", DELETED), (stored, "changed_on", DELETED)]
    return reduce(DataFrame.unionByName, [rows.select(F.col(day).alias("changed_on"), F.lit(change).alias("change"), *columns)
                                          for rows, day, change in parts])


def _new_rows(rows: DataFrame, time: str) -> DataFrame:
    return rows.select(_day(time), F.lit(INSERTED).alias("change"), *rows.columns)


def changes_by_day(db: ClinicTables, decided: Decided) -> dict[str, DataFrame]:
    """For each table that a mixed log changes: ``changed_on``, ``change`` (inserted, updated or deleted) and the row.

    A row is listed once for each day that leaves it other than the day before; a deleted one needs only its key.
    """
    saves = decided.saves
    booked = decided.bookings.where("outcome = 'ACCEPTED'")
    at = F.struct(*ORDER).alias("at")

    slots = booked.select("schedule_id", _day(), F.lit(-1).alias("by")).unionByName(
        decided.cancelled.select("schedule_id", _day(), F.lit(1).alias("by")))
    money = decided.paid.select("patient_id", _day(), F.col("change").alias("by")).unionByName(
        decided.cancelled.where("change <> 0").select(F.col("_reg_patient").alias("patient_id"), _day(),
                                                      F.col("change").alias("by")))
    used = saves.stock.where("outcome = 'ACCEPTED'").select("drug_id", _day(), (-F.col("quantity")).alias("by"))

    visits, fees = booking.new_visits(db, decided.bookings)
    status = decided.cancelled.select(at, "registration_id", F.lit(codes.CANCELLED).alias("visit_status")).unionByName(
        saves.saved.select(at, "registration_id", F.lit(codes.VISITED).alias("visit_status"))).withColumn(
        "gone", F.lit(False))

    settled = decided.paid.select(at, "payment_id", F.col("request_time").alias("pay_time"), F.lit(False).alias("gone"))
    voided = decided.cancelled.where("_pay_id is not null").select(
        at, F.col("_pay_id").alias("payment_id"), F.lit(None).cast("timestamp_ntz").alias("pay_time"), F.lit(True).alias("gone"))
    charges = settled.unionByName(voided).withColumns({
        "pay_status": F.lit(codes.PAID), "pay_method": F.lit(codes.METHOD_INSURANCE)})
    bills = consultation.new_bills(saves.outcomes, db.payment.select("payment_id").unionByName(fees.select("payment_id")))

    # of each visit, the last save of a day leaves its lines until the next day with a save
    along = Window.partitionBy("registration_id").orderBy("changed_on")
    days = saves.saved.groupBy("registration_id", _day()).agg(F.max(F.struct(*ORDER)).alias("last")).select(
        "registration_id", "changed_on", "last.request_id", F.row_number().over(along).alias("n"),
        F.lead("changed_on").over(along).alias("next_day"))
    drugs, checks = consultation.new_lines(db, saves, days)
    last_saves = saves.saved.join(days.select("request_id"), "request_id", "left_semi")
    records = consultation.medical_records(last_saves).withColumns(
        {"at": F.struct(F.col("visit_time").alias("request_time")), "gone": F.lit(False)})
    return {
        "schedule": _recounted(db, "schedule", "remain_slots", slots, (F.col("remain_slots") + F.col("_moved")).cast("int")),
        "patient": _recounted(db, "patient", "insurance_balance", money,
                              (units("insurance_balance") + F.col("_moved")) / UNITS),
        "drug": _recounted(db, "drug", "stock", used, (F.col("stock") + F.col("_moved")).cast("int")),
        "registration": _new_rows(visits, "reg_time").unionByName(_rewritten(db, "registration", status)),
        "payment": _new_rows(fees, "pay_time").unionByName(_new_rows(bills, "pay_time")).unionByName(
            _rewritten(db, "payment", charges)),
        "medical_record": _rewritten(db, "medical_record", records, _digest),
        "medication_detail": _replaced_lines(db, "medication_detail", days, drugs),
        "check_detail": _replaced_lines(db, "check_detail", days, checks),
    }
