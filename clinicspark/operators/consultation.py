"""Consultation saves: order tokens, examination lines, stock dispensing and billing.

A doctor's save upserts the visit's record, replaces its prescription and
examination lines, uses drug stock, bills the drug and examination charges
and marks the visit visited. Whole-save checks are static, so rejected saves
are set aside before the stock fold and use nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicspark import codes
from clinicspark.functions.tokens import parse_check_token, parse_medication_token
from clinicspark.operators.applied import Applied
from clinicspark.operators.folds import ACCEPTED, BAD, LOW, greedy_consume
from clinicspark.operators.ordering import with_new_keys
from clinicspark.session import cut_lineage
from clinicspark.sources.tables import RECORD_FIELDS, ClinicTables

ORDER = ["request_time", "request_id", "position"]


def _tokens(saves: DataFrame, list_name: str) -> DataFrame:
    parse = parse_medication_token if list_name == "medications" else parse_check_token
    exploded = saves.select("request_id", "request_time", F.posexplode(list_name).alias("position", "token"))
    return exploded.select("request_id", "request_time", F.lit(list_name).alias("list_name"),
                           F.col("position").cast("int").alias("position"), "token",
                           parse(F.col("token")).alias("p")).select(
        "request_id", "request_time", "list_name", "position", "token", "p.status", "p.item_id", "p.quantity")


def parse_order_tokens(saves: DataFrame) -> DataFrame:
    """Every medication and examination token of the saves, parsed.

    ``saves`` holds one row per save request (request_id, request_time,
    medications, checks). status is NONE, OK or MALFORMED; item_id and
    quantity are set for OK tokens (examinations: quantity 1).
    """
    return _tokens(saves, "medications").unionByName(_tokens(saves, "checks"))


def record_checks(saves: DataFrame, check_item: DataFrame) -> DataFrame:
    """Examination lines of each save: token i paired with result i, or '无' when absent.

    Placeholders, malformed tokens and unknown items give no line but keep
    their positions. billed is true unless the result is exactly '无'.
    """
    pairs = saves.select("request_id", "request_time", "check_results",
                         F.posexplode("checks").alias("position", "token"))
    has = F.coalesce(F.col("position") < F.size("check_results"), F.lit(False))
    result = F.when(has, F.get(F.col("check_results"), F.col("position"))).otherwise(F.lit(codes.NONE_RESULT))
    parsed = pairs.select("request_id", "request_time", F.col("position").cast("int").alias("position"),
                          parse_check_token(F.col("token")).alias("p"), result.alias("result"))
    ok = parsed.filter(F.col("p.status") == "OK").select(
        "request_id", "request_time", "position", F.col("p.item_id").alias("item_id"), "result")
    known = ok.join(check_item.select("item_id"), "item_id")
    billed = F.col("result").isNull() | (F.col("result") != codes.NONE_RESULT)
    return known.select("request_id", "request_time", "position", "item_id", "result",
                        F.lit(1).alias("quantity"), billed.alias("billed"))


def _dispense(lines: DataFrame, drug: DataFrame) -> DataFrame:
    """Stock fold of medication lines (request_id, request_time, position, drug_id, quantity)."""
    known = lines.join(drug.select("drug_id"), "drug_id", "left_semi")
    unknown = lines.join(drug.select("drug_id"), "drug_id", "left_anti").select(
        *lines.columns, F.lit("UNKNOWN_DRUG").alias("outcome"), F.lit(None).cast("long").alias("after"))
    folded = greedy_consume(known, drug.select("drug_id", "stock"), "drug_id", ORDER, "quantity", "stock")
    named = folded.withColumn("outcome", F.when(F.col("outcome") == LOW, "LOW_STOCK")
                              .when(F.col("outcome") == BAD, "BAD_QUANTITY").otherwise(F.col("outcome")))
    return named.unionByName(unknown)


def _stock_after(drug: DataFrame, decided: DataFrame) -> DataFrame:
    used = (decided.filter(F.col("outcome") == ACCEPTED).groupBy("drug_id")
            .agg(F.sum("quantity").alias("_used")))
    return drug.join(used, "drug_id", "left").withColumn(
        "stock", (F.col("stock") - F.coalesce(F.col("_used"), F.lit(0))).cast("int")).drop("_used")


def dispense_stock(db: ClinicTables) -> Applied:
    """Walk every well-formed prescription token of the logged saves against drug stock.

    Lines are OK medication tokens of distinct saves, in (request_time,
    request_id, position) order; authorization and whole-save rules do not
    apply. Outcomes: UNKNOWN_DRUG, LOW_STOCK, BAD_QUANTITY or ACCEPTED, with
    the drug's stock after the line. The new drug table carries final stock.
    """
    saves = db.requests("save")
    toks = _tokens(saves, "medications").filter(F.col("status") == "OK").select(
        "request_id", "request_time", "position", F.col("item_id").alias("drug_id"), "quantity")
    decided = _dispense(toks, db.drug)
    out = decided.select("request_id", "position", "drug_id", "quantity", "outcome",
                         F.col("after").cast("int").alias("stock_after"))
    return Applied(out, {"drug": _stock_after(db.drug, decided)})


def dispense_shortfall(db: ClinicTables) -> DataFrame:
    """Per stored drug: lines and units of the logged saves that stock could not cover, the first, and the stock left."""
    applied = dispense_stock(db)
    times = db.requests("save").select("request_id", "request_time")
    short = (applied.outcomes.where("outcome = 'LOW_STOCK' and quantity > 0").join(times, "request_id").groupBy("drug_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"), F.min("request_time").alias("first_short")))
    return applied.tables["drug"].join(short, "drug_id", "left").select(
        "drug_id", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("short_lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("short_units"), "first_short",
        F.coalesce("stock", F.lit(0)).cast("int").alias("stock_left"))


def _classify_saves(db: ClinicTables, saves: DataFrame) -> DataFrame:
    """Whole-save outcome: NOT_FOUND, FORBIDDEN, MALFORMED, BAD_DATA or SAVED."""
    reg = db.registration.select("registration_id", "schedule_id", F.lit(True).alias("_reg"))
    s = db.schedule.select("schedule_id", "doctor_id")
    d = db.doctor.select("doctor_id", F.col("user_id").alias("_doctor_user"))
    toks = parse_order_tokens(saves)
    drug = db.drug.select(F.col("drug_id").alias("item_id"), F.lit("medications").alias("list_name"),
                          (F.col("price").isNull() | F.col("insurance_rate").isNull()).alias("_null"))
    item = db.check_item.select("item_id", F.lit("checks").alias("list_name"),
                                (F.col("price").isNull() | F.col("insurance_rate").isNull()).alias("_null"))
    flags = toks.join(drug.unionByName(item), ["item_id", "list_name"], "left").groupBy("request_id").agg(
        F.max(F.col("status") == "MALFORMED").alias("_malformed"),
        F.max(F.coalesce(F.col("_null"), F.lit(False))).alias("_null_price"))
    # records are long, so only the ids go through these joins
    c = (saves.select("request_id", "user_id", "registration_id").join(reg, "registration_id", "left").join(s, "schedule_id", "left").join(d, "doctor_id", "left")
         .join(flags, "request_id", "left"))
    authorized = F.col("user_id").isNotNull() & (F.col("_doctor_user") == F.col("user_id"))
    outcome = (F.when(F.col("_reg").isNull(), "NOT_FOUND")
               .when(~F.coalesce(authorized, F.lit(False)), "FORBIDDEN")
               .when(F.coalesce("_malformed", F.lit(False)), "MALFORMED")
               .when(F.coalesce("_null_price", F.lit(False)), "BAD_DATA")
               .otherwise("SAVED"))
    return saves.select("request_id", "request_time", "user_id", "registration_id", "record", "medications", "checks",
                        "check_results").join(c.select("request_id", outcome.alias("outcome")), "request_id")


@dataclass
class Saves:
    """Decided consultation saves.

    ``outcomes`` has a row for every request, with what it bills. ``saved`` holds the requests that succeeded,
    ``medications`` and ``checks`` their kept lines, and ``stock`` every medication line's outcome.
    """

    outcomes: DataFrame
    saved: DataFrame
    medications: DataFrame
    checks: DataFrame
    stock: DataFrame


def decide_saves(db: ClinicTables) -> Saves:
    """Outcome, lines and charges of the logged saves in (request_time, request_id) order."""
    saves = db.requests("save")
    classified = cut_lineage(_classify_saves(db, saves))
    ok = classified.filter(F.col("outcome") == "SAVED").select(
        "request_id", "request_time", "registration_id", "record", "medications", "checks", "check_results")

    meds = _tokens(ok, "medications").filter(F.col("status") == "OK").select(
        "request_id", "request_time", "position", F.col("item_id").alias("drug_id"), "quantity")
    decided = _dispense(meds, db.drug)
    drug = db.drug.select("drug_id", "price", "insurance_rate")
    kept_meds = (decided.filter(F.col("outcome") == ACCEPTED).drop("outcome", "after")
                 .join(ok.select("request_id", "registration_id"), "request_id"))
    med_cost = kept_meds.join(drug, "drug_id").select(
        "request_id", (F.col("price") * F.col("quantity")).alias("_cost"),
        (F.col("price") * F.col("quantity") * F.col("insurance_rate")).alias("_ins"))
    med_sums = med_cost.groupBy("request_id").agg(F.count(F.lit(1)).alias("drug_lines"),
                                                  F.sum("_cost").alias("_dcost"), F.sum("_ins").alias("_dins"))

    checks = record_checks(ok, db.check_item).join(ok.select("request_id", "registration_id"), "request_id")
    item = db.check_item.select("item_id", "price", "insurance_rate")
    chk_cost = checks.join(item, "item_id").select(
        "request_id", F.when(F.col("billed"), F.col("price")).otherwise(F.lit(0.0)).alias("_cost"),
        F.when(F.col("billed"), F.col("price") * F.col("insurance_rate")).otherwise(F.lit(0.0)).alias("_ins"))
    chk_sums = chk_cost.groupBy("request_id").agg(F.count(F.lit(1)).alias("check_lines"),
                                                  F.sum("_cost").alias("_ccost"), F.sum("_ins").alias("_cins"))

    saved = F.col("outcome") == "SAVED"

    def amount(cost: str, value) -> F.Column:
        return F.when(saved & (F.coalesce(F.col(cost), F.lit(0.0)) != 0), value)

    out = cut_lineage(classified.join(med_sums, "request_id", "left").join(chk_sums, "request_id", "left").select(
        "request_id", "outcome", "registration_id",
        F.when(saved, F.coalesce("drug_lines", F.lit(0))).cast("int").alias("drug_lines"),
        F.when(saved, F.coalesce("check_lines", F.lit(0))).cast("int").alias("check_lines"),
        amount("_dcost", F.col("_dins")).alias("drug_insurance"),
        amount("_dcost", F.col("_dcost") - F.col("_dins")).alias("drug_self_pay"),
        amount("_ccost", F.col("_cins")).alias("check_insurance"),
        amount("_ccost", F.col("_ccost") - F.col("_cins")).alias("check_self_pay"),
        "request_time",
    ))
    return Saves(out, ok, kept_meds, checks, decided)


def save_consultations(db: ClinicTables) -> Applied:
    """Apply the logged consultation saves in (request_time, request_id) order.

    A SAVED save upserts the medical record (visit_time = request_time),
    replaces the visit's lines with its kept lines, uses stock for later
    saves, appends PENDING drug and examination charges with a positive cost,
    and marks the visit visited. Saving a visit again replaces its lines but
    neither returns stock nor voids earlier charges, as in the clinic's
    system. A rejected save changes nothing.
    """
    saves = decide_saves(db)
    return Applied(saves.outcomes.drop("request_time"), save_tables(db, saves))


def medical_records(saved: DataFrame) -> DataFrame:
    """The medical record that each save writes."""
    return saved.select("registration_id", F.col("request_time").alias("visit_time"),
                        *[F.col(f"record.{f}").alias(f) for f in RECORD_FIELDS])


def new_lines(db: ClinicTables, saves: Saves, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prescription and examination lines of the ``kept`` saves (request_id), with new keys and their request_id."""
    order = [F.col(c) for c in ORDER]
    meds = with_new_keys(saves.medications.join(kept.select("request_id"), "request_id", "left_semi"),
                         db.medication_detail, "detail_id", order)
    checks = with_new_keys(saves.checks.join(kept.select("request_id"), "request_id", "left_semi"),
                           db.check_detail, "check_id", order)
    return (meds.select("detail_id", "registration_id", "drug_id", F.col("quantity").cast("int"), "request_id"),
            checks.select("check_id", "registration_id", "item_id", "result", F.col("quantity").cast("int"), "request_id"))


def new_bills(outcomes: DataFrame, payment: DataFrame) -> DataFrame:
    """The pending drug and examination charges that saves add, with keys above those of ``payment``."""
    def charge(kind: int, fee: str, name: str) -> DataFrame:
        return outcomes.where((F.col("outcome") == "SAVED") & F.col(f"{name}_insurance").isNotNull()).select(
            "request_id", "request_time", F.lit(kind).alias("_k"), "registration_id", F.lit(fee).alias("fee_type"),
            F.col(f"{name}_insurance").alias("insurance_amount"), F.col(f"{name}_self_pay").alias("self_pay_amount"))

    bills = charge(0, codes.FEE_DRUG, "drug").unionByName(charge(1, codes.FEE_CHECK, "check"))
    return with_new_keys(bills, payment, "payment_id", [F.col("request_time"), F.col("request_id"), F.col("_k")]).select(
        "payment_id", "registration_id", "fee_type", "insurance_amount", "self_pay_amount",
        F.lit(codes.METHOD_PENDING).alias("pay_method"), F.col("request_time").alias("pay_time"),
        F.lit(codes.PENDING).alias("pay_status"))


def save_tables(db: ClinicTables, saves: Saves) -> dict[str, DataFrame]:
    """New versions of the tables a batch of saves changes."""
    last = Window.partitionBy("registration_id").orderBy(F.col("request_time").desc(), F.col("request_id").desc())
    final = saves.saved.withColumn("_n", F.row_number().over(last)).filter("_n = 1")
    touched = final.select("registration_id")
    medical_record = db.medical_record.join(touched, "registration_id", "left_anti").unionByName(medical_records(final))
    meds, checks = new_lines(db, saves, final)
    medication_detail = db.medication_detail.join(touched, "registration_id", "left_anti").unionByName(
        meds.drop("request_id"))
    check_detail = db.check_detail.join(touched, "registration_id", "left_anti").unionByName(checks.drop("request_id"))
    payment = db.payment.unionByName(new_bills(saves.outcomes, db.payment))
    visited = touched.withColumn("_visited", F.lit(True))
    registration = db.registration.join(visited, "registration_id", "left").withColumn(
        "visit_status", F.when(F.col("_visited"), F.lit(codes.VISITED)).otherwise(F.col("visit_status"))
    ).drop("_visited")
    return {
        "medical_record": medical_record, "medication_detail": medication_detail,
        "check_detail": check_detail, "payment": payment, "registration": registration,
        "drug": _stock_after(db.drug, saves.stock),
    }
