"""Whole-table checks: the Spark operators equal sequential loops over the logged requests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clinicspark import ClinicTables
from clinicspark.operators import consultation, payments
from tests import sequential

SCALES = ["sf0.01", "odd"]


def _root(data_dir, scale):
    path = os.path.join(data_dir, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


def _by(df, key):
    return {getattr(r, key): r for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_settlements(spark, data_dir, scale):
    db = ClinicTables.load(spark, _root(data_dir, scale))
    want = sequential.settle(_by(db.sys_user, "id"), _by(db.patient, "patient_id"),
                             _by(db.registration, "registration_id"), _by(db.payment, "payment_id"),
                             db.requests("pay").toPandas())
    got = {r.request_id: (r.outcome, sequential.units(r.balance_after))
           for r in payments.settle_payments(db).outcomes.collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_cancellations(spark, data_dir, scale):
    db = ClinicTables.load(spark, _root(data_dir, scale))
    want = sequential.cancel(_by(db.sys_user, "id"), _by(db.schedule, "schedule_id"),
                             _by(db.registration, "registration_id"), db.requests("cancel").toPandas())
    got = {r.request_id: r.outcome for r in payments.cancel_registrations(db).outcomes.collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_dispensing(spark, data_dir, scale):
    db = ClinicTables.load(spark, _root(data_dir, scale))
    lines = (consultation.parse_order_tokens(db.requests("save")).filter(
        (F.col("list_name") == "medications") & (F.col("status") == "OK"))
        .select("request_id", "request_time", "position", F.col("item_id").alias("drug_id"), "quantity"))
    want = sequential.dispense({r.drug_id: r.stock for r in db.drug.collect()}, lines.toPandas())
    got = {(r.request_id, r.position): (r.outcome, r.stock_after)
           for r in consultation.dispense_stock(db).outcomes.collect()}
    assert got == want
