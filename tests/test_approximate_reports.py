"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from clinicspark import ClinicTables
from clinicspark.operators import reports


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_distinct_patients_within_five_percent(spark, data_dir, scale):
    db = ClinicTables.load(spark, os.path.join(data_dir, scale))
    est = {(r.department, r.month): r.patients_estimate
           for r in reports.approx_distinct_patients_by_department(db).collect()}
    s = db.schedule.select("schedule_id", "doctor_id", "date")
    d = db.doctor.select("doctor_id", "department")
    exact = (db.registration.filter(F.col("patient_id").isNotNull() & F.col("visit_status").isNotNull()
                                    & (F.col("visit_status") != "已取消"))
             .join(s, "schedule_id").join(d, "doctor_id")
             .groupBy("department", F.trunc("date", "month").alias("month"))
             .agg(F.countDistinct("patient_id").alias("n")).collect())
    assert {(r.department, r.month) for r in exact} == set(est)
    for r in exact:
        e = est[(r.department, r.month)]
        assert abs(e - r.n) <= (2 if r.n < 40 else 0.05 * r.n), (r, e)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_fee_quantiles_within_rank_error(spark, data_dir, scale):
    db = ClinicTables.load(spark, os.path.join(data_dir, scale))
    charges = reports.visit_charges(db).toPandas()
    got = {r.department: r for r in reports.approx_fee_quantiles_by_department(db).collect()}
    for dept, g in charges.groupby("department", dropna=False):
        key = None if isinstance(dept, float) and math.isnan(dept) else dept
        values = sorted(g["charge"].tolist())
        n = len(values)
        row = got[key]
        assert row.visits == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-9)]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (dept, q, v)
