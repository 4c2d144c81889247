"""Jobs on whole visits read bucketed tables without shuffling them."""

from __future__ import annotations

import os

from clinicspark import ClinicTables
from clinicspark.operators import visits
from clinicspark.sources.buckets import VISIT_TABLES, _table_name, read_by_visit, store_by_visit
from tests.compare import assert_same


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visit_jobs_need_no_shuffle(spark, data_dir, scratch_dir):
    db = ClinicTables.load(spark, os.path.join(data_dir, "odd"))
    path = f"{scratch_dir}/visits"
    stored = store_by_visit(db, path, 4)
    for job in (visits.visit_record, visits.visit_totals):
        assert "Exchange hashpartitioning" in _plan(job(db))
        assert "Exchange hashpartitioning" not in _plan(job(stored))
        assert_same(job(stored), job(db).toPandas())
    for name in VISIT_TABLES:  # as in a new session
        spark.sql(f"DROP TABLE {_table_name(path, name)}")
    again = read_by_visit(db, path, 4)
    assert "Exchange hashpartitioning" not in _plan(visits.visit_record(again))
    assert again.payment.count() == db.payment.count()
