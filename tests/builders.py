"""Small clinic tables built in tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from clinicspark.sources.tables import SCHEMAS, ClinicTables


def frame(spark: SparkSession, name: str, rows: list[dict]):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def tables(spark: SparkSession, **rows: list[dict]) -> ClinicTables:
    return ClinicTables.from_frames(spark, **{name: frame(spark, name, r) for name, r in rows.items()})


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
