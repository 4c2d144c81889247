"""Visit tables stored in buckets, so that jobs on whole visits don't shuffle them.

Bills, invoices and visit records all bring the rows of a visit together. Stored once in buckets of registration_id,
five tables are read that way by every later job: groupings and joins on the visit then need no exchange. The price is
one shuffle when the tables are stored.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from clinicspark.sources.tables import SCHEMAS, ClinicTables, conform, table_path

VISIT_TABLES = ("registration", "medical_record", "payment", "medication_detail", "check_detail")
VISIT = "registration_id"


def _table_name(path: str, name: str) -> str:
    return re.sub(r"\W+", "_", f"{path}_{name}").strip("_").lower()


def store_by_visit(db: ClinicTables, path: str, buckets: int) -> ClinicTables:
    """Store the visit tables of ``db`` at ``path`` in ``buckets`` sorted by visit, and return ``db`` reading them there.

    Choose ``buckets`` so that one of the largest table fits a task's memory: a table of 1 TB takes some 8,000. Every
    table has as many, which lets Spark join bucket with bucket.
    """
    for name in VISIT_TABLES:
        (conform(db.table(name), name).repartition(buckets, VISIT).write.bucketBy(buckets, VISIT).sortBy(VISIT)
         .option("path", table_path(path, name)).saveAsTable(_table_name(path, name)))
    return read_by_visit(db, path, buckets)


def read_by_visit(db: ClinicTables, path: str, buckets: int) -> ClinicTables:
    """``db`` with the visit tables that ``store_by_visit`` wrote to ``path``, also in a session that doesn't know them."""
    return db.replace(**{name: _known(db.spark, path, name, buckets) for name in VISIT_TABLES})


def _known(spark: SparkSession, path: str, name: str, buckets: int):
    table = _table_name(path, name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY ({VISIT}) SORTED BY ({VISIT}) "
              f"INTO {buckets} BUCKETS LOCATION '{table_path(path, name)}'")
    return spark.table(table)
