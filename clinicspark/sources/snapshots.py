"""Snapshots: one folder holding every table of one consistent version.

Plain Parquet folders have no transactional commit across tables, so a
snapshot is written table by table and then sealed with a manifest. Readers
accept only sealed snapshots; a job that dies half way leaves an unsealed
folder that is simply written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicspark.sources.tables import SCHEMAS, ClinicTables, conform, table_path

MANIFEST = "_manifest"


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], path: str,
                   partitions: dict[str, int] | None = None) -> str:
    """Write ``tables`` under ``path`` (overwriting) and seal the snapshot.

    ``partitions`` optionally maps a table to a number of output files,
    repartitioned by its first column so a key's rows stay together.
    """
    partitions = partitions or {}
    for name, df in tables.items():
        write_table(df, name, path, partitions.get(name))
    seal_snapshot(spark, list(tables), path)
    return path


def write_table(df: DataFrame, name: str, path: str, partitions: int | None = None) -> None:
    """Write one table of a snapshot that is sealed later."""
    out = conform(df, name) if name in SCHEMAS else df
    if partitions:
        out = out.repartition(partitions, out.columns[0])
    out.write.mode("overwrite").parquet(table_path(path, name))


def seal_snapshot(spark: SparkSession, names: list[str], path: str) -> None:
    """Name the tables of a snapshot once all are written; only then does it count."""
    manifest = spark.createDataFrame([(n,) for n in sorted(names)], "table_name string")
    manifest.coalesce(1).write.mode("overwrite").json(f"{path.rstrip('/')}/{MANIFEST}")


def snapshot_tables(spark: SparkSession, path: str) -> list[str]:
    """Names of the tables of a sealed snapshot; raises if it is not sealed."""
    try:
        rows = spark.read.schema("table_name string").json(f"{path.rstrip('/')}/{MANIFEST}")
        return [r["table_name"] for r in rows.select("table_name").collect()]
    except Exception as exc:  # the manifest is missing: the snapshot was never sealed
        raise RuntimeError(f"{path} is not a complete snapshot") from exc


def read_snapshot(spark: SparkSession, path: str) -> ClinicTables:
    """Open a sealed snapshot as a table bundle."""
    snapshot_tables(spark, path)
    return ClinicTables.load(spark, path)
