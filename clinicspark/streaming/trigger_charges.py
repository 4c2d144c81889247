"""Trigger billing as a stream: each arrival batch of order lines is billed once.

The clinic's database billed new prescription and examination lines in AFTER
INSERT triggers, one unpaid WeChat charge per visit and fee type per INSERT
statement, pricing each line at its catalogue price whatever its quantity.
Here a micro-batch stands for one INSERT: ``foreachBatch`` bills it with the
batch operator and writes the charges into a folder keyed by the batch id,
so a batch replayed after a restart overwrites its own charges instead of
billing twice.

What each visit was charged so far is a streaming aggregate of its own. Its
state holds one row for each visit and fee type, and the totals are read from
there, however many batches have passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicspark.operators.billing import batch_charges
from clinicspark.sources.tables import SCHEMAS, ClinicTables, table_glob
from clinicspark.session import work_dir
from clinicspark.streaming.state import state_on_disk

CHARGED = ("registration_id", "fee_type", "insurance_amount", "self_pay_amount")


def _bill_batch(db: ClinicTables, kind: str, out: str, top: int):
    """Write a batch's charges as payment rows.

    Their keys follow the stored ones and hold the batch and the visit, so a
    replay gives the same keys. Visits whose lines all lack a price or rate owe
    nothing and get no charge.
    """
    stream = ("medication_detail", "check_detail").index(kind)

    def write(batch: DataFrame, batch_id: int) -> None:
        empty_m = db.medication_detail.limit(0)
        empty_c = db.check_detail.limit(0)
        lines = (batch, empty_c) if kind == "medication_detail" else (empty_m, batch)
        charges = batch_charges(db, *lines).where(F.col("insurance_amount").isNotNull())
        first = top + 1 + ((2 * batch_id + stream) << 40)
        charges.withColumns({
            "payment_id": F.lit(first) + F.coalesce("registration_id", F.lit((1 << 40) - 1)),
            "pay_time": F.current_timestamp().cast("timestamp_ntz"), "batch_id": F.lit(batch_id)}).write.mode("overwrite") \
            .parquet(f"{out}/{kind}/batch_id={batch_id}")
    return write


def _read_lines(spark: SparkSession, kind: str, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[kind])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_trigger_charges(spark: SparkSession, root: str, medication_path: str, check_path: str, out: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Bill every available line file of both detail streams and add it to the totals, then stop (restartable)."""
    db = ClinicTables.load(spark, root)
    top = db.payment.agg(F.max("payment_id")).first()[0] or 0
    lines = {"medication_detail": _read_lines(spark, "medication_detail", medication_path, max_files_per_trigger),
             "check_detail": _read_lines(spark, "check_detail", check_path, max_files_per_trigger)}
    queries = [(kind, stream.writeStream.foreachBatch(_bill_batch(db, kind, out, top))) for kind, stream in lines.items()]
    queries.append(("totals", batch_charges(db, *lines.values()).select(*CHARGED).writeStream.outputMode("update").format("noop")))
    for name, query in queries:
        with state_on_disk(spark):
            started = query.option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
        started.awaitTermination()


def read_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What each visit was charged so far per fee type, from the state of the running totals."""
    state = spark.read.format("statestore").load(f"{checkpoint}/totals")
    sums = F.col("value").cast("struct<insurance_amount:double,self_pay_amount:double>")
    return state.select("key.*", sums.alias("v")).select("registration_id", "fee_type", "v.*").where("insurance_amount is not null")


def read_charges(spark: SparkSession, out: str) -> DataFrame:
    """All charges written by the stream, one row per visit, fee type and batch."""
    parts = []
    for kind in ("medication_detail", "check_detail"):
        parts.append(spark.read.parquet(f"{out}/{kind}"))
    return parts[0].unionByName(parts[1])


def trigger_charges_job(spark: SparkSession, root: str) -> DataFrame:
    """Trigger charges of both detail tables of ``root`` read as streams, summed per visit and fee type."""
    work = work_dir(spark, "trigger-charges")
    run_trigger_charges(spark, root, table_glob(root, "medication_detail"), table_glob(root, "check_detail"),
                        f"{work}/out", f"{work}/checkpoint")
    return read_totals(spark, f"{work}/checkpoint")
