"""Declared schemas and typed loading of the clinic tables.

Every table is read with an explicit schema (no inference), so a column that is
missing from a file reads as NULL instead of failing, and types never drift
between snapshots. Each table is one Parquet dataset named ``NAME.parquet``
under a root folder; the folder may be local or any Hadoop-compatible store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()
TS, DT = TimestampNTZType(), DateType()

RECORD_FIELDS = (
    "chief_complaint",
    "present_illness",
    "past_history",
    "allergy_history",
    "physical_exam",
    "diagnosis",
    "suggestion",
)

SCHEMAS: dict[str, StructType] = {
    "sys_user": _struct(
        ("id", L, True), ("username", S, True), ("password_hash", S, True),
        ("role", S, True), ("id_card", S, True), ("patient_id", L, True),
    ),
    "doctor": _struct(
        ("doctor_id", L, True), ("name", S, True), ("gender", S, True), ("title", S, True),
        ("department", S, True), ("phone", S, True), ("status", S, True), ("user_id", L, True),
    ),
    "patient": _struct(
        ("patient_id", L, True), ("name", S, True), ("gender", S, True), ("birth_date", DT, True),
        ("contact", S, True), ("id_card", S, True), ("insurance_card", S, True),
        ("insurance_balance", D, True),
    ),
    "schedule": _struct(
        ("schedule_id", L, True), ("doctor_id", L, True), ("date", DT, True), ("time_slot", S, True),
        ("reg_fee", D, True), ("room_address", S, True), ("total_slots", I, True),
        ("remain_slots", I, True),
    ),
    "registration": _struct(
        ("registration_id", L, True), ("patient_id", L, True), ("schedule_id", L, True),
        ("reg_time", TS, True), ("visit_status", S, True),
    ),
    "medical_record": _struct(
        ("registration_id", L, True), ("visit_time", TS, True),
        *[(f, S, True) for f in RECORD_FIELDS],
    ),
    "drug": _struct(
        ("drug_id", L, True), ("name", S, True), ("specification", S, True), ("price", D, True),
        ("usage", S, True), ("frequency", S, True), ("stock", I, True), ("remark", S, True),
        ("status", S, True), ("insurance_rate", D, True),
    ),
    "check_item": _struct(
        ("item_id", L, True), ("name", S, True), ("price", D, True), ("department", S, True),
        ("insurance_rate", D, True),
    ),
    "payment": _struct(
        ("payment_id", L, True), ("registration_id", L, True), ("fee_type", S, True),
        ("insurance_amount", D, True), ("self_pay_amount", D, True), ("pay_method", S, True),
        ("pay_time", TS, True), ("pay_status", S, True),
    ),
    "medication_detail": _struct(
        ("detail_id", L, True), ("registration_id", L, True), ("drug_id", L, True),
        ("quantity", I, True),
    ),
    "check_detail": _struct(
        ("check_id", L, True), ("registration_id", L, True), ("item_id", L, True),
        ("result", S, True), ("quantity", I, True),
    ),
    "request_log": _struct(
        ("request_id", L, True), ("request_time", TS, True), ("logged_at", TS, True),
        ("user_id", L, True), ("action", S, True), ("schedule_id", L, True),
        ("registration_id", L, True), ("payment_id", L, True),
        ("record", _struct(*[(f, S, True) for f in RECORD_FIELDS]), True),
        ("medications", ArrayType(S), True), ("checks", ArrayType(S), True),
        ("check_results", ArrayType(S), True),
    ),
}


def _form(table: str, *without: str) -> StructType:
    return StructType([f for f in SCHEMAS[table].fields if f.name not in without])


# sign-up and maintenance forms: the row to change, and the fields of the one form that was posted
SCHEMAS["form_log"] = _struct(
    ("post_id", L, True), ("posted_at", TS, True), ("user_id", L, True), ("action", S, True),
    ("doctor_id", L, True), ("patient_id", L, True), ("drug_id", L, True), ("item_id", L, True),
    ("account", _form("sys_user", "id", "role", "patient_id"), True),
    ("doctor", _form("doctor", "doctor_id", "user_id"), True), ("patient", _form("patient", "patient_id"), True),
    ("drug", _form("drug", "drug_id"), True), ("check_item", _form("check_item", "item_id"), True),
)

STORED_TABLES = (
    "sys_user", "doctor", "patient", "schedule", "registration", "medical_record",
    "drug", "check_item", "payment", "medication_detail", "check_detail",
)

# primary key of each stored table
KEYS: dict[str, str] = {
    "sys_user": "id",
    "doctor": "doctor_id",
    "patient": "patient_id",
    "schedule": "schedule_id",
    "registration": "registration_id",
    "medical_record": "registration_id",
    "drug": "drug_id",
    "check_item": "item_id",
    "payment": "payment_id",
    "medication_detail": "detail_id",
    "check_detail": "check_id",
}

# columns that may not be NULL besides the key
REQUIRED: dict[str, tuple[str, ...]] = {
    "sys_user": ("username", "password_hash"),
    "medical_record": ("visit_time",),
    "payment": ("fee_type", "insurance_amount", "self_pay_amount", "pay_method", "pay_time", "pay_status"),
    "medication_detail": ("quantity",),
    "check_detail": ("quantity",),
}

# (child table, child column, parent table, parent key)
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("sys_user", "patient_id", "patient", "patient_id"),
    ("doctor", "user_id", "sys_user", "id"),
    ("schedule", "doctor_id", "doctor", "doctor_id"),
    ("registration", "patient_id", "patient", "patient_id"),
    ("registration", "schedule_id", "schedule", "schedule_id"),
    ("medical_record", "registration_id", "registration", "registration_id"),
    ("payment", "registration_id", "registration", "registration_id"),
    ("medication_detail", "registration_id", "medical_record", "registration_id"),
    ("medication_detail", "drug_id", "drug", "drug_id"),
    ("check_detail", "registration_id", "medical_record", "registration_id"),
    ("check_detail", "item_id", "check_item", "item_id"),
)


# tables with a column that old exports lack and that has a default
DEFAULTED_TABLES = ("sys_user", "medication_detail", "check_detail")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob matching one table whether it is stored as a single file or a folder.

    The streaming file source needs a directory or a glob, never a bare file.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to their types.

    Absent columns become NULL, except the defaults the clinic's forms apply:
    an account without a role is a patient and a line without a quantity is 1.
    """
    schema = SCHEMAS[name]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif name == "sys_user" and field.name == "role":
            cols.append(F.lit("patient").alias("role"))
        elif field.name == "quantity":
            cols.append(F.lit(1).cast(field.dataType).alias("quantity"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full typed scan of one table with its declared schema.

    Old exports lack some columns that have defaults; for tables with such
    columns a file's own column names tell whether the default applies.
    """
    path, declared = table_path(root, name), SCHEMAS[name]
    if name in DEFAULTED_TABLES:
        held = set(spark.read.parquet(path).columns)
        declared = StructType([f for f in declared.fields if f.name in held])
    return conform(spark.read.schema(declared).parquet(path), name)


def load_exports(spark: SparkSession, roots: list[str], name: str) -> DataFrame:
    """One table from several exports, each with the columns it has; no row is merged or dropped."""
    return reduce(DataFrame.unionByName, [load_table(spark, root, name) for root in roots])


class ClinicTables:
    """The bundle of clinic tables, loaded lazily from one root folder.

    Attribute access (``db.doctor``) reads a table on first use. ``replace``
    returns a new bundle with some tables swapped, which is how update
    operators hand back the next version of the data.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self._spark = spark
        self._root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "ClinicTables":
        return cls(spark, root)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "ClinicTables":
        """Bundle from in-memory frames; tables not given are empty."""
        return cls(spark, None, {k: conform(v, k) for k, v in frames.items()})

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._root is None:
                self._frames[name] = self._spark.createDataFrame([], SCHEMAS[name])
            else:
                self._frames[name] = load_table(self._spark, self._root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def replace(self, **frames: DataFrame) -> "ClinicTables":
        return ClinicTables(self._spark, self._root, {**self._frames, **frames})

    def requests(self, action: str | None = None) -> DataFrame:
        """The request log with repeated deliveries collapsed, optionally one action.

        Copies of a request share every column, so keeping one row per
        request_id loses nothing; the shuffle is on request_id.
        """
        log = self.table("request_log")
        if action is not None:
            log = log.filter(F.col("action") == action)
        return log.dropDuplicates(["request_id"])
