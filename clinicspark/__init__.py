"""clinicspark: outpatient clinic data jobs on Spark DataFrames.

The package turns the clinic's relational tables (accounts, doctors, patients,
sessions, registrations, medical records, catalogues, payments and order
lines) and its raw log of form posts into whole-table Spark jobs: searches,
role-scoped views, bills and invoices, roster generation, conflict and
constraint checks, and the ordered application of bookings, consultation
saves, payments and cancellations, in batch and as Structured Streaming jobs.

Layout:

* ``sources``   -- declared schemas, typed table loading, snapshots, JDBC.
* ``functions`` -- Column expressions (labels, codes, dates, token parsing).
* ``operators`` -- DataFrame -> DataFrame operators grouped by domain.
* ``plans``     -- runnable jobs taking ``(spark, root)``: load, run, return.
* ``streaming`` -- streaming versions of booking and trigger billing.
"""

from clinicspark.sources.tables import ClinicTables, load_table

__all__ = ["ClinicTables", "load_table"]
