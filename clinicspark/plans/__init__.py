"""Runnable jobs: each takes ``(spark, root)``, loads the tables under ``root``
and returns the job's result DataFrame (writing snapshots where asked).

``root`` is the folder holding one ``NAME.parquet`` dataset per table.
"""
