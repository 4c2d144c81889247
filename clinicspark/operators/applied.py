"""The result of applying a batch of requests."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class Applied:
    """Outcome rows of a batch of requests and the new versions of the tables it changed.

    ``tables`` maps table names to their complete next version, so a caller
    can swap them into a :class:`clinicspark.ClinicTables` bundle with
    ``db.replace(**applied.tables)`` or write them as a snapshot.
    """

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
