"""DataFrame operators over the clinic tables, grouped by domain.

Every operator takes a :class:`clinicspark.ClinicTables` bundle (and, for
changes, a DataFrame of requests) and returns DataFrames; none collects table
data to the driver or reads the clock.
"""
