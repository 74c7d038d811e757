"""gridcast: prepare, profile, forecast and backtest many hourly time series on Spark.

Every operator is a plain function from DataFrame to DataFrame. Series identity is
given by key columns (``series_id`` for the hourly panel, ``area`` for raw feeds),
time by a UTC ``TIMESTAMP`` column. Local calendar views are derived from an IANA
zone and never depend on the Spark session time zone.

Subpackages:

- ``functions``: column expressions (finite-value cleaning, safe correlation,
  normal and chi-square distributions, local wall-clock time).
- ``sources``: declared-schema readers of the raw tables and the writers.
- ``operators``: grids, cleaning, calendar and window features, profiles,
  diagnostics, splits, metrics, linear and boosted models.
- ``plans``: the named jobs that read tables from a data folder and compose
  operators into results.
- ``streaming``: incremental maintenance of latest feed values and hourly means.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
