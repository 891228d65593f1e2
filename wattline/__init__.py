"""wattline: metered-generation analytics as Spark DataFrame jobs.

The library turns hourly plant readings and the raw replies of a generation
feed into a monthly mart and the reports built on it: fleet and fuel totals,
annual matrices, capacity factors, seasonal profiles, reconciliation against
published figures and data-quality checks.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole chain; the runners in
:mod:`wattline.jobs` bind the operators to a folder of Parquet tables.
"""

__all__ = ["jobs", "schemas", "session"]
