"""gridcast: hourly energy, weather and calendar analytics and load forecasting on Spark.

Every job is a function from Spark ``DataFrame``s to a ``DataFrame``; the
``plans`` package composes them into the jobs a data team runs (cleaning,
profiling, feature building, forecasting), ``sources`` reads and writes the
raw tables, ``functions`` holds column expressions, ``operators`` holds the
reusable table-level building blocks and ``streaming`` keeps cleaned tables
current from arriving lines.
"""

from gridcast.session import get_session, scratch_dir

__all__ = ["get_session", "scratch_dir"]
