"""Demand analytics and forecasting for bookable tours, on Spark.

Every operator takes and returns DataFrames and runs over all series at
once: booking tables become daily and weekly demand series, change logs are
replayed to any past day, series are cleaned and profiled, features and
forecasts are built, and forecasts are scored against actuals.
"""

__version__ = "0.1.0"
