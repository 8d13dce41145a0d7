"""Spark-native sales analytics and demand forecasting.

The package turns raw import-declaration lines into standardised monthly demand
series, screens them for stationarity, forecasts each product with ARIMA and an
additive trend-and-seasonality model, scores both on a holdout and publishes
actuals and forecasts as one reporting table.

Every step is a lazy ``DataFrame -> DataFrame`` function that chains with
``df.transform``; per-series model fits run as grouped Spark jobs, so the work
spreads over a cluster as the number of products grows.

Layout:

* ``functions``  column expressions (keyword matching, name cleaning, calendars)
* ``sources``    table reads and writes, workbook ingest, extracts
* ``operators``  reusable transformations (cleaning, profiling, series, models)
* ``plans``      end-to-end jobs: bronze, silver, gold and reports
* ``streaming``  Structured Streaming versions of the silver maintenance jobs
"""

from demandlake.settings import PipelineSettings, DEFAULT_SETTINGS

__all__ = ["PipelineSettings", "DEFAULT_SETTINGS"]
