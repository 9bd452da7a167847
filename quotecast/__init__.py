"""quotecast: price time-series marts, forecasting and model selection on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function keyed by
``series_id`` so that many series are processed at once; I/O sits at the
edges in :mod:`quotecast.sources`, composed jobs in :mod:`quotecast.plans`
and streaming jobs in :mod:`quotecast.streaming`.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
