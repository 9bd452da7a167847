"""Declared schemas of the input and output tables."""

from pyspark.sql import types as T

S, D, DBL, TS, I, L, B = (T.StringType(), T.DateType(), T.DoubleType(), T.TimestampType(),
                          T.IntegerType(), T.LongType(), T.BooleanType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INSTRUMENTS = _struct(("code", S), ("name", S), ("kind", S), ("unit", S), ("decimals", I))
SERIES_CATALOG = _struct(("series_id", S), ("provider", S), ("code", S), ("currency", S),
                         ("listed_on", D), ("delisted_on", D), ("title", S))
FEED_PAYLOADS = _struct(("fetch_id", L), ("provider", S), ("load_date", D), ("fetched_at", TS),
                        ("status", I), ("payload", T.BinaryType()))
RAW_QUOTES = _struct(("series_id", S), ("code", S), ("load_date", D), ("date", D),
                     ("buy_price", DBL), ("sell_price", DBL), ("landed_at", TS))
MODEL_RUNS = _struct(("run_id", S), ("batch_id", L), ("series_id", S), ("model", S), ("model_order", I),
                     ("status", S), ("rmse", DBL), ("mae", DBL), ("params", T.ArrayType(DBL)),
                     ("artifact_path", S), ("started_at", TS))
MODEL_VERSIONS = _struct(("name", S), ("version", I), ("run_id", S), ("stage", S), ("series_id", S),
                         ("created_at", TS))
FORECAST_RUNS = _struct(("forecast_id", L), ("series_id", S), ("issued_on", D), ("date", D), ("step", I),
                        ("forecast", DBL), ("version", I))
TREE_LEAVES = _struct(("leaf_id", L), ("run_id", S), ("lag1_from", DBL), ("lag1_to", DBL), ("lag7_from", DBL),
                      ("lag7_to", DBL), ("mean7_from", DBL), ("mean7_to", DBL), ("value", DBL))

TABLES = {
    "instruments": INSTRUMENTS,
    "series_catalog": SERIES_CATALOG,
    "feed_payloads": FEED_PAYLOADS,
    "raw_quotes": RAW_QUOTES,
    "model_runs": MODEL_RUNS,
    "model_versions": MODEL_VERSIONS,
    "forecast_runs": FORECAST_RUNS,
    "tree_leaves": TREE_LEAVES,
}

HISTORY = _struct(("series_id", S), ("date", D), ("buy_price", DBL), ("sell_price", DBL))
LANDED = _struct(("series_id", S), ("load_date", D), ("date", D), ("buy_price", DBL), ("sell_price", DBL))

MONTHLY_COLUMNS = [
    "series_id", "month", "avg_buy_price", "avg_sell_price", "min_buy_price", "max_buy_price",
    "volatility", "median_buy_price", "q1_buy_price", "q3_buy_price", "iqr_buy_price",
    "month_return", "trend_direction", "above_avg_days", "max_drawdown",
]
