"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""
from quotecast.functions.prices import clean_price, exact_mean, guarded_change, is_usable, pct_change
from quotecast.functions.dates import month_start, retention_cutoff

__all__ = [
     "clean_price", "exact_mean", "guarded_change", "is_usable",
    "pct_change", "month_start", "retention_cutoff",
]
