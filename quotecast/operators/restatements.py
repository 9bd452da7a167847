"""Monthly figures as they were published, against the figures now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions import month_start
from quotecast.operators.history import first_landings
from quotecast.operators.marts import monthly_stats


def late_months(raw: DataFrame) -> DataFrame:
    """The history rows that bear on a month with late days, once per such month (``edition``) and version of it.

    A month's figures need its own rows and those of the month before. The history keeps the first landing of a quote, so the
    rows ``published`` at a month's end are those of today's history that had landed by then.
    """
    month = month_start("date")
    late = F.when(F.col("load_date") > F.last_day("date"), month)
    rows = first_landings(raw).withColumn("_late", F.collect_list(late).over(Window.partitionBy("series_id")))
    editions = F.filter(F.array(month, F.add_months(month, 1)), lambda m: F.array_contains("_late", m))
    dealt = rows.withColumn("edition", F.explode(editions)).withColumn(
        "late_days", F.size(F.filter("_late", lambda m: m == F.col("edition"))).cast("long")).drop("_late")
    known = F.col("load_date") <= F.last_day("edition")
    return dealt.withColumn("published", F.explode(F.when(known, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))


def monthly_restatements(raw: DataFrame) -> DataFrame:
    """Series and months with quotes that first landed after the month had ended, with both versions of the figures."""
    stats = monthly_stats(late_months(raw), ["series_id", "edition", "late_days", "published"]).where("month = edition")

    def version(column: str, published: bool):
        return F.max(F.when(F.col("published") == published, F.col(column)))

    return stats.groupBy("series_id", "month", "late_days").agg(
        version("avg_buy_price", True).alias("published_avg_buy"), version("avg_buy_price", False).alias("current_avg_buy"),
        version("trend_direction", True).alias("published_trend"), version("trend_direction", False).alias("current_trend"))
