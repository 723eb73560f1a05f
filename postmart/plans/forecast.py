"""Forecasts of a post's views at its next snapshot.

Posts gain most views soon after they appear and then level off.  So the part of its final views that a post has
at some age is taken as ``1 - exp(-rate * age)``, and a post is expected to grow by the ratio of these parts
at both snapshots.  The rate, and the hour at which snapshots are taken, are those with the smallest error
over all earlier pairs of snapshots.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmart.plans.snapshots import KEY, daily_captures
from postmart.session import materialize
from postmart.tables import LAKE_FILES, read_table

CUTOFF = dt.date(2026, 6, 30)
#: Rates tried, per day: from growth over months to growth within an hour or two, in steps of a tenth.
RATES = [0.01 * 1.1**step for step in range(80)]
#: Hours of the scrape day tried as the time of its snapshot.
HOURS = [0, 6, 12, 18, 24]
#: Youngest age in days that is told apart, one hour.
YOUNGEST = 1 / 24

_log = logging.getLogger(__name__)


def _expected(rate: Column, hour: Column) -> Column:
    """Views at ``scrape_day``, from those at ``previous_day``."""

    def part(day: str) -> Column:
        hours = F.timestamp_diff("SECOND", F.col("message_date"), F.col(day).cast("timestamp_ntz")) / 3600
        return 1 - F.exp(-rate * F.greatest((hours + hour) / 24, F.lit(YOUNGEST)))

    return F.greatest(F.col("previous_views") * part("scrape_day") / part("previous_day"), F.lit(0.0))


def fit_growth(pairs: DataFrame) -> tuple[float, int]:
    """Rate and hour with the smallest mean error over pairs of snapshots.  Without pairs, posts don't grow."""
    tried = F.array(*(F.struct(F.lit(rate).alias("rate"), F.lit(hour).alias("hour")) for rate in RATES for hour in HOURS))
    # Posts of the same kind are counted first, so old posts that hardly grow cost little.
    alike = pairs.groupBy("message_date", "previous_day", "scrape_day", "previous_views", "views").agg(F.count(F.lit(1)).alias("n"))
    errors = alike.select("*", F.explode(tried).alias("growth")).select("growth", "n", F.abs(
        _expected(F.col("growth.rate"), F.col("growth.hour")) - F.col("views")
    ).alias("error"))
    best = errors.groupBy("growth").agg(F.sum(F.col("n") * F.col("error")).alias("error")).orderBy("error", "growth").first()
    return (best.growth.rate, best.growth.hour) if best else (float("inf"), 0)


def forecast_post_views(files: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Each capture after ``cutoff`` of a post captured before: its views and those expected from the earlier capture.

    Growth is learned from the captures up to ``cutoff`` alone.
    """
    by_day = Window.partitionBy(*KEY).orderBy("scrape_day")
    captures = daily_captures(files)
    pairs = materialize(
        captures.withColumns({"previous_day": F.lag("scrape_day").over(by_day), "previous_views": F.lag("views").over(by_day)})
        .where("previous_day IS NOT NULL"),
        "snapshot-pairs",
    )
    rate, hour = fit_growth(pairs.where(F.col("scrape_day") <= F.lit(cutoff)))
    return pairs.where(F.col("scrape_day") > F.lit(cutoff)).select(
        *KEY, "scrape_day", "previous_day", "previous_views", "views", _expected(F.lit(rate), F.lit(hour)).alias("expected_views")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: ``captures``, the forecast's mean ``error``, and ``unchanged_error``, that of expecting no new views."""
    return forecasts.agg(
        F.count(F.lit(1)).alias("captures"),
        F.avg(F.abs(F.col("expected_views") - F.col("views"))).alias("error"),
        F.avg(F.abs(F.col("previous_views") - F.col("views"))).alias("unchanged_error"),
    )


def run_forecast_post_views(spark: SparkSession, tables_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Forecast over all lake files; the errors are logged."""
    forecasts = forecast_post_views(read_table(spark, tables_dir, LAKE_FILES), cutoff)
    _log.info("forecast of post views: %s", forecast_errors(forecasts).first())
    return forecasts
