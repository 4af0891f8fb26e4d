"""Forecasts of next quarter's waits, and how well they would have done.

A median wait of few patients jumps about, so the last value alone is a poor
forecast.  It is pulled towards what the series has usually been and towards
the procedure's level in the other authorities.  How far is fitted by least
squares on all series, for each target quarter from the quarters before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..functions.calendar import period_sort_key, quarters_since_zero
from ..session import materialize
from .views import procedure_authority_wait_times

SERIES = ["procedure_group", "health_authority"]
#: Quarters up to the latest that are forecast as a test.
TEST_QUARTERS = 4
#: Products that the fit sums up, of the two pulls (a, b) and the change that came (y).
_PRODUCTS = {"_aa": ("_a", "_a"), "_bb": ("_b", "_b"), "_ab": ("_a", "_b"), "_ay": ("_a", "_y"), "_by": ("_b", "_y")}


def _weights(past: Column) -> Column:
    """Least-squares weights of both pulls from the summed products, held between 0 and 1."""
    s = {name: F.coalesce(past[name], F.lit(0.0)) for name in _PRODUCTS}
    # A little more on the diagonal keeps the solution finite where both pulls agree.
    aa, bb = s["_aa"] * 1.001 + 1e-6, s["_bb"] * 1.001 + 1e-6
    determinant = aa * bb - s["_ab"] * s["_ab"]
    held = lambda x: F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))
    return F.struct(held((s["_ay"] * bb - s["_by"] * s["_ab"]) / determinant).alias("usual"), held((s["_by"] * aa - s["_ay"] * s["_ab"]) / determinant).alias("level"))


def wait_breach_forecast(fact: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Median wait of each procedure and authority in the last four quarters and the next, forecast from the quarters before.

    A series is forecast for a quarter if it has a value in the one before.
    ``actual_p50`` is NULL where none is known.
    """
    waits = procedure_authority_wait_times(fact, params).select(*SERIES, quarters_since_zero("period_sort_key").alias("_at"), F.col("weighted_avg_p50").alias("_wait"))
    last = fact.agg(F.max(quarters_since_zero("period_sort_key"))).first()[0]
    known = materialize(waits.filter("_wait is not null"))
    # Each value is looked at from the quarter after it.  A series has one row a quarter.
    so_far = Window.partitionBy(*SERIES).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    level = known.groupBy("procedure_group", "_at").agg(F.avg("_wait").alias("_level"))
    seen = known.withColumn("_usual", F.avg("_wait").over(so_far)).join(level, ["procedure_group", "_at"])
    seen = seen.select(*SERIES, (F.col("_at") + 1).alias("_at"), F.col("_wait").alias("_previous"), (F.col("_usual") - F.col("_wait")).alias("_a"), (F.col("_level") - F.col("_wait")).alias("_b"))
    pairs = seen.join(known, [*SERIES, "_at"], "left").withColumn("_y", F.col("_wait") - F.col("_previous"))

    # One row for each quarter.
    sums = pairs.groupBy("_at").agg(*[F.sum(F.when(F.col("_y").isNotNull(), F.col(x) * F.col(y))).alias(name) for name, (x, y) in _PRODUCTS.items()])
    before = Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    fitted = sums.select("_at", _weights(F.struct(*[F.sum(name).over(before).alias(name) for name in _PRODUCTS])).alias("_pull"))

    forecast = F.greatest(F.col("_previous") + F.col("_pull.usual") * F.col("_a") + F.col("_pull.level") * F.col("_b"), F.lit(0.0))
    targets = pairs.filter(F.col("_at") > F.lit(last) - TEST_QUARTERS).join(F.broadcast(fitted), "_at")
    return targets.select(
        *SERIES, period_sort_key(F.floor(F.col("_at") / 4), F.col("_at") % 4 + 1).alias("period_sort_key"),
        F.col("_previous").alias("previous_p50"), F.col("_wait").alias("actual_p50"), forecast.alias("forecast_p50"), (forecast > params.p50_target_days).alias("likely_breach"),
    )
