"""Units each store will sell of each item in the coming days.

Most items sell on few days in one store, so a series on its own says little.
Its daily level is therefore drawn towards what its store and its item sell
elsewhere, as if that were known from some days of sales (``strength``), and is
multiplied by the share of the weekday over all stores. The strength is the one
that would have forecast the last week of the history best.

A model is a handful of numbers and one level per series; fitting and testing it
takes aggregates only, never a row for each series and day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES = ["store_id", "item_id"]
STRENGTHS = (1.0, 3.0, 10.0, 30.0, 100.0)
WEEK = 7


@dataclass(frozen=True)
class DemandModel:
    """``levels``: series with its total units and expected units a day by store
    and item. ``weekdays``: factor of each weekday, Monday first."""

    levels: DataFrame
    weekdays: list[float]
    days: int
    strength: float

    def level(self, strength: float | None = None) -> Column:
        k = self.strength if strength is None else strength
        return (F.col("total") + k * F.col("expected")) / F.lit(self.days + k)

    def factors(self, days: list[dt.date]) -> dict[dt.date, float]:
        return {day: self.weekdays[day.weekday()] for day in days}


def _fitted(series: DataFrame, sales: DataFrame, days: list[dt.date], strength: float) -> DemandModel:
    past = sales.filter(F.col("business_date").isin(days))
    total = series.join(past.groupBy(*SERIES).agg(F.sum("units").alias("total")), SERIES, "left").fillna(0, ["total"])
    by_store = total.groupBy("store_id").agg(F.avg("total").alias("of_store"))
    by_item = total.groupBy("item_id").agg(F.avg("total").alias("of_item"))
    overall = total.agg(F.avg("total")).first()[0] or 0.0
    expected = F.col("of_store") * F.col("of_item") / (overall * len(days)) if overall else F.lit(0.0)
    levels = total.join(by_store, "store_id").join(by_item, "item_id").select(*SERIES, "total", expected.alias("expected"))
    per_day = {r[0]: r[1] for r in past.groupBy("business_date").agg(F.sum("units")).collect()}  # one row a day
    mean = sum(per_day.values()) / max(len(days), 1)
    weekdays = []
    for weekday in range(WEEK):
        own = [per_day.get(day, 0) for day in days if day.weekday() == weekday]
        weekdays.append((sum(own) + mean) / (len(own) + 1) / mean if mean else 1.0)  # drawn to 1 by a day's worth
    return DemandModel(levels, weekdays, len(days), strength)


def _squared_error(model: DemandModel, sales: DataFrame, days: list[dt.date], strengths: tuple[float, ...]) -> tuple[list[float], float, int]:
    """Summed squared error of each strength on ``days``, the forecast at the
    first one, and the units sold. A series forecasts its level times a factor
    for the day, so sums over the days it sold on are enough."""
    factors = model.factors(days)
    factor = F.create_map(*[F.lit(x) for pair in factors.items() for x in pair])[F.col("business_date")]
    sold = (sales.filter(F.col("business_date").isin(days)).groupBy(*SERIES)
                 .agg(F.sum(factor * F.col("units")).alias("fy"), F.sum(F.col("units") * F.col("units")).alias("yy"), F.sum("units").alias("y")))
    both = model.levels.join(sold, SERIES, "left").fillna(0, ["fy", "yy", "y"])
    squares = sum(f * f for f in factors.values())
    errors = [F.sum(model.level(k) * model.level(k) * squares - 2 * model.level(k) * F.col("fy") + F.col("yy")) for k in strengths]
    found = both.agg(*errors, F.sum(model.level(strengths[0])) * sum(factors.values()), F.sum("y")).first()
    return [x or 0.0 for x in found[:-2]], found[-2] or 0.0, found[-1] or 0


def fit_demand(series: DataFrame, sales: DataFrame, days: list[dt.date]) -> DemandModel:
    """Fit on the business dates ``days``, ascending. ``sales`` has the units of
    each business_date, store_id and item_id; missing ones sold nothing."""
    strength = 10.0
    if len(days) > WEEK:
        errors, _, _ = _squared_error(_fitted(series, sales, days[:-WEEK], strength), sales, days[-WEEK:], STRENGTHS)
        strength = STRENGTHS[errors.index(min(errors))]
    return _fitted(series, sales, days, strength)


def forecast(model: DemandModel, days: list[dt.date]) -> DataFrame:
    """Expected units of every series on each of the given days."""
    each = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(factor).alias("factor")) for day, factor in model.factors(days).items()])
    return (model.levels.select(*SERIES, model.level().alias("level"), F.explode(each).alias("on"))
                        .select(F.col("on.day").alias("business_date"), *SERIES, (F.col("level") * F.col("on.factor")).alias("forecast_units")))


def backtest(series: DataFrame, sales: DataFrame, days: list[dt.date]) -> dict[str, float]:
    """Forecast the last week from the days before, beside repeating the units
    of seven days earlier."""
    held = days[-WEEK:]
    model = fit_demand(series, sales, days[:-WEEK])
    (error,), expected, sold = _squared_error(model, sales, held, (model.strength,))
    own = sales.join(series, SERIES, "left_semi").select("business_date", *SERIES, "units")
    before = own.select(F.date_add("business_date", WEEK).alias("business_date"), *SERIES, (-F.col("units")).alias("units"))
    change = own.unionByName(before).filter(F.col("business_date").isin(held)).groupBy("business_date", *SERIES).agg(F.sum("units").alias("u"))
    repeat = change.agg(F.sum(F.col("u") * F.col("u"))).first()[0] or 0
    return {"squared_error": float(error), "weekly_repeat_squared_error": float(repeat), "forecast_units": float(expected), "sold_units": float(sold)}
