"""Planning jobs: demand forecasts, transfers between stores and purchase orders."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.operators import forecast as D
from stockweave.operators import replenish as R
from stockweave.plans.common import load
from stockweave.plans.inventory import daily_sku_units
from stockweave.session import shared_folder
from stockweave.sources.commits import CommittedTables


def demand_forecast(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Units that each store will sell of each item on the seven days after the
    newest business date.

    The fitted model is kept under ``root`` (default: a new folder): the tables
    ``levels``, ``model`` and ``backtest``, which sets its error on the last
    seven dates beside that of repeating the week before."""
    tables = CommittedTables(spark, root or f"{shared_folder(spark)}/forecast-{uuid.uuid4().hex}")
    kept = {"sales": [tables.write(daily_sku_units(spark, data_dir), "sales")]}
    sales = tables.read("sales", kept["sales"])
    series = load(spark, data_dir, "store_stock").select(*D.SERIES).distinct()
    days = [r[0] for r in sales.select("business_date").distinct().orderBy("business_date").collect()]  # a calendar's worth
    model = D.fit_demand(series, sales, days)
    kept["levels"] = [tables.write(model.levels, "levels")]
    kept["model"] = [tables.write(spark.createDataFrame([(model.days, model.strength, model.weekdays)], "days int, strength double, weekdays array<double>"), "model")]
    if len(days) >= 2 * D.WEEK:
        kept["backtest"] = [tables.write(spark.createDataFrame([D.backtest(series, sales, days)]), "backtest")]
    tables.commit(kept)
    last = days[-1] if days else dt.date.today()
    fitted = D.DemandModel(tables.read("levels"), model.weekdays, model.days, model.strength)
    return D.forecast(fitted, [last + dt.timedelta(days=n) for n in range(1, D.WEEK + 1)])


def _targets(spark: SparkSession, data_dir: str, cover_days: int) -> DataFrame:
    return R.stock_targets(load(spark, data_dir, "store_stock"), load(spark, data_dir, "stores"), daily_sku_units(spark, data_dir), cover_days)


def stock_transfer_plan(spark: SparkSession, data_dir: str, cover_days: int = 7) -> DataFrame:
    """Transfers within each region that cover items about to run short."""
    return R.plan_transfers(_targets(spark, data_dir, cover_days))


def replenishment_orders(spark: SparkSession, data_dir: str, cover_days: int = 7) -> DataFrame:
    """Units that each store has to buy once the transfers are made."""
    targets = _targets(spark, data_dir, cover_days)
    return R.order_units(targets, R.plan_transfers(targets), load(spark, data_dir, "batch_lots"), load(spark, data_dir, "suppliers"))
