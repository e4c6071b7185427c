"""Forecasts, transfers and orders beside simple slow versions."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from stockweave.operators import forecast as D
from stockweave.operators import replenish as R
from stockweave.plans import inventory, planning


def greedy(positions):
    """Serve each need in turn from the largest surplus that is left."""
    moved = {}
    for key in {(region, item) for region, item, *_ in positions}:
        needs = sorted((have - want, store) for region, item, store, have, want in positions if (region, item) == key and have < want)
        gives = sorted([want - have, store] for region, item, store, have, want in positions if (region, item) == key and have > want)
        for need, store in needs:
            while need < 0 and gives:
                units = min(-need, -gives[0][0])
                moved[(*key, gives[0][1], store)] = units
                need, gives[0][0] = need + units, gives[0][0] + units
                if gives[0][0] == 0:
                    gives.pop(0)
    return moved


def test_transfers_equal_the_greedy_loop(spark):
    rng = random.Random(8)
    positions = [(f"r{r}", f"i{i}", f"s{r}{s:02}", rng.randint(0, 12), rng.randint(0, 12)) for r in range(3) for i in range(25) for s in range(rng.randint(1, 15))]
    rows = spark.createDataFrame([*positions, (None, "i1", "s", 0, 9)], "region string, item_id string, store_id string, on_hand long, target long")
    assert {tuple(r)[:4]: r.units for r in R.plan_transfers(rows).collect()} == greedy(positions)


def test_targets_transfers_and_orders_of_the_tables(spark, small):
    units, days = defaultdict(int), set()
    for r in inventory.daily_sku_units(spark, small).collect():
        units[r.store_id, r.item_id] += r.units
        days.add(r.business_date)
    targets = planning._targets(spark, small, 7).collect()
    assert targets and all(r.target == math.ceil(7 * units[r.store_id, r.item_id] / len(days)) for r in targets)
    moved = greedy([(r.region, r.item_id, r.store_id, r.on_hand, r.target) for r in targets if r.region])
    assert {tuple(r)[:4]: r.units for r in planning.stock_transfer_plan(spark, small).collect()} == moved
    received = defaultdict(int)
    for (_, item, _, store), n in moved.items():
        received[store, item] += n
    lacking = {(r.store_id, r.item_id): r.target - r.on_hand - received[r.store_id, r.item_id] for r in targets}
    orders = planning.replenishment_orders(spark, small).collect()
    assert {(r.store_id, r.item_id): r.units for r in orders} == {k: n for k, n in lacking.items() if n > 0}


def test_backtest_sums_equal_those_over_every_day(spark, small):
    sales, series = inventory.daily_sku_units(spark, small).persist(), spark.read.parquet(f"{small}/store_stock.parquet").select(*D.SERIES).distinct()
    days = sorted({r[0] for r in sales.select("business_date").distinct().collect()})
    found = D.backtest(series, sales, days)
    model = D.fit_demand(series, sales, days[:-7])
    sold = {(r.business_date, r.store_id, r.item_id): r.units for r in sales.collect()}
    predicted = D.forecast(model, days[-7:]).collect()
    error = sum((r.forecast_units - sold.get(tuple(r)[:3], 0)) ** 2 for r in predicted)
    repeat = sum((sold.get((r.business_date - dt.timedelta(days=7), *tuple(r)[1:3]), 0) - sold.get(tuple(r)[:3], 0)) ** 2 for r in predicted)
    assert len(predicted) == 7 * series.count() and min(r.forecast_units for r in predicted) >= 0
    assert found["squared_error"] == pytest.approx(error) and found["weekly_repeat_squared_error"] == pytest.approx(repeat)
    assert found["squared_error"] < 0.7 * found["weekly_repeat_squared_error"]
    assert found["forecast_units"] == pytest.approx(sum(r.forecast_units for r in predicted)) == pytest.approx(found["sold_units"], rel=0.25)
