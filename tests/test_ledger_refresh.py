import datetime as dt

import pytest
from stockweave.plans.ledger import refresh_stock_ledger


def test_nothing_since_the_last_run(spark, small, scratch):
    assert refresh_stock_ledger(spark, small, dt.datetime(2030, 1, 1), f"{scratch}/ledger").count() == 0
