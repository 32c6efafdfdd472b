"""Weekly volume forecasts. Volumes and transfers are made up for the tests."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from nftlake.operators import forecast
from nftlake.sources.tables import read_transfers
from tests import rows as r

VOLUME = "nft_address string, week int, ether double"


def error(rows, actual, guess):
    """Sum of squares, which the expected volume keeps smallest."""
    return sum((guess(x) - actual.get((x.nft_address, x.week), 0.0)) ** 2 for x in rows)


def test_volumes_that_return_to_their_level_are_forecast_better_than_by_the_last_week(spark):
    r_, rows = random.Random(3), []
    for c in range(60):
        level = 10 ** r_.uniform(0, 3)
        rows += [(f"0x{c}", w, level * math.exp(r_.gauss(0, 0.8))) for w in range(r_.randint(0, 30), 60)]
    actual = {(c, w): v for c, w, v in rows}
    ours = naive = 0.0
    for last in (29, 42, 54):
        got = forecast.forecast_volume(spark.createDataFrame(rows, VOLUME), last, 4).collect()
        assert {x.week - last for x in got} == {1, 2, 3, 4}
        ours += error(got, actual, lambda x: x.forecast_ether)
        naive += error(got, actual, lambda x: actual.get((x.nft_address, last), 0.0))
    assert ours < 0.8 * naive


def test_later_weeks_do_not_change_a_forecast(spark):
    r_ = random.Random(5)
    rows = [(f"0x{c}", w, r_.uniform(1, 9)) for c in range(9) for w in range(30)]
    changed = [(c, w, v if w <= 20 else v * 100) for c, w, v in rows]
    one, two = ({(x.nft_address, x.week): x.forecast_ether for x in forecast.forecast_volume(
        spark.createDataFrame(part, VOLUME), 20, 2).collect()} for part in (rows, changed))
    assert one == pytest.approx(two) and len(one) == 18


def test_stored_transfers_are_forecast_better_than_by_the_last_week(spark, data_root):
    volume = forecast.weekly_volume(read_transfers(spark, os.path.join(data_root, "sf0.1"))).persist()
    newest = volume.agg(F.max("week")).first()[0]
    actual = {(x.nft_address, x.week): x.ether for x in volume.collect()}
    ours = naive = 0.0
    for last in (newest - 30, newest - 17, newest - 5):
        got = forecast.forecast_volume(volume, last, 4).collect()
        ours += error(got, actual, lambda x: x.forecast_ether)
        naive += error(got, actual, lambda x: actual.get((x.nft_address, last), 0.0))
    volume.unpersist()
    assert ours < naive


def test_few_transfers_are_forecast_by_their_recent_average(spark):
    monday = dt.datetime(2022, 1, 3, tzinfo=r.UTC)
    week = lambda n: monday + dt.timedelta(weeks=n)
    paid = [r.transfer(nft="0xA", t=week(0), value="2" + "0" * 18, tx="0x1"), r.transfer(nft="0xa", t=week(1), value="4" + "0" * 18, tx="0x2")]
    odd = [r.transfer(nft="0xa", t=None, value="5", tx="0x3"), r.transfer(nft="0xa", t=week(1), value="x", tx="0x4"),
           r.transfer(nft="0xa", t=week(1), value=None, tx="0x5"), r.transfer(nft="0xb", t=week(2), value="0", tx="0x6")]
    got = forecast.weekly_volume_forecast(r.transfers(spark, [*paid, paid[1], *odd]), 2).orderBy("week_start").collect()
    assert [tuple(x) for x in got] == [("0xa", dt.date(2022, 1, 17), 1, 3.0, 3.0), ("0xa", dt.date(2022, 1, 24), 2, 3.0, 3.0)]
    assert forecast.weekly_volume_forecast(r.transfers(spark, [])).count() == 0
