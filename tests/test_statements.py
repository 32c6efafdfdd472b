"""Yearly statements, sale features, resale waits and consolidated raw tables. Transfers and documents are made up for the tests."""

import datetime as dt

import pytest

from nftlake.operators import consolidate, features, holdings, statements
from nftlake.plans import jobs
from nftlake.sources.schemas import TABLES
from nftlake.sources.tables import read_table
from tests import rows as r


def year(y, month=6):
    return dt.datetime(y, month, 1, tzinfo=r.UTC)


def test_each_year_opens_where_the_last_closed(spark):
    moves = [r.transfer(token="1", t=year(2018), value="5", frm=r.ZERO, to="0xa"),
             r.transfer(token="1", t=year(2021), value="9", frm="0xa", to="0xb", block=2),
             r.transfer(token="2", t=year(2021), value="junk", frm=r.ZERO, to="0xa", block=3),
             r.transfer(token="2", t=year(2021, 7), value="4", frm="0xz", to=r.ZERO, block=4),
             r.transfer(token="3", t=year(2022), value="1", frm=r.ZERO, to=None, block=5)]
    got = {(x.wallet, x.year): tuple(map(int, x[2:])) for x in
           statements.wallet_annual_statement(r.transfers(spark, moves + moves[:2])).collect()}
    assert got == {
        ("0xa", 2018): (0, 5, 0, 0, 0, 5), ("0xa", 2019): (5, 0, 0, 0, 0, 5), ("0xa", 2020): (5, 0, 0, 0, 0, 5),
        ("0xa", 2021): (5, 0, 5, 13, 8, 0), ("0xb", 2021): (0, 9, 0, 0, 0, 9), ("0xb", 2022): (9, 0, 0, 0, 0, 9)}
    assert statements.wallet_annual_statement(r.transfers(spark, [])).count() == 0


def test_tokens_not_yet_resold_count_while_they_wait(spark):
    moves = [r.transfer(token=str(k), t=r.ts(0), frm=r.ZERO, block=k) for k in range(4)]
    moves += [r.transfer(token="0", t=r.ts(0), value="9", frm="0xa", block=10),  # not later than minted
              r.transfer(token="0", t=r.ts(2), value="9", frm="0xa", block=11),
              r.transfer(token="0", t=r.ts(3), value="9", frm="0xa", block=12),
              r.transfer(token="1", t=r.ts(1), value="0", frm="0xa", block=13),
              r.transfer(token="1", t=r.ts(5, 60), value="1", frm="0xa", block=14),
              r.transfer(token="4", t=r.ts(4), frm=r.ZERO, block=15),
              r.transfer(token="5", t=r.ts(9), value="1", frm="0xa", block=16)]
    got = [tuple(x) for x in holdings.resale_waiting_curve(r.transfers(spark, moves + moves)).orderBy("wait_days").collect()]
    assert got == [("0xc1", 2, 5, 1, 0.8), ("0xc1", 5, 4, 1, pytest.approx(0.6))]
    assert holdings.resale_waiting_curve(r.transfers(spark, [])).count() == 0


def test_the_best_row_of_each_item_stays_whole(spark):
    good = r.token_doc(name="B")
    raw = r.token_raw(spark, [("0xC1", "t", "1", r.ts(0), "{broken"), ("0xc1", "t", "1", r.ts(2), good),
                              ("0xc1", "t", "1", r.ts(3), r.token_doc(name="A")), ("0xC1", "T", "1", r.ts(0), "[]"),
                              (None, None, None, None, None), (None, None, None, None, None)])
    kept = consolidate.one_row_per_item(raw, consolidate.ITEM_KEYS["nft_token_raw"])
    assert kept.columns == raw.columns
    assert {tuple(x)[:3] + (x.json_data,) for x in kept.collect()} == {
        ("0xc1", "t", "1", good), ("0xc1", "T", "1", "[]"), (None, None, None, None)}
    found = {tuple(x) for x in consolidate.consolidation_report(raw, kept).collect()}
    assert found == {("0xc1", 2, 4, 2, 1), (None, 1, 2, 1, 1)}


def test_consolidating_twice_changes_nothing(spark, data_root):
    jobs.consolidate_raw_tables(spark, f"{data_root}/odd").collect()
    folder = spark.conf.get("spark.sql.warehouse.dir") + "/consolidated"
    for name, keys in consolidate.ITEM_KEYS.items():
        once = read_table(spark, folder, name)
        again = consolidate.one_row_per_item(once, keys)
        assert once.schema == TABLES[name] and once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
        report = consolidate.consolidation_report(once, again)
        assert report.where("spellings > 1 or rows_before <> rows_after").isEmpty()


def test_sales_know_only_what_came_before(spark):
    moves = [r.transfer(token="1", t=r.ts(0, 30), value="10", to="0xb"),
             r.transfer(token="1", t=r.ts(7, 30), value="20", to="0xb", block=2),  # exactly a week later
             r.transfer(token="1", t=r.ts(7, 30), value="40", to=None, block=3),
             r.transfer(token="2", t=r.ts(7, 31), value="60", to="0xb", block=4),
             r.transfer(token="1", t=r.ts(7, 32), value="1", to=None, block=5)]
    got = {x.wei: (x.last_wei, x.week_sales, x.week_avg_wei, x.buyer_sales) for x in
           features.sale_price_features(r.transfers(spark, moves + moves[:2])).collect()}
    assert got == {10: (None, 0, None, 0), 20: (10, 1, 10.0, 1), 40: (10, 1, 10.0, 0), 60: (None, 2, 30.0, 2),
                   1: (40, 3, 40.0, 0)}
