"""Price index, shared buyers, recommendations and event history. Transfers are made up for the tests."""

import datetime as dt
import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from nftlake.operators import affinity, history, holdings, price_index
from tests import rows as r


def month(m, day=1):
    return dt.datetime(2022, m, day, tzinfo=r.UTC)


def test_index_follows_the_market_whatever_tokens_are_sold(spark):
    level, rows = {1: 1.0, 2: 1.5, 3: 0.75, 5: 3.0}, []
    random.seed(1)
    for token in range(40):
        worth = 10 ** random.randint(15, 20)
        for m in sorted(random.sample(sorted(level), random.randint(1, 4))):
            rows.append(r.transfer(token=str(token), t=month(m), value=str(int(worth * level[m])), tx=f"0x{token}-{m}"))
    rows += [r.transfer(token="late", t=month(m), value=v, tx=f"0xl{m}") for m, v in ((8, "100"), (9, "300"))]
    rows += [r.transfer(token="free", t=month(m), value=v, tx=f"0xf{m}") for m, v in ((1, "0"), (2, "x"), (3, None))]
    got = {x.month.month: x for x in price_index.repeat_sales_price_index(r.transfers(spark, rows + rows[:5])).collect()}
    for m, v in level.items():
        assert got[m].price_index == pytest.approx(100 * v, rel=1e-9)
    assert (got[8].pairs, got[8].price_index, got[9].price_index) == (1, None, None)
    assert price_index.repeat_sales_price_index(r.transfers(spark, [])).count() == 0


def test_levels_are_the_least_squares_fit():
    r_ = random.Random(4)
    pairs = [(a, b, n := r_.randint(1, 9), n * r_.gauss(0, 1)) for a, b in combinations(range(6), 2) if r_.random() < 0.8]
    rows = [[(k == b) - (k == a) for k in range(1, 6)] for a, b, *_ in pairs]
    root = np.sqrt([n for _, _, n, _ in pairs])
    want = np.linalg.lstsq(np.array(rows) * root[:, None], np.array([s / n for *_, n, s in pairs]) * root, rcond=None)[0]
    got = [math.log(x / 100) for _, _, x in price_index.month_levels(pairs)]
    assert got == pytest.approx([0, *want], abs=1e-9)


def test_events_that_differ_take_the_least_document(spark):
    one, two = (r.transfer(t=month(1), tx="0x1", value=v) | {"json_data": d} for v, d in (("5", '{"b":1}'), ("7", '{"a":1}')))
    mint = r.transfer(t=month(1), tx="0x2", frm=r.ZERO)
    sale = '{"buyer_address":"0xb","marketplace_address":"0xm","price_token_address":null,"price":"12","token_ids":["1",2]}'
    trades = r.trade_raw(spark, [("0xC1", "0x1", "1", sale), ("0xc1", "0x2", "1", sale)])
    got = {x.transaction_hash: x for x in history.market_event_ledger(r.transfers(spark, [one, two, mint, mint]), trades).collect()}
    assert (got["0x1"].value, got["0x1"].kind, got["0x1"].sale_price, got["0x1"].sale_tokens) == ("7", "sale", 12, 2)
    assert (got["0x2"].kind, got["0x2"].sale_price) == ("mint", None) and len(got) == 2


def purchases(spark, groups=3, each=30, collections=8):
    """Buyers that buy only collections of their own group, six of eight each."""
    r_, rows = random.Random(2), []
    for g in range(groups):
        for b in range(each):
            for c in r_.sample(range(collections), 6):
                rows.append(r.transfer(nft=f"0x{g}-{c}", to=f"{g}b{b}", t=month(1), tx=f"0x{g}{b}{c}"))
    rows += [r.transfer(nft=f"0x{g}-0", to="everyone", t=month(1), tx=f"0xe{g}") for g in range(groups)]
    return rows


@pytest.mark.parametrize("tile", [5, 1000])
def test_overlap_in_tiles_and_parts_equals_counting(spark, monkeypatch, tile):
    monkeypatch.setattr(affinity, "TILE", tile)
    monkeypatch.setattr(affinity, "TASK_ROWS", 40)
    rows = purchases(spark)
    buyers = {}
    for x in rows:
        buyers.setdefault(x["nft_address"], set()).add(x["to_address"])
    want = []
    for a, mine in buyers.items():
        near = sorted((-len(mine & b) / len(mine | b), n) for n, b in buyers.items() if n != a and mine & b)
        want += [(a, i, n, len(mine & buyers[n]), -j) for i, (j, n) in enumerate(near[:5], 1)]
    got = affinity.collection_buyer_overlap(r.transfers(spark, rows + rows[:9])).collect()
    assert sorted((*x[:4], round(x[4], 9)) for x in got) == sorted((*x[:4], round(x[4], 9)) for x in want)


def test_purchases_go_only_to_tiles_where_they_can_count(spark):
    # Buyer 1 has one collection, buyer 2 two of one tile, buyer 3 one in each of two tiles out of many.
    rows = [(0, 1), (1, 2), (2, 2), (3, 3), (900, 3)]
    got = affinity.tile_entries(spark.createDataFrame(rows, "number long, buyer long"), 10).collect()
    assert sorted((x.low, x.high, x.number) for x in got) == [(0, 0, 1), (0, 0, 2), (0, 90, 3), (0, 90, 900)]


def test_a_tile_passes_on_only_the_closest_collections():
    # One buyer has bought everything, so all 400 collections overlap.
    rows = pd.DataFrame({"low": 0, "high": 0, "number": np.arange(400), "buyer": 7, "buyers": np.arange(400) + 1})
    got = pd.concat(affinity.closest_in_tiles(iter([rows[:150], rows[150:]]), 400, 5))
    assert len(got) == 2000 and set(got["shared"]) == {1}
    assert got["b"][got["a"] == 3].tolist() == [1, 2, 4, 5, 6]


def test_counting_needs_no_more_memory_for_more_purchases():
    def batches(n):
        for i in range(n):
            buyer = np.arange(i * 2500, i * 2500 + 2500).repeat(4)
            yield pd.DataFrame({"low": 0, "high": 0, "number": np.tile(np.arange(4), 2500), "buyer": buyer, "buyers": n * 2500})

    peaks = []
    for n in (5, 100):
        tracemalloc.start()
        got = pd.concat(affinity.closest_in_tiles(batches(n), 10, 2))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(got) == 8 and set(got["shared"]) == {n * 2500}
    assert peaks[1] < 1.5 * peaks[0]


def test_similarities_take_less_memory_than_the_counts():
    shared = np.random.default_rng(1).integers(0, 5, (1000, 1000), "i4")
    tracemalloc.start()
    row, column = affinity.most_similar(shared, np.full(1000, 9), np.full(1000, 9), 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(row) == 20_000 and (shared[row, column] == 4).all() and peak < shared.nbytes


def test_recommendations_are_new_and_to_the_buyers_taste(spark):
    rows = purchases(spark)
    bought = {(x["to_address"], x["nft_address"]) for x in rows}
    got = affinity.recommend_collections(r.transfers(spark, rows), k=2).collect()
    assert not {(x.buyer, x.nft_address) for x in got} & bought
    mine = [x for x in got if x.buyer != "everyone"]
    assert len(mine) == 180 and sum(x.nft_address[2] == x.buyer[0] for x in mine) >= 171


def test_steps_within_one_transaction_form_a_cycle(spark):
    rows = [r.transfer(t=month(1), tx="0x1", log=4, frm=a, to=b) for a, b in (("0xa", "0xb"), ("0xb", "0xa"))]
    got = holdings.wash_trade_cycles(r.transfers(spark, rows + rows)).collect()
    assert [(x.wallet, x.hops) for x in got] == [("0xa", 2)]
