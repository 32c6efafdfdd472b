"""Chain order, exact wei and the wallet and collection aggregates on hand-written rows."""

from decimal import Decimal

from nftlake.operators import catalog, pricing, traders, trends
from tests.rows import ts, transfer, transfers


def by_token(df):
    return {(r["nft_address"], r["token_id"]): r for r in df.collect()}


def test_wei_parsing_rules(spark):
    values = [" 12 ", "12.5", "-0.5", "1e21", "x", "", "1" * 39, "9" * 38, None]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    from nftlake.functions.wei import to_wei
    got = [r[0] for r in df.select(to_wei("value")).collect()]
    assert got == [Decimal(12), Decimal(13), Decimal(-1), Decimal(10**21), None, None, None, Decimal("9" * 38), None]


def test_buyer_totals_are_exact_and_count_unreadable_values(spark):
    rows = [transfer(to="0xb", value=str(2 * 10**19)), transfer(to="0xb", value="1"), transfer(to="0xb", value="x")]
    df = transfers(spark, rows)
    v = traders.wallet_volume(df, "buyer").collect()[0]
    assert v["total_value"] == Decimal(20000000000000000001)
    assert abs(v["total_ether"] - 20.0) < 1e-9
    counts = {r["address"]: r["count"] for r in traders.wallet_trade_counts(df, "buyer").collect()}
    assert counts == {"0xb": 3}


def test_price_average_and_population_variance(spark):
    rows = [transfer(value=v, log=i) for i, v in enumerate(["1", "1", "4", "10"])]
    stats = pricing.address_price_stats(transfers(spark, rows)).collect()[0]
    assert stats["avg_price"] == Decimal("4.0000")
    assert abs(stats["variance"] - 13.5) < 1e-9


def test_zero_values_count_as_trades_and_in_the_average(spark):
    rows = [transfer(value="0"), transfer(value="10", log=1)]
    stats = pricing.address_price_stats(transfers(spark, rows)).collect()[0]
    assert stats["transfers"] == 2 and stats["avg_price"] == Decimal(5)


def test_unknown_collections_drop_out_of_labelled_prices(spark):
    rows = [transfer(nft="0xc1"), transfer(nft="0xunknown", log=1)]
    info = spark.createDataFrame([("0xc1", "A", "S", 1), ("0xc1", "B", "S", 1)], "nft_address string, name string, symbol string, count bigint")
    out = pricing.collection_price_stats(transfers(spark, rows), info).collect()
    assert sorted(r["collection_name"] for r in out) == ["A", "B"]


def test_trade_counts_reconcile_with_rows(spark):
    rows = [transfer(nft=a, token=t, log=i) for i, (a, t) in enumerate(
        [("0xc1", "1"), ("0xc1", "1"), ("0xc1", "2"), ("0xc2", "1"), (None, "3")])]
    df = transfers(spark, rows)
    tt = trends.trade_trends(df).collect()
    assert sum(r["token_count"] for r in tt) == 5
    per_collection = {r["nft_address"]: r["collection_count"] for r in tt}
    assert per_collection == {"0xc1": 3, "0xc2": 1, None: 1}


def test_row_numbers_follow_keys_without_gaps(spark):
    tokens = spark.createDataFrame(
        [("0xc2", "B", "ERC721", None), ("0xc1", "A", "ERC721", None), ("0xc3", None, None, None)],
        "nft_address string, name string, contract_type string, minter_address string")
    out = catalog.top_minted_collections(tokens).orderBy("row_num").collect()
    assert [(r["nft_address"], r["row_num"]) for r in out] == [("0xc1", 1), ("0xc2", 2), ("0xc3", 3)]


def test_null_minter_is_its_own_group_with_an_alias(spark):
    tokens = spark.createDataFrame([("0xc1", "A", "ERC721", None), ("0xc1", "A", "ERC721", None)],
                                   "nft_address string, name string, contract_type string, minter_address string")
    r = catalog.top_minters(tokens).collect()[0]
    assert r["minter_address"] is None and r["cnt"] == 2 and r["minter_name"]


def test_aliases_depend_only_on_the_address(spark):
    df = spark.createDataFrame([("0xa",), ("0xb",), ("0xa",), (None,)], "a string")
    from nftlake.functions.alias import trader_alias
    got = [r[0] for r in df.select(trader_alias("a")).collect()]
    assert got[0] == got[2] and got[3] is not None


def test_wallet_overview_gives_zero_for_absent_sides(spark):
    rows = [transfer(frm="0xs", to="0xb", value="5")]
    out = {r["address"]: r for r in traders.wallet_overview(transfers(spark, rows)).collect()}
    assert out["0xs"]["buy_count"] == 0 and out["0xs"]["bought_value"] == Decimal(0)
    assert out["0xb"]["sold_value"] == Decimal(0) and out["0xb"]["bought_value"] == Decimal(5)


def test_month_buckets_are_utc_calendar_months(spark):
    import datetime as dt
    t = dt.datetime(2022, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    rows = [transfer(t=t)]
    got = trends.monthly_collection_stats(transfers(spark, rows)).select("month").collect()[0][0]
    assert got.astimezone(dt.timezone.utc) == dt.datetime(2022, 3, 1, tzinfo=dt.timezone.utc)
