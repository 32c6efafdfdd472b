"""Cursor following, file round trips and job laws."""

import os
import tempfile

from pyspark.sql import functions as F

from nftlake.operators.fetch import fetch_pages
from nftlake.plans import jobs
from nftlake.sources import locations
from nftlake.sources import files
from nftlake.sources.tables import read_api_pages, read_token_raw, read_transfers


def fake_api(feed, address, cursor, page_size):
    """Made-up API for the test: 'big' has three pages, 'small' one, 'gone' none."""
    chains = {"big": ["p0", "p1", "p2"], "small": ["only"], "gone": []}
    names = chains[address]
    i = 0 if cursor is None else names.index(cursor)
    if i >= len(names):
        return None
    nxt = names[i + 1] if i + 1 < len(names) else None
    return {"total": len(names), "page": i, "page_size": page_size, "cursor": nxt, "result": [{"n": i}]}


def test_fetch_follows_cursors_per_collection(spark):
    work = spark.createDataFrame([("big", None), ("small", None), ("gone", None), ("big", "p2")],
                                 "nft_address string, api_cursor string")
    rows = fetch_pages(work, fake_api, "tokens", partitions=3).collect()
    got = sorted((r["nft_address"], r["body"].count('"page"')) for r in rows)
    assert sorted(r["nft_address"] for r in rows) == ["big", "big", "big", "big", "small"]
    assert all(r["feed"] == "tokens" for r in rows) and got


def test_archive_round_trip_keeps_every_row(spark, data_root):
    pages = read_api_pages(spark, os.path.join(data_root, "odd"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    files.archive_pages(pages, path)
    back = files.read_archived_pages(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pages.collect()))


def test_lenient_load_is_idempotent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    first = jobs.load_tokens_lenient(spark, folder).count()
    again = jobs.load_tokens_lenient(spark, folder)
    assert again.count() == first
    assert again.select("nft_address", "token_address", "token_id").distinct().count() == first
    raw = read_token_raw(spark, folder).count()
    bad = spark.read.option("recursiveFileLookup", "true").parquet(
        os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "parsed_tokens_quarantine")).count()
    assert bad <= raw


def test_dedupe_keeps_one_row_per_complete_key_and_is_stable(spark, data_root):
    folder = os.path.join(data_root, "odd")
    t = read_transfers(spark, folder)
    key = ["nft_address", "transaction_hash", "log_index", "token_id"]
    out = jobs.dedupe_transfers(spark, folder)
    complete = t.dropna(subset=key).select(*key).distinct()
    assert out.count() == out.select(*key).distinct().count() == complete.count()
    assert out.select(*key).exceptAll(complete).count() == 0


def test_month_partitions_hold_exactly_their_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = jobs.write_transfers_by_month(spark, folder)
    t = read_transfers(spark, folder)
    assert out.count() == t.count()
    month = out.where(F.col("month") != "__none__").select("month").first()["month"]
    one = out.where(F.col("month") == month)
    assert one.count() == one.where(F.date_format("block_timestamp", "yyyy-MM") == month).count()
    assert out.where("month = '__none__'").count() == t.where("block_timestamp is null").count()


def test_sql_over_views(spark):
    from nftlake.plans.views import sql_over_views

    a = spark.createDataFrame([("0xa", 2), ("0xb", 1)], "buyer string, n int")
    out = sql_over_views(spark, {"buyers": a}, "SELECT buyer FROM buyers WHERE n > 1").collect()
    assert [r[0] for r in out] == ["0xa"]


def test_dashboard_exports_round_trip(spark, data_root):
    from nftlake.operators import tokens as tok
    from nftlake.operators import traders

    folder = os.path.join(data_root, "odd")
    t = read_transfers(spark, folder)
    tables = {
        "transfer_buyers_sum_value": traders.wallet_volume(t, "buyer").drop("total_ether"),
        "contract_entity": tok.parse_tokens_strict(read_token_raw(spark, folder)),
        "buyers_trades_count": traders.wallet_trade_counts(t, "buyer").withColumnRenamed("address", "buyer_address"),
    }
    for report, df in tables.items():
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/" + report
        files.export_report(df, path, report)
        back = files.read_report(spark, path, report)
        cols = back.columns
        want = df.select(*cols)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, want.collect())), report


def test_report_csv_keeps_every_character_of_a_name(spark, tmp_path):
    names = [" outer spaces ", "two\nlines", "carriage\r\nreturn", 'say "x"', 'back\\slash\\"', "a,b", "", None, "\\", "\t"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, name string").coalesce(1)
    files.write_report_csv(df, str(tmp_path / "report"), ["Id", "Name"])
    back = files.read_report_csv(spark, str(tmp_path / "report"), "`Id` int, `Name` string").collect()
    assert [r[1] for r in sorted(back)] == names


def test_remote_table_folders_have_one_name_from_every_working_directory(tmp_path, monkeypatch):
    here = locations.source_tag("hdfs://store/tables"), locations.source_tag("/data/tables")
    monkeypatch.chdir(tmp_path)
    assert here == (locations.source_tag("hdfs://store/tables/"), locations.source_tag("file:///data/tables"))
