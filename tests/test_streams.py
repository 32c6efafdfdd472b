"""Streaming jobs resume from their checkpoint and end equal to the batch result."""

import os
import tempfile

from pyspark.sql import functions as F

from nftlake.operators import ingest
from nftlake.sources.tables import read_api_pages, read_crawl_progress, read_token_raw, read_transfers
from nftlake.streaming import ingest as ingest_stream
from nftlake.streaming import market
from tests.compare import duck, same_rows
from tests.rows import pages, progress, token_raw, transfer, transfers, ts


def _split_table(spark, df, name, folder):
    """Writes ``df`` as a folder table in two halves; returns a function that lands the second half."""
    path = os.path.join(folder, f"{name}.parquet")
    tagged = df.withColumn("__h", F.pmod(F.xxhash64(*df.columns), F.lit(2)))
    tagged.where("__h = 0").drop("__h").write.parquet(path)

    def land_rest():
        tagged.where("__h = 1").drop("__h").write.mode("append").parquet(path)

    return land_rest


def test_buyer_sessions_resume_and_merge_late_rows(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    t = read_transfers(spark, src)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land_rest = _split_table(spark, t, "nft_transfers", folder)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    market.buyer_activity_sessions(spark, folder, work + "/c", work + "/o").count()
    land_rest()
    got = market.buyer_activity_sessions(spark, folder, work + "/c", work + "/o").collect()
    sql = os.path.dirname(market.__file__) + "/../plans/sql/buyer_activity_sessions.sql"
    ok, why = same_rows(got, duck(src).sql(open(sql).read()).fetchall())
    assert ok, why


def test_sessions_are_exact_and_independent_of_the_time_zone(spark):
    # Minutes 0, 30 and 60 touch each other; minute 91 comes 31 minutes later. Day 71 holds New York's clock change at 7:00 UTC.
    rows = [transfer(t=ts(71, 390 + m), value=v, to="0xb") for m, v in
            ((0, str(10**30)), (30, "1"), (60, None), (91, None))]
    rows += [transfer(t=ts(0), value="9" * 38, to="0xc"), transfer(t=ts(0, 1), value="1", to="0xc"), transfer(t=None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = market.sessions_of_slots(market.purchase_slots(transfers(spark, rows)))
        got = sorted((r.buyer_address, r.start, r.end, r.transfers, r.total_value) for r in found.select(
            "*", F.unix_seconds("session_start").alias("start"), F.unix_seconds("session_end").alias("end")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    at = [int(ts(71, 390 + m).timestamp()) for m in (0, 60, 91)]
    assert got == [("0xb", at[0], at[1], 3, 10**30 + 1), ("0xb", at[2], at[2], 1, None),
                   ("0xc", int(ts(0).timestamp()), int(ts(0, 1).timestamp()), 2, None)]


def test_page_ingestion_resumes_without_duplicates(spark, data_root):
    src = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land_rest = _split_table(spark, read_api_pages(spark, src), "api_pages", folder)
    for name, reader in (("nft_token_raw", read_token_raw), ("crawl_progress", read_crawl_progress)):
        reader(spark, src).write.parquet(os.path.join(folder, f"{name}.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = ("tokens", work + "/rows", work + "/ckpt", work + "/bad", work + "/progress")
    ingest_stream.ingest_pages(spark, folder, *args).count()
    land_rest()
    resumed = ingest_stream.ingest_pages(spark, folder, *args)
    again = ingest_stream.ingest_pages(spark, folder, *args)
    keys = ["nft_address", "token_address", "token_id"]
    assert resumed.count() == resumed.select(*keys).distinct().count() == again.count()
    one_shot, _ = ingest.new_token_rows(read_api_pages(spark, src), read_token_raw(spark, src))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, one_shot.select(*resumed.columns).collect()))


def test_earliest_fetch_wins_and_a_page_counts_once_whatever_arrives_first(spark):
    def page(day, name):
        item = {"token_address": "0xc1", "token_id": "1", "name": name}
        return ("tokens", "0xC1", ts(day), {"total": 900, "page": 0, "page_size": 1, "cursor": name, "result": [item]})

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    token_raw(spark, []).write.parquet(folder + "/nft_token_raw.parquet")
    progress(spark, []).write.parquet(folder + "/crawl_progress.parquet")
    args = ("tokens", folder + "/rows", folder + "/ckpt", folder + "/bad", folder + "/progress")
    for day, name in ((2, "later"), (1, "earlier")):
        pages(spark, [page(day, name)]).write.mode("append").parquet(folder + "/api_pages.parquet")
        rows = ingest_stream.ingest_pages(spark, folder, *args).collect()
        assert len(rows) == 1 and name in rows[0].json_data
    state = ingest_stream.progress_after(spark, folder, folder + "/progress").collect()
    assert [(r.total_processed, r.api_cursor) for r in state] == [(1, "later")]


def test_ingestion_writes_a_progress_snapshot(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest_stream.ingest_pages(spark, src, "transfers", work + "/rows", work + "/ckpt", work + "/bad", work + "/progress")
    snapshot = ingest_stream.progress_after(spark, src, work + "/progress")
    crawled = read_api_pages(spark, src).where("feed = 'transfers'").select("nft_address").distinct()
    touched = snapshot.join(crawled, "nft_address", "left_semi").where("feed = 'transfers'").collect()
    assert touched and all(r["in_progress"] is False and r["api_page_size"] is not None for r in touched)
    assert snapshot.count() >= read_crawl_progress(spark, src).count()
