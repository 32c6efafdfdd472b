"""Ingestion day by day. Pages are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nftlake.operators import ingest
from nftlake.plans import daily_ingestion as daily
from nftlake.sources.schemas import TABLES
from nftlake.sources.sinks import write_overwrite
from nftlake.streaming import ingest as ingest_streams
from tests import rows as r


def page(items):
    return {"total": len(items), "page": 0, "page_size": 100, "cursor": None, "result": items}


def token(n):
    return {"token_address": "0xc1", "token_id": str(n), "name": "A"}


def transfer(n, time="2022-01-01T00:00:00.000Z"):
    return {"transaction_hash": f"0x{n}", "log_index": n, "token_id": "1", "block_timestamp": time, "block_number": "5"}


@pytest.fixture
def source(spark, tmp_path):
    pages = [
        ("tokens", "0xC1", r.ts(0), page([token(1), token(2)])),
        ("tokens", "0xC1", r.ts(0, 5), page([token(1), token(2)])),
        ("tokens", "0xC1", r.ts(1), page([token(2), token(3), {"name": "no id"}, token(9)])),
        ("tokens", "0xC1", r.ts(1), '{"result": [{"tok'),
        ("tokens", "0xc1", r.ts(3), page([token(3), token(4)])),
        ("transfers", "0xc1", r.ts(1), page([transfer(1), transfer(2, "no time"), transfer(1)])),
        ("transfers", "0xc1", r.ts(3), page([transfer(2)])),
        ("trades", "0xc1", r.ts(3), page([{"transaction_hash": "0x1", "token_ids": ["1", 2, None]}])),
        ("blocks", "0xc1", r.ts(4), page([])),
    ]
    tables = {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()}
    tables["api_pages"] = r.pages(spark, pages)
    tables["nft_token_raw"] = r.token_raw(spark, [("0xC1", "0xc1", "9", r.ts(0), r.token_doc())])
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    return f"{tmp_path}/in"


WANT = [(1, "tokens", 2, 0, 2), (2, "tokens", 2, 1, 1), (2, "transfers", 1, 0, 1), (4, "tokens", 1, 0, 1),
        (4, "trades", 1, 0, 2), (4, "transfers", 1, 0, 1)]


def counts(log):
    return sorted((x.run_day.day, x.feed, x.pages, x.bad_pages, x.added) for x in log.collect())


def test_runs_continue_and_give_what_one_call_gives(spark, source, tmp_path):
    state = f"{tmp_path}/state"
    assert counts(daily.run_pending_days(spark, source, state, dt.date(2022, 1, 1))) == WANT[:1]
    assert counts(daily.run_pending_days(spark, source, state, dt.date(2022, 1, 3))) == WANT[:3]
    assert counts(daily.run_pending_days(spark, source, state)) == WANT
    assert counts(daily.run_pending_days(spark, source, state)) == WANT
    assert counts(daily.run_pending_days(spark, source, f"{tmp_path}/other")) == WANT
    for place in (state, f"{tmp_path}/other"):
        tokens = daily.raw_table(spark, source, place, "nft_token_raw")
        assert sorted(t.token_id for t in tokens.collect()) == ["1", "2", "3", "4", "9"]
    rejected = spark.read.parquet(f"{state}/quarantine/tokens/call=1")
    assert sorted(x.reason for x in rejected.collect()) == ["bad_item", "bad_page"]


def test_a_call_that_stopped_half_way_is_written_anew(spark, source, tmp_path):
    state = f"{tmp_path}/state"
    daily.run_pending_days(spark, source, state, dt.date(2022, 1, 1))
    # Rows of a second call that never reached the run log.
    r.token_raw(spark, [("0xc1", "0xc1", "3", r.ts(1), "{}")]).write.parquet(f"{state}/nft_token_raw/call=1")
    assert daily.raw_table(spark, source, state, "nft_token_raw").count() == 3
    assert counts(daily.run_pending_days(spark, source, state)) == WANT


def test_the_run_log_is_counted_before_it_becomes_one_file(spark, source, tmp_path, monkeypatch):
    plans = {}

    def write(df, path):
        plans[path.removeprefix(f"{tmp_path}/state/")] = df._jdf.queryExecution().toString()
        write_overwrite(df, path)

    monkeypatch.setattr(daily, "write_overwrite", write)
    assert counts(daily.run_pending_days(spark, source, f"{tmp_path}/state")) == WANT
    assert "Coalesce 1" in plans["runs/call=0"] and "Aggregate" not in plans["runs/call=0"]


def test_pages_of_one_file_are_parsed_by_several_tasks(spark, tmp_path):
    rows = [("tokens", "0xc1", r.ts(0, n), page([token(n)])) for n in range(50)]
    r.pages(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/pages")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        items, _ = ingest.page_items(spark.read.parquet(f"{tmp_path}/pages"), "tokens", ["token_id"])
        assert items.select(F.spark_partition_id()).distinct().count() > 1 and items.count() == 50
    finally:
        spark.conf.unset(setting)


def test_days_add_up_to_what_ingesting_all_pages_adds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    added = {x[0]: x[1] for x in daily.daily_ingestion_runs(spark, tables).groupBy("feed").sum("added").collect()}
    for feed, query in (("tokens", ingest_streams.ingest_token_pages), ("transfers", ingest_streams.ingest_transfer_pages),
                        ("trades", ingest_streams.ingest_trade_pages)):
        first = query(spark, tables).count()
        assert added[feed] == first == query(spark, tables).count()
