"""Hand-written rows with the values that jobs must report for them."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from nftlake.functions.wei import total_or_zero
from nftlake.operators.ingest import collection_list_progress
from nftlake.sources.files import archive_pages, read_archived_pages


def test_totals_are_zero_only_without_values(spark):
    big = Decimal("9" * 38)
    rows = [("none", None), ("some", Decimal(5)), ("some", None), ("wide", big), ("wide", big)]
    got = spark.createDataFrame(rows, "k string, wei decimal(38,0)").groupBy("k").agg(
        total_or_zero(F.col("wei")).alias("t")).collect()
    assert {r.k: r.t for r in got} == {"none": 0, "some": 5, "wide": None}


def test_archived_fetch_times_keep_microseconds(spark, tmp_path):
    at = datetime(2023, 3, 2, 10, 20, 30, 123456)
    pages = spark.createDataFrame([("tokens", "0xa", at, "{}")],
                                  "feed string, nft_address string, fetched_at timestamp, body string")
    archive_pages(pages, str(tmp_path / "archive"))
    assert read_archived_pages(spark, str(tmp_path / "archive")).first().fetched_at == at


def test_a_tab_before_the_separator_is_white_space(spark):
    lines = spark.createDataFrame([("12\t;0x" + "a" * 40,)], "line string")
    progress, bad = collection_list_progress(lines, F.lit("2023-03-02").cast("timestamp"))
    assert progress.first().total_token_ids == 12 and bad.count() == 0
