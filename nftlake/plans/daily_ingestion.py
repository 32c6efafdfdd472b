"""Ingestion that continues from its last run.

Landed pages belong to the UTC day on which they were fetched. A call takes
every day after the last recorded one and treats the days together: an item
is new on the first day that brings it, which is what one run per day would
find. New rows are appended to the three raw tables, bad pages and rejected
items to the quarantine, and the counts of every day to the run log.

Everything is kept in one folder per source. Each call writes its own
``call=<n>`` folders, the run log last. Only calls in the run log count, so a
call that stopped half-way is written anew and never adds a row twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlake.functions.time import utc_day
from nftlake.operators import ingest
from nftlake.sources import locations
from nftlake.sources.sinks import write_overwrite
from nftlake.sources.tables import read_api_pages, read_table
from nftlake.streaming.common import exists
from nftlake.streaming.ingest import FEEDS

RUNS = "run_day date, feed string, pages bigint, bad_pages bigint, added bigint"


def run_log(spark: SparkSession, state: str) -> DataFrame:
    """One row per recorded day and feed, with the number of the call that took it."""
    if not exists(spark, f"{state}/runs"):
        return spark.createDataFrame([], RUNS + ", call int")
    return spark.read.schema(RUNS + ", call int").parquet(f"{state}/runs")


def raw_table(spark: SparkSession, tables_dir: str, state: str, name: str) -> DataFrame:
    """A raw table as it stands after all recorded runs: the stored rows and the appended ones."""
    stored = read_table(spark, tables_dir, name)
    calls = [r.call for r in run_log(spark, state).select("call").distinct().collect()]
    if not calls:
        return stored
    added = spark.read.schema(stored.schema).parquet(*[f"{state}/{name}/call={n}" for n in sorted(calls)])
    return stored.unionByName(added)


def run_pending_days(spark: SparkSession, tables_dir: str, state: str, until: dt.date | None = None) -> DataFrame:
    """Ingests the days after the last recorded one, up to ``until`` if given; returns the whole run log.

    Pages that land late, for a day already recorded, are left out: their
    items come again with the next crawl of the collection.
    """
    log = run_log(spark, state)
    last, calls = log.agg(F.max("run_day"), F.max("call")).first()
    pages = read_api_pages(spark, tables_dir).where(F.col("feed").isin(*FEEDS))
    day = utc_day("fetched_at")
    if last is not None:
        pages = pages.where(day > F.lit(last))
    if until is not None:
        pages = pages.where(day <= F.lit(until))
    seen = pages.groupBy(day.alias("run_day"), "feed").agg(F.count(F.lit(1)).alias("pages"))
    call, counts = (0 if calls is None else calls + 1), []
    for feed, (table, schema, new_rows, keys) in FEEDS.items():
        fresh, bad = new_rows(pages.where(F.col("feed") == feed), raw_table(spark, tables_dir, state, table))
        for k in keys:
            fresh = fresh.where(F.col(k).isNotNull())
        rows, rejected = f"{state}/{table}/call={call}", f"{state}/quarantine/{feed}/call={call}"
        write_overwrite(fresh.select(*schema.fieldNames(), "fetched_at"), rows)
        write_overwrite(bad, rejected)
        added = spark.read.parquet(rows).select(
            day.alias("run_day"), F.lit(feed).alias("feed"), F.lit(1).alias("added"), F.lit(0).alias("bad_pages"))
        broken = spark.read.schema(bad.schema).parquet(rejected).where("reason = 'bad_page'").select(
            day.alias("run_day"), F.lit(feed).alias("feed"), F.lit(0).alias("added"), F.lit(1).alias("bad_pages"))
        counts.append(added.unionByName(broken))
    both = counts[0].unionByName(counts[1]).unionByName(counts[2]).groupBy("run_day", "feed").agg(
        F.sum("added").alias("added"), F.sum("bad_pages").alias("bad_pages"))
    runs = seen.join(both, ["run_day", "feed"], "left").select(
        "run_day", "feed", "pages", F.coalesce("bad_pages", F.lit(0)).cast("bigint").alias("bad_pages"),
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"))
    # Days times three feeds are a few rows, but only once they are counted: until then one task would do all the counting.
    found = runs.checkpoint()
    if not found.isEmpty():
        write_overwrite(found.coalesce(1), f"{state}/runs/call={call}")
    return run_log(spark, state)


def daily_ingestion_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes all days not yet ingested and returns what every day so far brought."""
    state = locations.result_path(spark, f"ingestion/{locations.source_tag(tables_dir)}")
    return run_pending_days(spark, tables_dir, state).drop("call")
