"""Following API cursors for many collections in parallel.

Each collection's pages form a chain (a page's cursor names the next one),
so one collection is fetched page by page; collections are spread over
tasks with ``mapInPandas``. The caller supplies ``fetch``; it must be free
of side effects because Spark may run a task twice. Fetched pages should be
archived before anything else reads them.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from nftlake.sources.schemas import API_PAGES

Fetch = Callable[[str, str, str | None, int], dict | None]


def fetch_pages(worklist: DataFrame, fetch: Fetch, feed: str, page_size: int = 100,
                partitions: int | None = None) -> DataFrame:
    """One row per fetched page for every collection of ``worklist``.

    ``worklist`` has ``nft_address`` and ``api_cursor`` (where to resume;
    NULL starts from the first page). For each collection, pages are
    requested with ``fetch(feed, nft_address, cursor, page_size)`` until a
    page is missing, has no items or has no cursor.
    """
    n = partitions or int(worklist.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = worklist.select("nft_address", "api_cursor").repartition(n, "nft_address")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for address, cursor in zip(batch["nft_address"], batch["api_cursor"]):
                cursor = None if pd.isna(cursor) else cursor
                while True:
                    page = fetch(feed, address, cursor, page_size)
                    if page is None:
                        break
                    # Pages go out one by one: a long crawl never stays in memory.
                    row = (feed, address, dt.datetime.now(dt.timezone.utc), json.dumps(page))
                    yield pd.DataFrame([row], columns=API_PAGES.fieldNames())
                    cursor = page.get("cursor")
                    if not page.get("result") or not cursor:
                        break

    return work.mapInPandas(run, API_PAGES)
