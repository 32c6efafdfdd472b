"""File formats used around the jobs: report CSVs and the raw page archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nftlake.sources.schemas import API_PAGES


# Headers and types of the report CSV exports the dashboards read, in file column order.
# Token ids and amounts stay text (a uint256 has up to 78 digits); totals are exact wei.
REPORT_CSV_SCHEMAS = {
    "buyers_trades_count": "`Buyer Address` string, `Count` bigint",
    "token_trades_by_collection": "`Nft Address` string, `Token Id` string, `Count` bigint",
    "trades_by_collection": "`Nft Address` string, `Count` bigint",
    "collection_token_count": "`Name` string, `Nft Address` string, `Symbol` string, `Count` bigint",
    "contract_entity": (
        "`Amount` string, `Block Number Minted` string, `Contract Type` string, `Last Metadata Sync` string, "
        "`Last Token Uri Sync` string, `Minter Address` string, `Name` string, `Nft Address` string, "
        "`Symbol` string, `Token Address` string, `Token Hash` string, `Token Id` string, `Token Uri` string, "
        "`Updated At` string"
    ),
    "transfer_buyers_sum_value": "`Buyer Address` string, `Total Value` decimal(38,0)",
    "transfer_sellers_sum_value": "`Seller Address` string, `Total Value` decimal(38,0)",
}


def _headers(report: str) -> list[str]:
    return [part.split("`")[1] for part in REPORT_CSV_SCHEMAS[report].split(", ")]


def _snake(header: str) -> str:
    return header.lower().replace(" ", "_")


def export_report(df: DataFrame, path: str, report: str) -> None:
    """Writes one of the dashboard exports; ``df`` has the snake_case form of its headers."""
    headers = _headers(report)
    write_report_csv(df.select(*[_snake(h) for h in headers]), path, headers)


def read_report(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Reads a dashboard export with its declared schema, renamed to snake_case."""
    back = read_report_csv(spark, path, REPORT_CSV_SCHEMAS[report])
    return back.toDF(*[_snake(h) for h in _headers(report)])


# Names keep outer spaces, quotes and backslashes; a quote inside a value is doubled.
_CSV = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False}


def write_report_csv(df: DataFrame, path: str, header: list[str]) -> None:
    """Writes ``df`` as UTF-8, comma-separated files with a Title Case header row."""
    named = df.toDF(*header)
    named.write.mode("overwrite").options(**_CSV).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Reads report CSVs written by ``write_report_csv`` with a declared schema; values may hold line breaks."""
    # A stand-in for missing values that no name holds keeps them apart from empty ones.
    return spark.read.schema(schema).options(**_CSV, multiLine=True, nullValue="\0").csv(path)


# Archived fetch times keep their microseconds.
_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_seed_list(spark: SparkSession, path: str, as_of=None):
    """Collection-list text files (``count;address`` lines) to ``(progress, quarantined)`` rows."""
    from pyspark.sql import functions as F

    from nftlake.operators.ingest import collection_list_progress

    lines = spark.read.schema("line string").text(path)
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return collection_list_progress(lines, stamp)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Appends raw pages as JSON lines in one folder per feed."""
    (pages.select("feed", "nft_address", "fetched_at", "body").write.mode("append").partitionBy("feed")
     .option("timestampFormat", _MICROSECONDS).json(path))


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Replays an archive with the page schema; the feed comes back from the folder names."""
    return (spark.read.schema(API_PAGES).option("timestampFormat", _MICROSECONDS)
            .json(path).select("feed", "nft_address", "fetched_at", "body"))
