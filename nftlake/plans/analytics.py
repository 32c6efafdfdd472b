"""Read-only analytics over a folder of tables.

Every function takes the session and the folder holding the stored tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nftlake.operators import affinity, catalog, forecast, graph, history, holdings, learn, market, price_index, pricing
from nftlake.operators import reports, trades, traders, trends
from nftlake.operators import tokens as tok
from nftlake.operators import valuation
from nftlake.sources.tables import read_crawl_progress, read_token_raw, read_trade_raw, read_transfers


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tok.canonical_tokens(read_token_raw(spark, tables_dir))


def _info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.collection_info(_tokens(spark, tables_dir))


def token_first_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time and wei of each token's first transfer in chain order."""
    return valuation.token_first_transfer(read_transfers(spark, tables_dir))


def token_last_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time and wei of each token's last transfer in chain order."""
    return valuation.token_last_transfer(read_transfers(spark, tables_dir))


def appreciation_extremes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k tokens that gained most and the k that lost most between first and last transfer."""
    return valuation.appreciation_extremes(valuation.token_value_change(read_transfers(spark, tables_dir)), k)


def traded_extremes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most and k least transferred collections."""
    return trends.traded_extremes(read_transfers(spark, tables_dir), k)


def wallet_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet: purchases, wei bought and wei sold."""
    return traders.wallet_overview(read_transfers(spark, tables_dir))


def wallet_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet: wei from selling minus wei paid for buying, with counts."""
    return traders.wallet_net_flow(read_transfers(spark, tables_dir)).select(
        "address", "sales", "purchases", "sold", "bought", "net")


def top_minted_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections ranked by minted tokens, per address and name."""
    return catalog.top_minted_collections(_tokens(spark, tables_dir))


def contract_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per contract type, ranked."""
    return catalog.contract_type_counts(_tokens(spark, tables_dir))


def collection_contract_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per collection and contract type, numbered in address order."""
    return catalog.collection_contract_types(_tokens(spark, tables_dir))


def top_collections_preview(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k collections with most tokens, as a quick preview."""
    return catalog.top_collections_preview(_tokens(spark, tables_dir), k)


def transfers_with_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer with each name and symbol of its collection; unknown collections drop out."""
    return pricing.transfers_with_collection(read_transfers(spark, tables_dir), _info(spark, tables_dir))


def named_collection_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer count per collection with its one label."""
    return reports.named_collection_trades(read_transfers(spark, tables_dir), _tokens(spark, tables_dir))


def named_token_value_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token's first-to-last value change in ether, with its collection label."""
    changes = valuation.token_value_change(read_transfers(spark, tables_dir))
    return reports.named_token_value_change(changes, _tokens(spark, tables_dir))


def collection_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: label, token, transfer and mint counts and mean transfer wei."""
    return reports.collection_overview(read_transfers(spark, tables_dir), _tokens(spark, tables_dir))


def seller_minters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each selling wallet's transfer count beside the tokens it minted."""
    return reports.seller_minters(read_transfers(spark, tables_dir), _tokens(spark, tables_dir))


def report_top_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: buyers ranked by purchases, with alias."""
    return traders.ranked_wallets(read_transfers(spark, tables_dir), "buyer")


def report_top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: sellers ranked by sales, with alias."""
    return traders.ranked_wallets(read_transfers(spark, tables_dir), "seller")


def report_avg_price_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: per symbol, the sum of its collections' mean transfer price in ether."""
    return reports.avg_price_by_symbol(read_transfers(spark, tables_dir), _info(spark, tables_dir))


def report_top_minted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: per collection name, total and average minted tokens over its addresses."""
    return catalog.minted_per_name(_tokens(spark, tables_dir))


def report_top_traded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: per label, summed token and transfer counts."""
    return reports.top_traded(read_transfers(spark, tables_dir), _tokens(spark, tables_dir))


def report_collection_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: per collection name, the summed value change of its tokens in ether."""
    changes = valuation.token_value_change(read_transfers(spark, tables_dir))
    return reports.collection_gain(changes, _tokens(spark, tables_dir))


def report_gain_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: box-plot statistics of the per-name gains."""
    return reports.gain_distribution(report_collection_gain(spark, tables_dir))


def report_token_counts(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Dashboard: tokens per name and address, kept from ``min_count`` tokens."""
    return catalog.token_counts_at_least(_tokens(spark, tables_dir), min_count)


def report_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: per collection and buyer, purchases and wei, ranked within the collection."""
    return traders.collection_buyers(read_transfers(spark, tables_dir))


def report_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: per collection and seller, sales and wei sold."""
    return traders.collection_sellers(read_transfers(spark, tables_dir))


def report_popular_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: per collection name, transfer count and exact wei."""
    return reports.popular_collections(read_transfers(spark, tables_dir), _tokens(spark, tables_dir))


def minter_profit_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minter: summed value change of its tokens, labelled gain, loss or flat."""
    changes = valuation.token_value_change(read_transfers(spark, tables_dir))
    return trends.minter_profit_loss(changes, _tokens(spark, tables_dir))


def top_tokens_per_month(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most transferred tokens of each UTC month."""
    return trends.top_tokens_per_month(read_transfers(spark, tables_dir), k)


def collection_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers and sellers per collection."""
    return trends.collection_participants(read_transfers(spark, tables_dir))


def participants_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers and sellers per collection and UTC month."""
    return trends.participants_per_month(read_transfers(spark, tables_dir))


def monthly_collection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly market summary per collection."""
    return trends.monthly_collection_stats(read_transfers(spark, tables_dir))


def valid_token_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw token rows whose document is well-formed JSON."""
    return tok.valid_token_json(read_token_raw(spark, tables_dir))


def parse_tokens_nullable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token documents bound by key name, missing or null keys as NULL."""
    return tok.parse_tokens_nullable(read_token_raw(spark, tables_dir))


def parse_token_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token's display metadata and attribute list."""
    return tok.token_metadata(read_token_raw(spark, tables_dir))


def tokens_with_trait(spark: SparkSession, tables_dir: str, trait_type: str = "Background",
                      value: str | None = "gold") -> DataFrame:
    """Tokens carrying an attribute type, optionally with a given value."""
    return tok.tokens_with_trait(read_token_raw(spark, tables_dir), trait_type, value)


def quarantine_token_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw token row with its quarantine reason."""
    return tok.quarantine_token_documents(read_token_raw(spark, tables_dir))


# --- sales, ownership, prices, traits, graph and models -----------------------------

def parse_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale documents as typed trade rows."""
    return trades.parse_trades(read_trade_raw(spark, tables_dir))


def sale_volume_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale volume per collection and currency, bundles counted once."""
    return trades.sale_volume_by_currency(read_trade_raw(spark, tables_dir))


def marketplace_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, volume and monthly share per marketplace and currency."""
    return trades.marketplace_share(read_trade_raw(spark, tables_dir))


def trade_transfer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale token checked against the stored transfers."""
    return trades.trade_transfer_reconciliation(read_trade_raw(spark, tables_dir), read_transfers(spark, tables_dir))


def collection_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections stored under more than one letter case, with rows per spelling."""
    return trades.collection_case_conflicts(read_transfers(spark, tables_dir), read_token_raw(spark, tables_dir),
                                            read_trade_raw(spark, tables_dir))


def current_token_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receiver of each token's last transfer."""
    return holdings.current_token_holders(read_transfers(spark, tables_dir))


def collection_holder_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: tokens, holders and the largest holder's share."""
    return holdings.collection_holder_counts(read_transfers(spark, tables_dir))


def holding_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: completed holding periods in days."""
    return holdings.holding_periods(read_transfers(spark, tables_dir))


def token_flip_profits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buy followed by the same wallet's sale, with the wei gained or lost."""
    return holdings.token_flip_profits(read_transfers(spark, tables_dir))


def wash_trade_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer runs that return a token to its first sender within 30 days."""
    return holdings.wash_trade_cycles(read_transfers(spark, tables_dir))


def price_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid transfers far from their collection's trailing 30-day log-price."""
    return market.price_anomaly_flags(read_transfers(spark, tables_dir))


def trait_rarity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rarity score and rank of each token from its trait frequencies."""
    return market.trait_rarity_scores(read_token_raw(spark, tables_dir))


def trait_price_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean paid wei per collection trait value against the collection's mean."""
    return market.trait_price_premium(read_transfers(spark, tables_dir), read_token_raw(spark, tables_dir))


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buyers per collection."""
    return market.approx_distinct_buyers(read_transfers(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of paid wei per collection."""
    return market.approx_price_quantiles(read_transfers(spark, tables_dir))


def wallet_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of the wallet transfer graph."""
    return graph.wallet_communities(read_transfers(spark, tables_dir))


def wallet_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-walk influence rank of each wallet."""
    return graph.wallet_rank(read_transfers(spark, tables_dir))


def sale_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out sales scored by a price model trained on the rest."""
    return learn.sale_price_model(read_trade_raw(spark, tables_dir), read_token_raw(spark, tables_dir))


def wallet_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavioural clusters of wallets."""
    return learn.wallet_clusters(read_transfers(spark, tables_dir))


def collection_floor_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest paid wei and paid transfers per collection and UTC day."""
    return market.collection_floor_price(read_transfers(spark, tables_dir))


def wallet_portfolio_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens held per wallet, valued at each collection's last paid price."""
    return market.wallet_portfolio_value(read_transfers(spark, tables_dir))


def repeat_sales_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly market price index from tokens sold more than once."""
    return price_index.repeat_sales_price_index(read_transfers(spark, tables_dir))


def weekly_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each collection's expected paid volume in the coming four weeks."""
    return forecast.weekly_volume_forecast(read_transfers(spark, tables_dir), 4)


def collection_buyer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five collections whose buyers overlap most with each collection's."""
    return affinity.collection_buyer_overlap(read_transfers(spark, tables_dir), 5)


def collection_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five collections for each buyer that it has not bought yet."""
    return affinity.recommend_collections(read_transfers(spark, tables_dir), 5)


def buyer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new buyers buy again in later months."""
    return history.buyer_cohort_retention(read_transfers(spark, tables_dir))


def token_metadata_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that changed between consecutive documents of a token."""
    return history.token_metadata_changes(read_token_raw(spark, tables_dir))


def copycat_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections named like one that was minted earlier."""
    return history.copycat_collections(read_token_raw(spark, tables_dir))


def crawl_completeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored items of each collection compared with the totals that the API reported."""
    return history.crawl_completeness(read_crawl_progress(spark, tables_dir), read_token_raw(spark, tables_dir),
                                      read_transfers(spark, tables_dir), read_trade_raw(spark, tables_dir))


def resale_waiting_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long minted tokens of each collection wait for their first resale."""
    return holdings.resale_waiting_curve(read_transfers(spark, tables_dir))
