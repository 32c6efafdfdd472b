"""Token documents: validation, the three parsing rules, metadata and traits.

``canonical_tokens`` is the token set most analytics use: one row per
(nft_address, token_address, token_id) among documents that are valid JSON
objects, keeping the earliest fetch and, among fetches at the same time, the
smallest document text. Only the fields that it returns are shuffled, with a
map-side partial step; documents stay where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlake.functions import json as J
from nftlake.functions.text import ascii_only
from nftlake.operators.documents import earliest_document
from nftlake.sources.schemas import TOKEN_FIELDS

TOKEN_KEY = ["nft_address", "token_address", "token_id"]
RAW_COLUMNS = ["nft_address", "token_address", "token_id", "insert_date", "json_data"]


def valid_token_json(raw: DataFrame) -> DataFrame:
    """Raw token rows whose document is one complete, well-formed JSON value."""
    return raw.select(*RAW_COLUMNS).where(J.json_is_valid("json_data"))


def valid_token_objects(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Raw token rows whose document is a valid JSON object, with ``fields`` parsed in ``doc``."""
    return J.with_document(raw.select(*RAW_COLUMNS), fields).where(J.is_object("doc"))


COMMON_FIELDS = ("name", "symbol", "contract_type", "minter_address")


def canonical_tokens(raw: DataFrame) -> DataFrame:
    """One row per token key, earliest fetch first, with the common string fields.

    Fields are JSON strings; a missing key, a JSON null or a non-string value
    gives NULL. Each document is parsed once, before the shuffle.
    """
    d = valid_token_objects(raw, COMMON_FIELDS)
    fields = [J.json_string(F.col("doc"), f).alias(f) for f in COMMON_FIELDS]
    return earliest_document(d.select(*TOKEN_KEY, "insert_date", "json_data", *fields), TOKEN_KEY, list(COMMON_FIELDS))


def parse_tokens_strict(raw: DataFrame) -> DataFrame:
    """Strict rule: every one of the twelve keys must be present, else the row is rejected.

    A JSON null gives NULL; text gives itself; a number or container gives
    its JSON text. Repeated input rows stay repeated. ``updated_at`` is
    always NULL under this rule.
    """
    d = valid_token_objects(raw, TOKEN_FIELDS)
    doc = F.col("doc")
    has_all = F.lit(True)
    for f in TOKEN_FIELDS:
        has_all = has_all & J.json_has_key(doc, f)
    return d.where(has_all).select(
        "nft_address",
        *[J.json_text_or_null(doc, f).alias(f) for f in TOKEN_FIELDS],
        F.lit(None).cast("string").alias("updated_at"),
    )


def parse_tokens_nullable(raw: DataFrame) -> DataFrame:
    """Nullable rule: thirteen keys bound by name, missing or null as NULL, unknown keys ignored."""
    fields = TOKEN_FIELDS + ["updated_at"]
    return valid_token_objects(raw, fields).select(
        "nft_address",
        *[J.json_text_or_null("doc", f).alias(f) for f in fields],
    )


_LENIENT_TEXT = ["name", "amount", "block_number_minted", "contract_type", "symbol",
                 "last_token_uri_sync", "last_metadata_sync", "minter_address"]
LENIENT_COLUMNS = ["nft_address", "token_hash", "token_address", "token_id", "block_number_minted", "amount",
                   "contract_type", "name", "symbol", "last_token_uri_sync", "last_metadata_sync",
                   "minter_address"]


def _lenient_text(doc: Column, key: str) -> Column:
    v = J.field(doc, key)
    return F.when(v.isNull(), F.lit("")).otherwise(ascii_only(J.json_string(doc, key)))


def _lenient_id(doc: Column, key: str) -> Column:
    return F.when(J.field(doc, key).isNull(), F.lit("")).otherwise(J.json_text_or_null(doc, key))


def parse_tokens_lenient(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lenient rule: returns ``(accepted, quarantined)``.

    A row is accepted when its document is a valid JSON object with a
    ``symbol`` key; only that row is rejected otherwise, with its payload and
    a reason. Accepted rows keep one per token key (earliest fetch, then
    smallest text). Eight text fields lose every non-ASCII character, become
    ``''`` when missing and NULL when null, a number or a container; hash,
    address and id keep their JSON text.
    """
    d = J.with_document(raw.select(*RAW_COLUMNS), ["symbol"])
    valid = J.is_object("doc")
    has_symbol = J.json_has_key(F.col("doc"), "symbol")
    tagged = d.withColumn(
        "reason",
        F.when(~valid, F.lit("invalid_json")).when(~has_symbol, F.lit("missing_symbol")),
    )
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
    ok = tagged.where(F.col("reason").isNull()).select(*RAW_COLUMNS)
    winners = ok.groupBy(*TOKEN_KEY).agg(F.min(F.struct("insert_date", "json_data")).alias("w"))
    t = J.with_document(winners.select(*TOKEN_KEY, F.col("w.json_data").alias("json_data")),
                        ["token_hash", "token_address", "token_id", *_LENIENT_TEXT])
    doc = F.col("doc")
    accepted = t.select(
        "nft_address",
        _lenient_id(doc, "token_hash").alias("token_hash"),
        _lenient_id(doc, "token_address").alias("token_address"),
        _lenient_id(doc, "token_id").alias("token_id"),
        *[_lenient_text(doc, f).alias(f) for f in _LENIENT_TEXT],
    ).select(*LENIENT_COLUMNS)
    return accepted, quarantined


def quarantine_token_documents(raw: DataFrame) -> DataFrame:
    """Every raw row with a ``reason``: 'invalid_json', 'duplicate' or NULL for the kept row.

    Only valid rows are compared: a row is a duplicate when another valid row
    of the same token key comes before it in (insert_date, json_data) order;
    exactly one of identical copies is kept.
    """
    d = raw.select(*RAW_COLUMNS).withColumn("valid", J.json_is_valid_object("json_data"))
    order = Window.partitionBy(*TOKEN_KEY, "valid").orderBy("insert_date", "json_data")
    return d.withColumn(
        "reason",
        F.when(~F.col("valid"), F.lit("invalid_json")).when(F.row_number().over(order) > 1, F.lit("duplicate")),
    ).drop("valid")


_METADATA_TEXT = ("name", "description", "animation_url", "external_link", "image")


def _with_metadata(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Adds ``meta``, the named fields of each document's normalised metadata, to rows with a parsed ``doc``."""
    return J.with_item(df.withColumn("metadata", J.field("doc", "normalized_metadata")), fields, "metadata", "meta")


def _attribute_maps() -> Column:
    return F.transform(J.elements(J.field("meta", "attributes")), J.members)


def token_metadata(raw: DataFrame) -> DataFrame:
    """Display metadata of each valid token document (repeats stay).

    Attributes are a list of maps, one per element in order, holding the
    element's non-null values as text; a trait type may repeat.
    """
    d = _with_metadata(valid_token_objects(raw, ["normalized_metadata"]), [*_METADATA_TEXT, "attributes"])
    return d.select(
        *TOKEN_KEY,
        *[J.json_text_or_null("meta", f).alias(f) for f in _METADATA_TEXT],
        _attribute_maps().alias("attributes"),
    )


def token_traits(raw: DataFrame) -> DataFrame:
    """token_address, token_id and ``traits``, the distinct (trait_type, value) pairs of each token.

    A token stored under several spellings of its nft_address is one token,
    described by its earliest document. Trait types are JSON strings; values
    are taken as text. Tokens without traits have an empty list.
    """
    d = _with_metadata(valid_token_objects(raw, ["normalized_metadata"]), ["attributes"])
    parsed = F.transform(J.elements(J.field("meta", "attributes")), lambda e: J.item(e, ["trait_type", "value"]))
    pairs = F.transform(parsed, lambda a: F.struct(J.json_string(a, "trait_type").alias("trait_type"),
                                                   J.json_text_or_null(a, "value").alias("value")))
    whole = F.filter(pairs, lambda p: p["trait_type"].isNotNull() & p["value"].isNotNull())
    # Sorted, so that documents with the same traits agree.
    traits = F.coalesce(F.array_sort(F.array_distinct(whole)),
                        F.array().cast("array<struct<trait_type:string,value:string>>"))
    d = d.select("token_address", "token_id", "insert_date", "json_data", traits.alias("traits"))
    return earliest_document(d, ["token_address", "token_id"], ["traits"]).drop("insert_date")


def tokens_with_trait(raw: DataFrame, trait_type: str, value: str | None = None) -> DataFrame:
    """Distinct tokens with an attribute of ``trait_type`` (and ``value`` as text, if given)."""
    d = _with_metadata(valid_token_objects(raw, ["normalized_metadata"]), ["attributes"])
    attrs = d.select(*TOKEN_KEY, F.explode(_attribute_maps()).alias("a"))
    hit = F.col("a")["trait_type"] == F.lit(trait_type)
    if value is not None:
        hit = hit & (F.col("a")["value"] == F.lit(value))
    return attrs.where(hit).select(*TOKEN_KEY).distinct()
