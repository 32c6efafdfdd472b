"""What stored documents and pages say survives reading: number text, repeated keys, very long and deep values."""

import json

from nftlake.functions.json import json_is_valid
from nftlake.operators import ingest, tokens as tok, trades
from tests.rows import pages, token_doc, token_raw, trade_raw, ts

LONG_ID = "7" * 60
IMAGE = "data:image/png;base64," + "A" * 21_000_000


def with_raw_numbers(text: str, **numbers: str) -> str:
    """Replaces the string values ``@name`` by number text that Python would rewrite."""
    for name, number in numbers.items():
        text = text.replace(f'"@{name}"', number)
    return text


def test_numbers_keep_their_text_in_tokens(spark):
    doc = with_raw_numbers(token_doc(amount="@amount", block_number_minted="@block", token_id="@id",
                                     metadata={"rate": "@amount", "note": 'say "1|"'}),
                           amount="1.50", block="1e3", id=LONG_ID)
    raw = token_raw(spark, [("0xc1", "0xc1", "1", ts(0), doc)])
    for rule in (tok.parse_tokens_strict, tok.parse_tokens_nullable):
        row = rule(raw).collect()[0]
        assert (row["amount"], row["block_number_minted"], row["token_id"]) == ("1.50", "1e3", LONG_ID)
    assert tok.parse_tokens_lenient(raw)[0].collect()[0]["token_id"] == LONG_ID


def test_attributes_keep_number_text_and_the_last_of_repeated_keys(spark):
    meta = '{"name":"T","attributes":[{"trait_type":"Rate","value":1,"value":1.50,"order":null},"loose",{}]}'
    doc = with_raw_numbers(token_doc(normalized_metadata="@meta"), meta=meta)
    row = tok.token_metadata(token_raw(spark, [("0xc1", "0xc1", "1", ts(0), doc)])).collect()[0]
    assert row["attributes"] == [{"trait_type": "Rate", "value": "1.50"}, None, {}]


def test_repeated_keys_keep_the_last_value(spark):
    doc = token_doc()[:-1] + ', "name": "Second"}'
    assert tok.parse_tokens_nullable(token_raw(spark, [("a", "a", "1", ts(0), doc)])).collect()[0]["name"] == "Second"


def test_very_long_and_deep_documents_are_valid(spark):
    raw = token_raw(spark, [
        ("image", "a", "1", ts(0), json.dumps({"image": IMAGE, "name": "kept"})),
        ("deep", "a", "1", ts(0), '{"a":' + "[" * 1100 + "]" * 1100 + "}"),
        ("number_key", "a", "1", ts(0), "{1: 2}"), ("null_key", "a", "1", ts(0), "{null : 2}"),
        ("leading_zero", "a", "1", ts(0), '{"a": 01}'), ("open_string", "a", "1", ts(0), '["\\1]'),
        ("nan", "a", "1", ts(0), '{"a": NaN}')])
    assert {r[0] for r in raw.where(json_is_valid("json_data")).select("nft_address").collect()} == {"image", "deep"}
    names = tok.parse_tokens_nullable(raw).select("nft_address", "name").collect()
    assert {tuple(r) for r in names} == {("image", "kept"), ("deep", None)}


def test_pages_keep_long_images_and_number_text(spark):
    def page(feed, item):
        body = {"total": 1, "page": 0, "page_size": 100, "cursor": None, "result": [item]}
        return pages(spark, [(feed, "0xc1", ts(0), body)])

    item = ingest.flatten_contract_pages(page("tokens", {"token_id": "1", "image": IMAGE})).collect()[0]
    assert json.loads(item["json_data"])["image"] == IMAGE
    sale = ingest.explode_trade_tokens(page("trades", {"transaction_hash": "0xt", "token_ids": [int(LONG_ID)]}))
    row = sale.collect()[0]
    assert row["token_id"] == LONG_ID and LONG_ID in row["json_data"]


def test_a_price_with_a_fraction_is_no_whole_price(spark):
    docs = ['{"price": 300.0}', '{"price": 300}', '{"price": "300"}']
    rows = trades.parse_trades(trade_raw(spark, [(str(i), "0xt", "1", d) for i, d in enumerate(docs)])).collect()
    assert {r["nft_address"]: r["price"] and int(r["price"]) for r in rows} == {"0": None, "1": 300, "2": 300}
