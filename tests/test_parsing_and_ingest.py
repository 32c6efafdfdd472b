"""The three token parsing rules, page flattening, insert-if-new and crawl bookkeeping."""

import datetime as dt
import json

from nftlake.operators import ingest, tokens as tok, trades
from tests.rows import MISSING, pages, progress, token_doc, token_raw, trade_raw, ts

T0 = ts(0)


def parsed(df, key="nft_address"):
    return {r[key]: r for r in df.collect()}


def raw_rows(spark):
    return token_raw(spark, [
        ("truncated", "0xc1", "1", T0, token_doc()[:40]),
        ("no_name", "0xc1", "2", T0, token_doc(name=MISSING)),
        ("no_symbol", "0xc1", "3", T0, token_doc(symbol=MISSING)),
        ("null_name", "0xc1", "4", T0, token_doc(name=None)),
        ("number_amount", "0xc1", "5", T0, token_doc(amount=1)),
        ("unicode", "0xc1", "6", T0, token_doc(name="Café")),
        ("updated", "0xc1", "7", T0, token_doc(updated_at="2023-01-01")),
    ])


def test_strict_rule(spark):
    out = parsed(tok.parse_tokens_strict(raw_rows(spark)))
    assert set(out) == {"null_name", "number_amount", "unicode", "updated"}
    assert out["null_name"]["name"] is None
    assert out["number_amount"]["amount"] == "1"
    assert out["unicode"]["name"] == "Café"
    assert out["updated"]["updated_at"] is None


def test_lenient_rule(spark):
    accepted, quarantined = tok.parse_tokens_lenient(raw_rows(spark))
    out = parsed(accepted)
    assert set(out) == {"no_name", "null_name", "number_amount", "unicode", "updated"}
    assert out["no_name"]["name"] == ""
    assert out["null_name"]["name"] is None
    assert out["number_amount"]["amount"] is None
    assert out["unicode"]["name"] == "Caf"
    reasons = {r["nft_address"]: r["reason"] for r in quarantined.collect()}
    assert reasons == {"truncated": "invalid_json", "no_symbol": "missing_symbol"}


def test_nullable_rule(spark):
    out = parsed(tok.parse_tokens_nullable(raw_rows(spark)))
    assert "truncated" not in out
    assert out["no_name"]["name"] is None and out["no_symbol"]["symbol"] is None
    assert out["number_amount"]["amount"] == "1"
    assert out["unicode"]["name"] == "Café"
    assert out["updated"]["updated_at"] == "2023-01-01"


def test_validity_rejects_trailing_text_and_accepts_surrounding_space(spark):
    df = token_raw(spark, [("a", "t", "1", T0, '{"a": 1} x'), ("b", "t", "1", T0, '  {"a": 1}\n'),
                           ("c", "t", "1", T0, '{"a": 1},"b":{}'), ("d", "t", "1", T0, "")])
    assert sorted(r["nft_address"] for r in tok.valid_token_json(df).collect()) == ["b"]


def test_canonical_tokens_keep_the_earliest_fetch(spark):
    df = token_raw(spark, [("0xc1", "0xc1", "1", ts(1), token_doc(name="Later")),
                           ("0xc1", "0xc1", "1", ts(0), token_doc(name="Earlier")),
                           ("0xc1", "0xc1", "1", ts(0), token_doc(name="Earlier"))])
    rows = tok.canonical_tokens(df).collect()
    assert len(rows) == 1 and rows[0]["name"] == "Earlier"
    reasons = sorted(str(r["reason"]) for r in tok.quarantine_token_documents(df).collect())
    assert reasons == ["None", "duplicate", "duplicate"]


def test_canonical_tokens_fetched_at_the_same_time_take_the_smallest_document(spark):
    first, last = sorted([token_doc(name="Aa", amount="7"), token_doc(name="Zz", amount="1")])
    df = token_raw(spark, [("0xc1", "0xc1", "1", ts(0), last), ("0xc1", "0xc1", "1", ts(0), first),
                           ("0xc1", "0xc1", "1", ts(1), token_doc(name="A")),
                           ("0xc1", "0xc1", "2", ts(1), token_doc(name="Dated")),
                           ("0xc1", "0xc1", "2", None, token_doc(name="Undated")),
                           (None, "0xc1", "3", None, token_doc(name="B")), (None, "0xc1", "3", None, token_doc(name="A"))])
    names = {r["token_id"]: r["name"] for r in tok.canonical_tokens(df).collect()}
    assert names == {"1": json.loads(first)["name"], "2": "Undated", "3": "A"}


def test_canonical_tokens_shuffle_no_documents(spark):
    df = token_raw(spark, [("0xc1", "0xc1", "1", ts(0), token_doc())])
    plan = tok.canonical_tokens(df)._jdf.queryExecution().toString()
    assert "json_data" not in plan


def test_attributes_and_trait_search(spark):
    attrs = [{"trait_type": "Background", "value": "gold", "display_type": None},
             {"trait_type": "Level", "value": 7}, {"trait_type": "Background", "value": "Gold"}]
    meta = {"name": "T", "description": None, "animation_url": None, "external_link": None, "image": "i",
            "attributes": attrs}
    df = token_raw(spark, [("0xc1", "0xc1", "1", T0, token_doc(normalized_metadata=meta)),
                           ("0xc1", "0xc1", "2", T0, token_doc(normalized_metadata=None))])
    md = {r["token_id"]: r for r in tok.token_metadata(df).collect()}
    assert md["1"]["attributes"][0] == {"trait_type": "Background", "value": "gold"}
    assert md["1"]["attributes"][1]["value"] == "7"
    assert md["2"]["attributes"] is None and md["2"]["name"] is None
    hits = tok.tokens_with_trait(df, "Background", "gold").collect()
    assert [r["token_id"] for r in hits] == ["1"]


def test_bundle_sales_explode_and_empty_sales_give_nothing(spark):
    sale = {"transaction_hash": "0xt1", "token_ids": ["1", "2", "3"], "price": "300"}
    empty = {"transaction_hash": "0xt2", "token_ids": []}
    p = pages(spark, [("trades", "0xC1", T0, {"total": 2, "page": 0, "page_size": 100, "cursor": None,
                                               "result": [sale, empty]})])
    rows = ingest.explode_trade_tokens(p).collect()
    assert sorted(r["token_id"] for r in rows) == ["1", "2", "3"]
    assert all(json.loads(r["json_data"])["price"] == "300" for r in rows)


def test_sale_volume_counts_a_bundle_once(spark):
    doc = json.dumps({"transaction_hash": "0xt1", "token_ids": ["1", "2"], "price": "300", "token_address": "0xc1",
                      "price_token_address": "0xeth"})
    raw = trade_raw(spark, [("0xc1", "0xt1", "1", doc), ("0xc1", "0xt1", "2", doc)])
    r = trades.sale_volume_by_currency(raw).collect()[0]
    assert (r["sales"], r["tokens"], int(r["volume"])) == (1, 2, 300)


def test_transfer_pages_only_add_unseen_events_and_lower_case_the_collection(spark):
    item = {"block_number": "5", "block_timestamp": "2022-01-01T00:00:00.000Z", "transaction_hash": "0xt",
            "transaction_index": 1, "log_index": "2", "token_id": "9", "value": "10", "verified": 1}
    new_item = dict(item, log_index="3")
    body = {"total": 2, "page": 0, "page_size": 100, "cursor": None, "result": [item, new_item]}
    p = pages(spark, [("transfers", "0xAbC", T0, body)])
    from nftlake.sources.schemas import TRANSFERS
    stored = spark.createDataFrame([tuple({"nft_address": "0xAbC", "transaction_hash": "0xt", "log_index": 2,
                                           "token_id": "9"}.get(c) for c in TRANSFERS.fieldNames())], TRANSFERS)
    fresh, bad = ingest.new_transfer_rows(p, stored)
    rows = fresh.collect()
    assert [(r["nft_address"], r["log_index"]) for r in rows] == [("0xabc", 3)]
    got = rows[0]["block_timestamp"]
    assert got.replace(tzinfo=got.tzinfo or dt.timezone.utc).timestamp() == dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc).timestamp()
    assert bad.count() == 0


def test_progress_finishes_when_pages_cover_the_total(spark):
    start = progress(spark, [{"feed": "tokens", "nft_address": "0xc1", "total_processed": None,
                              "fully_processed": False, "in_progress": True}])
    page1 = {"total": 250, "page": 1, "page_size": 100, "cursor": "c1", "result": [{}] * 100}
    page2 = {"total": 250, "page": 2, "page_size": 100, "cursor": "c2", "result": [{}] * 50}
    after1 = ingest.update_progress(start, pages(spark, [("tokens", "0xc1", ts(0), page1)])).collect()[0]
    assert after1["fully_processed"] is False and after1["total_processed"] == 100 and after1["in_progress"] is False
    both = pages(spark, [("tokens", "0xc1", ts(0), page1), ("tokens", "0xc1", ts(1), page2),
                         ("tokens", "0xc1", ts(2), page2)])
    after2 = ingest.update_progress(start, both).collect()[0]
    assert after2["fully_processed"] is True and after2["total_processed"] == 150 and after2["api_cursor"] == "c2"


def test_null_cursor_finishes_and_keeps_the_last_cursor(spark):
    start = progress(spark, [{"feed": "transfers", "nft_address": "0xc1", "api_cursor": "old",
                              "fully_processed": False, "in_progress": False}])
    p = pages(spark, [("transfers", "0xc1", ts(0), {"total": 0, "page": 0, "page_size": 100, "cursor": "c0", "result": []}),
                      ("transfers", "0xc1", ts(1), {"total": 0, "page": 1, "page_size": 100, "cursor": None, "result": []})])
    r = ingest.update_progress(start, p).collect()[0]
    assert r["fully_processed"] is True and r["api_cursor"] == "c0"


def test_claiming_twice_claims_the_next_rows(spark):
    rows = [{"feed": "tokens", "nft_address": f"0x{i}", "api_total": i + 1, "fully_processed": False,
             "in_progress": False} for i in range(12)]
    p = progress(spark, rows)
    once = ingest.claim_collections(p, 5)
    twice = ingest.claim_collections(once, 5).collect()
    claimed = sorted(int(r["nft_address"][2:]) for r in twice if r["in_progress"])
    assert claimed == list(range(10))


def test_collection_list_lines(spark):
    lines = ["12;0x" + "a" * 40, " 30 ; 0x" + "A" * 40 + "\r", "", "abc;0x" + "b" * 40, "0x" + "c" * 40, "7;0x12"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    from pyspark.sql import functions as F
    prog, bad = ingest.collection_list_progress(df, F.current_timestamp())
    rows = prog.collect()
    assert [(r["nft_address"], r["total_token_ids"]) for r in rows] == [("0x" + "a" * 40, 30)]
    assert bad.count() == 4


def test_seed_list_files_and_completion_flags(spark):
    import tempfile

    from nftlake.sources.files import read_seed_list

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(folder + "/list.txt", "w") as f:
        f.write("5;0x" + "d" * 40 + "\r\n\n" + "x;0x12\n")
    prog, bad = read_seed_list(spark, folder)
    assert [r["nft_address"] for r in prog.collect()] == ["0x" + "d" * 40] and bad.count() == 2
    p = progress(spark, [
        {"feed": "tokens", "nft_address": "a", "api_total": 250, "api_page": 2, "api_page_size": 100,
         "fully_processed": False, "in_progress": True},
        {"feed": "tokens", "nft_address": "b", "api_total": 250, "api_page": 1, "api_page_size": 100,
         "fully_processed": False, "in_progress": True},
        {"feed": "tokens", "nft_address": "c", "api_total": 0, "api_page": 5, "api_page_size": 100,
         "fully_processed": False, "in_progress": True},
    ])
    done = {r["nft_address"]: (r["fully_processed"], r["in_progress"]) for r in ingest.completion_status(p).collect()}
    assert done == {"a": (True, False), "b": (False, False), "c": (False, False)}
    marked = ingest.mark_in_progress(p, p.where("nft_address = 'b'"), False).collect()
    assert {r["nft_address"]: r["in_progress"] for r in marked} == {"a": True, "b": False, "c": True}


def test_a_broken_document_never_makes_a_valid_one_a_duplicate(spark):
    early, late = token_doc()[:40], token_doc()
    raw = token_raw(spark, [("0xc1", "0xc1", "1", ts(0), early), ("0xc1", "0xc1", "1", ts(1), late), ("0xc1", "0xc1", "1", ts(1), late)])
    found = [(r.reason or "") for r in tok.quarantine_token_documents(raw).collect()]
    assert sorted(found) == ["", "duplicate", "invalid_json"]
