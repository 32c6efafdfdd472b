"""Builders for small hand-written tables in the stored schemas."""

from __future__ import annotations

import datetime as dt
import json

from nftlake.sources.schemas import API_PAGES, CRAWL_PROGRESS, TOKEN_RAW, TRADE_RAW, TRANSFERS

UTC = dt.timezone.utc
ZERO = "0x" + "0" * 40


def ts(day: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2022, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, minutes=minute, seconds=second)


def transfer(nft="0xc1", token="1", t=None, value="0", frm="0xa", to="0xb", block=1, tx_index=0, log=0,
             tx=None, token_address=None):
    row = {c: None for c in TRANSFERS.fieldNames()}
    row.update(nft_address=nft, token_id=token, block_timestamp=t, value=value, from_address=frm, to_address=to,
               block_number=block, transaction_index=tx_index, log_index=log,
               transaction_hash=tx or f"0xtx{block}-{tx_index}-{log}", token_address=token_address or (nft or "").lower(),
               json_data="{}")
    return row


def transfers(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in TRANSFERS.fieldNames()) for r in rows], TRANSFERS)


def token_doc(**fields) -> str:
    base = {
        "token_hash": "h", "token_address": "0xc1", "token_id": "1", "block_number_minted": "10", "amount": "1",
        "contract_type": "ERC721", "name": "Name", "symbol": "SYM", "token_uri": "ipfs://x", "metadata": None,
        "last_token_uri_sync": "s1", "last_metadata_sync": "s2", "minter_address": "0xm",
        "normalized_metadata": {"name": "T", "description": None, "animation_url": None, "external_link": None,
                                "image": "i", "attributes": []},
    }
    for k, v in fields.items():
        if v is _MISSING:
            base.pop(k, None)
        else:
            base[k] = v
    return json.dumps(base)


class _Missing:
    pass


_MISSING = _Missing()
MISSING = _MISSING


def token_raw(spark, rows):
    """rows: (nft_address, token_address, token_id, insert_date, json_data)"""
    return spark.createDataFrame(rows, TOKEN_RAW)


def trade_raw(spark, rows):
    return spark.createDataFrame(rows, TRADE_RAW)


def pages(spark, rows):
    """rows: (feed, nft_address, fetched_at, body dict or text)"""
    out = [(f, a, t, b if isinstance(b, str) else json.dumps(b)) for f, a, t, b in rows]
    return spark.createDataFrame(out, API_PAGES)


def progress(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in CRAWL_PROGRESS.fieldNames()) for r in rows], CRAWL_PROGRESS)
