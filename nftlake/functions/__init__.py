"""Column expressions shared by the operators (amounts, JSON, time, text, aliases)."""

from nftlake.functions.alias import minter_alias, trader_alias
from nftlake.functions.json import (
    json_is_valid,
    json_is_valid_object,
    json_string,
    json_text_or_null,
    with_document,
)
from nftlake.functions.text import ascii_only, number_or_zero
from nftlake.functions.time import load_time, parse_block_time, utc_day, utc_month_start, utc_month_label
from nftlake.functions.wei import (
    WEI_PER_ETHER,
    ZERO_ADDRESS,
    to_wei,
    wei_difference,
    wei_to_ether,
    whole_price,
)

__all__ = [
    "WEI_PER_ETHER",
    "ZERO_ADDRESS",
    "ascii_only",
    "json_is_valid",
    "json_is_valid_object",
    "json_string",
    "json_text_or_null",
    "load_time",
    "minter_alias",
    "number_or_zero",
    "parse_block_time",
    "to_wei",
    "trader_alias",
    "utc_day",
    "utc_month_label",
    "utc_month_start",
    "wei_difference",
    "wei_to_ether",
    "whole_price",
    "with_document",
]
