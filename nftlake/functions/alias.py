"""Stable display aliases for wallets.

An alias is a pure function of the address (NULL is hashed as the empty
string): hex digits of its MD5 pick words and a number, so the same wallet
gets the same alias in every run and on every engine. Different wallets may
share an alias; reports always group by address, never by alias.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word lists for trader aliases: twenty given names and twenty family names.
FIRST_NAMES = [
    "Ada", "Bruno", "Chloe", "Dario", "Elena", "Felix", "Greta", "Hugo", "Iris", "Jonas",
    "Kira", "Leon", "Maya", "Nico", "Olga", "Pablo", "Quinn", "Rosa", "Sven", "Tara",
]
LAST_NAMES = [
    "Abbott", "Berg", "Costa", "Dalton", "Eriksen", "Fischer", "Garcia", "Holm", "Ibsen", "Jansen",
    "Keller", "Lindqvist", "Moreau", "Novak", "Okafor", "Petrov", "Quiroga", "Rossi", "Silva", "Tanaka",
]

# Word lists for minter aliases: twenty adjectives and twenty nouns.
ADJECTIVES = [
    "Amber", "Brisk", "Cosmic", "Dusky", "Eager", "Frosty", "Gentle", "Hidden", "Ivory", "Jolly",
    "Kind", "Lunar", "Misty", "Noble", "Opal", "Proud", "Quiet", "Rapid", "Silent", "Vast",
]
NOUNS = [
    "Badger", "Comet", "Dune", "Falcon", "Glacier", "Harbor", "Iguana", "Jackal", "Kestrel", "Lynx",
    "Meadow", "Nebula", "Otter", "Pine", "Quarry", "Reef", "Summit", "Thistle", "Valley", "Willow",
]


def _hex_int(h: Column, start: int, length: int) -> Column:
    return F.conv(F.substring(h, start, length), 16, 10).cast("bigint")


def _pick(words: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (index % F.lit(len(words))).cast("int") + F.lit(1))


def _alias(address: Column | str, first: list[str], second: list[str]) -> Column:
    a = F.col(address) if isinstance(address, str) else address
    h = F.md5(F.coalesce(a, F.lit("")))
    number = _hex_int(h, 5, 4) % F.lit(1000)
    return F.concat_ws(" ", _pick(first, _hex_int(h, 1, 2)), _pick(second, _hex_int(h, 3, 2)), number.cast("string"))


def trader_alias(address: Column | str) -> Column:
    """``First Last N`` for a buying or selling wallet."""
    return _alias(address, FIRST_NAMES, LAST_NAMES)


def minter_alias(address: Column | str) -> Column:
    """``Adjective Noun N`` for a minting wallet."""
    return _alias(address, ADJECTIVES, NOUNS)
