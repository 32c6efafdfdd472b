"""Reading API documents kept as JSON text.

Columns of text keep what the source wrote: ``1.50`` stays ``1.50`` and a
60-digit id keeps every digit. JSON readers turn numbers into binary numbers,
so before parsing, each scalar becomes a string that carries its kind: the
string ``"a"`` becomes ``"|a"``, the number ``1.50`` becomes ``"1.50|"`` and
null becomes ``"null|"``. Booleans, containers and punctuation stay as they
are. The functions below take the marks off again.

A document is then parsed once, into only the fields that a caller names.
It is read as the first of two elements of a list; the second closes the list
with a key that no marked document can hold, so truncated text and trailing
junk are noticed. Of repeated keys the last counts. Strings may have any
length; fields nested deeper than 1,000 levels cannot be returned as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A whole string; or a number or null, unless it stands in place of a key; or a quote that no other closes,
# which is kept so that the text stays invalid.
_SCALAR = (
    r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?+[0-9]++)?+|null)(?![ \t\r\n]*+:)"
    r'|(")'
)
_MARKED_SCALAR = r'(?s)(")\|([^"\\]*+(?:\\.[^"\\]*+)*+")|"([^"|]++)\|"'

_STRICT = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _marked(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_SCALAR), F.lit('"$2|$1"$3'))


def _unmarked(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_MARKED_SCALAR), F.lit("$1$2$3"))


def json_is_valid(text: Column | str) -> Column:
    """True when ``text`` is one complete JSON value with only white space around it.

    The value must fit both as a member of an object and as the only element
    of a list; no junk after it fits both. Nothing of it is kept in memory.
    """
    t = _marked(_col(text))
    twice = F.concat(F.lit('{"member":'), t, F.lit(',"list":['), t, F.lit('],"end":true}'))
    return F.coalesce(F.from_json(twice, "end boolean", _STRICT)["end"], F.lit(False))


def json_is_valid_object(text: Column | str) -> Column:
    """True when ``text`` is a valid JSON document whose top value is an object."""
    return F.coalesce(_col(text).rlike(r"^[ \t\r\n]*\{"), F.lit(False)) & json_is_valid(text)


def _parsed(marked: Column, fields: Sequence[str]) -> Column:
    members = ", ".join(f"`|{f}` string" for f in fields)
    return F.from_json(F.concat(F.lit("["), marked, F.lit(',{"end":true}]')),
                       f"array<struct<{members}, end boolean>>", _STRICT)


def with_document(df: DataFrame, fields: Sequence[str], text: str = "json_data", name: str = "doc") -> DataFrame:
    """Adds ``name``, the named top-level fields of the JSON objects in column ``text``.

    The parse is produced by exploding a one-element array. Filters on the
    document then stay above the parse: Catalyst would otherwise push them
    below a plain projection and substitute the parse into every condition,
    parsing the same text once per condition.
    """
    return df.select(*df.columns, F.explode(F.array(_parsed(_marked(F.col(text)), fields))).alias(name))


def with_item(df: DataFrame, fields: Sequence[str], value: str, name: str = "item") -> DataFrame:
    """Like ``with_document`` for a column of values that ``field`` or ``elements`` returned."""
    return df.select(*df.columns, F.explode(F.array(item(F.col(value), fields))).alias(name))


def item(value: Column, fields: Sequence[str]) -> Column:
    """The named fields of a value that ``field`` or ``elements`` returned, for use within one expression."""
    return _parsed(value, fields)


def is_object(doc: Column | str) -> Column:
    """True when the text behind a parsed document is one complete JSON object."""
    d = _col(doc)
    return F.coalesce((F.size(d) == 2) & F.get(d, F.lit(0)).isNotNull() & F.get(d, F.lit(1))["end"], F.lit(False))


def field(doc: Column | str, key: str) -> Column:
    """The marked value of a parsed field; NULL only if the key is missing."""
    return F.get(_col(doc), F.lit(0))[f"|{key}"]


def elements(value: Column) -> Column:
    """The marked elements of a value that is a list; NULL for anything else."""
    return F.when(value.startswith("["), F.from_json(value, "array<string>", _STRICT))


def members(value: Column) -> Column:
    """Key to text of the non-null members of a value that is an object; NULL for anything else."""
    entries = F.map_entries(F.from_json(F.when(value.startswith("{"), value), "map<string,string>", _STRICT))
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    plain = F.transform(last, lambda e: F.struct(F.substr(e["key"], F.lit(2)).alias("key"),
                                                 text_of(e["value"]).alias("value")))
    return F.map_from_entries(F.filter(plain, lambda e: e["value"].isNotNull()))


def string_of(value: Column) -> Column:
    """The text of a JSON string; NULL for any other value."""
    return F.when(value.startswith("|"), F.substr(value, F.lit(2)))


def text_of(value: Column) -> Column:
    """A string as itself, null as NULL, any other value as its JSON text."""
    return (F.when(value == "null|", F.lit(None).cast("string"))
            .when(value.startswith("|"), F.substr(value, F.lit(2)))
            .otherwise(json_of(value)))


def json_of(value: Column) -> Column:
    """The JSON text of a value; numbers keep their digits."""
    # A string that was read has lost its escapes, so it is written anew.
    quoted = F.regexp_extract(F.to_json(F.struct(F.substr(value, F.lit(2)).alias("s"))), r'(?s)^\{"s":(.*)\}$', 1)
    return (F.when(value.startswith("|"), quoted)
            .when(value.startswith("{") | value.startswith("["), _unmarked(value))
            .otherwise(F.rtrim(value, F.lit("|"))))


def _integer_text(value: Column) -> Column:
    return F.when(value.rlike(r"^-?[0-9]+\|$"), F.rtrim(value, F.lit("|")))


def json_string(doc: Column | str, key: str) -> Column:
    """The field's text when it is a JSON string; NULL if missing, null, a number or a container."""
    return string_of(field(doc, key))


def json_text_or_null(doc: Column | str, key: str) -> Column:
    """A string as itself, a number, boolean or container as its JSON text, null or missing as NULL."""
    return text_of(field(doc, key))


def json_whole_number(doc: Column | str, key: str) -> Column:
    """A BIGINT from digit text or a JSON integer; NULL otherwise."""
    v = field(doc, key)
    digits = F.when(v.rlike(r"^\|[0-9]+$"), F.substr(v, F.lit(2)))
    return F.coalesce(digits, _integer_text(v)).try_cast("bigint")


def json_integer(doc: Column | str, key: str) -> Column:
    """A BIGINT when the field is a JSON integer; NULL for text, decimals and anything else."""
    return _integer_text(field(doc, key)).try_cast("bigint")


def json_has_key(doc: Column | str, key: str) -> Column:
    """True when the top-level object has ``key`` (a JSON null counts as present)."""
    return field(doc, key).isNotNull()
