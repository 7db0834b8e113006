"""Type-strict JSON reading with built-in functions only.

`from_json` is lenient: it reads `true` or `[1]` into a string field and "NaN" into a double, and it
rewrites the digits of a number. A validator has to see each value as it was written. So one
regular expression first turns every string into "~text" and every number into "digits~". A single
`from_json` then checks the syntax and returns each field as such a *tagged* string, from which
both its JSON type and its exact text follow.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from ridestitch.schemas import STRING, record

_TAG = "~"
_MALFORMED = "malformed"

_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = rf"(?>{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN)"
# The closing quote is optional so that a cut-off string is scanned once, not once per quote in it.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"?'
_UNESCAPED_STRING = r'"[^"\\\x00-\x1f]*+"'
# A number in front of a colon stays bare: quoting it would make it a valid field name.
_TOKEN = rf"(?s){_STRING}|({_NUMBER})(?![ \t\r\n]*+:)"
# What `from_json` may make of an object, array, boolean or number that it reads into a string.
_OTHER_TYPE = rf'\A(?:[{{\["]|(?:true|false|{_NUMBER}|)\z)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _MALFORMED,
}


def parse_untagged(text: Column, types: Mapping[str, DataType]) -> Column:
    """An ordinary, fast `from_json`. Its numbers can be trusted; for strings see below."""
    return F.from_json(
        text, record(**types, **{_MALFORMED: STRING}), _STRICT_JSON_OPTIONS
    )


def is_unambiguous_string(value: Column) -> Column:
    """Whether a string field of `read_plainly` can only have been a non-empty JSON string."""
    return ~value.rlike(_OTHER_TYPE)


def parse_tagged(text: Column, names: Sequence[str]) -> Column:
    """Read the named fields of the JSON object at the start of `text`, for use with `field`."""
    schema = record(**{_TAG + name: STRING for name in names}, **{_MALFORMED: STRING})
    return F.from_json(_tag_tokens(text), schema, _STRICT_JSON_OPTIONS)


def is_malformed(parsed: Column) -> Column:
    """Whether `read_object` or `read_plainly` could not read the text."""
    return parsed.isNull() | parsed[_MALFORMED].isNotNull()


def field(parsed: Column, name: str) -> Column:
    """A tagged value; null if the field is absent or null. Of a repeated name the last counts."""
    return parsed[_TAG + name]


def field_types(text: Column, usual: StructType) -> Column:
    """(field_name, json_type) for each top-level name of an object; null if it is malformed.

    Of a repeated name the last counts. Text that holds just the `usual` fields, in their order, is
    recognized without being parsed.
    """
    types = {
        f.name: "number" if isinstance(f.dataType, NumericType) else "string"
        for f in usual
    }
    tokens = {"number": _NUMBER, "string": _UNESCAPED_STRING}
    members = ", ?".join(
        f'"{re.escape(name)}": ?{tokens[kind]}' for name, kind in types.items()
    )
    as_usual = F.array(
        *[_field_type(F.lit(name), F.lit(kind)) for name, kind in types.items()]
    )
    entries = F.map_entries(
        F.from_json(_tag_tokens(text), "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    # The one-element array gives the entries a name, so that the text is read only once.
    as_found = F.transform(F.array(entries), _deduplicate_field_types)[0]
    return F.when(text.rlike(rf"\A\{{{members}\}}"), as_usual).otherwise(as_found)


def json_type(tagged: Column) -> Column:
    """The name of a tagged value's JSON type."""
    return (
        F.when(tagged.isNull(), "null")
        .when(is_string(tagged), "string")
        .when(tagged.endswith(_TAG), "number")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .otherwise("boolean")
    )


def is_string(tagged: Column) -> Column:
    """Whether a tagged value was written in quotes."""
    return tagged.startswith(_TAG)


def string_content(tagged: Column) -> Column:
    """The unescaped content of a JSON string; null for other types."""
    return F.when(is_string(tagged), F.substr(tagged, F.lit(2)))


def number_text(tagged: Column) -> Column:
    """The text of a JSON number, exactly as written; null for other types."""
    return F.when(
        ~is_string(tagged) & tagged.endswith(_TAG), F.substring_index(tagged, _TAG, 1)
    )


def quoted_number_text(tagged: Column) -> Column:
    """The content of a JSON string that holds nothing but a number; otherwise null."""
    return F.when(tagged.rlike(rf"\A{_TAG}{_NUMBER}\z"), string_content(tagged))


def _deduplicate_field_types(entries: Column) -> Column:
    names = entries["key"]

    def is_last_of_its_name(entry: Column, position: Column) -> Column:
        return ~F.array_contains(
            F.slice(names, position + 2, F.size(names)), entry["key"]
        )

    has_repeats = F.size(F.array_distinct(names)) < F.size(names)
    counted = F.when(has_repeats, F.filter(entries, is_last_of_its_name)).otherwise(
        entries
    )
    return F.transform(
        counted,
        lambda entry: _field_type(
            string_content(entry["key"]), json_type(entry["value"])
        ),
    )


def _field_type(name: Column, kind: Column) -> Column:
    return F.struct(name.alias("field_name"), kind.alias("json_type"))


def _tag_tokens(text: Column) -> Column:
    return F.regexp_replace(text, _TOKEN, f'"$2{_TAG}$1"')
