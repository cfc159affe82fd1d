"""Strict parsing of JSON objects.

Parsing uses Spark's `from_json`, which ignores trailing text after the first value. When reading
into strings, it also cannot distinguish `7` from `"7"` and converts floats through doubles. To
preserve types, markers are added first: a space follows every quote, and every float is quoted.
Each member is then returned as a *token*, which starts with a space if and only if it was a string.
A JSON null yields a null token. Use `type_of` and the `as_*` functions to read tokens.

Spark's parser has two non-configurable limits. Input is treated as malformed if a member name has
50,000 or more characters, or if a requested value is nested more than 1,000 levels deep.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from postbag.functions.evaluation import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
)
_UP_TO_NEXT_FLOAT_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|(?!{_FLOAT_PATTERN})[\d-]++)*+)({_FLOAT_PATTERN})'
_QUOTED_FLOAT_PATTERN = r'"([\d-][^"]*+)"'


def is_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object. Null input returns false."""
    return _parse_complete_object(_mark_quotes(text), _token_schema([])).isNotNull()


def fields(text: Column, names: Sequence[str]) -> Column:
    """Return a struct of the named members' tokens, or null if the text is not one complete object.

    For duplicate names, the last occurrence is used. Missing members yield null tokens.
    """
    return _unmark_field_names(
        _parse_complete_object(_add_type_markers(text), _token_schema(names)), names
    )


def parse_members(text: Column) -> Column:
    """Return an array of each member's `name` and `token`, or null if not one complete object.

    For duplicate names, the last occurrence is used.
    """
    entries = map_entries(
        _parse_complete_object(
            _add_type_markers(text), MapType(StringType(), StringType())
        )
    )
    return transform(
        let(entries, _deduplicate_members),
        lambda entry: struct(
            _unmark_string(entry["key"]).alias("name"), entry["value"].alias("token")
        ),
    )


def parse_nested_fields(token: Column, names: Sequence[str]) -> Column:
    """Like `fields`, but parse an object token instead of raw text."""
    return _unmark_field_names(
        from_json(token, _token_schema(names), _STRICT_JSON_OPTIONS), names
    )


def nested_field_names(token: Column) -> Column:
    """Return an object token's member names, to distinguish missing members from null ones."""
    return transform(
        map_keys(from_json(token, "map<string, string>", _STRICT_JSON_OPTIONS)),
        _unmark_string,
    )


def elements(token: Column) -> Column:
    """Return the element tokens of an array, or null for any other type."""
    return when(
        token.startswith("["), from_json(token, "array<string>", _STRICT_JSON_OPTIONS)
    )


def type_of(token: Column) -> Column:
    """Return the original JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(" "), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(token: Column) -> Column:
    """Return the decoded string, or null for any other type."""
    return when(token.startswith(" "), _unmark_string(token))


def as_long(token: Column) -> Column:
    """Return the 64-bit integer, or null for quoted digits, decimals, exponents and other types."""
    return when(token.rlike(r"\A-?\d+\z"), token.try_cast("bigint"))


def as_boolean(token: Column) -> Column:
    """Return the boolean value, or null for any other type."""
    return when(token.isin("true", "false"), token == "true")


def as_text(token: Column) -> Column:
    """Decode a string, or return any other value as compact JSON with float literals preserved."""
    compact_json = _replace(
        regexp_replace(token, _QUOTED_FLOAT_PATTERN, "$1"), '" ', '"'
    )
    return coalesce(as_string(token), compact_json)


def _add_type_markers(text: Column) -> Column:
    # A quote can also appear as a Unicode escape, unless the leading backslash is itself escaped.
    normalized = _replace(_replace(text, r"\\", r"\u005c"), r"\u0022", r"\"")
    return regexp_replace(_mark_quotes(normalized), _UP_TO_NEXT_FLOAT_PATTERN, '$1"$2"')


def _mark_quotes(text: Column) -> Column:
    return _replace(text, '"', '" ')


def _unmark_string(string: Column) -> Column:
    return _replace(substr(string, lit(2)), '" ', '"')


def _parse_complete_object(marked_text: Column, object_type: DataType) -> Column:
    # Parse the text as an array element followed by a sentinel. Marked text cannot contain the
    # sentinel's unmarked key, so the key is found at index 1 only if there is no trailing content.
    wrapped_json = concat(lit('{"parts":['), marked_text, lit(',{"_end":""}]}'))
    schema = (
        StructType().add("parts", ArrayType(object_type)).add("corrupt", StringType())
    )

    def extract_object(parsed: Column) -> Column:
        has_sentinel = get(parsed["parts"], 1)["_end"].isNotNull()
        return when(parsed["corrupt"].isNull() & has_sentinel, get(parsed["parts"], 0))

    return let(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_object)


def _token_schema(names: Sequence[str], mark: str = " ") -> StructType:
    marked_names = [mark + name for name in names]
    return StructType(
        [StructField(name, StringType()) for name in [*marked_names, "_end"]]
    )


def _unmark_field_names(tokens: Column, names: Sequence[str]) -> Column:
    return tokens.cast(_token_schema(names, mark=""))


def _deduplicate_members(entries: Column) -> Column:
    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry.key.eqNullSafe(get(sorted_entries, i + 1).key),
        )

    indexed_keys = transform(
        entries, lambda entry, i: struct(entry.key.alias("key"), i.alias("place"))
    )
    last_indices = sort_array(let(sort_array(indexed_keys), keep_last_per_key).place)
    all_distinct = size(array_distinct(entries["key"])) == size(entries)
    return when(all_distinct, entries).otherwise(
        transform(last_indices, lambda i: entries[i])
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
