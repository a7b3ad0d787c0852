"""Parse JSON documents and extract the free-form properties of map features.

``from_json`` accepts documents of any size and allows duplicate keys, but it rounds numbers and
cannot distinguish strings from other values. Scalars are therefore *tagged* before parsing: the
string ``"a"`` becomes ``"|a"`` and the number ``1.50`` becomes ``"1.50|"``. A member read as a
string then preserves its JSON type and original text. For duplicate keys, the last value is used.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    expr,
    from_json,
    json_object_keys,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    substr,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from tripscope.functions.columns import let

_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'
_SCALAR_PATTERN = (
    rf'"({_STRING_PATTERN})"|(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?!\s*:)'
)
_TAG_REPLACEMENT = '"$2|$1"'
_TAGGED_SCALAR_PATTERN = rf'"([^"|]++)\|"|(")\|({_STRING_PATTERN}")'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Patterns that detect the two limits of Spark's JSON parser other than size, with error messages.
_PARSER_LIMIT_ERRORS = {
    r"(?:^|[\]}])(?:[^\[\]{}]*+[\[{]){999}+": "nested 1,000 deep or more",
    r'"[^"]{49999,}+"\s*:': "has a key of 50,000 characters or more",
}

_SQL_TYPES = ("string", "boolean", "int", "bigint", "double")


def tag_json_scalars(text: str) -> str:
    """Build SQL that tags the strings and numbers in JSON text."""
    return f"regexp_replace({text}, r'{_SCALAR_PATTERN}', '{_TAG_REPLACEMENT}')"


def parse_document(text_col: str) -> Column:
    """Parse a text column into a tagged value, or null unless it holds exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    parsed as the first element of an array and must be followed directly by a sentinel.
    """
    wrapped = tag_json_scalars(f"""concat('[', `{text_col}`, ',"end"]')""")
    validated = "IF(size(items) = 2 AND items[1] = '|end', nvl(items[0], 'null'), NULL)"
    return expr(let("items", _from_json_sql(wrapped, "ARRAY<STRING>"), validated))


def parse_failure_reason(text: str) -> str:
    """Build SQL that explains why ``parse_document`` returned null for the text."""
    cases = [
        f"WHEN {text} RLIKE r'{pattern}' THEN '{reason}'"
        for pattern, reason in _PARSER_LIMIT_ERRORS.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 'not JSON' END"


def members(value: str, *keys: str) -> str:
    """Build SQL that extracts ``keys`` from a tagged object as a struct; missing keys are null."""
    parsed = _from_json_sql(value, ", ".join(f"`|{key}` STRING" for key in keys))
    return f"CAST({parsed} AS STRUCT<{', '.join(f'`{key}` STRING' for key in keys)}>)"


def array_member(value: str, key: str) -> str:
    """Build SQL for the tagged elements of a tagged object's member; null if it is not an array."""
    return f"{_from_json_sql(value, f'`|{key}` ARRAY<STRING>')}.`|{key}`"


def tagged_to_json(value: str) -> str:
    """Build SQL that serializes a tagged value as compact JSON."""
    quoted = rf"""IF({value} RLIKE r'\A[-\d|]', btrim(to_json(array({value})), '[]'), {value})"""
    return f"regexp_replace({quoted}, r'{_TAGGED_SCALAR_PATTERN}', '$1$2$3')"


def has_property(properties_json: Column | str, key: str) -> Column:
    """Check for a case-sensitive top-level key in a JSON object, even if its value is null."""
    return coalesce(array_contains(json_object_keys(properties_json), key), lit(False))


def feature_property(
    properties_json: Column | str, key: str, sql_type: str, required: bool = False
) -> Column:
    """Extract a property as ``string``, ``boolean``, ``int``, ``bigint`` or ``double``.

    Values are not coerced between JSON types: the string ``"12"`` is not a number. Fractions are
    truncated toward zero for the integer types. A value that is missing, null, of another JSON
    type or out of range returns null, or fails the job if the property is ``required``.
    """
    if sql_type not in _SQL_TYPES:
        raise ValueError(f"sql_type must be one of {_SQL_TYPES}, not {sql_type!r}")
    properties = regexp_replace(properties_json, _SCALAR_PATTERN, _TAG_REPLACEMENT)
    member = from_json(
        properties, StructType().add(f"|{key}", "string"), _STRICT_JSON_OPTIONS
    )[f"|{key}"]
    if sql_type == "string":
        value = when(member.startswith("|"), substr(member, lit(2)))
    elif sql_type == "boolean":
        value = member.try_cast("boolean")
    else:
        number = regexp_extract(member, r"\A([^|]+)\|\z", 1)
        value = try_parse_json(number).try_cast(sql_type)
    if required:
        return coalesce(
            value, raise_error(f"a feature lacks the {sql_type} property {key}")
        )
    return value


def _from_json_sql(value: str, schema: str) -> str:
    options = ", ".join(
        f"'{name}', '{setting}'" for name, setting in _STRICT_JSON_OPTIONS.items()
    )
    return f"from_json({value}, '{schema}', map({options}))"
