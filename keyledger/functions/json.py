"""JSON reading through Spark's Variant type.

Values arrive as JSON text of uneven quality.  ``try_parse_json`` turns valid
text into a Variant (null for malformed text), and the helpers below read one
path at a time, checking the JSON type of the leaf so that, for example, a
numeric ``id_str`` is not mistaken for a string one.  Only the leaf's type is
inspected, never the whole document's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The parser behind the Variant type refuses longer strings and deeper nesting.
MOST_CHARACTERS, MOST_LEVELS = 20_000_000, 1000

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(raw: Column) -> Column:
    """Variant of text that is one JSON value and nothing more; null for null or malformed text.

    Spark's parser stops after the first value and ignores what follows.  The
    text is therefore parsed as the first element of an array whose second one
    is the text's hash: anything after the value moves or breaks that element.
    """
    seal = F.xxhash64(raw).cast("string")
    sealed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(',"'), seal, F.lit('"]')))
    # the lambda keeps the parse to one evaluation although its result is used twice
    values = F.transform(F.array(sealed), lambda a: F.when(
        F.try_variant_get(a, "$[1]", "string") == seal, F.try_variant_get(a, "$[0]", "variant")))
    return F.get(values, F.lit(0))


def with_parsed(df: DataFrame, raw: str = "value", name: str = "__doc") -> DataFrame:
    """Add ``name``, the Variant of the JSON text in ``raw``, parsed once per row.

    The parse is produced by a one-element generator.  Catalyst pushes filters
    through projections by inlining their expressions, which would repeat the
    parse once per use in every pushed predicate; a predicate on a
    generator's output stays above it, so the text is parsed exactly once.
    Of a repeated field name the last value holds, for which the session's
    ``spark.sql.variant.allowDuplicateKeys`` is switched on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select("*", F.explode(F.array(parse(F.col(raw)))).alias(name))


def beyond_limits(raw: Column) -> Column:
    """Whether text that could not be parsed may be valid JSON that is too long or too deeply nested for the parser."""
    levels = F.length(raw) - F.length(F.translate(raw, "[{", ""))
    return (F.length(raw) > MOST_CHARACTERS) | (levels > MOST_LEVELS)


BEYOND_LIMITS = "value is malformed JSON or beyond the parser's limits"


def is_object(raw: Column, doc: Column | None = None) -> Column:
    """True when ``raw`` is valid JSON whose top level is an object.

    ``doc`` is the already parsed Variant of ``raw``, if the caller has it.
    The first non-blank character decides the top-level type, so the check
    never walks the document.
    """
    parsed = parse(raw) if doc is None else doc
    return F.coalesce(raw.rlike(r"^[ \t\n\r]*\{") & parsed.isNotNull(), F.lit(False))


def node(doc: Column, path: str) -> Column:
    """The Variant at ``path`` (``$.a.b``); SQL null when the path is absent."""
    return F.try_variant_get(doc, path, "variant")


def kind(doc: Column, path: str) -> Column:
    """JSON type of the leaf at ``path``: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(node(doc, path))


def kind_of(value: Column) -> Column:
    """JSON type of a Variant value."""
    return F.schema_of_variant(value)


def string_at(doc: Column, path: str) -> Column:
    """The leaf at ``path`` when it is a JSON string, else null."""
    return F.when(kind(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def is_number_kind(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS) | k.startswith("DECIMAL") | (k == "DOUBLE")


def text_to_long(text: Column) -> Column:
    """Text in the form of a JSON number as a 64-bit integer, fractions truncated toward zero.

    The point is moved within the digits, so no digit is lost, whatever their
    number or the exponent.
    """

    def exact(text: Column) -> Column:
        shift = F.regexp_extract(text, "[eE]([+-]?[0-9]+)$", 1)
        whole = F.regexp_extract(text, "^-?([0-9]+)", 1)
        digits = F.concat(whole, F.regexp_extract(text, "\\.([0-9]+)", 1))
        leading = F.ltrim(digits, F.lit("0"))
        point = (F.length(whole) - F.length(digits) + F.length(leading)).cast("decimal(38,0)") + F.when(
            shift == "", F.lit(0)).otherwise(shift.try_cast("decimal(37,0)"))
        size = F.when((leading == "") | (point <= 0), F.lit("0")).when(
            point <= 19, F.left(F.rpad(leading, 19, "0"), point.cast("int")))
        sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
        return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), F.concat(sign, size).try_cast("bigint"))

    # the lambda keeps the text to one evaluation although it is used several times
    return F.get(F.transform(F.array(text), exact), F.lit(0))


def with_number_texts(raw: Column) -> Column:
    """Valid JSON text with every number turned into a string of the same characters.

    A number is marked by two control characters, which JSON text never holds;
    strings are matched whole, so digits inside them stay.
    """
    token = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'
    marked = F.replace(F.regexp_replace(raw, token, "$1\u0001$2\u0002"), F.lit("\u0001\u0002"), F.lit(""))
    return F.translate(marked, "\u0001\u0002", '""')


def string_in(raw: Column, path: str) -> Column:
    """The string at ``path`` (``$.a.b``) of JSON text that is not parsed yet; only this field is read."""
    first, *inner = path.removeprefix("$.").split(".")
    schema = "string"
    for name in reversed(inner):
        schema = f"struct<`{name}`:{schema}>"
    found = F.from_json(raw, f"`{first}` {schema}")
    for name in (first, *inner):
        found = found[name]
    return found


def long_at(doc: Column, path: str, raw: Column | None = None) -> Column:
    """The number at ``path``, or a string holding one, as a 64-bit integer truncated toward zero.

    Anything else, including numbers outside the 64-bit range, is null.  ``doc``
    is the Variant of the text ``raw``.  Numbers with an exponent or very many
    digits are doubles there, so these are read from the text again, if it is given.
    """
    value = node(doc, path)
    k = kind_of(value)
    as_double = F.try_variant_get(value, "$", "double").try_cast("bigint")
    exact = as_double if raw is None else text_to_long(string_in(with_number_texts(raw), path))
    return (F.when(k.isin(*INTEGER_KINDS), F.try_variant_get(value, "$", "bigint"))
            .when(k.startswith("DECIMAL") | (k == "STRING"), text_to_long(F.try_variant_get(value, "$", "string")))
            .when(k == "DOUBLE", exact))


def value_to_strict_long(value: Column) -> Column:
    """A JSON integer, or a string holding only an integer, as a 64-bit integer."""
    k = kind_of(value)
    text = F.try_variant_get(value, "$", "string")
    return F.when(k.isin(*INTEGER_KINDS), F.try_variant_get(value, "$", "bigint")).when(
        (k == "STRING") & text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")
    )


def object_fields(doc: Column) -> Column:
    """The top-level object as ``map<string, variant>``; null when not an object."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def field_ignoring_case(fields: Column, name: str) -> Column:
    """The value of the one field whose name equals ``name`` ignoring case.

    Null when no field matches, and also when several do: the column is then
    ambiguous and is left empty rather than picking one.
    """
    wanted = name.lower()
    matches = F.filter(F.map_entries(fields), lambda e: F.lower(e["key"]) == F.lit(wanted))
    return F.when(F.size(matches) == 1, F.get(matches, 0)["value"])
