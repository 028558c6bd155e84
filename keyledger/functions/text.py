"""Text expressions: case mapping, space tokenising, delimited fields, number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_text(col: Column) -> Column:
    """Lower-case with the full Unicode mapping and no locale (``İ`` becomes ``i`` + U+0307)."""
    return F.lower(col)


def upper_text(col: Column) -> Column:
    """Upper-case with the full Unicode mapping (``straße`` becomes ``STRASSE``)."""
    return F.upper(col)


def space_tokens(col: Column) -> Column:
    """Split on the single character U+0020, with the semantics of a Java ``split(" ")``.

    Leading and inner empty tokens are kept, trailing ones are dropped, an empty
    string gives one empty token and a string of only spaces gives none.  Tabs,
    newlines and punctuation stay inside tokens.  ``rtrim`` removes U+0020 only,
    which is exactly the set of trailing empty tokens.
    """
    trimmed = F.rtrim(col)
    only_spaces = (F.length(col) > 0) & (trimmed == F.lit(""))
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(only_spaces, F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def delimited_field(col: Column, index: int, delimiter: str = ",") -> Column:
    """Field ``index`` of ``col`` split on every ``delimiter``: no quoting, no trimming.

    A missing field is null, so ``"nocomma"`` has no field 1 and ``"eve,"`` has
    an empty field 1.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return F.get(F.split(col, pattern), index)


def double_text(col: Column) -> Column:
    """Render a double as the shortest decimal that reads back as the same value.

    Spark renders doubles as Java does: at least one digit after the point
    (``4.0``), scientific notation from 1e7 up (``1.0E7``) and ``NaN``.  Before
    version 19, Java writes some very large or small values with more digits
    than needed; the fewest that read back as the same value replace these.
    """
    plain = col.cast("string")
    tried = F.transform(F.sequence(F.lit(0), F.lit(16)), lambda n: F.call_function(
        "format_string", F.concat(F.lit("%."), n.cast("string"), F.lit("e")), col))
    shortest = F.get(F.filter(tried, lambda t: t.cast("double") == col), F.lit(0))
    digits, power = F.substring_index(shortest, "e", 1), F.substring_index(shortest, "e", -1).cast("int").cast("string")
    point = F.when(F.contains(digits, F.lit(".")), F.lit("")).otherwise(F.lit(".0"))
    return F.when(plain.rlike("^-?[0-9][.][0-9]{15,}E"), F.concat(digits, point, F.lit("E"), power)).otherwise(plain)


def whole_word_pattern(terms: list[str]) -> str:
    """A regex that finds any of ``terms`` as a whole word.

    A word is a maximal run of Unicode letters, digits and underscore, so the
    term must not touch another such character on either side.
    """
    word_char = r"[\p{L}\p{Nd}_]"
    alternation = "|".join(_escape(t.lower()) for t in terms)
    return f"(?<!{word_char})(?:{alternation})(?!{word_char})"


def contains_whole_word(col: Column, terms: list[str]) -> Column:
    """True when the lower-cased text contains any term as a whole word."""
    return F.lower(col).rlike(whole_word_pattern(terms))


def _escape(text: str) -> str:
    return "".join("\\" + ch if not (ch.isalnum() or ch == "_") else ch for ch in text)
