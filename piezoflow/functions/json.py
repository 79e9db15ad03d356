"""JSON helpers over Spark's VARIANT type.

Payloads arrive as text. They are parsed once with ``parse_text`` (which
rejects malformed text and repeated keys) and then read with ``variant_get``.
Where document order matters (categories of a batch, envelope fields) the text
is parsed into ``map<string, variant>``, which keeps keys in document order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Photos arrive as one base64 string; the parser's own limit is 20 million characters.
PARSE_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def parse_text(text: Column) -> Column:
    """The first JSON value of a text as a VARIANT, null for malformed text."""
    return F.from_json(text, "variant", PARSE_OPTIONS)


def parse_single_value(text: Column) -> Column:
    """Parse text holding exactly one JSON value into a VARIANT, else null.

    The parser stops after the first complete value and ignores what
    follows, so the text is also checked inside two wrappers. In ``[...]`` it
    must be a one-element array: text after the value fails unless it starts
    with ']' (which would close the array early) or ',' (which adds elements).
    In ``{"v": ...}`` a ']' after the value is a syntax error. Together they
    accept exactly the texts that are one JSON value. Repeated object keys are
    rejected by the parser itself.
    """
    elems = F.try_variant_get(
        parse_text(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    in_object = parse_text(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when((F.size(elems) == 1) & in_object.isNotNull(), F.element_at(elems, 1))


def text_value_type(text: Column) -> Column:
    """JSON type of text already known to hold one valid JSON value, read from
    its first non-blank character (no parsing)."""
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return (F.when(first == "{", "object").when(first == "[", "array")
            .when(first == '"', "string").when(first.isin("t", "f"), "boolean")
            .when(first == "n", "null").otherwise("number"))


def is_falsy(v: Column, vtype: Column) -> Column:
    """JavaScript falsiness of a parsed JSON value: null, false, 0 or ""."""
    return (
        (vtype == "null")
        | ((vtype == "boolean") & ~F.try_variant_get(v, "$", "boolean"))
        | ((vtype == "number") & (F.try_variant_get(v, "$", "double") == 0))
        | ((vtype == "string") & (F.try_variant_get(v, "$", "string") == ""))
    )


def id_text(v: Column) -> Column:
    """Text form of a reading id, as ids compare when matching photos.

    A string stays as it is; an integral number gives its decimal digits
    (7, 7.0 and "7" all give "7", "007" stays "007"); any other number gives
    its shortest text. Missing or null ids give null, which never matches.
    """
    schema = F.schema_of_variant(v)
    as_double = F.try_variant_get(v, "$", "double")
    integral = as_double == F.floor(as_double)
    number_text = F.when(
        integral & (F.abs(as_double) < F.lit(1e18)),
        F.try_variant_get(v, "$", "decimal(38,0)").cast("string"),
    ).otherwise(F.try_variant_get(v, "$", "string"))
    return (
        F.when(v.isNull() | (schema == "VOID"), F.lit(None).cast("string"))
        .when(schema == "STRING", F.try_variant_get(v, "$", "string"))
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
              | schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), number_text)
        .otherwise(F.try_variant_get(v, "$", "string"))
    )


def instrument_code(v: Column) -> Column:
    """Instrument code of a reading: an integer (numeric text accepted), or 0
    when missing, null, zero, false or not numeric."""
    as_double = F.try_variant_get(v, "$", "double")
    code = F.when(
        (as_double.isNotNull()) & (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(9.2e18)),
        as_double.cast("long"),
    )
    text = F.try_variant_get(v, "$", "string")
    text_code = F.when(text.rlike(r"^-?[0-9]+(\.0*)?$"),
                       F.regexp_replace(text, r"\.0*$", "").try_cast("long"))
    schema = F.schema_of_variant(v)
    value = (
        F.when(schema == "STRING", text_code)
        .when(schema == "BOOLEAN", F.lit(None))
        .otherwise(code)
    )
    return F.coalesce(value, F.lit(0).cast("long"))


def json_value(col: Column) -> Column:
    """A scalar column as a VARIANT, with SQL null written as JSON null."""
    return F.coalesce(col.cast("variant"), F.parse_json(F.lit("null")))


def _plain_number(token: Column) -> Column:
    """One text for all spellings of a number: its digits without outer zeros, and a power of ten."""
    mantissa = F.regexp_extract(token, r"^-?([0-9.]+)", 1)
    power = F.coalesce(F.regexp_extract(token, r"[eE]\+?(-?[0-9]+)$", 1).try_cast("long"), F.lit(0))
    digits = F.regexp_replace(F.replace(mantissa, F.lit("."), F.lit("")), "^0+", "")
    kept = F.regexp_replace(digits, "0+$", "")
    power = power - F.length(F.regexp_extract(mantissa, r"\.([0-9]*)$", 1)) + F.length(digits) - F.length(kept)
    return F.when(kept == "", "0").otherwise(
        F.concat(F.when(token.startswith("-"), "-").otherwise(""), kept, F.lit("e"), power.cast("string")))


def comparable_json(text: Column) -> Column:
    """A text that is equal for equal JSON values, whatever the spelling of their numbers.

    ``text`` is what ``to_json`` gives for a VARIANT, which already sorts keys and unifies
    escapes. Escaped backslashes and quotes become control characters, which such text never
    holds, so that a string ends at the next quote.
    """
    simple = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    tokens = F.regexp_extract_all(simple, F.lit(r'"[^"]*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'), F.lit(0))
    return F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^[-0-9]"), _plain_number(t)).otherwise(t)), "")
