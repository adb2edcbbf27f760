"""Semi-structured payload helpers on Spark's VARIANT type.

A market-chart payload is ``{"prices": [[t, v], ...], "market_caps": [...],
"total_volumes": [...]}``.  These helpers parse text into variants, tell
whether a text is exactly one JSON value, and read series and pairs from a
document, all as built-in expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the three series of a market-chart payload and the value column each feeds.
SERIES = {
    "prices": "price",
    "market_caps": "market_cap",
    "total_volumes": "total_volume",
}

# Closes the wrapper used to spot text after the first JSON value (see parse_single_json).
_END_MARK = "marketlake:end-of-content:7c1d2f0b"

# Bodies that mean "nothing came back": JSON null, empty object, empty array,
# empty string, zero and false.
FALSY_BODIES = ("null", "{}", "[]", '""', "0", "false")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wrapped(text: Column) -> Column:
    # ``[<text>\n,"<mark>"]`` is a two-element array exactly when the text is a
    # single JSON value.  Plain try_parse_json stops at the end of the first value
    # and ignores what follows; the mark makes trailing text or an early ']' show.
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"' + _END_MARK + '"]')))


def is_single_json(text: Column | str) -> Column:
    """True when the text is exactly one JSON value (white space allowed).

    Empty or blank text, truncation, trailing text, NaN and a key repeated in
    one object all give false.  NULL text gives false.
    """
    w = _wrapped(_col(text))
    ok = (F.array_size(F.try_variant_get(w, "$", "array<variant>")) == 2) & (
        F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARK)
    )
    return F.coalesce(ok, F.lit(False))


def parse_single_json(text: Column | str) -> Column:
    """The variant of a text holding exactly one JSON value, else SQL NULL.

    A JSON ``null`` text gives a variant null, which is not SQL NULL.
    """
    t = _col(text)
    return F.when(is_single_json(t), F.try_variant_get(_wrapped(t), "$[0]", "variant"))


def json_kind(text: Column | str) -> Column:
    """Kind of a valid JSON text from its first non-blank character.

    One of object, array, null, string, boolean, number.  Only meaningful when
    ``is_single_json`` holds.
    """
    first = F.regexp_extract(_col(text), r"^\s*(\S)", 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == "n", "null")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def parse_document(text: Column | str) -> Column:
    """Parse a stored document; NULL text gives NULL, unparseable text fails the job."""
    return F.parse_json(_col(text))


def variant_array(v: Column, path: str = "$") -> Column:
    """``array<variant>`` at a path, NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def series(doc: Column, name: str) -> Column:
    """A payload series as ``array<variant>``; NULL when missing or not an array."""
    return variant_array(doc, f"$.{name}")


def is_numeric_text(text: Column) -> Column:
    """White space aside, an optional sign, digits with an optional fraction, and an optional exponent.

    Casts alone also take "NaN", "Infinity" and "1.5d".
    """
    return text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z")


def is_number(item: Column) -> Column:
    """True for a JSON number or a string that holds one; NULL for NULL."""
    kind = F.schema_of_variant(item)
    return (
        F.when(kind == "STRING", is_numeric_text(F.try_variant_get(item, "$", "string")))
        .when(kind == "BOOLEAN", False)
        .otherwise(F.try_variant_get(item, "$", "double").isNotNull())
    )


def pair_time(pair: Column) -> Column:
    """First item of a ``[t, v]`` pair as epoch ms, rounded to a whole number.

    Numeric strings count as their number; anything else gives NULL.
    """
    return F.try_variant_get(pair, "$[0]", "decimal(38,0)").cast("long")


def pair_value(pair: Column) -> Column:
    """Second item of a ``[t, v]`` pair as a double.

    Missing or null gives NULL, a numeric string counts as its number, and a
    non-numeric string raises, which fails the job as a plain cast would.
    """
    item = F.try_variant_get(pair, "$[1]", "variant")
    text = F.try_variant_get(item, "$", "string")
    wrong = (F.schema_of_variant(item) == "STRING") & ~is_numeric_text(text)
    failure = F.raise_error(F.concat(F.lit("not a number in a series: "), text)).cast("double")
    return F.when(wrong, failure).otherwise(F.variant_get(item, "$", "double"))


def typed_series(doc: Column, name: str) -> Column:
    """A series as ``array<struct<t: bigint, v: double>>``; NULL when missing or not an array.

    Each pair is read exactly as ``pair_time`` and ``pair_value`` read it, so
    a non-numeric value fails the job here too.  (A lenient cast of the whole
    series would turn such a value into NULL item by item.)
    """
    return F.transform(series(doc, name), lambda e: F.struct(pair_time(e).alias("t"), pair_value(e).alias("v")))


def is_falsy_body(body: Column | str) -> Column:
    """Body that carries nothing: NULL, blank, or a falsy JSON literal.

    The text is trimmed of white space first, and an empty object or array
    with white space inside also counts.  ``{"prices": []}`` is not falsy.
    """
    b = _col(body)
    t = F.regexp_replace(b, r"^\s+|\s+$", "")
    return (
        b.isNull()
        | (t == "")
        | t.isin(*FALSY_BODIES)
        | t.rlike(r"^\{\s*\}\z")
        | t.rlike(r"^\[\s*\]\z")
    )
