"""JSON handling as Spark column expressions.

Topic values are JSON text. These helpers decide whether a value is exactly
one JSON document, read top-level fields with the JSON type they hold, and
print strings as JSON literals, all inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal. Possessive quantifiers keep the regex engine from
# recursing once per character on long strings.
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
# Spark's parser otherwise takes 'single quotes', NaN and the like, which are no JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NOT_SCALAR = ("VOID", "OBJECT", "ARRAY")


# A flat object (no brackets but those in strings): the common case.
_FLAT_OBJECT = rf'^[ \t\n\r]*\{{(?:[^"{{}}\[\]]++|{_STRING_LITERAL})*+\}}[ \t\n\r]*$'


def rarely(value: Column, work: Callable[[Column], Column]) -> Column:
    """``work(value)``, for branches that few rows take.

    Within ``transform`` it stays out of the code that Spark generates for a row. With all rare
    cases in it, that code is one method too large for the JVM to compile, which slows every row.
    """
    return F.get(F.transform(F.array(value), work), F.lit(0))


def is_flat_object(value: Column) -> Column:
    """True when the text is one pair of braces without others inside; cheap, and says nothing about what they hold."""
    return value.rlike(_FLAT_OBJECT)


def one_value(value: Column) -> Column:
    """True when the text is exactly one JSON value, however deeply nested, with only white space around it.

    Spark's parsers stop after the first value. So the text is read as the first member of an array
    whose second one is a mark made from the text: both are found only if the text ends where its value does.
    """
    mark = F.hex(F.xxhash64(value))
    members = F.from_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT)
    return F.coalesce((F.size(members) == 2) & (F.get(members, F.lit(1)) == mark), F.lit(False))


def parse_document(value: Column) -> Column:
    """Parse JSON text into a VARIANT, or null when it is not valid JSON."""
    return F.try_parse_json(value)


def is_object_text(value: Column) -> Column:
    """True when the first non-white-space character is an opening brace."""
    return value.rlike(r"^[ \t\n\r]*\{")


def field_type(doc: Column, name: str) -> Column:
    """JSON type name of a top-level field (STRING, BIGINT, BOOLEAN, VOID, OBJECT<..>, ...), null if missing."""
    return F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant"))


def is_scalar_type(t: Column) -> Column:
    """True for a JSON type name of a string, number or boolean."""
    cond = t.isNotNull()
    for prefix in _NOT_SCALAR:
        cond = cond & ~t.startswith(prefix)
    return cond


# What the parsers print for a JSON number.
_NUMBER_TEXT = r'^("?-?Infinity"?|-?[0-9][0-9.]*(E-?[0-9]+)?)$'


def as_written(value: Column, name: str, text: Column) -> Column:
    """``text``, a top-level field's content, with numbers as the document has them (``7.50``, not ``7.5``).

    Spark's parsers print numbers anew. Within strings quotes are escaped, so a quoted name before a colon
    is a field; of repeated ones the last counts. Only flat objects are looked into.
    """
    named = rf'"{name}"[ \t\n\r]*:[ \t\n\r]*'

    def number(v: Column) -> Column:
        found = F.regexp_extract(v, rf"(?s){named}(-?[0-9][0-9.eE+-]*)(?!.*{named})", 1)
        return F.when((found != "") & is_flat_object(v), found)

    return F.when(text.rlike(_NUMBER_TEXT), F.coalesce(rarely(value, number), text)).otherwise(text)


def field_text(doc: Column, fallback: Column, name: str) -> Column:
    """A top-level field as text.

    A JSON string gives its decoded text; a number or boolean gives its JSON
    text; null, a missing field, an object or an array give null. ``fallback``
    is a ``from_json`` struct used only when ``doc`` could not be built
    (objects with repeated keys, where the last one wins).

    The text cast prints objects and arrays as JSON, so the field's type is
    looked up only when the text opens with a bracket.
    """
    as_text = F.variant_get(doc, f"$.{name}", "string")
    maybe_container = as_text.startswith("{") | as_text.startswith("[")
    from_doc = F.when(maybe_container, F.when(is_scalar_type(field_type(doc, name)), as_text)).otherwise(as_text)
    return F.when(doc.isNotNull(), from_doc).otherwise(fallback.getField(name))


def field_is_string(doc: Column, fallback: Column, name: str) -> Column:
    """True when the field holds a JSON string."""
    from_doc = F.coalesce(field_type(doc, name) == F.lit("STRING"), F.lit(False))
    return F.when(doc.isNotNull(), from_doc).otherwise(fallback.getField(name).isNotNull())


def field_boolean(doc: Column, fallback: Column, name: str) -> Column:
    """A top-level field that holds a JSON boolean; null for any other value (text such as "no" included)."""
    from_doc = F.when(field_type(doc, name) == F.lit("BOOLEAN"), F.variant_get(doc, f"$.{name}", "boolean"))
    return F.when(doc.isNotNull(), from_doc).otherwise(fallback.getField(name).cast("boolean"))


def json_literal(c: Column) -> Column:
    """Print a string as a JSON value: quoted and escaped, or bare ``null``.

    ``to_json`` of a one-element array prints the element with Jackson's
    escaping (quote, backslash and control characters; other characters kept);
    the surrounding brackets are then trimmed. Brackets of the string itself
    stay, since its quotes lie around them.
    """
    return F.btrim(F.to_json(F.array(c.cast("string"))), F.lit("[]"))
