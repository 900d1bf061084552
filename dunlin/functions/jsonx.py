"""JSON text checks that stay inside the JVM.

``from_json`` and ``try_parse_json`` accept text with junk after the closing brace, so
they cannot tell a clean message from a damaged one on their own.  ``is_json_object``
uses two wrapped parses instead: inside ``[ ... ]`` the text must be exactly one array
element, and inside ``{"k": ... }`` it must be exactly one value.  Any trailing
character breaks at least one of the two wrappers (after the value the first wrapper
accepts only ``]`` or ``,``, the second only ``}`` or ``,"key":``), and a text that
starts with ``{`` and is exactly one value is exactly one object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\r\f\x0b"


def strip_ws(col: Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_json_object(text: Column) -> Column:
    """True when ``text`` (already stripped) is exactly one JSON object, else False.

    Arrays, scalars, truncated text, empty text and text with anything after the closing
    brace are not objects.  NULL text gives False.
    """
    one_object = text.startswith("{")
    one_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    one_value = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(one_object & one_element & one_value, F.lit(False))


def parsed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    Filters on columns that come from parsing would otherwise repeat the parsing below the
    projection; Spark does not move them past a generator, here of one row.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


# Parsing into text turns numbers with a fraction or an exponent into doubles first: 1.10 comes
# out as 1.1 and long ones lose digits.  Written as marked strings they keep their text.
_MARK = "\x01"
_FRACTION = r"[:,\[]\s*+-?[0-9]++[.eE]"
_BEFORE_FRACTION = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE0-9]))*+)'
_QUOTED_MARK = r'"\\u0001([^"]*+)"'


def has_fractions(text: Column) -> Column:
    """True when JSON ``text`` may hold numbers that ``keep_fractions`` would mark."""
    return text.rlike(_FRACTION)


def keep_fractions(text: Column) -> Column:
    """JSON ``text`` whose numbers with a fraction or exponent are marked strings, to be read
    into text columns and then restored by ``fraction_text`` or ``fraction_texts``."""
    marked = F.regexp_replace(text, _BEFORE_FRACTION + r"(-?[0-9]++[.eE][0-9.eE+-]*+)", r'$1"\\u0001$2"')
    return F.when(has_fractions(text), marked).otherwise(text)


def fraction_text(value: Column) -> Column:
    """A value read from marked JSON as it stands in the message; objects and arrays too."""
    inner = F.regexp_replace(value, _QUOTED_MARK, "$1")
    return F.when(value.contains(_MARK) | value.contains("\\u0001"), F.ltrim(inner, F.lit(_MARK))).otherwise(value)


def fraction_texts(values: Column) -> Column:
    """A text map read from marked JSON, its values as they stand in the message."""
    return F.transform_values(values, lambda _, v: fraction_text(v))


def object_elements(found: Column, text: Column, field: str) -> Column:
    """The elements of an array of objects as text maps.

    ``found`` is the array as read from marked JSON ``text`` in one go, which gives NULL when
    an element is no object.  Then the elements are read one by one, and only that one is NULL.
    """
    single = F.transform(F.from_json(text, f"`{field}` array<string>")[field],
                         lambda e: F.from_json(e, "map<string,string>"))
    whole = F.when(found.isNotNull(), found).when(text.contains(f'"{field}"'), single)
    return F.transform(whole, fraction_texts)


def has_key(text: Column, key: str) -> Column:
    """True when the top level of a JSON object holds ``key``."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), key), F.lit(False))
