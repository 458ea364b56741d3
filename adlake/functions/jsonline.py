"""Checks and parsers for one JSON document per text line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line) -> Column:
    """Empty or whitespace-only text (Java `\\s`: space, tab, CR, LF, FF, VT)."""
    return _c(line).rlike(r"^\s*$")


# The next number outside quotes, with all that stands between it and the one before.
_NUMBER = r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Numbers whose text the JSON parser would rewrite: fractions, exponents and minus zero.
_REWRITTEN = r"[:\[,]\s*(-0|-?\d+[.eE])"
# Marks a quoted number; a Unicode noncharacter, which no interchanged text holds.
_MARK = "\ufdd0"


def quote_numbers(text) -> Column:
    """JSON text with every number as a marked string, so that parsing keeps its digits; undone by `number_text`."""
    return F.regexp_replace(_c(text), _NUMBER, f'$1"{_MARK}$2"')


def keep_numbers(text) -> Column:
    """As `quote_numbers`, but only where parsing would change a number."""
    c = _c(text)
    return F.when(c.rlike(_REWRITTEN), quote_numbers(c)).otherwise(c)


def number_text(value) -> Column:
    """A parsed value with its marked numbers as they were written, at the top and inside nested JSON text."""
    c = _c(value)
    return F.when(c.contains(_MARK), F.regexp_replace(c, f'"?{_MARK}([-+.0-9eE]+)"?', "$1")).otherwise(c)


def is_json_object(line) -> Column:
    """True when the text is exactly one JSON object, surrounding whitespace allowed."""
    c = _c(line)
    return c.isNotNull() & _whole(_wrapped(c, F.lit(False), T.StructType())).isNotNull()


def is_json_array(text) -> Column:
    """True when the text is exactly one JSON array, surrounding whitespace allowed."""
    c = _c(text)
    return c.rlike(r"^\s*\[") & c.rlike(r"\]\s*$") & _is_one_value(c)


def _is_one_value(c: Column) -> Column:
    """Text that closes the array, as in `[]],[[]`, fails as the only value of an object; text after the value fails in the array."""
    wrapped = F.concat(F.lit("["), c, F.lit("]"))
    return (
        F.coalesce(F.json_array_length(wrapped) == 1, F.lit(False))
        & F.coalesce(F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}"))) == F.array(F.lit("v")), F.lit(False))
    )


# The wrapper's second key; no line can hold it, since it is a noncharacter.
_KEYS = ("line", _MARK)


def _wrapped(text: Column, quoted: Column, schema: T.StructType) -> Column:
    """Parse text as the first of two values of an object; the second is NULL unless numbers were `quoted`.

    The parser stops after one value, so text behind an object would pass unseen. Here only one whole object leaves
    the wrapper with its two keys: text that closes it loses the second, text with a further key adds a third. So
    one parse both checks the text and reads its fields.
    """
    wrapper = F.concat(F.lit('{"line":'), text, F.when(quoted, f',"{_MARK}":{{}}}}').otherwise(f',"{_MARK}":null}}'))
    return F.from_json(wrapper, T.MapType(T.StringType(), schema), {"allowUnquotedControlChars": "true"})


def _whole(parsed: Column) -> Column:
    """The line's struct and the mark, or NULL if the line wasn't exactly one object."""
    values = F.map_values(parsed)
    return F.when((F.map_keys(parsed) == F.array(*map(F.lit, _KEYS))) & values[0].isNotNull(), values)


def parse_objects(rows: DataFrame, fields: Sequence[str], name: str = "_j") -> DataFrame:
    """Add the column `name` with the texts of `fields` in each `line`, to be read with `field_texts`.

    It is NULL if the line isn't exactly one JSON object. JSON strings are taken as given and any other JSON value as its
    compact JSON text, numbers as written; absent keys and JSON null give NULL; unknown keys are dropped.
    Each step is used more than once by the next, so the optimizer keeps them apart and does each once per line. The last
    is a one-element generator: a filter on a parsed field can't be pushed beneath it, which would repeat the parse in the
    filter. An array instead of a column per field keeps the generated code small enough to be compiled.
    """
    line, own = F.col("line"), F.col(name)
    columns = rows.columns
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    rows = rows.select(*columns, line.rlike(_REWRITTEN).alias(name))
    rows = rows.withColumn(name, _wrapped(F.when(own, quote_numbers(line)).otherwise(line), own, schema))
    texts = F.struct(F.array(*[own[0][f] for f in fields]).alias("texts"), own[1].isNotNull().alias("marked"))
    rows = rows.withColumn(name, _whole(own)).withColumn(name, F.when(own.isNotNull(), texts))
    written = F.when(own["marked"], F.transform(own["texts"], number_text)).otherwise(own["texts"])
    return rows.select(*columns, F.explode(F.array(written)).alias(name))


def field_texts(parsed: str, fields: Sequence[str]) -> list[Column]:
    """The fields of a column that `parse_objects` made of the same fields."""
    return [F.get(parsed, k).alias(f) for k, f in enumerate(fields)]


def json_value_text(json_col, path: str) -> Column:
    """Value at a JSON path as text: strings unquoted, other values as JSON text."""
    return F.get_json_object(_c(json_col), path)
