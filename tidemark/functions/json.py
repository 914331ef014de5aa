"""Helpers over VARIANT documents parsed with ``try_parse_json``.

A successful cast proves nothing about the JSON type of a value (a variant
number casts to a string and back), so type checks read the variant's own
type name from ``schema_of_variant``.

Helpers accept the document as a column name or a Column.  With a name
they emit one SQL expression (a single call into the JVM), which keeps
wide projections over many JSON paths cheap to build.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT, null when the text is not JSON."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(col)


def parse_whole(text: str) -> Column:
    """Like ``parse`` for the column ``text``, but null where anything else follows the value.

    The parser stops after the first value.  So the text is read as the first item
    of a list whose second item is the text's length: what follows the value then
    breaks the list, or it has other items.
    """
    items = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("\n,"), F.length(text).cast("string"), F.lit("]")))
    whole = F.try_variant_get(items, "$[1]", "long") == F.length(text)
    return F.when(whole & F.try_variant_get(items, "$[2]", "variant").isNull(), F.try_variant_get(items, "$[0]", "variant"))


def object_of(text: str) -> Column:
    """The JSON object that the whole column ``text`` holds, else null."""
    opens = F.expr(f"startswith(trim(LEADING ' \\t\\r\\n' FROM {_ref(text)}), '{{')")
    return F.when(opens, parse_whole(text))


def _ref(doc: str) -> str:
    return "`" + doc.replace("`", "``") + "`"


def _path(path: str) -> str:
    return "'$" + ("." + path if path else "") + "'"


def node_sql(doc: str, path: str) -> str:
    return f"try_variant_get({_ref(doc)}, {_path(path)}, 'variant')"


def kind_sql(doc: str, path: str) -> str:
    return f"schema_of_variant({node_sql(doc, path)})"


def is_number_sql(kind: str) -> str:
    return "(" + " OR ".join(f"startswith({kind}, '{t}')" for t in NUMBER_TYPES) + ")"


def string_at_sql(doc: str, path: str) -> str:
    return (f"CASE WHEN {kind_sql(doc, path)} = 'STRING' "
            f"THEN try_variant_get({_ref(doc)}, {_path(path)}, 'string') END")


def number_at_sql(doc: str, path: str) -> str:
    return (f"CASE WHEN {is_number_sql(kind_sql(doc, path))} "
            f"THEN try_variant_get({_ref(doc)}, {_path(path)}, 'double') END")


def node(doc: Column, path: str) -> Column:
    """The VARIANT at a dotted path (``a.b.c``), SQL null when absent."""
    if isinstance(doc, str):
        return F.expr(node_sql(doc, path))
    return F.try_variant_get(doc, "$." + path if path else "$", "variant")


def kind(value: Column) -> Column:
    """JSON type name of a VARIANT: STRING, BIGINT, DECIMAL(p,s), OBJECT<..>, VOID...

    Null when the value itself is absent.
    """
    return F.schema_of_variant(value)


def is_present(value: Column) -> Column:
    """Present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_string(value: Column) -> Column:
    return kind(value) == F.lit("STRING")


def is_number(value: Column) -> Column:
    k = kind(value)
    cond = F.lit(False)
    for name in NUMBER_TYPES:
        cond = cond | k.startswith(name)
    return cond


def is_object(value: Column) -> Column:
    return kind(value).startswith("OBJECT")


def is_array(value: Column) -> Column:
    return kind(value).startswith("ARRAY")


def string_at(doc: Column | str, path: str) -> Column:
    """The string at a path, or null when absent, null or not a string."""
    if isinstance(doc, str):
        return F.expr(string_at_sql(doc, path))
    v = node(doc, path)
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def text_at(doc: Column | str, path: str) -> Column:
    """Any scalar at a path rendered as text (numbers become their digits)."""
    if isinstance(doc, str):
        return F.expr(f"try_variant_get({_ref(doc)}, {_path(path)}, 'string')")
    return F.try_variant_get(doc, "$." + path, "string")


def number_at(doc: Column | str, path: str) -> Column:
    """A JSON number at a path as a double; strings and other types give null."""
    if isinstance(doc, str):
        return F.expr(number_at_sql(doc, path))
    v = node(doc, path)
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def json_text_at(doc: Column | str, path: str) -> Column:
    """The value at a path serialized back to JSON text (objects stay whole)."""
    if isinstance(doc, str):
        n = node_sql(doc, path)
        return F.expr(f"CASE WHEN {n} IS NOT NULL AND NOT is_variant_null({n}) THEN to_json({n}) END")
    v = node(doc, path)
    return F.when(is_present(v), F.to_json(v))
