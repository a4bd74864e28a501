"""JSON expressions over log messages and change images.

Each message is parsed once into a VARIANT with ``try_parse_json``; the
fields are then read from the variant.  ``try_parse_json`` is strict: it
rejects truncated text, single quotes and NaN and yields NULL instead of
failing the task, so undecodable messages become rejects rather than job
failures.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Stands behind a message while it is parsed, to tell where the message ended.
END_MARK = "end of message"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects that repeat a key parse, the last value counting, as JSON permits."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else NULL.

    The parser ignores text after the first value, so the message is parsed as
    the first item of an array whose second is a mark: any text after the
    object breaks the array or comes before the mark.  A message that holds the
    mark itself could bring its own, so there the items are counted.  The first
    item is an object if the text begins with a brace.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    first = F.try_variant_get(pair, "$[0]", "variant")
    alone = F.try_variant_get(pair, "$[1]", "string") == F.lit(END_MARK)
    alone &= ~F.contains(text, F.lit(END_MARK)) | (F.size(F.try_variant_get(pair, "$", "array<variant>")) == 2)
    return F.when(text.rlike(r"^[ \t\r\n]*\{") & alone, first)


def is_json_object(text: Column) -> Column:
    """True when ``text`` parses as exactly one JSON object."""
    return parse_object(text).isNotNull()


def json_text_field(obj: Column, name: str) -> Column:
    """A top-level field of a parsed object as text.

    A JSON string comes back as it is, a number as its decimal text, and a
    JSON null or a missing field as NULL.
    """
    return F.try_variant_get(obj, f"$.{name}", "string")


def stamp_object(obj: Column, ts_ms: Column) -> Column:
    """JSON text of ``obj`` with field ``ts`` set to ``ts_ms`` as a number.

    Any ``ts`` the client sent is replaced whatever its type; every other
    field keeps its name, value, JSON type and nesting.
    """
    fields = F.variant_get(obj, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _v: k != F.lit("ts"))
    stamped = F.map_concat(kept, F.create_map(F.lit("ts"), ts_ms.cast("long").cast("variant")))
    return F.to_json(stamped)


def after_image_value(image: Column, name: str) -> Column:
    """Value of column ``name`` in a change image (array of name/value).

    A SQL NULL stays NULL; if a name occurs twice the last one counts.
    """
    matches = F.filter(image, lambda pair: pair["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def image_to_json(image: Column) -> Column:
    """JSON object with one text field per pair of a change image."""
    return F.to_json(F.map_from_entries(image))
