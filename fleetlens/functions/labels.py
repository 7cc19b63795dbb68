"""Fleet labels out of JSON attribute text.

Point attributes are stored as a JSON object in text. A label is one key of
that object, read case-sensitively as text: a JSON number gives its digits,
a missing key, a JSON null or unparsable text gives NULL; text that goes on
after the object is unparsable, too. All wanted keys
are read with one ``from_json`` call per row, so the text is parsed once no
matter how many labels a query needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schema import FLEET_LABELS


def one_json_value(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else; keys may repeat.

    In brackets it has to be the only element, and with another one behind it the first of two.
    """
    size = lambda after: F.json_array_length(F.concat(F.lit("["), text, F.lit(f"{after}]")))
    return F.coalesce((size("") == 1) & (size(",0") == 2), F.lit(False))


def _one_value(text: Column) -> Column:
    """As ``one_json_value`` for text that is parsed as an object next, which finds any other fault.

    Nothing can follow an object whose only closing brace ends the text, which spares most rows the check.
    """
    return (F.instr(text, "}") == F.length(text)) | one_json_value(text)


def json_object(text: Column) -> Column:
    """JSON object text as a map of its values (repeated keys included); NULL for any other text."""
    whole = text.rlike(r"^\s*\{") & _one_value(text)
    return F.when(whole, F.from_json(text, "map<string,variant>", {"allowSingleQuotes": "false"}))


def label_struct(attributes: Column, keys: Iterable[str]) -> Column:
    """A struct with one string field per key, parsed from JSON text in one pass."""
    schema = T.StructType([T.StructField(k, T.StringType(), True) for k in dict.fromkeys(keys)])
    return F.when(_one_value(attributes), F.from_json(attributes, schema, {"allowSingleQuotes": "false"}))


def with_labels(
    df: DataFrame,
    columns: Iterable[str],
    attributes: str | Column = "gauge.attributes",
    mapping: Mapping[str, str] = FLEET_LABELS,
) -> DataFrame:
    """Add the named label columns (e.g. ``cloud``, ``gpu_uuid``) read from ``attributes``."""
    columns = list(columns)
    attrs = F.col(attributes) if isinstance(attributes, str) else attributes
    parsed = label_struct(attrs, [mapping[c] for c in columns])
    tmp = "__labels"
    out = df.withColumn(tmp, parsed)
    return out.withColumns({c: F.col(tmp).getField(mapping[c]) for c in columns}).drop(tmp)


def json_key(text: Column, key: str) -> Column:
    """One key of a JSON object held as text, as text; works for dotted keys like 'service.name'."""
    return label_struct(text, [key]).getField(key)
