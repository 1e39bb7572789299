"""Strict JSON-object decoding of request log lines.

A line is usable only if it is exactly one strict JSON object: double quotes,
no NaN or Infinity, nothing but whitespace after the closing brace. Spark's
JSON readers stop after the first value and ignore what follows, so
strictness is decided with two wrappings of the line:

* ``[`` line ``]`` must be an array of exactly one element, and
* ``[`` line ``,0]`` must be an array of exactly two elements.

Text after the first value makes one of the two fail, whatever it holds. Only
a line with a ``]`` can close the array itself, so others skip the first. The
second wrapping is also parsed once into a variant, from which every field
is read with its JSON type checked, so numbers given as strings are caught.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Top-level fields that must be JSON numbers (or null / absent).
NUMERIC_FIELDS = ("status_code", "size_bytes", "response_time_ms")
# Top-level fields that must be JSON strings (or null / absent).
TEXT_FIELDS = ("timestamp", "endpoint")
# Further string fields read when present and textual.
OPTIONAL_TEXT_FIELDS = ("method", "request_id", "client")

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def decode_lines(df: DataFrame, line: str = "line", out: str = "_d", with_keys: bool = False) -> DataFrame:
    """Add a struct column ``out`` describing the raw text in column ``line``.

    Struct fields: ``ok`` (usable), ``reason`` (short rejection label or
    NULL), ``is_object`` (strict single object, field types aside) and the
    typed fields ``timestamp_text``, ``endpoint``, ``method``,
    ``request_id``, ``client``, ``status_code``, ``size_bytes``,
    ``response_time_ms``. With ``with_keys`` it also carries ``keys``, the
    top-level keys mapped to their values.

    The parse happens in its own projection so that each line is parsed
    once, however many fields are read from it afterwards.
    """
    raw = F.col(line)
    wanted = NUMERIC_FIELDS + TEXT_FIELDS + OPTIONAL_TEXT_FIELDS
    fields = "struct<" + ",".join(f"`{n}`:variant" for n in wanted) + ">"
    doc = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(",0]")))
    single = F.when(~F.contains(raw, F.lit("]")), True).otherwise(F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1)
    staged = df.withColumn("_doc", doc).withColumn("_single", single)
    pair = F.size(F.try_variant_get("_doc", "$", "array<variant>")) == 2
    parts = {
        "_strict": F.coalesce(F.col("_single") & pair, F.lit(False)),
        "_f": F.try_variant_get("_doc", "$[0]", fields),
    }
    if with_keys:
        parts["_keys"] = F.try_variant_get("_doc", "$[0]", "map<string,variant>")
    staged = staged.withColumns(parts).drop("_doc", "_single")
    # Only an object casts to a struct, so the cast doubles as the object test.
    types = {f"_t_{n}": F.schema_of_variant(F.col("_f")[n]) for n in wanted}
    staged = staged.withColumns({"_isobj": F.col("_f").isNotNull(), **types})

    def kind(n: str) -> Column:
        return F.col(f"_t_{n}")

    def is_number(n: str) -> Column:
        return kind(n).rlike(_NUMBER_TYPES)

    fields_ok = None
    for n in NUMERIC_FIELDS:
        cond = kind(n).isNull() | (kind(n) == "VOID") | is_number(n)
        fields_ok = cond if fields_ok is None else fields_ok & cond
    for n in TEXT_FIELDS:
        fields_ok = fields_ok & (kind(n).isNull() | kind(n).isin("STRING", "VOID"))
    strict = F.col("_strict")
    is_object = strict & F.col("_isobj")
    reason = (
        F.when(F.trim(raw) == "", F.lit("blank"))
        .when(~strict, F.lit("not_strict_json"))
        .when(~F.col("_isobj"), F.lit("not_an_object"))
        .when(~fields_ok, F.lit("wrong_field_type"))
    )

    def text(n: str) -> Column:
        return F.when(kind(n) == "STRING", F.try_variant_get(F.col("_f")[n], "$", "string"))

    def number(n: str) -> Column:
        return F.when(is_number(n), F.try_variant_get(F.col("_f")[n], "$", "double"))

    members = [
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        is_object.alias("is_object"),
        text("timestamp").alias("timestamp_text"),
        text("endpoint").alias("endpoint"),
        text("method").alias("method"),
        text("request_id").alias("request_id"),
        text("client").alias("client"),
        number("status_code").alias("status_code"),
        number("size_bytes").alias("size_bytes"),
        number("response_time_ms").alias("response_time_ms"),
    ]
    if with_keys:
        members.append(F.when(is_object, F.col("_keys")).alias("keys"))
    helpers = ["_strict", "_isobj", "_f", "_keys"] + [f"_t_{n}" for n in wanted]
    return staged.withColumn(out, F.struct(*members)).drop(*helpers)


def select_where(df: DataFrame, condition: Column, *columns: Column) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected onto ``columns``.

    A plain filter would be pushed below the projections that decode each
    line and would decode it a second time to evaluate the condition. Here
    the condition and the projection sit in one generator, which the
    optimizer does not push through, so each line is decoded once.
    """
    kept = F.array_compact(F.array(F.when(condition, F.struct(*columns))))
    return df.select(F.inline(kept))
