"""Decoding of topic messages into typed source records.

Bodies are parsed once into Spark's VARIANT type, which keeps the JSON type of every value, so a
field can be checked and converted on its own: a wrong-typed or NaN value becomes null without
losing the rest of the record. A bare ``NaN`` (outside any string) is accepted and read as null.
All schema fields are pulled out of the object in one pass (a cast to a struct of VARIANTs, which
matches names exactly), then each is typed.

A message is usable when its body is one JSON object whose key field is a non-empty string. Every
other message gets a reject reason: ``null``, ``empty``, ``malformed``, ``not_object`` or ``no_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.entities import Entity

# A NaN token outside JSON strings: the rest of the text must hold balanced strings only.
NAN_TOKEN = r'(?<![\w."])NaN(?![\w"])(?=(?:[^"\\]++|\\.|"(?:[^"\\]++|\\.)*+")*+$)'
_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"
_INTEGRAL = r"^(BIGINT|INT|SMALLINT|TINYINT)$"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def parse_body(value: Column, nan_as: str = "null") -> Column:
    """Parse a body into a VARIANT, with each bare NaN read as ``nan_as``; null if not one JSON value.

    The parser stops after the first value. Text whose only closing brace stands at its end holds no
    more than that; any other must also parse as a list's item and as a field's value.
    """
    text = F.when(value.contains("NaN"), F.regexp_replace(value, NAN_TOKEN, nan_as)).otherwise(value)
    whole = text.rlike(r"^[^}]*\}\s*$") | (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
                                         & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(text))


def nan_fields(value: Column) -> Column:
    """Names of the fields holding a bare NaN."""
    # Possessive repeats keep the matcher's stack flat, however long a string is.
    pattern = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"\s*:\s*' + NAN_TOKEN
    return F.when(value.contains("NaN"), F.regexp_extract_all(value, F.lit(pattern), 1)) \
        .otherwise(F.array().cast("array<string>"))


def is_object_text(value: Column) -> Column:
    """Whether JSON text that parses holds an object: its first non-blank character is '{'."""
    return value.rlike(r"^\s*\{")


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT as Spark names it (STRING, BIGINT, DECIMAL(p,s), OBJECT<..>, VOID)."""
    return F.schema_of_variant(v)


def field_variant(v: Column, name: str) -> Column:
    return F.try_variant_get(v, _path(name), "variant")


def typed_field(v: Column, name: str, kind: str) -> Column:
    """The field as ``kind`` (string, int or double), or null when absent, null or wrong-typed."""
    return typed_value(field_variant(v, name), kind)


def typed_value(fv: Column, kind: str) -> Column:
    """A VARIANT value as ``kind``, or null when it is null or of another JSON type."""
    t = json_type(fv)
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(fv, "$", "string"))
    d = F.try_variant_get(fv, "$", "double")
    numeric = t.rlike(_NUMERIC)
    if kind == "double":
        return F.when(numeric, d)
    whole = numeric & (d == F.floor(d)) & d.between(INT_MIN, INT_MAX)
    return F.when(whole, d.cast("int"))


def reject_reason(value: Column, v: Column, key: str) -> Column:
    """Why a message is unusable, or null when it is usable."""
    kt = json_type(field_variant(v, key))
    key_ok = (kt == "STRING") & (F.length(F.try_variant_get(field_variant(v, key), "$", "string")) > 0)
    return (F.when(value.isNull(), F.lit("null"))
            .when(value.rlike(r"^\s*$"), F.lit("empty"))
            .when(v.isNull(), F.lit("malformed"))
            .when(~is_object_text(value), F.lit("not_object"))
            .when(~F.coalesce(key_ok, F.lit(False)), F.lit("no_key")))


def classify(messages: DataFrame, entity: Entity) -> DataFrame:
    """Messages with their parsed body ``_v`` and ``_reason`` (null when usable)."""
    v = parse_body(F.col("value"))
    return (messages.withColumn("_v", v)
            .withColumn("_reason", reject_reason(F.col("value"), F.col("_v"), entity.key)))


def usable_records(classified: DataFrame, entity: Entity, keep: tuple[str, ...] = ("msg_id", "ts")) -> DataFrame:
    """Typed source records from the usable rows of a ``classify`` result."""
    c = classified.where(F.col("_reason").isNull())
    as_struct = "struct<" + ", ".join(f"`{n}`: variant" for n in entity.field_names) + ">"
    c = c.select(*keep, F.try_variant_get(F.col("_v"), "$", as_struct).alias("_s"))
    fields = [typed_value(F.col("_s")[n], t).alias(n) for n, t in entity.fields]
    return c.select(*keep, *fields)


def rejected_records(classified: DataFrame, entity: Entity, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Quarantine rows (topic, the columns in ``keep``, reason, value) from a ``classify`` result."""
    return (classified.where(F.col("_reason").isNotNull())
            .select(F.lit(entity.topic).alias("topic"), *keep, F.col("_reason").alias("reason"), "value"))


def decode_messages(messages: DataFrame, entity: Entity, keep: tuple[str, ...] = ("msg_id", "ts")) -> DataFrame:
    """Usable messages as typed source records, with the columns in ``keep`` first."""
    return usable_records(classify(messages, entity), entity, keep)


def message_rejects(messages: DataFrame, entity: Entity) -> DataFrame:
    """Unusable messages with their reason and original text."""
    return rejected_records(classify(messages, entity), entity)


def decode_with_rejects(messages: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """Both sides of the decode, sharing one parse plan."""
    return decode_messages(messages, entity), message_rejects(messages, entity)


def field_quality(messages: DataFrame, entity: Entity) -> DataFrame:
    """Per field name, how JSON-object bodies deviate from the entity schema.

    Counts objects holding the name, lacking it, JSON nulls, bare NaNs, widened (5.0) and
    fractional numbers for int fields, and values of the wrong JSON type for schema fields.
    """
    objs = (messages.select("value", parse_body(F.col("value")).alias("v"), nan_fields(F.col("value")).alias("nans"))
            .where(F.col("v").isNotNull() & is_object_text(F.col("value"))))
    kinds = F.create_map(*[F.lit(x) for n, t in entity.fields for x in (n, t)])
    # Each object also gives one row without a field, which counts the objects in the same pass.
    entries = F.map_entries(F.try_variant_get("v", "$", "map<string,variant>"))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    pairs = objs.select("nans", F.explode(F.concat(whole, F.coalesce(entries, F.slice(whole, 1, 0)))).alias("e"))
    pairs = pairs.select("nans", F.col("e.key").alias("field"), F.col("e.value").alias("fv"))
    t = json_type(F.col("fv"))
    kind = F.try_element_at(kinds, F.col("field"))
    d = F.try_variant_get(F.col("fv"), "$", "double")
    numeric = t.rlike(_NUMERIC)
    is_null = t == "VOID"
    is_nan = is_null & F.array_contains(F.col("nans"), F.col("field"))
    wrong = (kind.isNotNull() & ~is_null
             & F.when(kind == "string", t != "STRING").otherwise(~numeric))
    widened = (kind == "int") & numeric & ~t.rlike(_INTEGRAL) & (d == F.floor(d))
    fractional = (kind == "int") & numeric & (d != F.floor(d))
    per_field = pairs.groupBy("field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(is_null & ~is_nan).alias("nulls"),
        F.count_if(is_nan).alias("nans"),
        F.count_if(F.coalesce(widened, F.lit(False))).alias("widened"),
        F.count_if(F.coalesce(fractional, F.lit(False))).alias("fractional"),
        F.count_if(F.coalesce(wrong, F.lit(False))).alias("wrong_type"),
    )
    schema_fields = messages.sparkSession.createDataFrame([(n,) for n in entity.field_names], "field string")
    # One row per field name from here on.
    every = schema_fields.join(per_field, "field", "full_outer")
    objects = F.coalesce(F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy()), F.lit(0))
    out = (every.withColumn("objects", objects).where(F.col("field").isNotNull())
           .select(F.lit(entity.topic).alias("topic"), "field",
                   F.col("field").isin(entity.field_names).alias("in_schema"),
                   F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                   (F.col("objects") - F.coalesce("present", F.lit(0))).cast("bigint").alias("absent"),
                   *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                     for c in ("nulls", "nans", "widened", "fractional", "wrong_type")]))
    return out
