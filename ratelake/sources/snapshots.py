"""Time-named snapshots and the tagged item encoding of the keyed stores.

An item holds each attribute tagged with its type: ``{"S": text}``, ``{"N": number as decimal
text}`` or ``{"NULL": true}``. Items are written one per line, so export and import both run in
parallel, and compressed, since every snapshot repeats the whole store. A snapshot folder is
immutable: exporting the same snapshot id again leaves it alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.functions.scalars import whole_int_text
from ratelake.session import path_exists

TAG = T.StructType([T.StructField("S", T.StringType()), T.StructField("N", T.StringType()),
                    T.StructField("NULL", T.BooleanType())])

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.DecimalType, T.ShortType, T.FloatType)


def _tag(c: Column, dtype: T.DataType) -> Column:
    text = c.cast("string")
    if isinstance(dtype, _NUMERIC):
        s, n = F.lit(None).cast("string"), text
    else:
        s, n = text, F.lit(None).cast("string")
    null = F.when(c.isNull(), F.lit(True))
    return F.struct(F.when(c.isNotNull(), s).alias("S"), F.when(c.isNotNull(), n).alias("N"),
                    null.alias("NULL"))


def tagged_json_export(df: DataFrame) -> DataFrame:
    """One tagged JSON item per row, in column ``item``."""
    fields = df.schema.fields
    item = F.to_json(F.struct(*[_tag(F.col(f.name), f.dataType).alias(f.name) for f in fields]))
    return df.select(item.alias("item"))


def untag(items: Column, schema: T.StructType) -> Column:
    """Typed struct from a tagged item: N if present else S; NULL or absent gives null."""
    tagged = F.from_json(items, T.StructType([T.StructField(f.name, TAG) for f in schema.fields]))
    out = []
    for f in schema.fields:
        raw = F.coalesce(tagged[f.name]["N"], tagged[f.name]["S"])
        if isinstance(f.dataType, T.IntegerType):
            value = whole_int_text(raw)
        elif isinstance(f.dataType, T.StringType):
            value = raw
        else:
            value = raw.try_cast(f.dataType)
        out.append(value.alias(f.name))
    return F.struct(*out)


def tagged_json_import(items: DataFrame, schema: T.StructType, item_col: str = "item",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows from a DataFrame of tagged items."""
    return items.select(*keep, untag(F.col(item_col), schema).alias("_r")).select(*keep, "_r.*")


def read_tagged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed rows from a folder of tagged JSON Lines items."""
    return tagged_json_import(spark.read.text(path).withColumnRenamed("value", "item"), schema)


def snapshot_path(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/snapshot_id={snapshot_id}"


def snapshot_export(spark: SparkSession, df: DataFrame, root: str, snapshot_id: str) -> str:
    """Write a full tagged copy of ``df`` under its snapshot id, unless that copy already exists."""
    target = snapshot_path(root, snapshot_id)
    if not path_exists(spark, f"{target}/_SUCCESS"):
        tagged_json_export(df).write.mode("overwrite").text(target, compression="gzip")
    return target
