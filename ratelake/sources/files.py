"""Source files: tables by name, headered CSV and JSON Lines against an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(table_path(root, name))


def _narrow(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text or wide numbers to the schema's types; a whole double narrows to int, others null."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.IntegerType):
            d = c.try_cast("double")
            cols.append(F.when(d == F.floor(d), d.try_cast("int")).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c.cast("string").alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True,
             null_value: str | None = None) -> DataFrame:
    """Read a headered CSV file, matching columns to ``schema`` by header name.

    Every column is read as text first, so a header in another order or with extra columns
    still binds by name; extra columns are dropped and missing ones are null. Quoted fields may
    hold commas, doubled quotes and line breaks (``multiline``; such files are not split).
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", multiline).option("mode", "PERMISSIVE"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value).option("emptyValue", "")
    raw = reader.csv(path)
    present = set(raw.columns)
    wide = raw.select(*[(F.col(f"`{f.name}`") if f.name in present else F.lit(None).cast("string")).alias(f.name)
                        for f in schema.fields])
    return _narrow(wide, schema)


def scan_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines against ``schema``; int fields are read wide and whole doubles narrowed."""
    wide = T.StructType([T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, T.IntegerType)
                                       else f.dataType, True) for f in schema.fields])
    raw = spark.read.schema(wide).option("mode", "PERMISSIVE").json(path)
    return _narrow(raw, schema)
