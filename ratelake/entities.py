"""The three entities of the service: their source fields, keys, topics and stored columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "bigint": T.LongType()}


@dataclass(frozen=True)
class Entity:
    """Schema, key and topic of one entity, so each stage is written once for all three."""

    name: str
    topic: str
    key: str
    fields: tuple[tuple[str, str], ...]
    source_table: str
    topic_table: str

    @property
    def field_names(self) -> list[str]:
        return [n for n, _ in self.fields]

    def field_type(self, name: str) -> str:
        return dict(self.fields)[name]

    @property
    def schema(self) -> T.StructType:
        """The source record as a Spark schema; every field is nullable."""
        return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in self.fields])

    @property
    def file_schema(self) -> T.StructType:
        """The source file line: its position plus the source record."""
        return T.StructType([T.StructField("line_no", T.LongType(), True), *self.schema.fields])


BUSINESS = Entity(
    name="business", topic="business", key="business_id",
    fields=(("business_id", "string"), ("name", "string"), ("city", "string"), ("state", "string"),
            ("latitude", "double"), ("longitude", "double"), ("stars", "double"),
            ("review_count", "int"), ("is_open", "int"), ("categories", "string")),
    source_table="business_file", topic_table="business_topic",
)

REVIEW = Entity(
    name="review", topic="reviews", key="review_id",
    fields=(("review_id", "string"), ("user_id", "string"), ("business_id", "string"),
            ("stars", "int"), ("date", "string"), ("useful", "int"), ("funny", "int"),
            ("cool", "int")),
    source_table="review_file", topic_table="review_topic",
)

_COMPLIMENTS = ("hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny",
                "writer", "photos")

USER = Entity(
    name="user", topic="users", key="user_id",
    fields=(("user_id", "string"), ("name", "string"), ("review_count", "int"), ("useful", "int"),
            ("funny", "int"), ("cool", "int"), ("friends", "string"), ("fans", "int"),
            ("average_stars", "double"), *((f"compliment_{c}", "int") for c in _COMPLIMENTS)),
    source_table="user_file", topic_table="user_topic",
)

ENTITIES = {e.name: e for e in (BUSINESS, REVIEW, USER)}
TOPIC_SCHEMA = "msg_id bigint, topic_part int, ts timestamp, value string"
