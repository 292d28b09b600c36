"""Pairs of records with nearly the same name at nearly the same place.

Two names at most one edit apart share a form: the name itself or the name without one of its code points. Records meet
under such a form within a cell of a grid on the unit sphere. A record looks into every cell that its reach touches, which is
mostly just its own, as cells are much wider than the reach. So neither a common name nor a crowded place alone brings records together.
Equal names share all their forms, but meet only under the whole name. The forms are many times the records, so they are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.operators.nearest import EARTH_METRES, great_circle_metres

#: Width of a cell, as a multiple of the reach.
CELL_REACHES = 20


def name_forms(name: Column) -> Column:
    """The name and all that is left of it without one code point."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, F.length(name))))
    return F.array_distinct(F.array_append(shorter, name))


def _matched(pairs: DataFrame) -> DataFrame:
    """Each pair of different records once, lesser id first, if the names are at most one edit apart."""
    close = pairs.where((F.col("a.id") != F.col("b.id")) & (F.levenshtein("a.name", "b.name") <= 1))
    return close.select(F.least("a.id", "b.id").alias("id"), F.greatest("a.id", "b.id").alias("other"),
                        (F.col("a.name") == F.col("b.name")).alias("same_name"), "distance_m").distinct()


def near_names(records: DataFrame, metres: int) -> DataFrame:
    """``(id, other, same_name, distance_m)`` for records with nearly equal names and agreeing places.

    ``records`` has ``id, name, latitude, longitude, city, state``, one row per id, without empty names. Places agree within
    ``metres``; where a record has no coordinates, the cities must be equal and not empty, and the states equal or both null.
    """
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    # Hashes of forms bring the records together; the names themselves are compared when they have met.
    records = records.withColumn("form", F.explode(F.transform(name_forms(F.col("name")), lambda form: F.xxhash64(form))))
    once = (F.col("a.name") != F.col("b.name")) | (F.col("a.form") == F.xxhash64("a.name"))
    lat, lon, reach = F.radians("latitude"), F.radians("longitude"), (metres + 1) / EARTH_METRES
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}

    def cell(c: Column) -> Column:
        return F.floor(c / (CELL_REACHES * reach))

    on_map, looking = records.where(placed), records.where(placed)
    for n, c in axes.items():
        on_map = on_map.withColumn(n, cell(c))
        looking = looking.withColumn(n, F.explode(F.sequence(cell(c - reach), cell(c + reach))))
    spot = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in ("form", "x", "y", "z")]
    apart = F.round(great_circle_metres(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))).cast("bigint")
    # Each side finds the other, so the lesser id alone needs to look; the distance is then the same for both.
    near = looking.alias("a").hint("merge").join(on_map.alias("b"), [*spot, once, F.col("a.id") < F.col("b.id")]).withColumn("distance_m", apart).where(F.col("distance_m") <= metres)

    town = [F.col("a.form") == F.col("b.form"), F.col("a.city") == F.col("b.city"), F.col("a.state").eqNullSafe(F.col("b.state")), once]
    in_town = records.where("city != ''")
    unplaced = in_town.where(~placed).alias("a").hint("merge").join(in_town.alias("b"), town).withColumn("distance_m", F.lit(None).cast("bigint"))
    return _matched(near).unionByName(_matched(unplaced))
