"""Nearest neighbours on the globe within groups, by blocks of points that lie together.

Points are placed on the unit sphere, so there is no seam at the date line or the poles. Sorted along a curve
that keeps near points together, those just before and after a point show how far it has to look at most. The
sorted points are cut into blocks, and each point looks only into the blocks of its group that are that near,
mostly its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.session import run_folder

EARTH_METRES = 6371008.8
#: Points in a block, and blocks in an area; areas far off are ruled out as a whole.
BLOCK, AREA = 1000, 50
AXES = ("x", "y", "z")


def great_circle_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_METRES) -> Column:
    """Distance on a sphere between points in degrees, exact for short distances too."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _along_curve(bits: int = 20) -> Column:
    """Place on a curve through the cube around the sphere (Z-order): the bits of the three coordinates in turn."""
    cells = [F.floor((F.col(a) + 1) * (1 << bits - 1)) for a in AXES]
    return reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(c, i).bitwiseAND(F.lit(1)), 3 * i + n)
                                     for i in range(bits + 1) for n, c in enumerate(cells)])


def _coordinates(rows: pa.Table) -> np.ndarray:
    return np.stack([rows[a].to_numpy() for a in AXES], axis=1)


def _bounded(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to sorted points ``reach``, within which ``k`` others of the group lie, and ``target``.

    Of points at one place only the ``k + 1`` smallest ids can be neighbours of others; the rest are no targets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            rows = new if before is None else pa.concat_tables([before, new]).combine_chunks()
            n, at, grp = len(rows), _coordinates(rows), rows["grp"]
            changes = pc.not_equal(grp.slice(1), grp.slice(0, n - 1)).to_numpy()
            groups = np.concatenate([[0], np.cumsum(changes)])
            gaps, target = np.full((n, 4 * k), np.inf), np.ones(n, bool)
            for step in range(1, min(2 * k, n - 1) + 1):
                gap = np.sqrt(((at[step:] - at[:-step]) ** 2).sum(axis=1))
                gap[groups[step:] != groups[:-step]] = np.inf
                gaps[step:, 2 * step - 2], gaps[:-step, 2 * step - 1] = gap, gap
                if step == k + 1:
                    target[step:] = gap > 0
            # A metre more, as distances that are equal in whole metres are ties.
            reach = np.partition(gaps, k - 1, axis=1)[:, k - 1] + 1.01 / EARTH_METRES
            out = rows.append_column("reach", pa.array(reach)).append_column("target", pa.array(target))
            yield from out.slice(n - len(new)).combine_chunks().to_batches()
            before = rows.slice(max(0, n - 2 * k))
    return run


def _nearest_in_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` nearest targets of a block within reach of each asking point."""
    def run(asking: pa.Table, targets: pa.Table) -> pa.Table:
        targets = targets.sort_by("id")
        here, there, reach = _coordinates(asking), _coordinates(targets), asking["reach"].to_numpy() ** 2
        names = pc.unique(targets["grp"])
        asks, holds = (pc.index_in(t["grp"], names).to_numpy() for t in (asking, targets))
        found = [(np.empty(0, np.int64),) * 2]
        for g in range(len(names)):
            own, others = np.flatnonzero(asks == g), np.flatnonzero(holds == g)
            for start in range(0, len(own), BLOCK):
                some = own[start:start + BLOCK]
                gap = sum((here[some, a, None] - there[others, a]) ** 2 for a in range(3))
                i, j = np.nonzero(gap <= reach[some, None])
                found.append((some[i], others[j]))
        i, j = map(np.concatenate, zip(*found))
        other = pc.not_equal(asking["id"].take(pa.array(i)), targets["id"].take(pa.array(j))).to_numpy()
        i, j = i[other], j[other]
        apart, together = (np.sqrt((v ** 2).sum(axis=1)) for v in (here[i] - there[j], here[i] + there[j]))
        metres = np.rint(2 * EARTH_METRES * np.arctan2(apart, together)).astype(np.int64)
        order = np.lexsort((j, metres, i))
        first = np.arange(len(i)) - np.searchsorted(i[order], i[order]) < k
        i, j, metres = (v[order][first] for v in (i, j, metres))
        return pa.table({"id": asking["id"].take(pa.array(i)), "neighbour": targets["id"].take(pa.array(j)), "distance_m": metres})
    return run


def nearest_in_groups(spark: SparkSession, points: DataFrame, k: int) -> DataFrame:
    """``(id, position, neighbour, distance_m)``: the ``k`` nearest other ids that share a group, in whole metres.

    ``points`` has ``(id, grp, latitude, longitude)``, one row for each group of an id, which always has the
    same place. Ties go to the smaller id. Ids alone in all their groups have no row.

    The points are written once and read back. What is shuffled grows with their number: a point is sent to the
    few blocks within its reach, and each of these answers with ``k`` neighbours at most.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    placed = points.select("grp", "id", *[a.alias(n) for a, n in zip(axes, AXES)])
    order = ["grp", "curve", *AXES, "id"]
    line = placed.withColumn("curve", _along_curve()).repartitionByRange(*order).sortWithinPartitions(*order).drop("curve")
    schema = T.StructType([*placed.schema.fields, T.StructField("reach", T.DoubleType()), T.StructField("target", T.BooleanType())])
    blocks = line.mapInArrow(_bounded(k), schema).withColumn("block", F.expr(f"monotonically_increasing_id() div {BLOCK}"))
    path = run_folder(spark, "nearest")
    blocks.write.parquet(path)
    asking, targets = (spark.read.schema(blocks.schema).parquet(path) for _ in range(2))
    asking = asking.drop("block", "target")
    targets = targets.where("target").withColumn("area", F.expr(f"block div {AREA}"))

    for by in (["grp", "area"], ["grp", "area", "block"]):
        extent = targets.groupBy(*by).agg(*[f(a).alias(f"{n}_{a}") for a in AXES for n, f in (("low", F.min), ("high", F.max))])
        gap = sum(F.pow(F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)), 2) for a in AXES)
        # One row for each group and each thousand points, so small enough to be sent to all tasks.
        asking = asking.join(F.broadcast(extent), by[:-1]).where(gap <= F.col("reach") * F.col("reach")).select(*asking.columns, by[-1])

    # A fixed number of partitions: by their bytes, the blocks would be merged into few long tasks.
    tasks, types = int(spark.conf.get("spark.sql.shuffle.partitions")), dict(placed.dtypes)
    asking, held = (df.select("block", "grp", "id", *AXES, *more).repartition(tasks, "block")
                    for df, more in ((asking, ["reach"]), (targets, [])))
    near = asking.groupBy("block").cogroup(held.groupBy("block")).applyInArrow(
        _nearest_in_block(k), f"id {types['id']}, neighbour {types['id']}, distance_m bigint")
    best = near.groupBy("id").agg(F.slice(F.array_sort(F.collect_set(F.struct("distance_m", "neighbour"))), 1, k).alias("best"))
    return best.select("id", F.posexplode("best").alias("_n", "_b")).select(
        "id", (F.col("_n") + 1).alias("position"), "_b.neighbour", "_b.distance_m")
