"""Spatial joins by grid blocking: nearest point, all pairs within a radius, chains of near points.

All are equi-joins on grid cells, so no pair of far-apart points is ever
formed; the nearest search narrows its cells level by level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.functions.columns import EARTH_RADIUS_MILES, haversine_distance
from voltaframe.operators.graph import components
from voltaframe.session import checkpoint_root


#: How many cells of one level lie side by side in a cell of the next.
CELLS_ACROSS = 8


def nearest_planar(queries: DataFrame, points: DataFrame, qid: str, pid: str,
                   q_lat: str, q_lon: str, p_lat: str, p_lon: str,
                   start_cell: float = 0.25) -> DataFrame:
    """For each query row, the point with the smallest planar degree distance.

    Returns (qid, pid, distance); ties go to the smaller ``pid``.  Queries
    without a coordinate and an empty point set give no row.

    The search descends from cells that span the globe to cells of
    ``start_cell`` degrees.  Each occupied cell is one row with the bounds of its
    points.  A query enters only cells whose nearest edge is no farther than the
    farthest corner of its best cell, so it meets few points wherever it lies.

    Points sharing a coordinate are collapsed to the smallest id (only it can
    win), and queries sharing a coordinate are answered once, so a cluster of
    identical coordinates never multiplies into all pairs.
    """
    checkpoint_root(queries.sparkSession)  # the cells are read once per level
    pts = (points.filter(_is_number(p_lat) & _is_number(p_lon))
           .groupBy(F.col(p_lat).alias("_plat"), F.col(p_lon).alias("_plon"))
           .agg(F.min(pid).alias("_pid"))
           .withColumns({"_cy": F.floor(F.col("_plat") / start_cell),
                         "_cx": F.floor(F.col("_plon") / start_cell)})).checkpoint()
    located = queries.filter(_is_number(q_lat) & _is_number(q_lon)).select(
        F.col(qid).alias("_id"), F.col(q_lat).alias("_qlat"), F.col(q_lon).alias("_qlon"))

    n_levels = max(1, math.ceil(math.log(360.0 / start_cell, CELLS_ACROSS)))
    widest = CELLS_ACROSS ** n_levels
    around = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    entered = (located.select("_qlat", "_qlon").distinct()
               .withColumn("_dy", around).withColumn("_dx", around)
               .select("_qlat", "_qlon",
                       (F.floor(F.floor(F.col("_qlat") / start_cell) / widest) + F.col("_dy")).alias("_cy"),
                       (F.floor(F.floor(F.col("_qlon") / start_cell) / widest) + F.col("_dx")).alias("_cx")))
    same_query = Window.partitionBy("_qlat", "_qlon")
    for level in reversed(range(n_levels)):
        inner = entered.join(_occupied_cells(pts, CELLS_ACROSS ** level), ["_cy", "_cx"])
        near_lat, far_lat = _gap_and_reach(F.col("_qlat"), F.col("_south"), F.col("_north"))
        near_lon, far_lon = _gap_and_reach(F.col("_qlon"), F.col("_west"), F.col("_east"))
        entered = (inner.select("_qlat", "_qlon", F.col("_inner_cy").alias("_cy"), F.col("_inner_cx").alias("_cx"),
                                _length(near_lat, near_lon).alias("_nearest"),
                                F.min(_length(far_lat, far_lon)).over(same_query).alias("_bound"))
                   .filter("_nearest <= _bound").drop("_nearest", "_bound"))
    distance = _length(F.col("_plat") - F.col("_qlat"), F.col("_plon") - F.col("_qlon"))
    best = (entered.join(pts, ["_cy", "_cx"]).groupBy("_qlat", "_qlon")
            .agg(F.min(F.struct(distance.alias("d"), F.col("_pid").alias("p"))).alias("_best")))
    return (located.join(best, ["_qlat", "_qlon"])
            .select(F.col("_id").alias(qid), F.col("_best.p").alias(pid), F.col("_best.d").alias("distance")))


def _is_number(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(name)


def _length(dy: Column, dx: Column) -> Column:
    return F.sqrt(F.pow(dy, 2) + F.pow(dx, 2))


def _gap_and_reach(at: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """Distance from ``at`` to the nearest and to the farthest value in ``low..high``."""
    return F.greatest(low - at, at - high, F.lit(0.0)), F.greatest(F.abs(low - at), F.abs(high - at))


def _occupied_cells(points: DataFrame, across: int) -> DataFrame:
    """One row per occupied cell, ``across`` smallest cells wide, with its bounds and the key of the cell around it."""
    keys = [F.floor(F.col(c) / across).alias(f"_inner{c}") for c in ("_cy", "_cx")]
    cells = points.groupBy(*keys).agg(F.min("_plat").alias("_south"), F.max("_plat").alias("_north"),
                                      F.min("_plon").alias("_west"), F.max("_plon").alias("_east"))
    return cells.withColumns({c: F.floor(F.col(f"_inner{c}") / CELLS_ACROSS) for c in ("_cy", "_cx")})


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def _chord(miles: float) -> float:
    """Straight-line length of a great-circle distance, in earth radii."""
    return 2 * math.sin(min(miles / (2 * EARTH_RADIUS_MILES), math.pi / 2))


def pairs_within_radius(left: DataFrame, right: DataFrame, l_lat: str, l_lon: str,
                        r_lat: str, r_lon: str, radius_miles: float) -> DataFrame:
    """All (left, right) row pairs whose great-circle distance is <= ``radius_miles``.

    Points are placed on a 3-D grid over the earth's surface with cells as
    wide as the chord of the radius, so partners always lie in one of the 27
    neighbouring cells; only those candidates are compared.  Adds
    ``distance_miles``.
    """
    cell = max(_chord(radius_miles) * 1.0001, 1e-6 / EARTH_RADIUS_MILES)
    r_cells = right.filter(F.col(r_lat).isNotNull() & F.col(r_lon).isNotNull()).select(
        "*", *[F.floor(v / cell).alias(f"_c{i}")
               for i, v in enumerate(_unit_vector(F.col(r_lat), F.col(r_lon)))])
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    l_probe = left.filter(F.col(l_lat).isNotNull() & F.col(l_lon).isNotNull())
    for i in range(3):
        l_probe = l_probe.withColumn(f"_o{i}", F.explode(offsets))
    for i, v in enumerate(_unit_vector(F.col(l_lat), F.col(l_lon))):
        l_probe = l_probe.withColumn(f"_c{i}", F.floor(v / cell) + F.col(f"_o{i}"))
    joined = (l_probe.drop("_o0", "_o1", "_o2").join(r_cells, ["_c0", "_c1", "_c2"])
              .drop("_c0", "_c1", "_c2"))
    dist = haversine_distance(F.col(l_lat), F.col(l_lon), F.col(r_lat), F.col(r_lon))
    return joined.withColumn("distance_miles", dist).filter(F.col("distance_miles") <= radius_miles)


def chained_points(points: DataFrame, lat: str, lon: str, step_miles: float) -> DataFrame:
    """(lat, lon, first) per distinct coordinate: the smallest point that steps of ``step_miles`` at most lead to.

    ``first`` is a struct of latitude and longitude, the same for all points of
    a chain.  Points without a coordinate are left out.

    Grid cells are so small that all points of one are a single step apart, so a
    crowded place costs no pairs of its own.  Only cells within reach of each
    other meet, and their points are compared where their smallest points are
    more than a step apart.
    """
    cell = max(_chord(step_miles) * 0.999 / math.sqrt(3), 1e-9)
    axes = ["_c0", "_c1", "_c2"]
    sites = (points.filter(_is_number(lat) & _is_number(lon)).select(F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).distinct()
             .select("*", *[F.floor(v / cell).alias(c) for c, v in zip(axes, _unit_vector(F.col("_lat"), F.col("_lon")))]))
    heads = sites.groupBy(*axes).agg(F.min(F.struct("_lat", "_lon")).alias("head"))
    located = sites.join(heads, axes).select("head", "_lat", "_lon")

    # a step spans two cells at most along each axis; one direction of each pair is enough
    steps = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    moved = heads.withColumn("_step", F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])))
    near = (moved.select(F.col("head").alias("a"), *[(F.col(c) + F.col("_step")[i]).alias(c) for i, c in enumerate(axes)])
            .join(heads.withColumnRenamed("head", "b"), axes).select("a", "b")
            .withColumn("_linked", _miles_between("a._lat", "a._lon", "b._lat", "b._lon") <= step_miles))
    one, two = (located.select(F.col("head").alias(side), F.col("_lat").alias(f"_lat_{side}"), F.col("_lon").alias(f"_lon_{side}"))
                for side in "ab")
    compared = (near.filter(~F.col("_linked")).join(one, "a").join(two, "b")
                .filter(_miles_between("_lat_a", "_lon_a", "_lat_b", "_lon_b") <= step_miles).select("a", "b"))
    chains = components(near.filter("_linked").select("a", "b").unionByName(compared))
    return (located.join(chains.withColumnRenamed("node", "head"), "head", "left")
            .select(F.col("_lat").alias(lat), F.col("_lon").alias(lon), F.coalesce("component", "head").alias("first")))


def _miles_between(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    return haversine_distance(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2))
