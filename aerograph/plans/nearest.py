"""The nearest other airports of every airport, anywhere on the globe.

Places are put into cubic cells around the unit sphere, so neither the 180
degree meridian nor the poles are special.  A place is compared with the cells
around its own; if its neighbours found there are no farther than a cell is
wide, none can be nearer.  The other places try again with cells twice as wide.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.operators.iteration import cut, is_empty
from aerograph.operators.skew import skew_join
from aerograph.plans.distances import airport_coordinates, great_circle_miles

RADIUS_MILES = 3958.8
NEIGHBOURS = 3
_CELL = ["cx", "cy", "cz"]


def _cells(width: float, spread: range) -> Column:
    """The cells at the given offsets from a place's own, along each axis."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    own = [F.floor(axis / F.lit(width)) for axis in axes]
    return F.array(*[
        F.struct(*[(c + step).alias(name) for c, step, name in zip(own, (dx, dy, dz), _CELL)])
        for dx in spread for dy in spread for dz in spread
    ])


def _first(rows: DataFrame, n: int, *key: str) -> DataFrame:
    """The first ``n`` rows per key by miles, then neighbour id, with their rank."""
    order = Window.partitionBy(*key).orderBy("miles", "neighbour")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _pairs(waiting: DataFrame, known: DataFrame, width: float) -> DataFrame:
    """(lat, lon, neighbour, miles) for every waiting place and the known airports in the cells around it.

    Both sides are shuffled: a place becomes 27 rows, so a table that looks small
    enough to be sent to every task is not.
    """
    targets = known.select(
        F.col("id").alias("neighbour"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
        F.inline(_cells(width, range(1))),
    )
    around = waiting.select("lat", "lon", F.inline(_cells(width, range(-1, 2))))
    miles = great_circle_miles(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"), RADIUS_MILES)
    return around.hint("merge").join(targets, _CELL).select("lat", "lon", "neighbour", miles.alias("miles"))


def nearest_airports(g: Graph, n: int = NEIGHBOURS) -> DataFrame:
    """(id, rank, neighbour, miles): the ``n`` nearest other airport ids, equal distances by id.

    Only ids with usable coordinates take part.  Airports at one place search
    together: one more neighbour than asked for leaves enough when an airport
    strikes out itself, and of each place only that many smallest ids can appear.
    """
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    airports = cut(airport_coordinates(g).select("id", (F.col("lat") + 0.0).alias("lat"), (lon + 0.0).alias("lon")))
    by_id = Window.partitionBy("lat", "lon").orderBy("id")
    known = cut(airports.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= n + 1))
    waiting = known.where("nth = 1").select("lat", "lon")
    width = math.sqrt(4 * math.pi / max(waiting.count(), 1))

    found = []
    while True:
        near = cut(_first(_pairs(waiting, known, width), n + 1, "lat", "lon"))
        if width >= 2:  # the cells around any place hold the whole sphere
            found.append(near)
            break
        reach = 2 * RADIUS_MILES * math.asin(width / 2) * (1 - 1e-9)
        settled = near.where((F.col("rank") == n + 1) & (F.col("miles") <= reach)).select("lat", "lon")
        found.append(near.join(settled, ["lat", "lon"], "left_semi"))
        waiting = cut(waiting.join(settled, ["lat", "lon"], "left_anti"))
        if is_empty(waiting):
            break
        width *= 2

    lists = reduce(DataFrame.unionByName, found).groupBy("lat", "lon").agg(
        F.sort_array(F.collect_list(F.struct("miles", "neighbour"))).alias("near")
    )
    place = F.struct("lat", "lon").alias("place")
    joined = skew_join(airports.select("id", place), lists.select(place, "near"), "place", "place", hot=[])
    others = F.slice(F.filter("near", lambda other: other["neighbour"] != F.col("id")), 1, n)
    return joined.select("id", F.posexplode(others).alias("at", "other")).select(
        "id", (F.col("at") + 1).alias("rank"), "other.neighbour", "other.miles"
    )


# Reference SQL (DuckDB dialect): every airport against every other.  Meant for small tables.
NEAREST_AIRPORTS_SQL = f"""
WITH ok AS (SELECT id, lat, lon, coalesce(NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90
                                          AND lon BETWEEN -180 AND 180, false) AS usable
            FROM graph_vertex WHERE labelV = 'airport'),
     p AS (SELECT id, min(lat) AS lat, min(lon) AS lon FROM ok GROUP BY id
           HAVING bool_and(usable) AND min(lat) = max(lat) AND min(lon) = max(lon)),
     d AS (SELECT a.id, b.id AS neighbour, {2 * RADIUS_MILES} * asin(least(1.0, sqrt(
             pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS miles
           FROM p a JOIN p b ON a.id != b.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY miles, neighbour) AS INTEGER) AS rank, neighbour, miles
FROM d QUALIFY rank <= {NEIGHBOURS}
"""
