"""Route distances against the great-circle distance of their endpoints.

A route's stated distance is roughly the great-circle distance between its
airports.  ``route_distance_check`` flags routes that disagree, and
``missing_distance_model`` fits distance = a + b * great_circle on routes that
state it (one pass of sums, solved on the driver from five numbers) and fills
in the routes that do not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.operators.skew import heavy_keys, skew_join
from aerograph.schema import AIRPORT, ROUTE

EARTH_RADIUS_MILES = 3958.7613
# A route is flagged when its distance is off by more than this fraction of
# the great-circle distance and by more than the slack in miles.
DEVIATION_TOLERANCE = 0.10
DEVIATION_SLACK_MILES = 25.0


def great_circle_miles(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_MILES
) -> Column:
    """Haversine distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def airport_coordinates(g: Graph) -> DataFrame:
    """(id, lat, lon) for airport ids whose rows all agree on finite, in-range coordinates."""
    rows = g.vertices.where(F.col("labelV") == AIRPORT).select("id", "lat", "lon")
    usable = (
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
        & ~F.isnan("lat") & ~F.isnan("lon")
        & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    )
    per_id = rows.groupBy("id").agg(
        F.min(F.when(usable, 1).otherwise(0)).alias("all_usable"),
        F.min("lat").alias("lat"), F.max("lat").alias("lat_hi"),
        F.min("lon").alias("lon"), F.max("lon").alias("lon_hi"),
    )
    agree = (F.col("all_usable") == 1) & (F.col("lat") == F.col("lat_hi")) & (F.col("lon") == F.col("lon_hi"))
    return per_id.where(agree).select("id", "lat", "lon")


def routes_with_geometry(g: Graph, with_dist: bool | None) -> DataFrame:
    """Distinct route rows (id, src, dst, dist) with coordinates at both ends and the great-circle miles.

    ``with_dist`` True keeps rows stating a distance, False rows without,
    None all.
    """
    routes = g.edges.where(F.col("labelE") == ROUTE).select("id", "src", "dst", "dist")
    if with_dist is True:
        routes = routes.where(F.col("dist").isNotNull())
    elif with_dist is False:
        routes = routes.where(F.col("dist").isNull())
    hot = heavy_keys(routes.select(F.explode(F.array("src", "dst")).alias("id")), "id")
    routes = routes.distinct()
    coords = airport_coordinates(g)
    a = coords.select(F.col("id").alias("src"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    b = coords.select(F.col("id").alias("dst"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    joined = skew_join(skew_join(routes, a, "src", "src", hot=hot), b, "dst", "dst", hot=hot)
    return joined.select(
        "id", "src", "dst", "dist",
        great_circle_miles(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("gc"),
    )


@dataclass
class DistanceModel:
    """distance = intercept + slope * great-circle miles."""

    intercept: float
    slope: float

    def predict(self, gc: Column) -> Column:
        return F.lit(self.intercept) + F.lit(self.slope) * gc


def fit_distance_model(training: DataFrame) -> DistanceModel:
    """Least squares of ``dist`` on ``gc`` from one aggregate of sums."""
    s = training.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gc").alias("sx"),
        F.sum("dist").alias("sy"),
        F.sum(F.col("gc") * F.col("gc")).alias("sxx"),
        F.sum(F.col("gc") * F.col("dist")).alias("sxy"),
    ).first()
    n = s["n"] or 0
    if n == 0:
        return DistanceModel(0.0, 1.0)
    denom = n * s["sxx"] - s["sx"] ** 2
    if abs(denom) < 1e-9:
        return DistanceModel(0.0, (s["sy"] / s["sx"]) if s["sx"] else 1.0)
    slope = (n * s["sxy"] - s["sx"] * s["sy"]) / denom
    intercept = (s["sy"] - slope * s["sx"]) / n
    return DistanceModel(float(intercept), float(slope))


def missing_distance_model(g: Graph) -> DataFrame:
    """Predicted distance for each distinct route (id, src, dst) lacking one."""
    model = fit_distance_model(routes_with_geometry(g, with_dist=True))
    missing = routes_with_geometry(g, with_dist=False).select("id", "src", "dst", "gc").distinct()
    return missing.select(
        "id", "src", "dst", F.round(model.predict(F.col("gc"))).cast("int").alias("predicted_dist")
    )


def holdout_error(g: Graph, fraction: float = 0.1, seed: int = 7) -> float:
    """Median absolute relative error on a random held-out share of the training rows."""
    rows = routes_with_geometry(g, with_dist=True).where(F.col("dist") > 0)
    test, train = rows.randomSplit([fraction, 1 - fraction], seed=seed)
    model = fit_distance_model(train)
    err = F.abs(model.predict(F.col("gc")) - F.col("dist")) / F.col("dist")
    return test.select(err.alias("e")).agg(F.percentile_approx("e", 0.5, 10000)).first()[0]


def route_distance_check(
    g: Graph, tolerance: float = DEVIATION_TOLERANCE, slack: float = DEVIATION_SLACK_MILES
) -> DataFrame:
    """Distinct route rows whose stated distance strays from the great circle."""
    rows = routes_with_geometry(g, with_dist=True)
    deviation = F.col("dist") - F.col("gc")
    off = (F.abs(deviation) > tolerance * F.col("gc")) & (F.abs(deviation) > slack)
    return rows.where(off).select(
        "id", "src", "dst", "dist",
        F.round("gc").cast("int").alias("great_circle_miles"),
        F.round(deviation / F.greatest(F.col("gc"), F.lit(1.0)), 4).alias("relative_deviation"),
    )


# Reference SQL (DuckDB dialect): the same coordinates, haversine distance and
# least-squares fit from the same five sums.
_GEOMETRY_SQL = f"""
usable AS (
  SELECT id, lat, lon,
         (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
          AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) AS ok
  FROM graph_vertex WHERE labelV = 'airport'),
coords AS (
  SELECT id, min(lat) AS lat, min(lon) AS lon FROM usable GROUP BY id
  HAVING bool_and(ok) AND min(lat) = max(lat) AND min(lon) = max(lon)),
routes AS (SELECT DISTINCT id, src, dst, dist FROM graph_edge WHERE labelE = 'route'),
geo AS (
  SELECT r.id, r.src, r.dst, r.dist,
         2 * {EARTH_RADIUS_MILES} * asin(least(1.0, sqrt(
           pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)
         ))) AS gc
  FROM routes r JOIN coords a ON a.id = r.src JOIN coords b ON b.id = r.dst)
"""

ROUTE_DISTANCE_CHECK_SQL = (
    "WITH " + _GEOMETRY_SQL
    + f"""
SELECT id, src, dst, dist, CAST(round(gc) AS INTEGER) AS great_circle_miles,
       round((dist - gc) / greatest(gc, 1.0), 4) AS relative_deviation
FROM geo
WHERE dist IS NOT NULL AND abs(dist - gc) > {DEVIATION_TOLERANCE} * gc AND abs(dist - gc) > {DEVIATION_SLACK_MILES}
"""
)

MISSING_DISTANCE_MODEL_SQL = (
    "WITH " + _GEOMETRY_SQL
    + """,
s AS (SELECT count(*) AS n, sum(gc) AS sx, sum(dist) AS sy, sum(gc * gc) AS sxx, sum(gc * dist) AS sxy
      FROM geo WHERE dist IS NOT NULL),
fit AS (SELECT (n * sxy - sx * sy) / (n * sxx - sx * sx) AS b,
               (sy - (n * sxy - sx * sy) / (n * sxx - sx * sx) * sx) / n AS a FROM s)
SELECT DISTINCT g.id, g.src, g.dst, CAST(round(fit.a + fit.b * g.gc) AS INTEGER) AS predicted_dist
FROM geo g, fit WHERE g.dist IS NULL
"""
)
