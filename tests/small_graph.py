"""A twelve-vertex graph that exercises the route and elevation semantics.

The airports, codes and coordinates are made up for the tests.
"""

from aerograph.graph import Graph
from aerograph.schema import EDGE_SCHEMA, VERTEX_SCHEMA

# (id, labelV, code, desc, elev, lat, lon); other vertex columns are NULL.
VERTICES = [
    (1, "airport", "SEA", "Hub", 433, 47.0, -122.0),
    (2, "airport", "AAA", "Alpha", 5, -34.0, -58.0),
    (3, "airport", "BBB", "Bravo", 100, -12.0, -77.0),
    (4, "airport", "CCC", "Charlie", 20, 0.0, -78.0),
    (5, "airport", None, "No code", -3, -20.0, -40.0),
    (6, "airport", "EEE", "Echo", None, None, -10.0),
    (7, "airport", "ISO", "Isolated", 9, -1.0, -1.0),
    (20, "country", "XA", "Aland", None, None, None),
    (21, "country", "XB", "Bland", None, None, None),
    (22, "country", "XC", None, None, None, None),
    (30, "continent", "SO", "South", None, None, None),
    (31, "continent", "NO", "North", None, None, None),
]

# (id, src, dst, labelE)
EDGES = [
    (1, 2, 1, "route"), (2, 2, 1, "route"),
    (3, 2, 3, "route"), (4, 3, 1, "route"),
    (5, 3, 3, "route"),
    (6, 4, 1, "route"), (7, 5, 1, "route"), (8, 6, 1, "route"),
    (9, 2, 99, "route"), (10, 99, 1, "route"),
    (11, 2, 4, "codeshare"),
    (12, 20, 2, "contains"), (13, 20, 3, "contains"), (14, 20, 4, "contains"),
    (15, 20, 5, "contains"), (16, 21, 1, "contains"), (17, 22, 6, "contains"),
    (18, 30, 2, "contains"), (19, 30, 3, "contains"), (20, 30, 4, "contains"),
    (21, 30, 5, "contains"), (22, 31, 1, "contains"), (23, 31, 6, "contains"),
    (24, 20, 4, "operates"),
]


def vertex_rows(rows=VERTICES):
    out = []
    for vid, label, code, desc, elev, lat, lon in rows:
        out.append((vid, label, code, None, desc, None, None, None, elev, None, None, lat, lon, None, None, label))
    return out


def small_graph(spark, vertices=VERTICES, edges=EDGES):
    v = spark.createDataFrame(vertex_rows(vertices), VERTEX_SCHEMA)
    e = spark.createDataFrame([(i, s, d, lab, None) for i, s, d, lab in edges], EDGE_SCHEMA)
    return Graph(v, e)
