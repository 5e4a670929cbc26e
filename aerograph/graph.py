"""A directed property multigraph held as two lazy DataFrames.

``Graph(vertices, edges)`` pairs a vertex table (column ``id``) with an edge
table (columns ``src`` and ``dst``).  Nothing is validated: repeated vertex
ids multiply matches and edges with a dangling end match nothing, exactly as
an inner join would.  Every method returns lazy DataFrames so Catalyst can
push filters into the scans and prune the columns no query reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.operators.skew import heavy_keys, is_small, skew_join
from aerograph.schema import AIRPORT, ROUTE


class Graph:
    def __init__(self, vertices: DataFrame, edges: DataFrame):
        self.vertices = vertices
        self.edges = edges

    # -- subgraphs ---------------------------------------------------------
    def filter_edges(self, condition: Column | str) -> Graph:
        """Keep the matching edges and every vertex."""
        return Graph(self.vertices, self.edges.where(condition))

    def filter_vertices(self, condition: Column | str, hot: list | None = None) -> Graph:
        """Keep the matching vertices and the edges between two kept ones.

        An edge survives once however many kept vertex rows share its ids:
        the endpoint test is a semi-join, never an inner join on vertex rows.
        With ``hot`` (ids holding a large share of edge ends) the test is a
        salted join against the distinct kept ids instead, so a hub's edges
        spread over many tasks.
        """
        kept = self.vertices.where(condition)
        edges = self.edges
        if hot:
            ids = kept.select("id").distinct()
            edges = skew_join(edges, ids.select(F.col("id").alias("src")), "src", "src", hot=hot)
            edges = skew_join(edges, ids.select(F.col("id").alias("dst")), "dst", "dst", hot=hot)
        else:
            ids = kept.select(F.col("id").alias("__id"))
            edges = edges.join(ids, edges["src"] == ids["__id"], "left_semi")
            edges = edges.join(ids, edges["dst"] == ids["__id"], "left_semi")
        return Graph(kept, edges.select(*self.edges.columns))

    def ids_of_kind(self, kind: str) -> DataFrame:
        """Distinct ids having at least one vertex row with ``labelV == kind``."""
        return self.vertices.where(F.col("labelV") == kind).select("id").distinct()

    def route_legs(self, hot: list | None = None) -> DataFrame:
        """Route rows whose two ends are airport ids: the airport route network.

        Repeated rows and parallel edges stay as separate legs.
        """
        routes = self.filter_edges(F.col("labelE") == ROUTE)
        return routes.filter_vertices(F.col("labelV") == AIRPORT, hot=hot).edges

    # -- degrees -----------------------------------------------------------
    def degrees(self) -> DataFrame:
        """Edge ends per vertex id over all edges; a self-loop adds 2."""
        ends = self.edges.select(F.explode(F.array("src", "dst")).alias("id"))
        return ends.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("degree"))

    def in_degrees(self) -> DataFrame:
        return self.edges.groupBy(F.col("dst").alias("id")).agg(
            F.count(F.lit(1)).cast("int").alias("inDegree")
        )

    def out_degrees(self) -> DataFrame:
        return self.edges.groupBy(F.col("src").alias("id")).agg(
            F.count(F.lit(1)).cast("int").alias("outDegree")
        )

    # -- pattern matching --------------------------------------------------
    @cached_property
    def hot_ids(self) -> list:
        """Vertex ids that hold a large share of edge ends (bounded list)."""
        return heavy_keys(self.edges.select(F.explode(F.array("src", "dst")).alias("id")), "id")

    def match(self, *steps: Sequence[str], where: dict[str, Column] | None = None) -> DataFrame:
        """Match a connected pattern of ``(source, edge, target)`` steps.

        A vertex name used twice is a join on its id; every edge name binds a
        new edge.  The result has one struct column per name, in order of
        first appearance, holding that element's whole row.  Matches are
        walks: two names may bind the same vertex or edge.

        ``where`` gives conditions on the rows a name may bind.  Matching starts
        at the step with the most ends that only few vertices satisfy, so that a
        pattern into one airport never builds the walks into all others.
        """
        where = where or {}
        vertex_row = F.struct(*[F.col(f"`{c}`") for c in self.vertices.columns])
        edge_row = F.struct(*[F.col(f"`{c}`") for c in self.edges.columns])

        def candidates(name: str, key: str) -> DataFrame:
            rows = self.vertices.where(where[name]) if name in where else self.vertices
            return rows.select(F.col("id").alias(key), vertex_row.alias(name))

        def joined(legs: DataFrame, others: DataFrame, key: str) -> DataFrame:
            return skew_join(legs, others, key, key, hot=self.hot_ids, salt_by=["_src", "_dst"])

        names = dict.fromkeys(name for step in steps for name in step)
        ends = {name for source, _, target in steps for name in (source, target)}
        few = {name for name in ends & where.keys() if is_small(candidates(name, "_id"))}
        todo, bound = list(steps), set()
        result: DataFrame | None = None
        while todo:
            connected = [s for s in todo if result is None or {s[0], s[2]} & bound]
            if not connected:
                raise ValueError(f"step {tuple(todo[0])} is not connected to the pattern")
            step = max(connected, key=lambda s: len({s[0], s[2]} & few))
            todo.remove(step)
            source, edge, target = step
            legs = self.edges.where(where[edge]) if edge in where else self.edges
            legs = legs.select(F.col("src").alias("_src"), F.col("dst").alias("_dst"), edge_row.alias(edge))
            free = {name: key for name, key in ((target, "_dst"), (source, "_src")) if name not in bound}
            for name in sorted(free, key=lambda n: n not in few):
                rows = candidates(name, free[name])
                legs = legs.join(F.broadcast(rows), free[name]) if name in few else joined(legs, rows, free[name])
            if source == target:
                legs = legs.where(F.col("_src") == F.col("_dst"))
            shared = {name: key for name, key in ((source, "_src"), (target, "_dst")) if name in bound}
            if shared:
                (name, key), *rest = shared.items()
                legs = joined(legs, result.withColumn(key, F.col(f"{name}.id")), key)
                for other, end in rest:
                    legs = legs.where(F.col(f"{other}.id") == F.col(end))
            result = legs.drop("_src", "_dst")
            bound |= {source, target}
        return result.select(*names)

    # -- SQL ---------------------------------------------------------------
    def create_views(self, vertices: str = "vertex", edges: str = "edges") -> None:
        """Expose both tables to ``spark.sql`` as temporary views."""
        self.vertices.createOrReplaceTempView(vertices)
        self.edges.createOrReplaceTempView(edges)
