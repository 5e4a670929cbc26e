"""Helpers for iterative jobs: lineage cuts and the airport route network.

Iterative algorithms (searches, label propagation, PageRank) re-plan a join
per round.  Each round's state is stored in the shared checkpoint folder
(``spark.checkpoint.dir``), so a lost executor recomputes one round, not the
whole chain, and plans stay small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.operators.skew import heavy_keys
from aerograph.schema import AIRPORT, ROUTE
from aerograph.session import checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """Stores ``df`` as a table in the shared checkpoint folder and reads it from there.

    A written table is computed once, where ``checkpoint()`` computes the last
    stage twice.  It also ends the planner's size estimates: those of repeated joins
    multiply, and after some rounds are too long to calculate with.  The tables stay
    until the checkpoint folder is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_empty(df: DataFrame) -> bool:
    return df.isEmpty()


class RouteNetwork:
    """The airport route network: nodes, legs and their aggregated pairs.

    Nodes are airport ids (a vertex row with labelV exactly 'airport').  Legs
    are route rows whose two ends are nodes; repeated rows and parallel edges
    are separate legs.  ``pairs`` folds legs into (src, dst, copies) so joins
    see each ordered pair once.  ``hot`` lists ids holding a large share of
    leg ends, for ``skew_join``.
    """

    def __init__(self, g: Graph):
        self.graph = g
        self.nodes = g.ids_of_kind(AIRPORT)
        self._legs: DataFrame | None = None
        self._pairs: DataFrame | None = None
        self._undirected: DataFrame | None = None
        self._hot: list | None = None

    @property
    def legs(self) -> DataFrame:
        if self._legs is None:
            self._legs = self.graph.route_legs(hot=self.hot)
        return self._legs

    @property
    def pairs(self) -> DataFrame:
        """(src, dst, copies) per ordered pair of nodes joined by legs.

        Materialised in the checkpoint folder on first use: iterative jobs
        join it every round, and it is smaller than the edge table.
        """
        if self._pairs is None:
            self._pairs = cut(self.legs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies")))
        return self._pairs

    @property
    def hot(self) -> list:
        """Heavy ids, sampled from the raw route rows.

        The sample skips the airport filter of ``legs`` (two semi-joins):
        which ids are heavy only steers balance, never results.
        """
        if self._hot is None:
            routes = self.graph.edges.where(F.col("labelE") == ROUTE)
            self._hot = heavy_keys(routes.select(F.explode(F.array("src", "dst")).alias("id")), "id")
        return self._hot

    def hub_ids(self, code: str) -> DataFrame:
        """Nodes having an airport row with exactly this code."""
        return (
            self.graph.vertices.where((F.col("labelV") == AIRPORT) & (F.col("code") == code))
            .select("id")
            .distinct()
        )

    def undirected_pairs(self) -> DataFrame:
        """Distinct (a, b) with a != b such that a leg runs a -> b or b -> a, both orders.

        Materialised on first use, like ``pairs``.
        """
        if self._undirected is None:
            simple = self.pairs.where(F.col("src") != F.col("dst")).select("src", "dst")
            both = simple.unionByName(simple.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            self._undirected = cut(both.distinct().select(F.col("src").alias("a"), F.col("dst").alias("b")))
        return self._undirected

