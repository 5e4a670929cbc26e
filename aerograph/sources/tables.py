"""Reading the typed graph and the raw GraphML element tables from Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerograph.graph import Graph

VERTEX_TABLE = "graph_vertex"
EDGE_TABLE = "graph_edge"
SHARD_TABLE = "graphml_shard"
NODE_TABLE = "graphml_node"
EDGE_ELEMENT_TABLE = "graphml_edge"
FILE_TABLE = "graphml_file"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder; scans stay lazy so filters push down."""
    return spark.read.parquet(table_path(folder, name))


def read_graph(spark: SparkSession, folder: str) -> Graph:
    """The typed graph stored as ``graph_vertex`` and ``graph_edge``."""
    return Graph(read_table(spark, folder, VERTEX_TABLE), read_table(spark, folder, EDGE_TABLE))
