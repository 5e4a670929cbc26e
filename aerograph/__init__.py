"""Property-graph analytics for an airport route network, on Spark DataFrames.

Load GraphML exports into typed vertex and edge tables, match route patterns,
count degrees and walks, run graph algorithms and write the run's text reports.
"""

from aerograph.graph import Graph

__all__ = ["Graph"]
