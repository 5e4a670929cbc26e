"""Element rows from whole GraphML files held as text, one file per row.

A file loads only if all of it is well-formed; one cut short is rejected whole.
Files are parsed in parallel, each by one task, so an export should be split
into files of moderate size.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import StringIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FIELDS = [("shard", pa.string()), ("seq", pa.int32()), ("kind", pa.string())]
_FIELDS += [(name, pa.string()) for name in ("id", "source", "target")]
_FIELDS += [("data", pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())])))]
ELEMENT_SCHEMA = pa.schema(_FIELDS)
ELEMENT_DDL = (
    "shard string, seq int, kind string, id string, source string, target string, data array<struct<key:string,value:string>>"
)

# Elements handed to Spark at a time.
BATCH_ELEMENTS = 10_000


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(shard, content) per GraphML file under ``path``; shard is the file's full path."""
    return spark.read.text(path, wholetext=True).select(F.input_file_name().alias("shard"), F.col("value").alias("content"))


def _elements(content: str) -> Iterator[tuple]:
    """(kind, id, source, target, data) per node and edge, in order; ParseError if the text isn't well-formed."""
    for _, element in ElementTree.iterparse(StringIO(content)):
        kind = element.tag.rpartition("}")[2]
        if kind in ("node", "edge"):
            entries = [c for c in element if isinstance(c.tag, str) and c.tag.rpartition("}")[2] == "data"]
            data = [{"key": c.get("key"), "value": "".join(c.itertext()) or None} for c in entries]
            yield kind, element.get("id"), element.get("source"), element.get("target"), data
            element.clear()


def _is_whole(content: str) -> bool:
    try:
        for _ in _elements(content):
            pass
    except ElementTree.ParseError:
        return False
    return True


def parse_files(files: DataFrame) -> DataFrame:
    """One row per node and edge of the well-formed files, and a row of kind ``rejected`` per other file.

    Entities and CDATA are resolved, spaces kept, comments skipped.  ``seq`` is
    the element's place in its file.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                whole = content is not None and _is_whole(content)
                found = _elements(content) if whole else [("rejected", None, None, None, [])]
                rows = []
                for seq, values in enumerate(found):
                    rows.append(dict(zip(ELEMENT_SCHEMA.names, (shard, seq, *values))))
                    if len(rows) == BATCH_ELEMENTS:
                        yield pa.RecordBatch.from_pylist(rows, ELEMENT_SCHEMA)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, ELEMENT_SCHEMA)

    return files.select("shard", "content").mapInArrow(parse, ELEMENT_DDL)


def element_tables(files: DataFrame, parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(files with ``closed``, nodes, edges), as the GraphML loaders take them, from stored ``parsed`` rows."""
    rejected = parsed.where("kind = 'rejected'").select("shard", F.lit(False).alias("whole"))
    shards = files.select("shard").join(rejected, "shard", "left").select("shard", F.col("whole").isNull().alias("closed"))
    nodes = parsed.where("kind = 'node'").select("shard", "seq", F.col("id").alias("node_id"), "data")
    edges = parsed.where("kind = 'edge'").select("shard", "seq", F.col("id").alias("edge_id"), "source", "target", "data")
    return shards, nodes, edges
