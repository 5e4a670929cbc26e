"""An append-only table that a streaming job writes exactly once per micro-batch.

``foreachBatch`` may run a micro-batch again after a failure: the streaming
checkpoint records a batch as done only after the function returns.  Each
write therefore goes to a fresh attempt folder, and a batch counts only once
its attempt is recorded in the ledger.  A replayed batch that is already in
the ledger is skipped; an attempt that died before reaching the ledger is
never read.  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LEDGER_SCHEMA = "batch_id BIGINT, attempt STRING"


class BatchLog:
    def __init__(self, folder: str, schema: T.StructType):
        self.folder = folder.rstrip("/")
        self.schema = schema
        self._known: dict[int, str] | None = None

    @property
    def _ledger(self) -> str:
        return f"{self.folder}/_ledger"

    def committed(self, spark: SparkSession) -> dict[int, str]:
        """Committed batch ids and the attempt that holds each (bounded by the batch count).

        The ledger is read once per log object; appends through this object
        keep the copy current, so a long stream does not re-read it per batch.
        """
        if self._known is None:
            self._known = self._read_ledger(spark)
        return self._known

    def _read_ledger(self, spark: SparkSession) -> dict[int, str]:
        try:
            rows = (
                spark.read.schema(_LEDGER_SCHEMA).option("recursiveFileLookup", "true").json(self._ledger).collect()
            )
        except AnalysisException:
            return {}
        out: dict[int, str] = {}
        for r in sorted(rows, key=lambda r: (r.batch_id, r.attempt)):
            out.setdefault(r.batch_id, r.attempt)
        return out

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is committed already."""
        spark = df.sparkSession
        if batch_id in self.committed(spark):
            return False
        attempt = uuid.uuid4().hex
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(
            f"{self.folder}/batch_id={batch_id}/attempt={attempt}"
        )
        spark.createDataFrame([(batch_id, attempt)], _LEDGER_SCHEMA).coalesce(1).write.mode(
            "errorifexists"
        ).json(f"{self._ledger}/{batch_id}-{attempt}")
        self.committed(spark)[batch_id] = attempt
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows of committed batches."""
        paths = [f"{self.folder}/batch_id={b}/attempt={a}" for b, a in sorted(self.committed(spark).items())]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)
