"""Run one job from the command line.

    spark-submit aerograph/__main__.py routes_to_hub /data/airgraph --write /out/routes
    python -m aerograph elevations_by_country /data/airgraph --show 20
    python -m aerograph graphml /data/export --output-prefix /out/run-

``graphml`` runs from GraphML files to the graph, its degree tables and both
text reports, written under the output prefix.  Any other job reads the tables
in the given folder.  ``--write`` stores the result as Parquet in a folder that
must not exist yet; ``--show`` prints rows.  Jobs that write reports or tables put them under ``--output-dir`` (or the
session's ``aerograph.output.dir``, else the checkpoint folder).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from aerograph import jobs
from aerograph.plans import reports
from aerograph.session import apply_recommended_conf

GRAPHML_RUN = "graphml"


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    names = available_jobs()
    parser = argparse.ArgumentParser(prog="aerograph", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*names, GRAPHML_RUN]))
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet; for graphml, the files' path")
    parser.add_argument("--output-prefix", help="start of the paths that a graphml run writes")
    parser.add_argument("--write", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--output-dir", help="folder for reports and tables written by the job")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, when the cluster names none")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default for batch runs)")
    args = parser.parse_args(argv)
    if args.job == GRAPHML_RUN and not args.output_prefix:
        parser.error("graphml needs --output-prefix")

    builder = SparkSession.builder.appName(f"aerograph-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.output_dir:
        spark.conf.set("aerograph.output.dir", args.output_dir)

    if args.job == GRAPHML_RUN:
        result = reports.graphml_path_report(spark, args.folder, args.output_prefix, datetime.now(timezone.utc))
    else:
        result = names[args.job](spark, args.folder)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show or not args.write:
        result.show(args.show or 20, truncate=False)
    return 0
