"""Run one job from the command line and write its result.

    python -m emberlog trailing.trailing_alerts /data/logs /data/out/trailing_alerts
    spark-submit emberlog/__main__.py reports.top_error_messages /data/logs /data/out/top

The job is named ``<module>.<function>`` of :mod:`emberlog.plans`; it reads the
log tables from the data folder, and its result is written to the output
folder (Parquet by default, replacing what is there).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="emberlog", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in emberlog.plans, e.g. trailing.trailing_alerts")
    parser.add_argument("data_dir", help="folder with log_topic.parquet, batch_offsets.parquet, ...")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"emberlog.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"emberlog {args.job}").getOrCreate()
    job(spark, args.data_dir).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
