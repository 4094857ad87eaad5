"""Training-run monitor as a stream: per-epoch reports kept current while metrics arrive.

The metric log is a file-source stream.  Each micro-batch is stored in its own folder of the
job's state (replays overwrite it), then the runs it touches are re-reported from everything
seen so far and their partitions of the report table (partitioned by run) are replaced.  After
all input the table equals the batch report, in any arrival order and after any restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from phototriage.operators.metrics import LOG_COLS
from phototriage.plans.training import report_from_log
from phototriage.sinks.tables import replace_partitions
from phototriage.sources.tables import TRAIN_LOG

REPORT_COLS = ("run", "epoch", "train_loss", "val_f1", "improved")


class MonitorState:
    def __init__(self, root: str):
        self.root = root
        self.log = os.path.join(root, "seen_log")
        self.report = os.path.join(root, "report")
        self.progress = os.path.join(root, "progress")


def process_batch(spark: SparkSession, state: MonitorState, batch: DataFrame, batch_id: int) -> None:
    batch.select(*LOG_COLS).write.mode("overwrite").parquet(os.path.join(state.log, f"batch={batch_id}"))
    seen = spark.read.schema(TRAIN_LOG).parquet(state.log).select(*LOG_COLS)
    runs = batch.select("run").distinct()
    report = report_from_log(seen.join(runs, "run", "left_semi"))
    replace_partitions(spark, report.select(*REPORT_COLS), state.report, "run")


def run_monitor(spark: SparkSession, state: MonitorState, log_dir: str, log_glob: str, *,
                files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(TRAIN_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The log may be files or folders of files.
    stream = reader.parquet(os.path.join(log_dir, log_glob))
    writer = stream.writeStream.option("checkpointLocation", state.progress).foreachBatch(
        lambda df, bid: process_batch(spark, state, df, bid))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_report(spark: SparkSession, state: MonitorState) -> DataFrame:
    return spark.read.parquet(state.report).select(*REPORT_COLS)
