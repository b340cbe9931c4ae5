"""Fault diagnosis on a small discrete network (fault, surge, trip, alerts, ticket)
for many evidence cases: evidence cleaning with quarantine, posterior marginals of
every variable given each case's hard and soft evidence, and the fault
distribution given fully observed other variables.

Each public function takes (spark, root), ``root`` being a folder of Parquet
tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import factor_graph as fg
from ..session import read_table, work_dir
from ..sources.tables import merge_latest, read_snapshot
from ..streaming import latest

TARGET = "fault"


def factors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "factor_tables").select("factor_id", "vars", "states", "phi")


def evidence(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_evidence").select("case_id", "var", "state", "weight")


def case_evidence_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned evidence; rejected rows are written with their reason to a fresh
    quarantine folder below the checkpoint root."""
    kept, rejected = fg.clean_evidence(evidence(spark, root), factors(spark, root))
    rejected.write.mode("overwrite").parquet(os.path.join(work_dir(spark, "evidence-quarantine"), "rejected"))
    return kept.select("case_id", "var", F.col("state").cast("int"), F.col("weight").cast("double"))


def evidence_posterior_marginals(spark: SparkSession, root: str) -> DataFrame:
    f = factors(spark, root)
    kept, _ = fg.clean_evidence(evidence(spark, root), f)
    return fg.posterior_marginals(spark, f, kept)


def conditional_scores(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """P(target | all other variables) for cases with exactly one weight-1 row for
    every other variable; the case's rows for the target are ignored."""
    f = factors(spark, root)
    others = [v for v, _ in fg.variable_list(f) if v != target]
    kept, _ = fg.clean_evidence(evidence(spark, root), f)
    rest = kept.filter(F.col("var") != target)
    per_case = rest.groupBy("case_id").agg(
        F.countDistinct("var").alias("n_vars"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min((F.col("weight") == 1.0).cast("int")).alias("all_hard"),
    )
    good = per_case.filter((F.col("n_vars") == len(others)) & (F.col("n_rows") == len(others)) & (F.col("all_hard") == 1)).select("case_id")
    hard = rest.join(good, on="case_id", how="left_semi")
    post = fg.posterior_marginals(spark, f, hard)
    return post.filter(F.col("var") == target).select("case_id", "state", "prob")


def start_evidence_stream(spark: SparkSession, root: str, base: str, available_now: bool = True):
    """Stream case_evidence into per-case marginals under ``base``.

    Each micro-batch's rows are stored under ``base``/evidence/batch=<id> (a replayed
    batch rewrites the same folder), the posteriors of the cases it touches are
    recomputed from all their stored rows, and merged into the table ``base``/marginals,
    where a later batch replaces a case's rows. Progress is checkpointed under
    ``base``/checkpoint, so a restart resumes after the last committed batch."""
    f = factors(spark, root).cache()
    source = os.path.join(root, "case_evidence.parquet")
    schema = spark.read.parquet(source).select("case_id", "var", "state", "weight").schema
    stream = latest.parquet_stream(spark, source, schema)
    store = os.path.join(base, "evidence")
    table = os.path.join(base, "marginals")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(os.path.join(store, f"batch={batch_id}"))
        touched = batch.select("case_id").distinct().cache()
        rows = spark.read.parquet(store).select("case_id", "var", "state", "weight").join(touched, on="case_id", how="left_semi")
        kept, _ = fg.clean_evidence(rows, f)
        post = fg.posterior_marginals(spark, f, kept)
        merge_latest(spark, table, post.withColumn("batch", F.lit(batch_id).cast("long")), ["case_id", "var", "state"], ["batch"])
        touched.unpersist()

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", os.path.join(base, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def evidence_stream_marginals(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "evidence-stream")
    start_evidence_stream(spark, root, base).awaitTermination()
    return read_snapshot(spark, os.path.join(base, "marginals")).select("case_id", "var", F.col("state").cast("int"), "prob")
