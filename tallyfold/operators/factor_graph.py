"""Exact inference on a small discrete factor graph for very many evidence cases.

The graph (a few variables, a few states each) is expanded once into its joint
assignment table with the product of factor potentials per assignment. Cases are
then reduced to their distinct evidence patterns (a case holds at most one row per
(variable, state) after cleaning), posteriors are computed per pattern with joins
and aggregates, and joined back to the cases. Work therefore grows with the number
of cases only through two linear passes, however many cases share a pattern, and
no case's rows are collected beyond its cleaned evidence.

Factors are rows (factor_id, vars array<string>, states array<int>, phi
array<double>) with phi indexed row-major, the last variable fastest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ASSIGNMENTS = 5_000_000  # joint tables beyond this need message passing, not enumeration


def variables(factors: DataFrame) -> DataFrame:
    """(var, n_states) of every variable named by a factor."""
    pairs = factors.select(F.explode(F.arrays_zip("vars", "states")).alias("z"))
    return pairs.groupBy(F.col("z.vars").alias("var")).agg(F.max("z.states").alias("n_states"))


def variable_list(factors: DataFrame) -> list[tuple[str, int]]:
    """Sorted (var, n_states): model metadata, one entry per variable."""
    return sorted((r["var"], int(r["n_states"])) for r in variables(factors).collect())


def assignments(spark: SparkSession, factors: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """(assignments long: assign_id, var, state), (prior: assign_id, potential) and
    the number of assignments. The product of state counts is checked before the
    joint table is built or broadcast."""
    vs = variable_list(factors)
    n = math.prod(k for _, k in vs) if vs else 0
    if n > MAX_ASSIGNMENTS:
        raise ValueError(f"joint table of {n} assignments is too large to enumerate")
    strides, acc = [], 1
    for _, k in reversed(vs):
        strides.append(acc)
        acc *= k
    strides.reverse()
    meta = F.array(*[F.struct(F.lit(v).alias("var"), F.lit(k).alias("n_states"), F.lit(s).cast("long").alias("stride")) for (v, k), s in zip(vs, strides)])
    ids = spark.range(n).withColumnRenamed("id", "assign_id").select("assign_id", F.explode(meta).alias("m"))
    long = ids.select(
        "assign_id", F.col("m.var").alias("var"), ((F.col("assign_id") / F.col("m.stride")).cast("long") % F.col("m.n_states")).cast("int").alias("state")
    )
    # Index of each factor's entry: sum of state x (product of later state counts).
    slots = factors.select(
        "factor_id",
        "phi",
        F.posexplode(F.arrays_zip("vars", "states")).alias("pos", "z"),
        F.size("states").alias("_n"),
        "states",
    ).select(
        "factor_id",
        "phi",
        F.col("z.vars").alias("var"),
        F.aggregate(F.slice("states", F.col("pos") + 2, F.greatest(F.col("_n") - F.col("pos") - 1, F.lit(0))), F.lit(1).cast("long"), lambda a, x: a * x).alias("fstride"),
    )
    entries = long.join(F.broadcast(slots), on="var").groupBy("assign_id", "factor_id").agg(
        F.sum(F.col("state") * F.col("fstride")).alias("idx"), F.first("phi").alias("phi")
    )
    prior = entries.groupBy("assign_id").agg(F.product(F.element_at("phi", (F.col("idx") + 1).cast("int"))).alias("potential"))
    return long, prior, n


def clean_evidence(evidence: DataFrame, factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected). Variable names trimmed and lower-cased; rows naming no
    variable or a state outside 0..n-1 are rejected with a reason; exact repeats
    count once and the weights of one (case, var, state) are summed."""
    vs = variables(factors)
    rows = evidence.select("case_id", F.lower(F.trim("var")).alias("var"), "state", "weight").distinct()
    checked = rows.join(F.broadcast(vs), on="var", how="left").withColumn(
        "reason",
        F.when(F.col("n_states").isNull(), F.lit("unknown_variable")).when(
            (F.col("state") < 0) | (F.col("state") >= F.col("n_states")) | F.col("state").isNull(), F.lit("state_out_of_range")
        ),
    )
    rejected = checked.filter(F.col("reason").isNotNull()).select("case_id", "var", "state", "weight", "reason")
    kept = (
        checked.filter(F.col("reason").isNull())
        .groupBy("case_id", "var", "state")
        .agg(F.sum("weight").alias("weight"))
    )
    return kept, rejected


def posterior_marginals(spark: SparkSession, factors: DataFrame, evidence: DataFrame) -> DataFrame:
    """(case_id, var, state, prob) for every case of the cleaned ``evidence`` and
    every state of every variable; prob is null for a case whose evidence has zero
    total mass. Observed variables weight their states by the summed evidence
    weights (0 for states without a row)."""
    long, prior, _ = assignments(spark, factors)
    long, prior = long.cache(), prior.cache()
    patterns = evidence.groupBy("case_id").agg(F.array_sort(F.collect_list(F.struct("var", "state", "weight"))).alias("ev"))
    patterns = patterns.withColumn("pid", F.to_json("ev")).cache()
    distinct = patterns.select("pid", "ev").dropDuplicates(["pid"])
    ev = distinct.select("pid", F.explode("ev").alias("e")).select("pid", "e.var", "e.state", "e.weight")
    n_obs = ev.groupBy("pid").agg(F.countDistinct("var").alias("n_obs"))
    matched = ev.join(long, on=["var", "state"]).groupBy("pid", "assign_id").agg(
        F.count(F.lit(1)).alias("hits"), F.product("weight").alias("w")
    )
    mass = matched.join(n_obs, on="pid").filter(F.col("hits") == F.col("n_obs")).join(F.broadcast(prior), on="assign_id").select(
        "pid", "assign_id", (F.col("w") * F.col("potential")).alias("m")
    )
    by_state = mass.join(long, on="assign_id").groupBy("pid", "var", "state").agg(F.sum("m").alias("m"))
    total = mass.groupBy("pid").agg(F.sum("m").alias("total"))
    states = F.array(*[F.struct(F.lit(v).alias("var"), F.lit(i).alias("state")) for v, k in variable_list(factors) for i in range(k)])
    grid = distinct.select("pid", F.explode(states).alias("g")).select("pid", "g.var", "g.state")
    probs = grid.join(by_state, on=["pid", "var", "state"], how="left").join(total, on="pid", how="left").select(
        "pid",
        "var",
        "state",
        F.when(F.col("total") > 0, F.coalesce(F.col("m"), F.lit(0.0)) / F.col("total")).alias("prob"),
    )
    return patterns.select("case_id", "pid").join(probs, on="pid").select("case_id", "var", F.col("state").cast("int"), "prob")
