"""Daily energy readings per meter: validation, current-state merges, calendar
features, binning, usage profiles, meter clustering and anomaly detection scored
against known anomalous days.

Each public function takes (spark, root), ``root`` being a folder of Parquet
tables, and returns a DataFrame. Detectors are fitted per meter; a meter's points
are its current readings, one per calendar day, so a group never exceeds the
number of days covered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import SEASON_CODES, days_in_year, iso_week, iso_weekday, ordinal_date, season_code
from ..operators import anomaly, cluster, prepare
from ..operators.metrics import detection_counts
from ..streaming import latest
from ..session import read_table, work_dir
from ..sources.tables import latest_per_key, merge_latest, read_snapshot

KEY = ["meter_id", "year", "day_of_year"]
MEASURES = ["temperature", "humidity", "energy_usage"]
COLUMNS = ["meter_id", "year", "day_of_year", "reading_id", "season", "temperature", "humidity", "energy_usage", "loaded_at"]
LOF_K = 20
CONTAMINATION = 0.03
MISS_COST = 10.0
ALERT_COST = 1.0


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_days")


def distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per reading_id (re-deliveries are identical rows)."""
    return readings(spark, root).dropDuplicates(["reading_id"])


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    """The current reading per (meter, day): latest loaded_at, ties to larger reading_id."""
    return latest_per_key(readings(spark, root), KEY, ["loaded_at", "reading_id"])


def flags(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_flags").select(*KEY, F.col("anomaly_label").alias("label"))


# Slicing, codes and calendar -------------------------------------------------


def period_filter(df: DataFrame, start: tuple[int, int], end: tuple[int, int]) -> DataFrame:
    """Rows whose (year, day_of_year) lies between start and end inclusive, written as
    plain comparisons so that they reach the Parquet scan."""
    y, d = F.col("year"), F.col("day_of_year")
    after = (y > start[0]) | ((y == start[0]) & (d >= start[1]))
    before = (y < end[0]) | ((y == end[0]) & (d <= end[1]))
    return df.filter(after & before)


def meter_period_slice(spark: SparkSession, root: str, start: tuple[int, int] = (2021, 300), end: tuple[int, int] = (2022, 59)) -> DataFrame:
    return period_filter(readings(spark, root), start, end)


# Season name to code per reading, as DuckDB SQL over meter_days.
SEASON_CODES_SQL = """
SELECT DISTINCT reading_id,
       CASE lower(trim(season))
           WHEN 'summer' THEN 0 WHEN 'autumn' THEN 1 WHEN 'winter' THEN 2 WHEN 'spring' THEN 3
       END AS season_code
FROM meter_days
"""


def season_codes(spark: SparkSession, root: str) -> DataFrame:
    return distinct_readings(spark, root).select("reading_id", season_code("season").alias("season_code"))


def _calendar(spark: SparkSession, root: str) -> DataFrame:
    days = readings(spark, root).select("year", "day_of_year").distinct()
    return days.withColumn("day", ordinal_date("year", "day_of_year"))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    cal = _calendar(spark, root)
    return cal.select("year", "day_of_year", "day", iso_weekday("day").alias("iso_weekday"), iso_week("day").alias("iso_week"))


def cyclic_calendar_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Sine and cosine of day of year and weekday; each period is the number of
    distinct values observed (a fitted parameter, one small aggregate)."""
    cal = _calendar(spark, root).withColumn("w", iso_weekday("day")).cache()
    periods = cal.agg(F.countDistinct("day_of_year").alias("pd"), F.countDistinct("w").alias("pw")).first()
    day_sin, day_cos = prepare.cyclic_pair(F.col("day_of_year"), float(periods["pd"]))
    week_sin, week_cos = prepare.cyclic_pair(F.col("w"), float(periods["pw"]))
    return cal.select("year", "day_of_year", day_sin.alias("day_sin"), day_cos.alias("day_cos"), week_sin.alias("week_sin"), week_cos.alias("week_cos"))


# Labelled normal and anomalous days per meter, as DuckDB SQL over meter_flags.
ANOMALY_LABEL_SUMMARY_SQL = """
SELECT meter_id,
       COUNT(*) AS total,
       COUNT(*) FILTER (WHERE anomaly_label = 1) AS normal,
       COUNT(*) FILTER (WHERE anomaly_label = -1) AS anomalous,
       COUNT(*) FILTER (WHERE anomaly_label = -1) / COUNT(*) AS anomaly_ratio
FROM meter_flags
GROUP BY meter_id
"""


def anomaly_label_summary(spark: SparkSession, root: str) -> DataFrame:
    f = read_table(spark, root, "meter_flags")
    return f.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("anomaly_label") == 1).alias("normal"),
        F.count_if(F.col("anomaly_label") == -1).alias("anomalous"),
    ).withColumn("anomaly_ratio", F.col("anomalous") / F.col("total"))


# Validation and merges -------------------------------------------------------


def validate_readings(df: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted names of the rules a row fails (empty when clean)."""
    seasons = list(SEASON_CODES)
    missing = F.col("temperature").isNull() | F.col("humidity").isNull() | F.col("energy_usage").isNull()
    bad_day = ~F.col("day_of_year").between(F.lit(1), days_in_year("year"))
    bad_season = F.col("season").isNull() | ~F.lower(F.trim(F.col("season"))).isin(seasons)
    negative = F.coalesce(F.col("energy_usage") < 0, F.lit(False))
    checks = [("bad_day", bad_day), ("bad_season", bad_season), ("missing_measure", missing), ("negative_usage", negative)]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return df.withColumn("reasons", reasons)


def quarantine_readings(df: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write passing rows to a clean table and failing rows, with reasons, to a
    quarantine table; return both as read back."""
    checked = validate_readings(df).cache()
    checked.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
    checked.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    spark = df.sparkSession
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def meter_days_quarantine(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "meter-quarantine")
    _, bad = quarantine_readings(distinct_readings(spark, root), os.path.join(base, "clean"), os.path.join(base, "quarantine"))
    return bad.select("reading_id", "meter_id", "reasons")


def meter_days_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading per (meter, day) maintained by a file stream over meter_days:
    each micro-batch is merged into a snapshot table, progress is checkpointed, and
    the final snapshot is returned once all available files are processed."""
    base = work_dir(spark, "meter-stream")
    source = os.path.join(root, "meter_days.parquet")
    schema = spark.read.parquet(source).select(*COLUMNS).schema
    stream = latest.parquet_stream(spark, source, schema)
    query = latest.start_latest(stream.select(*COLUMNS), os.path.join(base, "table"), KEY, ["loaded_at", "reading_id"], os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return read_snapshot(spark, os.path.join(base, "table")).select(*COLUMNS)


def meter_days_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the readings into a persistent current table in two load batches, then
    merge the same input again; the latest load per (meter, day) wins each time."""
    target = os.path.join(work_dir(spark, "meter-current"), "table")
    raw = readings(spark, root).select(*COLUMNS)
    cut = raw.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    if cut is None:
        merge_latest(spark, target, raw, KEY, ["loaded_at", "reading_id"])
    else:
        merge_latest(spark, target, raw.filter(F.col("loaded_at") <= F.lit(cut)), KEY, ["loaded_at", "reading_id"])
        merge_latest(spark, target, raw.filter(F.col("loaded_at") > F.lit(cut)), KEY, ["loaded_at", "reading_id"])
    merge_latest(spark, target, raw, KEY, ["loaded_at", "reading_id"])
    return read_snapshot(spark, target).select(*COLUMNS)


# Binning ---------------------------------------------------------------------


def equal_width_bins(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    df = distinct_readings(spark, root).select("reading_id", "energy_usage").cache()
    lo, hi = df.agg(F.min("energy_usage"), F.max("energy_usage")).first()
    return df.select("reading_id", "energy_usage", prepare.equal_width_bin(F.col("energy_usage"), lo, hi, bins).alias("usage_bin"))


def equal_frequency_bins(spark: SparkSession, root: str) -> DataFrame:
    df = distinct_readings(spark, root).select("reading_id", "energy_usage").cache()
    edges = prepare.exact_quantiles(df, ["energy_usage"], [0.25, 0.5, 0.75])["energy_usage"]
    edges = [e for e in edges if e is not None]
    return df.select("reading_id", "energy_usage", prepare.bins_from_edges(F.col("energy_usage"), edges).alias("usage_bin"))


def approximate_usage_quartiles(spark: SparkSession, root: str, rank_error: float = 0.001) -> DataFrame:
    """Quartile edges by Spark's mergeable quantile summary; its relative rank error is
    1 / accuracy, set ten times tighter than the stated bound."""
    accuracy = int(10 / rank_error)
    df = distinct_readings(spark, root).select("energy_usage").filter(F.col("energy_usage").isNotNull())
    probs = [0.25, 0.5, 0.75]
    row = df.agg(F.percentile_approx("energy_usage", probs, accuracy).alias("q")).first()
    return spark.createDataFrame([(p, float(q)) for p, q in zip(probs, row["q"] or [])], "p double, edge double")


# Profiles and clustering of meters -------------------------------------------


def meter_usage_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One usage vector per meter over every calendar day of the table, in order.

    The day index is small (calendar days), so it is numbered in one window and
    broadcast; each meter gets a row for every day, and its vector is their usage in order."""
    days = readings(spark, root).select("year", "day_of_year").distinct()
    index = days.select("year", "day_of_year", (F.row_number().over(Window.orderBy("year", "day_of_year")) - 1).alias("_i")).cache()
    cur = current_readings(spark, root).select(*KEY, "energy_usage")
    pos = cur.join(F.broadcast(index), on=["year", "day_of_year"])
    every = pos.select("meter_id").distinct().crossJoin(F.broadcast(index.select("_i")))
    filled = every.join(pos.select("meter_id", "_i", "energy_usage"), on=["meter_id", "_i"], how="left")
    per = filled.groupBy("meter_id").agg(F.array_sort(F.collect_list(F.struct("_i", "energy_usage"))).alias("_u"), F.count("energy_usage").cast("int").alias("n_days"))
    return per.select("meter_id", F.col("_u.energy_usage").alias("usage"), "n_days")


def meter_profile_distances(spark: SparkSession, root: str) -> DataFrame:
    prof = meter_usage_profiles(spark, root)
    pairs = cluster.profile_pair_stats(prof, "meter_id", "usage")
    return pairs.select(F.col("a").alias("meter_a"), F.col("b").alias("meter_b"), "n_common", "euclidean", "corr_distance")


def _linkage(spark: SparkSession, root: str, metric: str) -> DataFrame:
    prof = meter_usage_profiles(spark, root)
    # Meters with equal profiles have distance 0, unless it is undefined for them.
    defined = (F.col("n_days") >= 3) & (F.array_min("usage") < F.array_max("usage"))
    first = F.when(defined, F.min("meter_id").over(Window.partitionBy("usage"))).otherwise(F.col("meter_id"))
    prof = prof.withColumn("first", first).cache()
    pairs = cluster.profile_pair_stats(prof.where("first = meter_id"), "meter_id", "usage").select("a", "b", F.col(metric).alias("d"))
    return cluster.complete_linkage_cut(spark, prof, "meter_id", pairs, [3, 4, 5, 6], same="first")


def meter_complete_linkage(spark: SparkSession, root: str) -> DataFrame:
    return _linkage(spark, root, "euclidean")


def meter_correlation_linkage(spark: SparkSession, root: str) -> DataFrame:
    return _linkage(spark, root, "corr_distance")


def _standard_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Usage profiles standardised per day across meters; missing days become 0 (the
    day mean after standardising)."""
    prof = meter_usage_profiles(spark, root).select("meter_id", F.posexplode("usage").alias("i", "u"))
    w = Window.partitionBy("i")
    z = prof.withColumn(
        "z", F.coalesce(F.try_divide(F.col("u") - F.avg("u").over(w), F.stddev_pop("u").over(w)), F.lit(0.0))
    )
    return z.groupBy("meter_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "z"))), lambda s: s["z"]).alias("profile"))


def meter_profile_kmeans(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    prof = _standard_profiles(spark, root).cache()
    model, pred = cluster.kmeans_fit(prof, "profile", k)
    centres = cluster.kmeans_centres(model)
    table = spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    return pred.select("meter_id", F.col("cluster").cast("int")).join(F.broadcast(table), on="cluster").select("meter_id", "cluster", "centre")


# Anomaly detection -----------------------------------------------------------


def detector_points(spark: SparkSession, root: str) -> DataFrame:
    """Current readings with all three measures, as per-meter points; ``day_key``
    orders days so that neighbour ties go to the earlier day."""
    cur = current_readings(spark, root)
    cond = F.lit(True)
    for c in MEASURES:
        cond = cond & F.col(c).isNotNull()
    return cur.filter(cond).select(
        *KEY,
        (F.col("year") * 1000 + F.col("day_of_year")).cast("long").alias("day_key"),
        F.array(*[F.col(c).cast("double") for c in MEASURES]).alias("x"),
    )


def _lof(spark: SparkSession, root: str, ks: list[int]) -> DataFrame:
    pts = detector_points(spark, root).cache()
    scores = anomaly.lof_scores(pts, "meter_id", "day_key", "x", ks)
    return scores.select("k", "meter_id", (F.col("day_key") / 1000).cast("int").alias("year"), (F.col("day_key") % 1000).cast("int").alias("day_of_year"), "lof")


def lof_scores(spark: SparkSession, root: str) -> DataFrame:
    return _lof(spark, root, [LOF_K]).drop("k")


def _lof_flags(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.quantile_cut(lof_scores(spark, root), ["meter_id"], "lof", CONTAMINATION)


def contamination_cut(spark: SparkSession, root: str) -> DataFrame:
    return _lof_flags(spark, root).select(*KEY, "lof", "pred")


def _outcome(label, pred):
    return (
        F.when((pred == -1) & (label == -1), "correct")
        .when((label == -1) & (pred != -1), "missed")
        .when((pred == -1) & (label != -1), "false_positive")
        .otherwise("true_negative")
    )


def detection_outcomes(spark: SparkSession, root: str) -> DataFrame:
    joined = _lof_flags(spark, root).join(flags(spark, root), on=KEY)
    return joined.select(*KEY, "label", "pred", _outcome(F.col("label"), F.col("pred")).alias("outcome"))


def lof_detection_report(spark: SparkSession, root: str) -> DataFrame:
    joined = _lof_flags(spark, root).join(flags(spark, root), on=KEY)
    return detection_counts(joined, "label", "pred").select("n_days", "correct", "missed", "false_pos", "recall", "precision", "f1")


def alert_cost_check(spark: SparkSession, root: str, miss_cost: float = MISS_COST, alert_cost: float = ALERT_COST) -> DataFrame:
    joined = _lof_flags(spark, root).join(flags(spark, root), on=KEY)
    per = joined.groupBy("meter_id").agg(
        F.count_if((F.col("pred") == -1) & (F.col("label") == -1)).alias("tp"),
        F.count_if((F.col("pred") != -1) & (F.col("label") == -1)).alias("fn"),
        F.count_if((F.col("pred") == -1) & (F.col("label") == 1)).alias("fp"),
    )
    with_cost = (F.lit(miss_cost) * F.col("fn") + F.lit(alert_cost) * (F.col("fp") + F.col("tp"))).alias("cost_with")
    without = (F.lit(miss_cost) * (F.col("fn") + F.col("tp"))).alias("cost_without")
    return per.select("meter_id", "tp", "fn", "fp", with_cost, without).withColumn("pays_off", F.col("cost_with") <= F.col("cost_without"))


def lof_sweep(spark: SparkSession, root: str, ks: tuple[int, ...] = (6, 8, 20), cs: tuple[float, ...] = (0.02, 0.03, 0.04, 0.07, 0.15)) -> DataFrame:
    """All settings from one neighbour search at the largest k; contamination only
    moves each meter's cut-off."""
    scores = _lof(spark, root, list(ks)).cache()
    cut = anomaly.quantile_cut_grid(scores, ["k", "meter_id"], "lof", list(cs))
    joined = cut.join(flags(spark, root), on=KEY)
    return detection_counts(joined, "label", "pred", ["k", "contamination"]).select(
        F.col("k").cast("int"), "contamination", "correct", "missed", "false_pos", "recall", "precision", "f1"
    )


def _forest_points(spark: SparkSession, root: str) -> DataFrame:
    pts = detector_points(spark, root)
    return pts.select("meter_id", "day_key", *[F.col("x")[i].alias(c) for i, c in enumerate(MEASURES)])


def _with_key(df: DataFrame) -> DataFrame:
    return df.withColumn("year", (F.col("day_key") / 1000).cast("int")).withColumn("day_of_year", (F.col("day_key") % 1000).cast("int"))


def isolation_forest_scores(spark: SparkSession, root: str, n_trees: int = 100) -> DataFrame:
    """Isolation-forest score of every meter-day, 100 trees per meter on hash-chosen
    subsamples of up to 256 days; pred flags scores above 0.5."""
    scores = anomaly.isolation_forest(_forest_points(spark, root), "meter_id", "day_key", MEASURES, n_trees=n_trees)
    out = _with_key(scores)
    return out.select(*KEY, "score", F.when(F.col("score") > 0.5, -1).otherwise(1).alias("pred"))


def isolation_forest_sweep(
    spark: SparkSession,
    root: str,
    cs: tuple[float, ...] = (0.03, 0.05, 0.07, 0.15),
    tree_counts: tuple[int, ...] = (100, 200, 350, 400),
) -> DataFrame:
    """Detection scores over contamination x tree count x bootstrap. Each forest is
    grown once at the largest size and scored on its prefixes."""
    pts = _forest_points(spark, root).cache()
    results = None
    for boot in (False, True):
        scores = anomaly.isolation_forest(pts, "meter_id", "day_key", MEASURES, bootstrap=boot, tree_counts=list(tree_counts))
        cut = anomaly.quantile_cut_grid(_with_key(scores), ["meter_id", "n_trees"], "score", list(cs))
        joined = cut.join(flags(spark, root), on=KEY)
        rep = detection_counts(joined, "label", "pred", ["n_trees", "contamination"]).withColumn("bootstrap", F.lit(boot))
        results = rep if results is None else results.unionByName(rep)
    return results.select("bootstrap", "n_trees", "contamination", "correct", "missed", "false_pos", "recall", "precision", "f1")


def _consensus_flags(spark: SparkSession, root: str, contamination: float = 0.15) -> DataFrame:
    forest = anomaly.isolation_forest(_forest_points(spark, root), "meter_id", "day_key", MEASURES, n_trees=100)
    f_flags = anomaly.quantile_cut(_with_key(forest), ["meter_id"], "score", contamination, out="forest_pred")
    l_flags = anomaly.quantile_cut(lof_scores(spark, root), ["meter_id"], "lof", contamination, out="lof_pred")
    both = f_flags.select(*KEY, "forest_pred").join(l_flags.select(*KEY, "lof_pred"), on=KEY)
    return both.withColumn("pred", F.when(F.col("forest_pred") + F.col("lof_pred") <= -2, -1).otherwise(1))


def detector_consensus(spark: SparkSession, root: str) -> DataFrame:
    """A meter-day is anomalous only when both detectors flag it (contamination 0.15
    each); one row of detection scores per detector and for their intersection."""
    joined = _consensus_flags(spark, root).join(flags(spark, root), on=KEY).cache()
    out = None
    for name, col in (("isolation_forest", "forest_pred"), ("local_outlier_factor", "lof_pred"), ("consensus", "pred")):
        rep = detection_counts(joined, "label", col).withColumn("detector", F.lit(name))
        out = rep if out is None else out.unionByName(rep)
    return out.select("detector", "n_days", "correct", "missed", "false_pos", "recall", "precision", "f1")


def meter_anomaly_detection_report(spark: SparkSession, root: str, contamination: float = 0.15) -> DataFrame:
    """Whole anomaly job: current readings, calendar and cyclic features, season codes,
    isolation forest on the encoded features and local outlier factor on the raw
    measures per meter, their intersection, scored against the known labels."""
    cur = current_readings(spark, root)
    cond = F.lit(True)
    for c in MEASURES:
        cond = cond & F.col(c).isNotNull()
    enc = cyclic_calendar_encoding(spark, root)
    feats = cur.filter(cond).join(enc, on=["year", "day_of_year"]).select(
        "meter_id",
        (F.col("year") * 1000 + F.col("day_of_year")).cast("long").alias("day_key"),
        *MEASURES,
        F.coalesce(season_code("season"), F.lit(-1)).cast("double").alias("season_code"),
        "day_sin", "day_cos", "week_sin", "week_cos",
    )
    names = [*MEASURES, "season_code", "day_sin", "day_cos", "week_sin", "week_cos"]
    forest = anomaly.isolation_forest(feats, "meter_id", "day_key", names, n_trees=100)
    f_flags = anomaly.quantile_cut(_with_key(forest), ["meter_id"], "score", contamination, out="forest_pred")
    l_flags = anomaly.quantile_cut(lof_scores(spark, root), ["meter_id"], "lof", contamination, out="lof_pred")
    both = f_flags.select(*KEY, "forest_pred").join(l_flags.select(*KEY, "lof_pred"), on=KEY)
    both = both.withColumn("pred", F.when(F.col("forest_pred") + F.col("lof_pred") <= -2, -1).otherwise(1))
    joined = both.join(flags(spark, root), on=KEY).cache()
    out = None
    for name, col in (("isolation_forest", "forest_pred"), ("local_outlier_factor", "lof_pred"), ("consensus", "pred")):
        rep = detection_counts(joined, "label", col).withColumn("detector", F.lit(name))
        out = rep if out is None else out.unionByName(rep)
    return out.select("detector", "n_days", "correct", "missed", "false_pos", "recall", "precision", "f1")
