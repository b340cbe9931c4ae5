"""Clinical admissions: profiling, splits, preparation, selection, reduction and
classifiers predicting atrial fibrillation (``y_fibrillation``).

Each public function takes (spark, root), ``root`` being a folder of Parquet tables,
and returns a DataFrame. Every fitted statistic uses training records only where a
split is defined.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import naive_bayes as nb
from ..operators import density, density_sweep, prepare, trees
from ..operators.kernel import balanced_kernel_svm
from ..operators.metrics import accuracy_and_weighted_f1, fold_summary
from ..operators.pivot_neighbors import pruned_knn
from ..operators.sampling import fold_assign, holdout_split, oversample, test_mask, three_way_split, with_unit
from ..operators.stats import best_per_key, pairwise_correlations, threshold_candidates
from ..session import read_table, work_dir

log = logging.getLogger(__name__)

LABEL = "y_fibrillation"
TARGETS = ["y_fibrillation", "y_rupture", "y_relapse", "y_heart_failure", "lethal_outcome"]
FLAGS = ["sex"] + [f"b{i:02d}" for i in range(1, 21)]
GRADES = [f"c{i:02d}" for i in range(1, 7)]
COUNTS = [f"n{i:02d}" for i in range(1, 5)]
LABS = [f"x{i:02d}" for i in range(1, 7)]
MEASURES = COUNTS + LABS
ZERO_MISSING = {"x03": 0.0, "x04": 0.0}  # in these lab values 0 also means missing


def records(spark: SparkSession, root: str) -> DataFrame:
    """patient_records with each repeated record once."""
    return read_table(spark, root, "patient_records").dropDuplicates(["record_id"])


# Profiling -------------------------------------------------------------------


def _dictionary(spark: SparkSession, root: str) -> list:
    # The dictionary describes the columns: a few dozen rows, read to the driver.
    rows = read_table(spark, root, "field_dictionary").collect()
    return rows


def typed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records with every column typed by its dictionary entry and its role kept in
    the column metadata."""
    rec = records(spark, root)
    cols = []
    for r in _dictionary(spark, root):
        kind = "double" if r["type"] == "continuous" else ("long" if r["role"] == "id" else "int")
        meta = {"role": r["role"], "type": r["type"], "units": r["units"]}
        cols.append(F.col(r["name"]).cast(kind).alias(r["name"], metadata=meta))
    return rec.select(*cols)


def clinical_field_profile(spark: SparkSession, root: str) -> DataFrame:
    dictionary = _dictionary(spark, root)
    rec = typed_records(spark, root)
    aggs = []
    for i, r in enumerate(dictionary):
        c = F.col(r["name"])
        aggs += [
            F.count_if(c.isNull()).alias(f"nn{i}"),
            F.countDistinct(c).alias(f"nd{i}"),
            F.min(c.cast("double")).alias(f"lo{i}"),
            F.max(c.cast("double")).alias(f"hi{i}"),
            F.count_if(c.isNotNull() & ~c.isin(0, 1)).alias(f"nb{i}"),
        ]
    stats = rec.agg(*aggs).first()
    out = []
    for i, r in enumerate(dictionary):
        declared = r["missing_values"] == "Yes"
        nulls = int(stats[f"nn{i}"])
        violation = (not declared and nulls > 0) or (r["type"] == "binary" and int(stats[f"nb{i}"]) > 0)
        out.append((r["name"], i + 1, r["role"], r["type"], declared, nulls, int(stats[f"nd{i}"]), stats[f"lo{i}"], stats[f"hi{i}"], violation))
    schema = (
        "name string, position int, role string, type string, declared_missing boolean, null_count long, "
        "n_distinct long, min_value double, max_value double, violation boolean"
    )
    return spark.createDataFrame(out, schema)


def constant_feature_drop(spark: SparkSession, root: str) -> DataFrame:
    features = [r["name"] for r in _dictionary(spark, root) if r["role"] == "feature"]
    rec = records(spark, root)
    row = rec.agg(*[F.countDistinct(F.col(f)).alias(f) for f in features]).first()
    data = [(f, int(row[f]), int(row[f]) <= 1) for f in features]
    return spark.createDataFrame(data, "feature string, n_distinct long, dropped boolean")


def integer_matrix(df: DataFrame, features: list[str], label: str) -> tuple[DataFrame, DataFrame]:
    """(record_id, features array<int>, label) for complete rows, and the rejected rows.

    A cell is rejected when it is null or not an integer value."""
    def ok(c):
        v = F.col(c)
        return v.isNotNull() & (v.cast("double") == F.floor(v.cast("double")))

    good = F.lit(True)
    for c in [*features, label]:
        good = good & ok(c)
    flagged = df.withColumn("_ok", good)
    kept = flagged.filter("_ok").select(
        "record_id", F.array(*[F.col(f).cast("int") for f in features]).alias("features"), F.col(label).cast("int").alias("label")
    )
    rejected = flagged.filter(~F.col("_ok")).drop("_ok")
    return kept, rejected


def clinical_integer_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Complete records as integers. Rejected rows are written to the work folder, and
    their number and place are logged."""
    kept, rejected = integer_matrix(records(spark, root), FLAGS, LABEL)
    path = work_dir(spark, "clinical-rejected")
    rejected.write.parquet(path)
    log.warning("%d incomplete or non-integer records left out, kept in %s", spark.read.schema(rejected.schema).parquet(path).count(), path)
    return kept


# Class histogram per target, as DuckDB SQL over the patient_records table.
CLASS_BALANCE_SQL = """
WITH rec AS (SELECT DISTINCT ON (record_id) * FROM patient_records),
long AS (
    SELECT 'y_fibrillation' AS target, CAST(y_fibrillation AS INTEGER) AS label FROM rec
    UNION ALL SELECT 'y_rupture', CAST(y_rupture AS INTEGER) FROM rec
    UNION ALL SELECT 'y_relapse', CAST(y_relapse AS INTEGER) FROM rec
    UNION ALL SELECT 'y_heart_failure', CAST(y_heart_failure AS INTEGER) FROM rec
    UNION ALL SELECT 'lethal_outcome', CAST(lethal_outcome AS INTEGER) FROM rec
),
counts AS (
    SELECT target, label, COUNT(*) AS n FROM long WHERE label IS NOT NULL GROUP BY target, label
)
SELECT target, label, n,
       n / SUM(n) OVER (PARTITION BY target) AS share,
       ROW_NUMBER() OVER (PARTITION BY target ORDER BY n DESC, label ASC) = 1 AS is_majority
FROM counts
"""


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per target and label: count, share of labelled records, and the majority
    class (largest count, ties to the smallest label)."""
    rec = records(spark, root)
    stack = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("int").alias("label")) for t in TARGETS]))
    long = rec.select(stack.alias("s")).select("s.target", "s.label").filter(F.col("label").isNotNull())
    counts = long.groupBy("target", "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("target")
    w_rank = Window.partitionBy("target").orderBy(F.desc("n"), F.asc("label"))
    return counts.select(
        "target",
        "label",
        "n",
        (F.col("n") / F.sum("n").over(w)).alias("share"),
        (F.row_number().over(w_rank) == 1).alias("is_majority"),
    )


# Splits ----------------------------------------------------------------------


def clinical_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return holdout_split(records(spark, root).select("record_id"), "record_id", 0.3, 221)


def train_validation_test_split(spark: SparkSession, root: str) -> DataFrame:
    return three_way_split(records(spark, root).select("record_id"), "record_id", 0.3, 0.2, 221)


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    rec = records(spark, root).filter(F.col(LABEL).isNotNull()).select("record_id", F.col(LABEL).cast("int").alias("label"))
    return fold_assign(rec, "record_id", 10, label="label").select("record_id", "label", "fold")


def class_oversample(spark: SparkSession, root: str) -> DataFrame:
    rec = records(spark, root).filter(F.col(LABEL).isNotNull()).select("record_id", F.col(LABEL).cast("int").alias("label"))
    train = holdout_split(rec, "record_id").filter(F.col("part") == "train").drop("part")
    return oversample(train, "record_id", "label", 221).select("record_id", "copy", "label")


# Preparation -----------------------------------------------------------------


def _split_records(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    rec = records(spark, root).select("record_id", *cols)
    return test_mask(rec, "record_id")


def _impute(spark: SparkSession, root: str, how: str) -> DataFrame:
    df = prepare.missing_to_null(_split_records(spark, root, LABS), ZERO_MISSING).cache()
    fills = prepare.fit_fill(df.filter(~F.col("is_test")), LABS, how)
    return prepare.apply_fill(df, fills).select("record_id", *[F.col(c).cast("double") for c in LABS])


def clinical_impute_mean(spark: SparkSession, root: str) -> DataFrame:
    return _impute(spark, root, "mean")


def clinical_impute_median(spark: SparkSession, root: str) -> DataFrame:
    return _impute(spark, root, "median")


def standard_scaling(spark: SparkSession, root: str) -> DataFrame:
    df = _split_records(spark, root, MEASURES).cache()
    params = prepare.fit_standard(df.filter(~F.col("is_test")), MEASURES)
    return prepare.apply_standard(df, params).select("record_id", *[F.col(c).cast("double") for c in MEASURES])


def minmax_scaling(spark: SparkSession, root: str) -> DataFrame:
    df = _split_records(spark, root, MEASURES).cache()
    params = prepare.fit_minmax(df.filter(~F.col("is_test")), MEASURES)
    return prepare.apply_minmax(df, params).select("record_id", *[F.col(c).cast("double") for c in MEASURES])


# Correlation and selection ---------------------------------------------------


def target_correlation_select(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    features = ["age", *FLAGS, *GRADES, *COUNTS, *LABS]
    res = pairwise_correlations(records(spark, root), [(f, LABEL) for f in features])
    data = [(a, n, r, bool(r is not None and r >= threshold)) for a, _, n, r in res]
    return spark.createDataFrame(data, "feature string, n long, r double, selected boolean")


def feature_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    cols = [*MEASURES, LABEL]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    res = pairwise_correlations(records(spark, root), pairs)
    return spark.createDataFrame(res, "a string, b string, n long, r double")


def feature_information_gain(spark: SparkSession, root: str) -> DataFrame:
    features = [*FLAGS, *GRADES, *COUNTS]
    rec = records(spark, root).withColumn("_node", F.lit("all"))
    cands = threshold_candidates(rec, ["_node"], features, LABEL, 2)
    best = best_per_key(cands, ["feature"], F.col("gain")).select("feature", F.col("t").cast("int").alias("best_threshold"), "gain")
    # n and parent entropy per feature come from all usable rows, split or not.
    from ..operators.stats import _h2, long_features

    base = (
        long_features(rec, [], features, LABEL)
        .groupBy("feature", "idx")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).alias("_p"))
        .withColumn("parent_entropy", _h2((F.col("n") - F.col("_p")).cast("double"), F.col("_p").cast("double")))
    )
    return base.join(best, on="feature", how="left").select("feature", "n", "parent_entropy", "best_threshold", "gain")


def cfs_steps(rec: DataFrame, cands: list[str], label: str) -> list[tuple[int, str, float]]:
    """(step, feature, merit) of the greedy forward search for the feature subset that
    correlates with the label but little with itself: one aggregation for all
    correlations, then a search on the small feature-by-feature matrix."""
    pairs = [(f, label) for f in cands] + [(a, b) for i, a in enumerate(cands) for b in cands[i + 1 :]]
    size = {frozenset((a, b)): abs(r) if r is not None else 0.0 for a, b, _, r in pairwise_correlations(rec, pairs)}

    def merit(subset: list[str]) -> float:
        k = len(subset)
        own = [size[frozenset((a, b))] for i, a in enumerate(subset) for b in subset[i + 1 :]]
        return sum(size[frozenset((f, label))] for f in subset) / math.sqrt(k + 2 * sum(own))

    steps: list[tuple[int, str, float]] = []
    while len(steps) < len(cands):
        chosen = [f for _, f, _ in steps]
        best, _, feature = max((merit([*chosen, f]), -i, f) for i, f in enumerate(cands) if f not in chosen)
        if steps and best <= steps[-1][2]:
            break
        steps.append((len(steps) + 1, feature, best))
    return steps


def cfs_select(spark: SparkSession, root: str) -> DataFrame:
    """Correlation-based feature selection for the fibrillation target."""
    steps = cfs_steps(records(spark, root), [*COUNTS, *LABS, *GRADES], LABEL)
    return spark.createDataFrame(steps, "step int, feature string, merit double")


# Principal components --------------------------------------------------------


def _pca_matrix(spark: SparkSession, root: str) -> DataFrame:
    rec = prepare.missing_to_null(records(spark, root).select("record_id", *MEASURES), ZERO_MISSING)
    fills = prepare.fit_fill(rec, MEASURES, "mean")
    filled = prepare.apply_fill(rec, fills)
    params = prepare.fit_standard(filled, MEASURES)
    return prepare.apply_standard(filled, params)


def covariance_matrix(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, int]:
    """Sample covariance matrix of ``cols`` from one aggregation (d x d to the driver)."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    m = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        m[i, j] = m[j, i] = row[f"c{i}_{j}"] or 0.0
    return m, int(row["n"])


def principal_components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def clinical_pca(spark: SparkSession, root: str) -> DataFrame:
    cov, _ = covariance_matrix(_pca_matrix(spark, root), MEASURES)
    vals, vecs = principal_components(cov)
    total = float(vals.sum())
    cum = np.cumsum(vals) / total
    data = [(i + 1, float(vals[i]), float(vals[i] / total), float(cum[i]), [float(x) for x in vecs[:, i]]) for i in range(len(vals))]
    return spark.createDataFrame(data, "component int, eigenvalue double, share double, cumulative double, loadings array<double>")


def pca_variance_retained(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Variance before and after projecting on the first k components; the scores are
    computed on Spark and their sample variances aggregated."""
    mat = _pca_matrix(spark, root).cache()
    cov, _ = covariance_matrix(mat, MEASURES)
    vals, vecs = principal_components(cov)
    scores = [sum(F.col(c) * F.lit(float(vecs[i, j])) for i, c in enumerate(MEASURES)).alias(f"pc{j}") for j in range(k)]
    proj = mat.select(*scores)
    row = proj.agg(*[F.var_samp(f"pc{j}").alias(f"v{j}") for j in range(k)]).first()
    before = mat.agg(*[F.var_samp(c).alias(c) for c in MEASURES]).first()
    b = float(sum(before[c] or 0.0 for c in MEASURES))
    a = float(sum(row[f"v{j}"] for j in range(k)))
    return spark.createDataFrame([(k, b, a, a / b if b else None)], "k int, before double, after double, ratio double")


# Gaussian naive Bayes --------------------------------------------------------


def _complete_labs(spark: SparkSession, root: str) -> DataFrame:
    rec = records(spark, root)
    cond = F.col(LABEL).isNotNull()
    for c in LABS:
        cond = cond & F.col(c).isNotNull()
    return rec.filter(cond).select("record_id", *[F.col(c).cast("double") for c in LABS], F.col(LABEL).cast("int").alias("label"))


def gaussian_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    df = test_mask(_complete_labs(spark, root), "record_id").cache()
    model = nb.gaussian_fit(df.filter(~F.col("is_test")), LABS, "label")
    return nb.gaussian_predict(df.filter("is_test"), model, LABS).select("record_id", "label", "pred", "p1")


def clinical_cross_validation(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    df = fold_assign(_complete_labs(spark, root), "record_id", k, label="label").cache()
    per = []
    for f in range(k):
        model = nb.gaussian_fit(df.filter(F.col("fold") != f), LABS, "label")
        per.append(nb.gaussian_predict(df.filter(F.col("fold") == f), model, LABS))
    preds = per[0]
    for p in per[1:]:
        preds = preds.unionByName(p)
    scores = accuracy_and_weighted_f1(preds, "label", "pred", ["fold"]).orderBy("fold")
    return fold_summary(scores, "fold", ["accuracy", "weighted_f1"])


# Nearest neighbours ----------------------------------------------------------


def _knn_votes(train: DataFrame, test: DataFrame, cols: list[str], ks: list[int]) -> DataFrame:
    """(k, record_id, label, pred, votes) for each neighbour count, from one search at
    the largest k."""
    kmax = max(ks)
    tr = train.select("record_id", F.array(*cols).alias("v"), "label")
    te = test.select("record_id", F.array(*cols).alias("v"), "label")
    nn = pruned_knn(te, tr, kmax, "record_id", "v", "record_id", "v")
    nn = nn.join(tr.select(F.col("record_id").alias("neighbour_id"), F.col("label").alias("nlabel")), on="neighbour_id")
    kcol = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    per_k = nn.select(kcol, "*").filter(F.col("rank") <= F.col("k"))
    votes = per_k.groupBy("k", "query_id").agg(
        F.sum(F.when(F.col("nlabel") == 1, 1).otherwise(0)).cast("int").alias("votes"),
        F.count(F.lit(1)).alias("_m"),
    )
    counts = per_k.groupBy("k", "query_id", "nlabel").agg(F.count(F.lit(1)).alias("_c"))
    pred = counts.groupBy("k", "query_id").agg(F.min_by("nlabel", F.struct((-F.col("_c")).alias("a"), F.col("nlabel").alias("b"))).alias("pred"))
    out = votes.join(pred, on=["k", "query_id"]).withColumnRenamed("query_id", "record_id")
    return out.join(test.select("record_id", "label"), on="record_id")


def _scaled_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    df = test_mask(_complete_labs(spark, root), "record_id").cache()
    train = df.filter(~F.col("is_test"))
    params = prepare.fit_standard(train, LABS)
    scaled = prepare.apply_standard(df, params).cache()
    return scaled.filter(~F.col("is_test")), scaled.filter("is_test")


def knn_classify(spark: SparkSession, root: str) -> DataFrame:
    train, test = _scaled_split(spark, root)
    out = _knn_votes(train, test, LABS, [5])
    return out.select("record_id", "label", "pred", "votes")


def knn_neighbour_sweep(spark: SparkSession, root: str) -> DataFrame:
    train, test = _scaled_split(spark, root)
    out = _knn_votes(train, test, LABS, [1, 3, 5, 7, 9])
    return accuracy_and_weighted_f1(out, "label", "pred", ["k"]).select(F.col("k").cast("int"), "accuracy", "weighted_f1")


def clinical_preparation_comparison(spark: SparkSession, root: str) -> DataFrame:
    rec = records(spark, root).filter(F.col(LABEL).isNotNull()).select(
        "record_id", *[F.col(c).cast("double") for c in LABS], F.col(LABEL).cast("int").alias("label")
    )
    df = prepare.missing_to_null(test_mask(rec, "record_id"), ZERO_MISSING).cache()
    train = df.filter(~F.col("is_test"))
    results = None
    for how in ("mean", "median"):
        filled = prepare.apply_fill(df, prepare.fit_fill(train, LABS, how))
        ftrain = filled.filter(~F.col("is_test"))
        for scaling in ("standard", "minmax"):
            if scaling == "standard":
                scaled = prepare.apply_standard(filled, prepare.fit_standard(ftrain, LABS))
            else:
                scaled = prepare.apply_minmax(filled, prepare.fit_minmax(ftrain, LABS))
            scaled = scaled.cache()
            votes = _knn_votes(scaled.filter(~F.col("is_test")), scaled.filter("is_test"), LABS, [5])
            score = accuracy_and_weighted_f1(votes, "label", "pred").select(
                F.lit(how).alias("imputation"), F.lit(scaling).alias("scaling"), "accuracy", "weighted_f1"
            )
            results = score if results is None else results.unionByName(score)
    return results


# Trees -----------------------------------------------------------------------


def _flag_rows(spark: SparkSession, root: str) -> DataFrame:
    kept, _ = integer_matrix(records(spark, root), FLAGS, LABEL)
    return kept.select("record_id", *[F.col("features")[i].alias(f) for i, f in enumerate(FLAGS)], F.col("label").alias(LABEL))


def _node_table(spark: SparkSession, tree: trees.Tree, accuracy: float) -> DataFrame:
    data = [
        (nd.path, nd.depth, nd.feature, None if nd.threshold is None else int(nd.threshold), nd.n, nd.n_pos, nd.entropy, nd.gain, nd.prediction, accuracy)
        for nd in tree.rows()
    ]
    schema = "path string, depth int, feature string, threshold int, n long, n_pos long, entropy double, gain double, prediction int, train_accuracy double"
    return spark.createDataFrame(data, schema)


def clinical_tree(spark: SparkSession, root: str, depth: int = 2) -> trees.Tree:
    return trees.grow_tree(_flag_rows(spark, root), FLAGS, LABEL, max_depth=depth)


def clinical_tree_report(spark: SparkSession, root: str, depth: int = 2) -> DataFrame:
    """Depth-2 entropy tree on the binary flags; training rows are scored with the
    fitted tree to report its accuracy."""
    rows = _flag_rows(spark, root)
    tree = trees.grow_tree(rows, FLAGS, LABEL, max_depth=depth)
    scored = trees.predict(rows, tree)
    acc = scored.agg(F.avg((F.col("pred") == F.col(LABEL)).cast("double"))).first()[0]
    return _node_table(spark, tree, float(acc) if acc is not None else 0.0)


def tree_feature_select(spark: SparkSession, root: str) -> DataFrame:
    tree = clinical_tree(spark, root, 2)
    used: dict[str, list[int]] = {}
    for nd in tree.nodes.values():
        if nd.feature is not None:
            used.setdefault(nd.feature, []).append(nd.depth)
    data = [(f, min(ds), len(ds)) for f, ds in used.items()]
    return spark.createDataFrame(data, "feature string, first_depth int, n_splits int")


def tree_depth_sweep(spark: SparkSession, root: str, depths: tuple[int, ...] = (1, 2, 3, 4, 5, 6)) -> DataFrame:
    """One tree grown to the deepest limit; a depth-d tree is its truncation at d,
    because level-wise growth of a node does not depend on the limit."""
    rows = test_mask(_flag_rows(spark, root), "record_id").cache()
    train = rows.filter(~F.col("is_test"))
    tree = trees.grow_tree(train, FLAGS, LABEL, max_depth=max(depths))
    scored = rows
    for d in depths:
        scored = trees.predict(scored, tree, out=f"p{d}", max_depth=d)
    aggs = []
    for d in depths:
        hit = (F.col(f"p{d}") == F.col(LABEL)).cast("double")
        aggs += [F.avg(F.when(~F.col("is_test"), hit)).alias(f"tr{d}"), F.avg(F.when(F.col("is_test"), hit)).alias(f"te{d}")]
    acc = scored.agg(*aggs).first()
    data = [(d, len(trees.leaves(tree, d)), acc[f"tr{d}"], acc[f"te{d}"]) for d in depths]
    return spark.createDataFrame(data, "max_depth int, n_leaves int, train_accuracy double, test_accuracy double")


def gain_ratio_tree(spark: SparkSession, root: str) -> DataFrame:
    rec = records(spark, root)
    cond = F.col(LABEL).isNotNull()
    for c in GRADES:
        cond = cond & F.col(c).isNotNull()
    rows = rec.filter(cond).select(*[F.col(c).cast("int") for c in GRADES], F.col(LABEL).cast("int"))
    tree = trees.grow_tree(rows, GRADES, LABEL, max_depth=None, criterion="ratio")
    data = [
        (nd.path, nd.depth, nd.feature, None if nd.threshold is None else int(nd.threshold), nd.n, nd.n_pos, nd.ratio if nd.feature else None, nd.prediction)
        for nd in tree.rows()
    ]
    return spark.createDataFrame(data, "path string, depth int, feature string, threshold int, n long, n_pos long, ratio double, prediction int")


def adaboost_stumps(spark: SparkSession, root: str, rounds: int = 50) -> DataFrame:
    """Discrete boosting (SAMME, two classes) of Gini stumps on the binary flags.

    Rows with equal features and label always carry equal weights, so boosting runs
    on the table of distinct (features, label) patterns with their counts: exact, and
    bounded by the number of patterns rather than rows.
    """
    rows = test_mask(_flag_rows(spark, root), "record_id").cache()
    train = rows.filter(~F.col("is_test"))
    patterns = train.groupBy(*FLAGS, LABEL).agg(F.count(F.lit(1)).alias("_cnt")).cache()
    stumps: list[tuple[str, float, int, int, float]] = []
    log_w = F.lit(0.0)  # log of the unnormalised weight: sum of alpha over misses
    for _ in range(rounds):
        weighted = patterns.withColumn("_w", F.col("_cnt") * F.exp(log_w))
        total = weighted.agg(F.sum("_w")).first()[0]
        best = _best_stump(weighted, total)
        if best is None:
            break
        feature, t, left_pred, right_pred, err = best
        if err >= 0.5:
            break
        if err <= 0:
            stumps = [(feature, t, left_pred, right_pred, 1.0)]
            break
        alpha = math.log((1 - err) / err)
        stumps.append((feature, t, left_pred, right_pred, alpha))
        pred = F.when(F.col(feature).cast("double") <= F.lit(t), F.lit(left_pred)).otherwise(F.lit(right_pred))
        log_w = log_w + F.when(pred != F.col(LABEL), F.lit(alpha)).otherwise(F.lit(0.0))
    test = rows.filter("is_test")
    vote1 = F.lit(0.0)
    vote0 = F.lit(0.0)
    for feature, t, lp, rp, alpha in stumps:
        pred = F.when(F.col(feature).cast("double") <= F.lit(t), F.lit(lp)).otherwise(F.lit(rp))
        vote1 = vote1 + F.when(pred == 1, F.lit(alpha)).otherwise(0.0)
        vote0 = vote0 + F.when(pred == 0, F.lit(alpha)).otherwise(0.0)
    return test.select("record_id", F.col(LABEL).alias("label"), F.when(vote1 > vote0, 1).otherwise(0).cast("int").alias("pred"))


def _best_stump(weighted: DataFrame, total: float):
    """Lowest weighted Gini stump from one aggregation of weights per (feature, value)."""
    from ..operators.stats import long_features

    long = long_features(weighted, [], FLAGS, LABEL, weight=F.col("_w"))
    hist = long.groupBy("idx", "value").agg(
        F.sum("_w").alias("w"), F.sum(F.when(F.col("_y") == 1, F.col("_w")).otherwise(0.0)).alias("w1"), F.count(F.lit(1)).alias("c")
    ).toPandas()
    best = None
    for idx, g in hist.sort_values(["idx", "value"]).groupby("idx", sort=True):
        wl = np.cumsum(g["w"].to_numpy())
        w1l = np.cumsum(g["w1"].to_numpy())
        cl = np.cumsum(g["c"].to_numpy())
        wa, w1a, ca = wl[-1], w1l[-1], cl[-1]
        wr, w1r = wa - wl, w1a - w1l
        ok = (cl > 0) & (ca - cl > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            gl = 1 - (w1l / wl) ** 2 - ((wl - w1l) / wl) ** 2
            gr = np.where(wr > 0, 1 - (w1r / np.where(wr > 0, wr, 1)) ** 2 - ((wr - w1r) / np.where(wr > 0, wr, 1)) ** 2, 0.0)
        imp = np.round((wl * gl + wr * gr) / wa, 12)
        for j in np.nonzero(ok)[0]:
            key = (imp[j], int(idx), float(g["value"].iloc[j]))
            if best is None or key < best[0]:
                best = (key, wl[j], w1l[j], wr[j], w1r[j])
    if best is None:
        return None
    (_, idx, t), wl, w1l, wr, w1r = best
    left_pred = 1 if w1l > wl - w1l else 0
    right_pred = 1 if w1r > wr - w1r else 0
    miss = (wl - w1l if left_pred == 1 else w1l) + (wr - w1r if right_pred == 1 else w1r)
    return FLAGS[idx], t, left_pred, right_pred, float(miss / total)


# Library models ----------------------------------------------------------------


def _model_table(spark: SparkSession, root: str) -> DataFrame:
    """Labelled records with flags and lab values (zero sentinels as missing, filled
    with training medians), a ``features`` vector and the hashed ``is_test`` mask."""
    rec = records(spark, root).filter(F.col(LABEL).isNotNull()).select(
        "record_id", *[F.col(c).cast("double") for c in FLAGS + LABS], F.col(LABEL).cast("double").alias("label")
    )
    df = prepare.missing_to_null(test_mask(rec, "record_id"), ZERO_MISSING)
    cols = FLAGS + LABS
    fills = prepare.fit_fill(df.filter(~F.col("is_test")), cols, "median")
    filled = prepare.apply_fill(df, fills)
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep").transform(filled).cache()


def _scored(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("record_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("pred"))


def cart_classify(spark: SparkSession, root: str, max_depth: int = 5) -> DataFrame:
    """MLlib entropy decision tree on flags and lab values, fitted on the training
    part; (record_id, label, pred) for the test part."""
    df = _model_table(spark, root)
    tree = DecisionTreeClassifier(impurity="entropy", maxDepth=max_depth, seed=221)
    return _scored(tree.fit(df.filter(~F.col("is_test"))), df.filter("is_test"))


def random_forest_classify(spark: SparkSession, root: str, n_trees: int = 100) -> DataFrame:
    """100 bagged entropy trees, each split choosing among sqrt(p) random features;
    (record_id, label, pred) for the test part. Trees are grown by MLlib from
    distributed histograms, so no tree needs its rows on one machine."""
    df = _model_table(spark, root)
    forest = RandomForestClassifier(
        impurity="entropy", numTrees=n_trees, featureSubsetStrategy="sqrt", bootstrap=True, maxDepth=10, seed=221
    )
    return _scored(forest.fit(df.filter(~F.col("is_test"))), df.filter("is_test"))


def kmeans_sweep(spark: SparkSession, root: str, ks: tuple[int, ...] = (2, 3, 4, 5, 6)) -> DataFrame:
    """(k, cluster, size, cost): MLlib k-means on standardised measures for each k,
    with cluster sizes and the within-cluster sum of squared distances."""
    data = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(_pca_matrix(spark, root)).select("features").cache()
    out = None
    for k in ks:
        model = KMeans(k=k, seed=221, maxIter=50).fit(data)
        cost = float(model.summary.trainingCost)
        sizes = model.transform(data).groupBy(F.col("prediction").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
        part = sizes.select(F.lit(k).alias("k"), F.col("cluster").cast("int"), "size", F.lit(cost).alias("cost"))
        out = part if out is None else out.unionByName(part)
    return out


# Density clustering --------------------------------------------------------------


def dbscan_points(spark: SparkSession, root: str) -> DataFrame:
    """(record_id, vec): records with both x01 and x02, each standardised by its
    mean and population deviation over these records."""
    rec = records(spark, root).filter(F.col("x01").isNotNull() & F.col("x02").isNotNull()).select(
        "record_id", F.col("x01").cast("double"), F.col("x02").cast("double")
    )
    params = prepare.fit_standard(rec, ["x01", "x02"])
    scaled = prepare.apply_standard(rec, params)
    return scaled.select("record_id", F.array("x01", "x02").alias("vec")).cache()


def dbscan_clusters(spark: SparkSession, root: str, eps: float = 0.6, min_points: int = 49) -> DataFrame:
    return density.dbscan(dbscan_points(spark, root), "record_id", "vec", eps, min_points)


def dbscan_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Density settings that find three clusters with under five noise records, or with
    over 25 records per unit of area. ``eps`` runs from 0.1 to 1.9, ``min_points`` from 3
    to 49."""
    points = dbscan_points(spark, root).select(F.col("record_id").alias("id"), F.col("vec")[0].alias("x"), F.col("vec")[1].alias("y"))
    found = density_sweep.sweep(points, [i / 10 for i in range(1, 20)], 3, 49)
    found = found.withColumn("density", F.col("min_points") / (F.pi() * F.col("eps") * F.col("eps")))
    return found.where("n_clusters = 3 and (n_noise < 5 or density > 25)").select("eps", "min_points", "n_clusters", "n_noise", "density")


# Forward selection -----------------------------------------------------------------


def forward_select_naive_bayes(spark: SparkSession, root: str, max_rounds: int | None = None) -> DataFrame:
    """Greedy forward selection for Gaussian naive Bayes on flags and lab values.

    Records are split 56/14/30 (train/validation/test). Class means and variances
    of every feature are fitted once on the training part; a naive Bayes score is a
    sum of per-feature terms, so each feature's term is a column and every round
    scores all candidates in one aggregation over the validation rows. A round adds
    the candidate with the best validation accuracy (ties to the earlier feature)
    and the search stops when no candidate improves it. One row per round with the
    validation and test accuracy of the chosen set."""
    df = _model_table(spark, root).drop("features")
    parts = three_way_split(df, "record_id", 0.3, 0.2, 221).cache()
    feats = FLAGS + LABS
    model = nb.gaussian_fit(parts.filter(F.col("part") == "train"), feats, "label")
    labels = [m["label"] for m in model]

    def term(m: dict, i: int, f: str):
        x, mu, v = F.col(f), F.lit(m["mean"][i]), m["var"][i]
        return F.lit(-0.5 * math.log(2 * math.pi * v)) - (x - mu) * (x - mu) / F.lit(2 * v)

    cols = {f"_t{c}_{i}": term(m, i, f) for c, m in enumerate(model) for i, f in enumerate(feats)}
    scored = parts.filter(F.col("part") != "train").select("part", "label", *[e.alias(n) for n, e in cols.items()]).cache()

    def accuracy(chosen: list[int], part: str, candidates: list[int]) -> list[float]:
        exprs = []
        for cand in candidates:
            idx = chosen + [cand]
            scores = [sum((F.col(f"_t{c}_{i}") for i in idx), F.lit(m["log_prior"])) for c, m in enumerate(model)]
            best = F.greatest(*scores) if len(scores) > 1 else scores[0]
            pred = None
            for lab, s in zip(labels, scores):
                pred = F.when(s == best, F.lit(lab)) if pred is None else pred.when(s == best, F.lit(lab))
            exprs.append(F.avg((pred == F.col("label")).cast("double")).alias(f"a{cand}"))
        row = scored.filter(F.col("part") == part).agg(*exprs).first()
        return [float(row[f"a{c}"] or 0.0) for c in candidates]

    chosen: list[int] = []
    current = -1.0
    rows = []
    for rnd in range(1, (max_rounds or len(feats)) + 1):
        remaining = [i for i in range(len(feats)) if i not in chosen]
        if not remaining:
            break
        accs = accuracy(chosen, "validation", remaining)
        best_i = max(range(len(remaining)), key=lambda j: (accs[j], -remaining[j]))
        if accs[best_i] <= current:
            break
        chosen.append(remaining[best_i])
        current = accs[best_i]
        test_acc = accuracy(chosen[:-1], "test", [chosen[-1]])[0]
        rows.append((rnd, feats[chosen[-1]], len(chosen), current, test_acc))
    return spark.createDataFrame(rows, "round int, added string, n_features int, validation_accuracy double, test_accuracy double")


# Landmark multidimensional scaling -------------------------------------------------


def landmark_mds(spark: SparkSession, root: str, dims: int = 3, n_landmarks: int = 200) -> DataFrame:
    """Three-dimensional metric scaling of standardised measures through landmarks.

    The ``n_landmarks`` records with the smallest seeded hash are the landmarks (a
    fixed-size set, so the L x L matrix decomposed on the driver does not grow with
    the data). Classical scaling of their squared distances gives the frame; every
    record is then placed by distance-based triangulation,
    x = -1/2 L# (d^2 - mean landmark d^2), in vectorised tasks that carry only the
    landmark coordinates. Rows: (record_id, c1..c3, retained) where
    retained is the share of the landmark spectrum (positive eigenvalues) kept."""
    mat = _pca_matrix(spark, root).select("record_id", F.array(*MEASURES).alias("v")).cache()
    marks = with_unit(mat, "record_id").orderBy("_u", "record_id").limit(n_landmarks).select("v").collect()
    X = np.array([r["v"] for r in marks], dtype="float64")
    L = len(X)
    sq = ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1)
    J = np.eye(L) - np.ones((L, L)) / L
    B = -0.5 * J @ sq @ J
    vals, vecs = np.linalg.eigh(B)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    k = min(dims, int((vals > 1e-12).sum()))
    pos = vals[vals > 1e-12].sum()
    retained = float(vals[:k].sum() / pos) if pos > 0 else None
    pinv = vecs[:, :k] / np.sqrt(vals[:k])  # L x k: columns v_i / sqrt(lambda_i)
    mean_sq = sq.mean(axis=0)
    proj = -0.5 * pinv  # L x k

    def place(batches):
        for pdf in batches:
            V = np.stack(pdf["v"].to_numpy()).astype("float64") if len(pdf) else np.zeros((0, X.shape[1]))
            d2 = (V * V).sum(1)[:, None] - 2 * V @ X.T + (X * X).sum(1)[None, :]
            C = (d2 - mean_sq[None, :]) @ proj
            out = {"record_id": pdf["record_id"].to_numpy()}
            for c in range(dims):
                out[f"c{c + 1}"] = C[:, c] if c < k else np.full(len(pdf), np.nan)
            yield pd.DataFrame(out)

    schema = "record_id long, " + ", ".join(f"c{c + 1} double" for c in range(dims))
    placed = mat.mapInPandas(place, schema)
    return placed.select("record_id", *[F.nanvl(F.col(f"c{c + 1}"), F.lit(None).cast("double")).alias(f"c{c + 1}") for c in range(dims)], F.lit(retained).alias("retained"))


# Kernel support-vector classifier ----------------------------------------------------


def kernel_svm_classify(spark: SparkSession, root: str) -> DataFrame:
    """Radial-kernel SVM on standardised lab values, with equal weight for both labels and
    a kernel width chosen on held-out training records; (record_id, label, pred) for the
    test part."""
    df = _model_table(spark, root).drop("features")
    scaled = prepare.apply_standard(df, prepare.fit_standard(df.filter(~F.col("is_test")), LABS)).fillna(0.0, subset=LABS)
    found = balanced_kernel_svm(scaled, "record_id", LABS)
    return found.select("record_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("pred"))
