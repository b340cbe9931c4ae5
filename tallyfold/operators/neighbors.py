"""Exact nearest-neighbour and radius joins by blocks.

Both sides are cut into hash blocks of bounded size (per group, when a group key
such as a meter limits which rows may pair). Every (query block, corpus block) pair
meets in one ``cogroup().applyInPandas`` call that computes distances with NumPy
and returns only the local k best (or the pairs within a radius), so the full pair
table is never materialised or shuffled. A window over the k x blocks candidates
per query row then picks the global k. Ties are broken by a sortable key column.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CHUNK_CELLS = 2_000_000


def _n_blocks(df: DataFrame, group: list[str], block_rows: int) -> int:
    if group:
        biggest = df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    else:
        biggest = df.count()
    return max(1, math.ceil(biggest / block_rows))


def _prepare(query: DataFrame, corpus: DataFrame, group: list[str], qid: str, qvec: str, cid: str, cvec: str, ckey: str | None, block_rows: int):
    nq = _n_blocks(query, group, block_rows)
    nc = _n_blocks(corpus, group, block_rows)
    q = query.select(*group, F.col(qid).alias("_q"), F.col(qvec).cast("array<double>").alias("_qv")).withColumn(
        "_qb", F.pmod(F.xxhash64("_q"), F.lit(nq).cast("long"))
    ).withColumn("_cb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(nc - 1).cast("long"))))
    c = corpus.select(
        *group,
        F.col(cid).alias("_c"),
        F.col(cvec).cast("array<double>").alias("_cv"),
        F.col(ckey or cid).alias("_k"),
    ).withColumn("_cb", F.pmod(F.xxhash64("_c"), F.lit(nc).cast("long"))).withColumn(
        "_qb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(nq - 1).cast("long")))
    )
    return q, c


def empty_frame(schema: T.StructType) -> pd.DataFrame:
    """A zero-row frame whose columns carry the schema's types (Arrow cannot convert
    untyped empty columns to strings)."""
    numeric = {T.IntegerType: "int32", T.LongType: "int64", T.DoubleType: "float64", T.FloatType: "float32"}
    cols = {}
    for f in schema.fields:
        dtype = next((v for k, v in numeric.items() if isinstance(f.dataType, k)), None)
        cols[f.name] = pd.Series([], dtype=dtype) if dtype else pd.Series([], dtype=object).astype(str)
    return pd.DataFrame(cols)


def _stack(series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype="float64") for v in series])


def knn_join(
    query: DataFrame,
    corpus: DataFrame,
    k: int,
    qid: str,
    qvec: str,
    cid: str,
    cvec: str,
    group: list[str] | None = None,
    exclude_self: bool = False,
    tie_key: str | None = None,
    block_rows: int = 20_000,
    out_query: str = "query_id",
    out_corpus: str = "neighbour_id",
) -> DataFrame:
    """(group..., query_id, rank, neighbour_id, distance): the k nearest corpus rows of
    every query row by Euclidean distance, ties to the smaller ``tie_key`` (default
    the corpus id). With ``exclude_self`` a row never lists its own id."""
    group = list(group or [])
    q, c = _prepare(query, corpus, group, qid, qvec, cid, cvec, tie_key, block_rows)
    keys = [*group, "_qb", "_cb"]
    qtype = query.schema[qid].dataType
    ctype = corpus.schema[cid].dataType
    ktype = corpus.schema[tie_key or cid].dataType
    gfields = [query.schema[g] for g in group]
    schema = T.StructType(
        [*gfields, T.StructField("_q", qtype), T.StructField("_c", ctype), T.StructField("_k", ktype), T.StructField("dist", T.DoubleType())]
    )

    def local_topk(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(cdf) == 0:
            return empty_frame(schema)
        Q = _stack(qdf["_qv"])
        C = _stack(cdf["_cv"])
        cid_arr = cdf["_c"].to_numpy()
        key_arr = cdf["_k"].to_numpy()
        qid_arr = qdf["_q"].to_numpy()
        cn = (C * C).sum(axis=1)
        rows = max(1, _CHUNK_CELLS // max(1, len(C)))
        out_q, out_c, out_k, out_d = [], [], [], []
        for s in range(0, len(Q), rows):
            Qs = Q[s : s + rows]
            approx = (Qs * Qs).sum(axis=1)[:, None] + cn[None, :] - 2.0 * Qs @ C.T
            if exclude_self:
                same = qid_arr[s : s + rows][:, None] == cid_arr[None, :]
                approx = np.where(same, np.inf, approx)
            kk = min(k, approx.shape[1])
            if kk == 0:
                continue
            kth = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
            tol = 1e-9 * np.maximum(1.0, np.abs(kth)) + 1e-12
            for i in range(len(Qs)):
                if not np.isfinite(kth[i]):
                    cand = np.nonzero(np.isfinite(approx[i]))[0]
                else:
                    cand = np.nonzero(approx[i] <= kth[i] + tol[i])[0]
                if len(cand) == 0:
                    continue
                d = np.sqrt(((C[cand] - Qs[i]) ** 2).sum(axis=1))
                order = np.lexsort((key_arr[cand], d))[:kk]
                sel = cand[order]
                out_q.extend([qid_arr[s + i]] * len(sel))
                out_c.extend(cid_arr[sel])
                out_k.extend(key_arr[sel])
                out_d.extend(d[order])
        if not out_q:
            return empty_frame(schema)
        res = pd.DataFrame({"_q": out_q, "_c": out_c, "_k": out_k, "dist": np.asarray(out_d, dtype="float64")})
        for g in group:
            res[g] = qdf[g].iloc[0]
        return res[[f.name for f in schema.fields]]

    cand = q.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInPandas(local_topk, schema)
    w = Window.partitionBy(*group, "_q").orderBy("dist", "_k")
    ranked = cand.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(*group, F.col("_q").alias(out_query), "rank", F.col("_c").alias(out_corpus), F.col("dist").alias("distance"))


def radius_pairs(
    points: DataFrame,
    eps: float,
    pid: str,
    vec: str,
    group: list[str] | None = None,
    block_rows: int = 20_000,
) -> DataFrame:
    """(group..., a, b, distance) for every unordered pair a < b within ``eps``
    (inclusive), computed block against block without a pair table."""
    group = list(group or [])
    q, c = _prepare(points, points, group, pid, vec, pid, vec, None, block_rows)
    keys = [*group, "_qb", "_cb"]
    ptype = points.schema[pid].dataType
    gfields = [points.schema[g] for g in group]
    schema = T.StructType([*gfields, T.StructField("a", ptype), T.StructField("b", ptype), T.StructField("distance", T.DoubleType())])
    eps2 = eps * eps

    def local_pairs(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(cdf) == 0:
            return empty_frame(schema)
        Q = _stack(qdf["_qv"])
        C = _stack(cdf["_cv"])
        qa = qdf["_q"].to_numpy()
        cb = cdf["_c"].to_numpy()
        cn = (C * C).sum(axis=1)
        rows = max(1, _CHUNK_CELLS // max(1, len(C)))
        out_a, out_b, out_d = [], [], []
        for s in range(0, len(Q), rows):
            Qs = Q[s : s + rows]
            approx = (Qs * Qs).sum(axis=1)[:, None] + cn[None, :] - 2.0 * Qs @ C.T
            ii, jj = np.nonzero(approx <= eps2 * (1 + 1e-9) + 1e-12)
            keep = qa[s + ii] < cb[jj]
            ii, jj = ii[keep], jj[keep]
            d = np.sqrt(((Qs[ii] - C[jj]) ** 2).sum(axis=1))
            ok = d <= eps
            out_a.extend(qa[s + ii[ok]])
            out_b.extend(cb[jj[ok]])
            out_d.extend(d[ok])
        if not out_a:
            return empty_frame(schema)
        res = pd.DataFrame({"a": out_a, "b": out_b, "distance": np.asarray(out_d, dtype="float64")})
        for g in group:
            res[g] = qdf[g].iloc[0]
        return res[[f.name for f in schema.fields]]

    return q.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInPandas(local_pairs, schema)
