"""Linear regression from sufficient statistics.

One Spark pass computes, per group (fold, part), the moments n, sum x, sum y,
sum x x^T, sum x y and sum y^2: each partition builds partial moments with NumPy
and Spark sums them by (group, entry). Training moments of a cross-validation fold
are the total minus the fold. Least squares, ridge and lasso paths then need only
p x p arithmetic on the driver, and held-out errors come from the held-out
moments, so no model is ever fitted by another pass over the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Moments:
    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.sxx + o.sxx, self.sxy + o.sxy, self.syy + o.syy)

    def __sub__(self, o: "Moments") -> "Moments":
        return Moments(self.n - o.n, self.sx - o.sx, self.sy - o.sy, self.sxx - o.sxx, self.sxy - o.sxy, self.syy - o.syy)

    @staticmethod
    def zeros(p: int) -> "Moments":
        return Moments(0.0, np.zeros(p), 0.0, np.zeros((p, p)), np.zeros(p), 0.0)


def grouped_moments(df: DataFrame, group: str, features: list[str], target: str, shift: dict[str, float] | None = None) -> dict:
    """Moments of (features, target) per value of ``group``, about ``shift`` (a fixed
    offset per column that keeps sums of squares well conditioned)."""
    p = len(features)
    shift = shift or {}
    cols = [(F.col(f).cast("double") - F.lit(shift.get(f, 0.0))).alias(f"_x{i}") for i, f in enumerate(features)]
    ycol = (F.col(target).cast("double") - F.lit(shift.get(target, 0.0))).alias("_y")
    data = df.select(F.col(group).cast("string").alias("_g"), *cols, ycol)
    width = 1 + p + 1 + p * p + p + 1
    schema = T.StructType([T.StructField("_g", T.StringType()), T.StructField("m", T.ArrayType(T.DoubleType()))])

    def partial(batches):
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            for g, part in pdf.groupby("_g", sort=False):
                X = part[[f"_x{i}" for i in range(p)]].to_numpy(dtype="float64")
                y = part["_y"].to_numpy(dtype="float64")
                v = np.concatenate([[len(y)], X.sum(axis=0), [y.sum()], (X.T @ X).ravel(), X.T @ y, [y @ y]])
                acc[g] = acc[g] + v if g in acc else v
        if acc:
            yield pd.DataFrame({"_g": list(acc), "m": [v.tolist() for v in acc.values()]})

    partials = data.mapInPandas(partial, schema)
    summed = partials.select("_g", F.posexplode("m").alias("i", "v")).groupBy("_g", "i").agg(F.sum("v").alias("v"))
    out = {}
    rows = summed.collect()  # groups x (p^2 + 2p + 3) numbers: the model-sized statistics
    vec: dict[str, np.ndarray] = {}
    for r in rows:
        vec.setdefault(r["_g"], np.zeros(width))[r["i"]] = r["v"]
    for g, v in vec.items():
        o = 0
        n = float(v[o]); o += 1
        sx = v[o : o + p]; o += p
        sy = float(v[o]); o += 1
        sxx = v[o : o + p * p].reshape(p, p); o += p * p
        sxy = v[o : o + p]; o += p
        syy = float(v[o])
        out[g] = Moments(n, sx, sy, sxx, sxy, syy)
    return out


def centred(m: Moments):
    """Means and centred second moments divided by n: (mx, my, Cxx, cxy, cyy)."""
    mx = m.sx / m.n
    my = m.sy / m.n
    cxx = m.sxx / m.n - np.outer(mx, mx)
    cxy = m.sxy / m.n - mx * my
    cyy = m.syy / m.n - my * my
    return mx, my, cxx, cxy, cyy


def ols_fit(m: Moments, rcond: float = 1e-11) -> tuple[float, np.ndarray]:
    """Least squares with an intercept, solved on standardised columns so that their
    scales do not matter; collinear predictors get the minimum-norm solution there,
    whose fitted values are the unique least-squares fit."""
    st = standardise(m)
    if not st.keep.any():
        return float(st.my), np.zeros(len(st.keep))
    vals, vecs = np.linalg.eigh(st.c)
    keep = vals > rcond * vals.max()
    return st.raw((vecs[:, keep] / vals[keep]) @ (vecs[:, keep].T @ st.b))


def sse(m: Moments, intercept: float, beta: np.ndarray) -> float:
    """Sum of squared residuals of y - (intercept + x beta) over the rows of ``m``."""
    # sum (y - a - x b)^2 = syy - 2 a sy - 2 b.sxy + n a^2 + 2 a b.sx + b' sxx b
    a = intercept
    return float(m.syy - 2 * a * m.sy - 2 * beta @ m.sxy + m.n * a * a + 2 * a * beta @ m.sx + beta @ m.sxx @ beta)


@dataclass
class Standardised:
    """Fit-set standardisation: z = (x - mean) / sd over kept (non-constant) columns."""

    keep: np.ndarray
    mean: np.ndarray
    sd: np.ndarray
    my: float
    c: np.ndarray  # correlation-scale Gram of kept columns (z'z / n)
    b: np.ndarray  # z'(y - my) / n
    cyy: float

    def raw(self, coef_std: np.ndarray) -> tuple[float, np.ndarray]:
        """Intercept and raw-scale coefficients (zero for dropped columns)."""
        beta = np.zeros(len(self.keep))
        beta[self.keep] = coef_std / self.sd[self.keep]
        return float(self.my - self.mean @ beta), beta


def standardise(m: Moments) -> Standardised:
    mx, my, cxx, cxy, cyy = centred(m)
    var = np.clip(np.diag(cxx), 0.0, None)
    sd = np.sqrt(var)
    keep = sd > 1e-7 * np.abs(mx) + 1e-12
    s = sd[keep]
    c = cxx[np.ix_(keep, keep)] / np.outer(s, s)
    b = cxy[keep] / s
    return Standardised(keep, mx, sd, my, c, b, cyy)


def ridge_path(st: Standardised, lambdas: list[float]) -> list[np.ndarray]:
    """Minimisers of RSS/(2n) + (lambda/2) |b|^2 on standardised predictors."""
    vals, vecs = np.linalg.eigh(st.c)
    proj = vecs.T @ st.b
    return [vecs @ (proj / (vals + lam)) for lam in lambdas]


def lasso_objective(st: Standardised, beta: np.ndarray, lam: float) -> float:
    return 0.5 * (st.cyy - 2 * st.b @ beta + beta @ st.c @ beta) + lam * np.abs(beta).sum()


def duality_gap(st: Standardised, beta: np.ndarray, lam: float) -> float:
    """How far the objective at ``beta`` can lie above its minimum: the distance to the
    best dual point along the residual."""
    grad = st.b - st.c @ beta
    rss = max(st.cyy - 2 * st.b @ beta + beta @ st.c @ beta, 0.0)
    if rss == 0:
        return lam * float(np.abs(beta).sum())
    along = st.cyy - st.b @ beta
    bound = lam / max(np.abs(grad).max(initial=0.0), 1e-300)
    scale = float(np.clip(along / rss, -bound, bound))
    return lasso_objective(st, beta, lam) - (scale * along - 0.5 * scale * scale * rss)


def _lasso(st: Standardised, beta: np.ndarray, lam: float) -> np.ndarray:
    """The lasso minimiser by an active set with known signs, starting from ``beta``.

    For given signs the objective is quadratic. Each step moves towards its minimum over
    the active predictors and stops where the objective is least among the points at which
    a coefficient becomes zero; that coefficient leaves. Once the active ones are settled,
    the predictor that gains most enters."""
    c, b = st.c, st.b
    sign = np.sign(beta)
    # With nearly collinear predictors rounding can hide a gain: active ones that gain
    # nothing more count as settled, and a predictor that enters in vain waits.
    settled, waits = False, np.zeros(len(b), dtype=bool)
    for _ in range(100 * (len(b) + 1)):
        grad = b - c @ beta
        on = np.flatnonzero(sign)
        enters = None
        if settled or np.all(np.abs(grad[on] - lam * sign[on]) <= 1e-10 * lam):
            gain = np.where((sign == 0) & ~waits, np.abs(grad), 0.0)
            enters = int(gain.argmax())
            if gain[enters] <= lam * (1 + 1e-9):
                break
            sign[enters] = np.sign(grad[enters])
            on = np.flatnonzero(sign)
        vals, vecs = np.linalg.eigh(c[np.ix_(on, on)])
        pull = vecs.T @ (grad[on] - lam * sign[on])
        flat = vals <= 1e-12 * vals[-1]
        # Along flat directions of collinear predictors only the penalty changes: go on
        # until a coefficient is zero.
        endless = np.abs(pull[flat]).max(initial=0.0) > 1e-9 * lam
        step = vecs[:, flat] @ pull[flat] if endless else vecs[:, ~flat] @ (pull[~flat] / vals[~flat])
        old = beta[on]
        with np.errstate(divide="ignore", invalid="ignore"):
            zero_at = np.where(step * sign[on] < 0, -old / step, np.inf)
        stops = np.unique(zero_at[(zero_at > 0) & ((zero_at < 1) | endless) & np.isfinite(zero_at)])
        stops = stops[:1] if endless else np.append(stops, 1.0)
        best, least = beta, lasso_objective(st, beta, lam)
        for t in stops:
            new = beta.copy()
            new[on] = np.where(zero_at == t, 0.0, old + t * step)
            if (value := lasso_objective(st, new, lam)) < least:
                best, least = new, value
        if best is beta:
            settled = True
            if enters is not None:
                waits[enters] = True
        else:
            settled, waits[:] = False, False
        beta = best
        sign = np.sign(beta)
    return beta


def _descend(st: Standardised, beta: np.ndarray, lam: float, sweeps: int) -> np.ndarray:
    """``beta`` after some sweeps of cyclic coordinate descent."""
    beta = beta.copy()
    for j in list(range(len(beta))) * sweeps:
        pull = st.b[j] - st.c[j] @ beta + beta[j] * st.c[j, j]
        beta[j] = np.sign(pull) * max(abs(pull) - lam, 0.0) / st.c[j, j]
    return beta


def lasso_path(st: Standardised, lambdas: list[float], tol: float = 1e-9) -> list[np.ndarray]:
    """Minimisers of RSS/(2n) + lambda |b|_1, each started from that of the next larger
    lambda, until the duality gap is at most ``tol`` of the objective. Where rounding
    stops the active set short of that, it starts again from zero after a few sweeps of
    coordinate descent, each time some more; a fit that stays above is an error."""
    beta = np.zeros(len(st.b))
    results: dict[int, np.ndarray] = {}
    for i in sorted(range(len(lambdas)), key=lambda i: -lambdas[i]):
        for again in range(50):
            beta = _lasso(st, beta, lambdas[i])
            if duality_gap(st, beta, lambdas[i]) <= tol * lasso_objective(st, beta, lambdas[i]):
                break
            beta = _descend(st, np.zeros(len(beta)), lambdas[i], again)
        else:
            raise ArithmeticError(f"no lasso fit within {tol} of the minimum at penalty {lambdas[i]}")
        results[i] = beta
    return [results[i] for i in range(len(lambdas))]
