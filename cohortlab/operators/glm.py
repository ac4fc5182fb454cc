"""Maximum-likelihood regression whose row work is Spark aggregation.

A design table (outcome and numeric term columns) is first compressed to its distinct rows with
a weight, which is exact for every likelihood here and makes the work depend on the number of
distinct covariate patterns rather than on the number of rows. Each Newton or scoring step needs
sums over rows of ``w * t(eta, y) * x_j`` and ``w * t(eta, y) * x_j * x_k``: when the compressed
table is small (checked against a limit) those sums are taken with NumPy on the driver, otherwise
every step is one Spark aggregation with the coefficients as literals. Both paths evaluate the
same per-row formulas, written once against an operator namespace. Columns are standardised for the
fit and the estimates given back in the columns' own units.

A category with any number of levels is no column per level: sums are grouped by level, and since a row
has one level only, the matrices to solve are diagonal there (see ``Arrow``).

Families: Poisson (with HC0 robust errors), negative binomial NB2 (dispersion estimated), Gamma
with log link, logistic, and least squares.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.distributions import normal_two_sided, student_t_two_sided
from cohortlab.functions.special import digamma, lgamma, trigamma


# Most distinct outcome values brought to the driver for the outcome-only terms of the NB2 likelihood;
# with more, Spark sums those terms.
MAX_OUTCOME_VALUES = 200_000


class FitError(RuntimeError):
    """The model has no estimates on this data; the message gives the reason."""


class NumpyOps:
    exp = staticmethod(np.exp)
    log = staticmethod(np.log)
    log1p = staticmethod(np.log1p)
    # log(1 + exp(x)) without overflow for large x.
    softplus = staticmethod(lambda x: np.logaddexp(0.0, x))


class SparkOps:
    exp = staticmethod(F.exp)
    log = staticmethod(F.log)
    log1p = staticmethod(F.log1p)
    # log(1 + exp(x)) without overflow for large x.
    softplus = staticmethod(lambda x: F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x))))


TermFn = Callable[[object, object, type], dict]


@dataclass(frozen=True)
class Levels:
    """The values of a category ``column`` that get a term each; other values are the baseline."""

    column: str = ""
    values: tuple[str, ...] = ()

    @property
    def terms(self) -> list[str]:
        return [f"{self.column}[T.{value}]" for value in self.values]


@dataclass(frozen=True)
class Arrow:
    """A symmetric matrix that is full in its first rows and columns and diagonal in the rest.

    ``dense`` holds the full block, ``cross`` its rows beside the diagonal, ``rest`` the diagonal. Memory and
    work grow with the diagonal's length, not with its square.
    """

    dense: np.ndarray
    cross: np.ndarray
    rest: np.ndarray

    @property
    def reduced(self) -> np.ndarray:
        """What is left for the dense part once the rest is solved for."""
        return self.dense - (self.cross / self.rest) @ self.cross.T

    def solve(self, r: np.ndarray) -> np.ndarray:
        k = len(self.dense)
        top = np.linalg.solve(self.reduced, r[:k] - (self.cross / self.rest) @ r[k:])
        return np.append(top, (r[k:] - self.cross.T @ top) / self.rest)

    def inverse(self, middle: Arrow | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Dense block and remaining diagonal of the inverse, or of inverse x ``middle`` x inverse."""
        p, w = np.linalg.inv(self.reduced), self.cross / self.rest
        if middle is None:
            return p, 1 / self.rest + (w * (p @ w)).sum(axis=0)
        q = middle.dense - middle.cross @ w.T - w @ middle.cross.T + (w * middle.rest) @ w.T
        u = -p @ w
        apart = (u * (q @ u)).sum(axis=0) + 2 * (u * (middle.cross - w * middle.rest)).sum(axis=0) / self.rest
        return p @ q @ p, apart + middle.rest / self.rest**2

    def bordered(self, row: np.ndarray, corner: float) -> Arrow:
        """One more dense row and column, given in the order of the matrix."""
        k = len(self.dense)
        dense = np.block([[self.dense, row[:k, None]], [row[None, :k], np.array([[corner]])]])
        return Arrow(dense, np.vstack([self.cross, row[k:]]), self.rest)

    def is_singular(self, rows: float, level_rows: np.ndarray) -> bool:
        """Whether some combination of terms carries next to no information per row."""
        if (self.rest < 1e-10 * level_rows).any():
            return True
        return bool(np.linalg.eigvalsh(self.reduced / rows)[0] < 1e-10)


@dataclass
class Fit:
    """Estimates of one model. ``cov`` is the covariance of the dense terms; level terms, which come last, have
    their variance in ``level_var``."""

    family: str
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    level_var: np.ndarray
    n: int
    p_values: np.ndarray | None = None
    dof: int | None = None
    alpha: float | None = None
    loglik: float | None = None
    extra: dict = field(default_factory=dict)

    @property
    def std_err(self) -> np.ndarray:
        return np.sqrt(np.append(np.diag(self.cov), self.level_var))

    def get(self, term: str) -> tuple[float, float] | None:
        """(coefficient, p-value) of a term, or None when the term was not fitted."""
        if term not in self.terms:
            return None
        i = self.terms.index(term)
        return float(self.coef[i]), float(self.p_values[i])


@dataclass(frozen=True)
class _Scale:
    """Centre and spread by which each column is standardised, so that no unit or outlier upsets the solve."""

    centre: np.ndarray
    spread: np.ndarray
    constant: np.ndarray

    @classmethod
    def of(cls, centre: np.ndarray, spread: np.ndarray) -> "_Scale":
        constant = spread <= 1e-12 * np.abs(centre)
        return cls(centre, np.where(constant, 1.0, spread), constant)

    def restore(self, fit: "Fit") -> "Fit":
        """``fit`` with its estimates in the columns' own units."""
        back = np.diag(1.0 / self.spread)
        back[0] -= self.centre / self.spread
        fit.coef = np.append(back @ fit.coef[: len(back)], fit.coef[len(back) :])
        fit.cov = back @ fit.cov @ back.T
        fit.p_values = _p_values(fit.coef, fit.std_err, fit.dof)
        return fit


class _Backend:
    """Weighted sums of per-row terms over the compressed design, its columns standardised."""

    n: int
    scale: _Scale
    level_rows: np.ndarray  # rows of each level that has a term
    ys: np.ndarray  # distinct outcome values
    yw: np.ndarray  # their total weights

    def sums(self, b: np.ndarray, fn: TermFn, vec: Sequence[str], mat: Sequence[str], scalar: Sequence[str]) -> dict:
        raise NotImplementedError

    def close(self) -> None:
        """Release what the sums are taken from."""

    def outcome_sums(self, fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Weighted sums over all outcomes of each row that ``fn`` gives for an array of outcome values."""
        return fn(self.ys) @ self.yw


class _Local(_Backend):
    def __init__(self, y: np.ndarray, x: np.ndarray, level: np.ndarray, w: np.ndarray, levels: int, intercept: bool):
        self.n = int(w.sum())
        centre = np.where(np.arange(x.shape[1]) > 0, w @ x / max(self.n, 1), 0.0) if intercept else np.zeros(x.shape[1])
        spread = np.sqrt(w @ np.square(x - centre) / max(self.n, 1))
        self.scale = _Scale.of(centre, spread)
        self.y, self.x, self.w = y, (x - centre) / self.scale.spread, w
        self.level, self.levels = level.astype(int), levels
        self.level_rows = self._by_level(w)
        ys, inv = np.unique(y, return_inverse=True)
        self.ys, self.yw = ys, np.bincount(inv, weights=w)

    def _by_level(self, v: np.ndarray) -> np.ndarray:
        return np.bincount(self.level, weights=v, minlength=self.levels + 1)[1:]

    def sums(self, b, fn, vec, mat, scalar):
        k = self.x.shape[1]
        t = fn(self.x @ b[:k] + np.append(0.0, b[k:])[self.level], self.y, NumpyOps)
        out = {}
        for name in vec:
            v = self.w * t[name]
            out[name] = np.append(self.x.T @ v, self._by_level(v))
        for name in mat:
            v = self.w * t[name]
            scaled = self.x * v[:, None]
            cross = [self._by_level(column) for column in scaled.T]
            out[name] = Arrow(scaled.T @ self.x, np.array(cross), self._by_level(v))
        for name in scalar:
            out[name] = float(np.sum(self.w * t[name]))
        return out


class _Distributed(_Backend):
    def __init__(self, table: DataFrame, y: str, xs: Sequence[str], w: str, max_outcomes: int, levels: int, intercept: bool):
        self.y, self.xs, self.w, self.stored = y, list(xs), w, table
        self.level_rows = np.zeros(levels)
        for level, rows in table.where("_level > 0").groupBy("_level").agg(F.sum(w)).collect():
            self.level_rows[level - 1] = rows
        n, *totals = table.agg(F.sum(w), *[F.sum(F.col(x) * F.col(w)) for x in xs]).first()
        self.n = int(n)
        centre = np.array([t / n if intercept and j else 0.0 for j, t in enumerate(totals)])
        apart = [F.sum(F.pow(F.col(x) - F.lit(float(c)), 2) * F.col(w)) for x, c in zip(xs, centre, strict=True)]
        self.scale = _Scale.of(centre, np.sqrt(np.array(table.agg(*apart).first(), dtype=float) / n))
        scaled = [((F.col(x) - float(c)) / float(s)).alias(x) for x, c, s in zip(xs, centre, self.scale.spread, strict=True)]
        self.table = table.select(y, w, "_level", *scaled)
        grouped = table.groupBy(F.col(y).cast("double").alias("y")).agg(F.sum(w).alias("w"))
        outcomes = grouped.limit(max_outcomes + 1).collect()
        if len(outcomes) > max_outcomes:
            self.ys = self.yw = None
            self.outcomes = grouped.persist()
        else:
            self.ys = np.array([float(r[0]) for r in outcomes])
            self.yw = np.array([float(r[1]) for r in outcomes])

    def outcome_sums(self, fn):
        if self.ys is not None:
            return super().outcome_sums(fn)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [fn(b.column("y").to_numpy()) @ b.column("w").to_numpy() for b in batches if b.num_rows]
            if sums:
                yield pa.record_batch({"sums": pa.array([np.sum(sums, axis=0)], pa.list_(pa.float64()))})

        return np.sum([r.sums for r in self.outcomes.mapInArrow(run, "sums array<double>").collect()], axis=0)

    def close(self):
        self.stored.unpersist()
        if self.ys is None:
            self.outcomes.unpersist()

    def sums(self, b, fn, vec, mat, scalar):
        k, levels, table = len(self.xs), len(self.level_rows), self.table
        eta = F.lit(0.0)
        for bj, xj in zip(b, self.xs):
            eta = eta + F.lit(float(bj)) * F.col(xj)
        if levels:
            # One row per level of the model: a bounded side.
            effects = [(i + 1, float(e)) for i, e in enumerate(b[k:])]
            effects = table.sparkSession.createDataFrame(effects, "_level int, _effect double")
            table = table.join(F.broadcast(effects), "_level", "left")
            eta = eta + F.coalesce("_effect", F.lit(0.0))
        t = fn(eta, F.col(self.y), SparkOps)
        xs, keys = [F.lit(1.0), *map(F.col, self.xs)], []
        for name in dict.fromkeys([*vec, *mat, *scalar]):
            keys += [(name, 0, j) for j in range(k + 1 if name in vec or name in mat else 1)]
            keys += [(name, i, j) for i in range(1, k + 1) for j in range(i, k + 1) if name in mat]
        found = table.groupBy("_level").agg(*[F.sum(F.col(self.w) * t[name] * xs[i] * xs[j]) for name, i, j in keys]).collect()
        per_level = np.zeros((levels + 1, len(keys)))
        for level, *values in found:
            per_level[level] = [float("nan") if v is None else float(v) for v in values]
        by_key = dict(zip(keys, per_level.T, strict=True))
        out = {}
        for name in vec:
            out[name] = np.append([by_key[name, 0, j].sum() for j in range(1, k + 1)], by_key[name, 0, 0][1:])
        for name in mat:
            dense = np.array([[by_key[name, min(i, j), max(i, j)].sum() for j in range(1, k + 1)] for i in range(1, k + 1)])
            out[name] = Arrow(dense, np.array([by_key[name, 0, j][1:] for j in range(1, k + 1)]), by_key[name, 0, 0][1:])
        for name in scalar:
            out[name] = by_key[name, 0, 0].sum()
        return out


def compress(design: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Distinct rows of outcome, terms and level with their multiplicity as weight ``_w``."""
    return design.groupBy(y, *xs, "_level").agg(F.count(F.lit(1)).cast("double").alias("_w"))


def _backend(design: DataFrame, y: str, xs: Sequence[str], local_rows: int, levels: int, intercept: bool) -> _Backend:
    table = compress(design, y, xs)
    rows = table.limit(local_rows + 1).collect()
    if len(rows) <= local_rows:
        arr = np.array([[float(v) for v in r] for r in rows], dtype=float).reshape(len(rows), len(xs) + 3)
        return _Local(arr[:, 0], arr[:, 1 : 1 + len(xs)], arr[:, -2], arr[:, -1], levels, intercept)
    return _Distributed(table.persist(), y, xs, "_w", MAX_OUTCOME_VALUES, levels, intercept)


def _check_rank(backend: _Backend, terms: Sequence[str]) -> None:
    if backend.n == 0:
        raise FitError("no rows to fit")
    for term, constant in zip(terms, backend.scale.constant, strict=False):
        if constant and term != "Intercept":
            raise FitError(f"constant column {term}")
    xtx = backend.sums(np.zeros(len(terms)), lambda eta, y, ops: {"one": eta * 0 + 1.0}, [], ["one"], [])["one"]
    if xtx.is_singular(backend.n, backend.level_rows):
        raise FitError("singular design: collinear terms")


def _p_values(coef: np.ndarray, std_err: np.ndarray, dof: int | None) -> np.ndarray:
    """Two-sided, by Student's t with ``dof`` degrees of freedom or else by the normal law."""
    tail = normal_two_sided if dof is None else lambda t: student_t_two_sided(t, dof)
    return np.array([tail(c / s) if s > 0 else float("nan") for c, s in zip(coef, std_err, strict=True)])


# Poisson ---------------------------------------------------------------------------------------


def _poisson_terms(eta, y, ops):
    mu = ops.exp(eta)
    return {"g": y - mu, "h": mu, "ll": y * eta - mu, "r2": (y - mu) * (y - mu)}


def _newton(backend: _Backend, b: np.ndarray, fn: TermFn, max_iter: int = 100, tol: float = 1e-10) -> tuple[np.ndarray, bool]:
    """Newton ascent on a concave log-likelihood with step halving."""
    s = backend.sums(b, fn, ["g"], ["h"], ["ll"])
    for _ in range(max_iter):
        step = s["h"].solve(s["g"])
        t = 1.0
        while True:
            cand = b + t * step
            s2 = backend.sums(cand, fn, ["g"], ["h"], ["ll"])
            if np.isfinite(s2["ll"]) and s2["ll"] >= s["ll"] - 1e-12 * abs(s["ll"]):
                break
            t /= 2
            if t < 1e-10:
                return b, False
        b, s = cand, s2
        if np.max(np.abs(t * step)) < tol * (1 + np.max(np.abs(b))):
            return b, True
    return b, False


def _poisson_start(backend: _Backend, p: int) -> np.ndarray:
    b = np.zeros(p)
    mean = float(np.sum(backend.ys * backend.yw) / np.sum(backend.yw)) if backend.ys is not None else 1.0
    b[0] = math.log(mean) if mean > 0 else 0.0
    return b


def fit_poisson(backend: _Backend, terms: Sequence[str]) -> Fit:
    p = len(terms)
    b, ok = _newton(backend, _poisson_start(backend, p), _poisson_terms)
    if not ok:
        raise FitError("Poisson fit did not converge")
    s = backend.sums(b, _poisson_terms, [], ["h", "r2"], ["ll"])
    return Fit("Poisson (robust SE)", list(terms), b, *s["h"].inverse(s["r2"]), backend.n, loglik=s["ll"])


# Negative binomial (NB2) -----------------------------------------------------------------------


def _nb_terms(r: float):
    def fn(eta, y, ops):
        mu = ops.exp(eta)
        rm = mu + r
        return {
            "g": r * (y - mu) / rm,
            "h": r * mu * (r + y) / (rm * rm),
            "hbr": mu * (y - mu) / (rm * rm),
            "sr": ops.log(r / rm) + (mu - y) / rm,
            "hrr": 1.0 / r - 1.0 / rm - (mu - y) / (rm * rm),
            "ll": r * ops.log(r / rm) + y * ops.log(mu / rm),
        }

    return fn


def _nb_state(backend: _Backend, params: np.ndarray, k: int) -> tuple[float, np.ndarray, Arrow]:
    """Log-likelihood, gradient and negative Hessian; ``params[k]`` is log alpha, the others are coefficients."""
    b, r = np.delete(params, k), math.exp(-params[k])
    s = backend.sums(b, _nb_terms(r), ["g", "hbr"], ["h"], ["sr", "hrr", "ll"])

    def outcome_terms(ys: np.ndarray) -> np.ndarray:
        return np.stack(
            [lgamma(ys + r) - lgamma(r) - lgamma(ys + 1.0), digamma(ys + r) - digamma(r), trigamma(ys + r) - trigamma(r)]
        )

    ll, g_r, h_rr = (s[k] + float(v) for k, v in zip(("ll", "sr", "hrr"), backend.outcome_sums(outcome_terms), strict=True))
    return ll, np.insert(s["g"], k, -r * g_r), s["h"].bordered(r * s["hbr"], -r * g_r - r * r * h_rr)


def fit_negbin(backend: _Backend, terms: Sequence[str], max_iter: int = 200) -> Fit:
    """NB2 by Newton steps on (b, log alpha) from the Poisson fit, halving steps that lower the likelihood.

    Raises ``FitError`` when the likelihood has no maximum with alpha > 0 (alpha heads to 0, as
    for under-dispersed counts) or when standard errors are undefined.
    """
    p = len(terms)
    b0, ok = _newton(backend, _poisson_start(backend, p), _poisson_terms)
    if not ok:
        raise FitError("Poisson start did not converge")
    # Moment start for alpha: excess variance over the squared mean.
    s = backend.sums(b0, lambda eta, y, ops: {"ex": (y - ops.exp(eta)) * (y - ops.exp(eta)) - ops.exp(eta), "m2": ops.exp(eta) * ops.exp(eta)}, [], [], ["ex", "m2"])
    alpha0 = s["ex"] / s["m2"] if s["m2"] > 0 else 0.1
    k = len(backend.scale.centre)
    params = np.insert(b0, k, math.log(min(max(alpha0, 0.05), 10.0)))
    ll, grad, information = _nb_state(backend, params, k)
    converged = False
    for _ in range(max_iter):
        try:
            step = information.solve(grad)
        except np.linalg.LinAlgError:
            break
        if grad @ step <= 0:
            # Not an ascent direction: fall back to gradient ascent scaled by the diagonal.
            step = grad / np.maximum(np.abs(np.append(np.diag(information.dense), information.rest)), 1e-8)
        t = 1.0
        while True:
            cand = params + t * step
            if cand[k] < -25:
                raise FitError("no maximum with alpha > 0")
            ll2, g2, h2 = _nb_state(backend, cand, k)
            if np.isfinite(ll2) and ll2 >= ll - 1e-12 * abs(ll):
                break
            t /= 2
            if t < 1e-12:
                break
        if t < 1e-12:
            break
        params, ll, grad, information = cand, ll2, g2, h2
        if np.max(np.abs(t * step)) < 1e-9 * (1 + np.max(np.abs(params))):
            converged = True
            break
    if not converged:
        raise FitError("negative binomial fit did not converge")
    if params[k] < -18:
        raise FitError("no maximum with alpha > 0")
    try:
        cov, level_var = information.inverse()
    except np.linalg.LinAlgError as exc:
        raise FitError("singular Hessian") from exc
    cov = np.delete(np.delete(cov, k, axis=0), k, axis=1)
    variances = np.append(np.diag(cov), level_var)
    if not np.all(np.isfinite(variances)) or np.any(variances <= 0):
        raise FitError("standard errors undefined")
    return Fit("NegBin", list(terms), np.delete(params, k), cov, level_var, backend.n, alpha=math.exp(params[k]), loglik=ll)


def fit_count(backend: _Backend, terms: Sequence[str]) -> Fit:
    """Negative binomial, or Poisson with robust errors when NB2 has no valid maximum."""
    try:
        return fit_negbin(backend, terms)
    except (FitError, np.linalg.LinAlgError, FloatingPointError, OverflowError, ValueError) as exc:
        fit = fit_poisson(backend, terms)
        fit.extra["fallback_reason"] = str(exc)
        return fit


# Gamma with log link ---------------------------------------------------------------------------


def _gamma_terms(eta, y, ops):
    mu = ops.exp(eta)
    resid = (y - mu) / mu
    return {"z": eta + resid, "one": eta * 0 + 1.0, "pr": resid * resid, "ll": -y / mu - eta}


def fit_gamma_log(backend: _Backend, terms: Sequence[str], max_iter: int = 100) -> Fit:
    """Gamma regression with log link by Fisher scoring; covariance phi * inv(X'X), Pearson phi."""
    p = len(terms)
    b = _poisson_start(backend, p)
    for _ in range(max_iter):
        s = backend.sums(b, _gamma_terms, ["z"], ["one"], ["ll"])
        new = s["one"].solve(s["z"])
        if np.max(np.abs(new - b)) < 1e-10 * (1 + np.max(np.abs(new))):
            b = new
            break
        b = new
    else:
        raise FitError("Gamma fit did not converge")
    s = backend.sums(b, _gamma_terms, [], ["one"], ["pr", "ll"])
    dof = backend.n - p
    if dof <= 0:
        raise FitError("no residual degrees of freedom")
    phi = s["pr"] / dof
    cov, level_var = s["one"].inverse()
    return Fit("Gamma", list(terms), b, phi * cov, phi * level_var, backend.n, loglik=s["ll"], extra={"scale": phi})


# Logistic --------------------------------------------------------------------------------------


def _logit_terms(eta, y, ops):
    softplus = ops.softplus(eta)
    prob = ops.exp(eta - softplus)
    return {"g": y - prob, "h": prob * (1.0 - prob), "ll": y * eta - softplus}


def fit_logit(backend: _Backend, terms: Sequence[str]) -> Fit:
    """Unpenalised logistic regression by Newton; fails on perfect separation."""
    p = len(terms)
    ys = backend.ys if backend.ys is not None else np.array([0.0, 1.0])
    if not set(np.unique(ys)).issubset({0.0, 1.0}):
        raise FitError("outcome is not 0/1")
    if len(np.unique(ys)) < 2:
        raise FitError("perfect separation: the outcome takes one value")
    try:
        b, ok = _newton(backend, np.zeros(p), _logit_terms, max_iter=100, tol=1e-10)
        s = backend.sums(b, _logit_terms, [], ["h"], ["ll"])
        # Where a term or a combination of terms decides the outcome, its rows stop carrying information.
        if not ok or s["h"].is_singular(backend.n, backend.level_rows) or s["ll"] > -1e-8:
            raise FitError("perfect separation: the estimates do not converge")
        cov, level_var = s["h"].inverse()
    except np.linalg.LinAlgError as exc:
        raise FitError("perfect separation: the information matrix is singular") from exc
    return Fit("Logit", list(terms), b, cov, level_var, backend.n, loglik=s["ll"])


# Least squares ---------------------------------------------------------------------------------


def _ols_terms(eta, y, ops):
    return {"y": y, "one": eta * 0 + 1.0, "yy": y * y, "ysum": y, "res": (y - eta) * (y - eta)}


def fit_ols(backend: _Backend, terms: Sequence[str]) -> Fit:
    """Least squares with Student-t p-values on n - p degrees of freedom and R squared."""
    p = len(terms)
    s = backend.sums(np.zeros(p), _ols_terms, ["y"], ["one"], ["yy", "ysum"])
    b = s["one"].solve(s["y"])
    rss = backend.sums(b, _ols_terms, [], [], ["res"])["res"]
    n = backend.n
    dof = n - p
    if dof <= 0:
        raise FitError("no residual degrees of freedom")
    tss = s["yy"] - s["ysum"] ** 2 / n
    s2 = rss / dof
    cov, level_var = s["one"].inverse()
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    return Fit("OLS", list(terms), b, s2 * cov, s2 * level_var, n, dof=dof, extra={"r2": r2})


FAMILIES = {
    "count": fit_count,
    "negbin": fit_negbin,
    "poisson": fit_poisson,
    "gamma": fit_gamma_log,
    "logit": fit_logit,
    "ols": fit_ols,
}


def prepare(design: DataFrame, y: str, terms: Sequence[str], local_rows: int = 200_000, levels: Levels = Levels()) -> _Backend:
    """Compress a design table (outcome ``y``, numeric columns named ``terms``, the category of ``levels``) for fitting.

    Term names may hold characters such as '.', ':' or '[', so columns are renamed positionally.
    """
    level = F.lit(0)
    if levels.values:
        # One row per level of the model: a bounded side.
        numbers = design.sparkSession.createDataFrame([(v, i + 1) for i, v in enumerate(levels.values)], "_value string, _number int")
        design = design.join(F.broadcast(numbers), F.col(f"`{levels.column}`") == F.col("_value"), "left")
        level = F.coalesce("_number", F.lit(0))
    safe = design.select(
        F.col(f"`{y}`").cast("double").alias("_y"),
        *[F.col(f"`{t}`").cast("double").alias(f"_x{i}") for i, t in enumerate(terms)],
        level.alias("_level"),
    )
    return _backend(safe, "_y", [f"_x{i}" for i in range(len(terms))], local_rows, len(levels.values), terms[0] == "Intercept")


def fit(
    design: DataFrame,
    y: str,
    terms: Sequence[str],
    family: str,
    local_rows: int = 200_000,
    check: bool = True,
    levels: Levels = Levels(),
) -> Fit:
    """Fit ``family`` to a design table with outcome ``y``, numeric columns named ``terms`` and a category."""
    backend = prepare(design, y, terms, local_rows, levels)
    try:
        names = [*terms, *levels.terms]
        if check:
            _check_rank(backend, names)
        return backend.scale.restore(FAMILIES[family](backend, names))
    finally:
        backend.close()


def with_predictor(design: DataFrame, fitted: Fit, levels: Levels = Levels()) -> DataFrame:
    """``design`` with the linear predictor of ``fitted`` as column ``_eta``."""
    effects = dict(zip(fitted.terms, fitted.coef.tolist(), strict=True))
    eta = F.lit(0.0)
    for term in fitted.terms[: len(effects) - len(levels.values)]:
        eta = eta + F.lit(effects[term]) * F.col(f"`{term}`")
    if levels.values:
        rows = [(value, effects[term]) for value, term in zip(levels.values, levels.terms, strict=True)]
        rows = design.sparkSession.createDataFrame(rows, "_value string, _effect double")
        design = design.join(F.broadcast(rows), F.col(f"`{levels.column}`") == F.col("_value"), "left")
        eta = eta + F.coalesce("_effect", F.lit(0.0))
    return design.withColumn("_eta", eta).drop("_value", "_effect")
