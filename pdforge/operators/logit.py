"""Logistic regression fitted with Newton steps computed by Spark.

Data layout.  Rows with identical predictor values (and fold) are merged into
one row with ``_n`` (rows) and ``_y`` (events): the Bernoulli likelihood of
the merged row equals the sum over its rows, so every fit on the compressed
table is exact.  With weight-of-evidence predictors the compressed table is
bounded by the product of the bin counts, whatever the data size; with
continuous predictors it simply has as many rows as the data.

Solver.  Every iteration is one Spark aggregation returning, per model, the
loss, gradient and Hessian at the model's current coefficients; the driver
then solves the k x k Newton (or, with an L1 term, proximal Newton) steps of all
models at once, with step halving.  Many models - the candidates of a
selection round, or every penalty x fold pair of a cross-validation grid - are
fitted in the same passes.  Before the first pass the table is turned into blocks of
numbers (:class:`Blocks`), since handing its values to the tasks one by one would
take most of every pass.

Objective per model: sum of log-losses + l1 * ||b||_1 + l2 / 2 * ||b||^2, the
intercept never penalised.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pdforge.functions.columns import normal_two_sided_p

CONST = "const"
Z_95 = 1.959964
# Steps that a model takes before the one that follows it starts.
LEAD = 2
# Rounds of coordinate descent within a step; the next step goes on where they end.
SWEEPS = 200
# Rows of a merged table that are worth a task.
ROWS_PER_TASK = 20_000
# Rows times models, or times products of terms, that are evaluated at once: their arrays stay in the processor's cache.
CELLS_AT_ONCE = 100_000
# Scores of one model that a task puts in order.
SCORES_PER_TASK = 1_000_000


@dataclass
class Spec:
    """One model: its predictor terms (the intercept is implicit), penalties and
    the fold it leaves out (``None``: trains on every row).  With ``earlier_only``
    it trains on the folds before that one, and not on those after it.  It starts at
    the coefficients that the model named ``follows`` has after a few steps."""

    name: object
    terms: list[str]
    l1: float = 0.0
    l2: float = 0.0
    holdout: int | None = None
    earlier_only: bool = False
    follows: object = None

    def trains_on(self, part: int) -> bool:
        return part < self.holdout if self.earlier_only else part != self.holdout


@dataclass
class Fit:
    spec: Spec
    beta: dict[str, float]
    hessian: np.ndarray
    loss: float
    objective: float
    converged: bool
    iterations: int
    n_rows: float = 0.0
    info: dict = field(default_factory=dict)

    @property
    def terms(self) -> list[str]:
        return [CONST] + list(self.spec.terms)

    def vector(self) -> np.ndarray:
        return np.array([self.beta[t] for t in self.terms])


@dataclass
class Blocks:
    """A merged table for many passes: ``rows`` holds blocks of rows (1, features, _n, _y
    and, if there are parts, the part), and ``sizes`` the number of rows per part."""

    rows: DataFrame
    features: list[str]
    sizes: dict[int | None, int]

    @property
    def width(self) -> int:
        return len(self.features) + 3 + (None not in self.sizes)

    @cached_property
    def curvature_at_zero(self) -> np.ndarray:
        """Hessian of the model with all features where every coefficient is zero."""
        return _evaluate(self, [(0, Spec(None, self.features), np.zeros(len(self.features) + 1))])[0][2]


def binomial_table(df: DataFrame, features: list[str], label: str, keys: list[str] | None = None) -> DataFrame:
    """Rows merged per distinct (keys, features): ``_n`` rows, ``_y`` events."""
    return df.groupBy(*(keys or []), *features).agg(
        F.count(F.lit(1)).cast("double").alias("_n"), F.sum(F.col(label)).cast("double").alias("_y")
    )


def linear_predictor(features: list[str], beta: dict[str, float]) -> Column:
    eta = F.lit(float(beta.get(CONST, 0.0)))
    for f in features:
        if beta.get(f, 0.0) != 0.0:
            eta = eta + F.lit(float(beta[f])) * F.col(f)
    return eta


def _packed(rows: DataFrame, with_ids: bool = False) -> DataFrame:
    """The rows, each after a 1, as blocks of doubles in the same order; ``with_ids``, the first
    column is kept apart."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            ids = columns.pop(0) if with_ids else np.empty(0, np.int64)
            if batch.num_rows:
                block = np.column_stack([np.ones(batch.num_rows), *columns])
                yield pa.record_batch([pa.array([ids.tobytes()]), pa.array([block.tobytes()])], ["ids", "block"])

    return rows.mapInArrow(packed, "ids binary, block binary")


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, rows) of every block."""
    for batch in batches:
        for ids, block in zip(*batch.columns):
            yield np.frombuffer(ids.as_py(), np.int64), np.frombuffer(block.as_buffer()).reshape(-1, width)


def in_blocks(table: DataFrame, features: list[str], part_col: str | None = None) -> Blocks:
    """The compressed ``table`` for ``fit_many``, kept until its ``rows`` are unpersisted."""
    sizes = dict(table.groupBy(part_col).count().collect()) if part_col else {None: table.count()}
    rows = table.select(*(F.col(c).cast("double") for c in [*features, "_n", "_y", *([part_col] if part_col else [])]))
    return Blocks(_packed(rows.coalesce(max(1, sum(sizes.values()) // ROWS_PER_TASK))).persist(), list(features), sizes)


def total_over_tasks(rows: DataFrame, summed: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], size: int) -> np.ndarray:
    """Sum over all tasks of the (cell, value) rows that ``summed`` returns per task."""
    cells = rows.mapInArrow(summed, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out


def _evaluate(table: Blocks, models: list[tuple[int, Spec, np.ndarray]]) -> dict[int, tuple[float, np.ndarray, np.ndarray, float]]:
    """Per model id: (loss, gradient, Hessian, rows) at the given coefficients.

    A task adds up its rows for all models with a few matrix products, so what it
    holds and sends depends on the models and terms and not on its rows."""
    coefs = np.array([vec for _, _, vec in models])
    users = {p: np.flatnonzero([p is None or spec.trains_on(p) for _, spec, _ in models]) for p in table.sizes}
    k, row_width = len(table.features) + 1, table.width
    left, right = np.triu_indices(k)
    width = 2 + k + len(left)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = np.zeros((len(coefs), width)), False
        for _, values in _unpacked(batches, row_width):
            seen = True
            for part, use in users.items():
                own = values if part is None else values[values[:, -1] == part]
                step = max(1, CELLS_AT_ONCE // max(len(use), len(left)))
                for start in range(0, len(own), step):
                    block = own[start : start + step]
                    x, n, y = np.ascontiguousarray(block[:, :k].T), block[:, k], block[:, k + 1]
                    eta = coefs[use] @ x
                    odds = np.exp(-np.abs(eta))
                    less = odds / (1 + odds)  # chance of the less likely outcome
                    p = np.where(eta > 0, 1 - less, less)
                    loss = (np.log(1 + odds) + np.maximum(eta, 0)) @ n - eta @ y
                    curvature = (n * less * (1 - less)) @ (x[left] * x[right]).T
                    sums[use] += np.column_stack([loss, np.full_like(loss, n.sum()), (n * p - y) @ x.T, curvature])
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "value"])

    sums = total_over_tasks(table.rows, summed, len(models) * width)
    out = {}
    for (m, _, _), row in zip(models, sums.reshape(-1, width)):
        h = np.zeros((k, k))
        h[left, right] = h[right, left] = row[2 + k :]
        out[m] = (float(row[0]), row[2 : 2 + k], h, float(row[1]))
    return out


def _penalty(b: np.ndarray, pen: np.ndarray, l1: float, l2: float) -> float:
    bp = b[pen]
    return l1 * float(np.abs(bp).sum()) + 0.5 * l2 * float((bp * bp).sum())


def _solve(a: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solutions of many small symmetric systems; the shortest where one is singular."""
    try:
        return np.linalg.solve(a, rhs[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        return np.einsum("mij,mj->mi", np.linalg.pinv(a, rcond=1e-13, hermitian=True), rhs)


def newton_steps(g: np.ndarray, h: np.ndarray, b: np.ndarray, used: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """For every model m the step d that minimises
    g_m d + d' h_m d / 2 + l1_m |b_m + d|_1 + l2_m |b_m + d|^2 / 2 over its ``used`` terms.

    The first term is the intercept, which no penalty touches.  All models with an l1
    penalty take each step of a cyclic coordinate descent together.  Once the signs of a
    model's coefficients are right, the rest is linear: it is solved, and the model is
    done if that solution is the optimum."""
    models, k = b.shape
    penalised = np.arange(k) > 0
    eye = np.eye(k)
    # Unused terms get an equation of their own that keeps them at zero.
    a = np.where(used[:, :, None] & used[:, None, :], h + (l2[:, None] * penalised)[:, :, None] * eye, eye)
    linear = np.where(used, np.einsum("mij,mj->mi", np.where(used[:, None, :], h, 0.0), b) - g, 0.0)  # the optimum solves a x = linear - l1 sign(x)
    x, todo = b.copy(), np.flatnonzero(l1 > 0)
    smooth = l1 == 0
    x[smooth] = _solve(a[smooth], linear[smooth])
    for sweep in range(SWEEPS):
        now, own, pull, limit = x[todo], a[todo], linear[todo], l1[todo]
        if sweep < 5 or sweep % 5 == 0:
            on, sign = used[todo] & (~penalised | (now != 0)), np.where(penalised, np.sign(now), 0.0)
            exact = _solve(np.where(on[:, :, None] & on[:, None, :], own, eye), np.where(on, pull - limit[:, None] * sign, 0.0))
            exact[~on] = 0.0
            slope = np.einsum("mij,mj->mi", own, exact) - pull
            near = 1e-9 * (limit + np.abs(pull).max(1))[:, None]  # a nearly singular system may have no such solution
            solved = (np.abs(slope + limit[:, None] * sign) <= near) & (~penalised | (np.sign(exact) == sign))
            best = np.where(on, solved, (np.abs(slope) <= limit[:, None] * (1 + 1e-12)) | ~used[todo]).all(1)
            x[todo[best]] = exact[best]
            todo, now, own, pull, limit = todo[~best], now[~best], own[~best], pull[~best], limit[~best]
        if not len(todo):
            break
        slope, biggest = np.einsum("mij,mj->mi", own, now) - pull, np.zeros(len(todo))
        for j in range(k):
            curve = own[:, j, j]
            u = curve * now[:, j] - slope[:, j]
            shrunk = np.sign(u) * np.maximum(np.abs(u) - limit, 0) if j else u
            moved = np.where(curve > 0, shrunk / np.where(curve > 0, curve, 1), 0.0 if j else now[:, j]) - now[:, j]
            now[:, j] += moved
            slope += own[:, :, j] * moved[:, None]
            biggest = np.maximum(biggest, np.abs(moved))
        x[todo] = now
        todo = todo[biggest > 1e-12 * (1 + np.abs(now).max(1))]
    return x - b


def _is_separated(hessian: np.ndarray | None, first: np.ndarray | None) -> bool:
    """True if the likelihood has gone flat in some direction where it was curved at
    the start: the data are separated there, and no finite estimate exists."""
    if hessian is None or first is None:
        return False
    scale = np.sqrt(np.maximum(np.diag(first), 1e-300))
    values, vectors = np.linalg.eigh(first / np.outer(scale, scale))
    curved = vectors[:, values > 1e-10] / np.sqrt(values[values > 1e-10])
    now = curved.T @ (hessian / np.outer(scale, scale)) @ curved
    return bool(np.linalg.eigvalsh(now).min(initial=1.0) < 1e-8)


def fit_many(table: DataFrame | Blocks, features: list[str], specs: list[Spec], part_col: str | None = None,
             max_iter: int = 100, tol: float = 1e-12, settled: float = 1e-7, start: dict | None = None) -> list[Fit]:
    """Fit every spec on the compressed ``table`` (feature columns, _n, _y and
    optionally the fold column ``part_col``), or on what ``in_blocks`` made of it.

    A fit ends when a step changes its objective by a share of at most ``tol`` and no
    coefficient by more than ``settled``, relative to the largest."""
    blocks = table if isinstance(table, Blocks) else in_blocks(table, features, part_col)
    index = {f: i + 1 for i, f in enumerate(features)}
    k = len(features) + 1
    states = []
    for m, s in enumerate(specs):
        terms = [0] + [index[t] for t in s.terms]
        beta = np.zeros(k)
        if start and s.name in start:
            for t, v in start[s.name].items():
                beta[0 if t == CONST else index[t]] = v
        pen = np.array([t != 0 for t in terms])
        states.append(dict(m=m, spec=s, terms=terms, pen=pen, beta=beta[terms], trial=beta[terms].copy(),
                           obj=None, g=None, h=None, loss=None, d=None, step=1.0, it=0, done=False, ok=False, rows=0.0))
        if start and s.name in start and not s.l1 and not s.l2:
            states[-1]["h_first"] = blocks.curvature_at_zero[np.ix_(terms, terms)]
    by_name = {st["spec"].name: st for st in states}
    while any(not st["done"] for st in states):
        active, models = [], []
        for st in states:
            ahead = None if st["it"] else by_name.get(st["spec"].follows)
            if ahead and (ahead["done"] or ahead["it"] > LEAD):
                st["trial"] = ahead["beta"].copy()
            if not st["done"] and (not ahead or ahead["done"] or ahead["it"] > LEAD):
                active.append(st)
        for st in active:
            full = np.zeros(k)
            full[st["terms"]] = st["trial"]
            models.append((st["m"], st["spec"], full))
        stats = _evaluate(blocks, models)
        turning = []
        for st in active:
            s = st["spec"]
            loss, g_full, h_full, n_rows = stats[st["m"]]
            T = st["terms"]
            g, h = g_full[T], h_full[np.ix_(T, T)]
            obj = loss + _penalty(st["trial"], st["pen"], s.l1, s.l2)
            st["it"] += 1
            accept = st["obj"] is None or obj <= st["obj"] + 1e-12 * max(1.0, abs(st["obj"]))
            if accept:
                prev = st["obj"]
                st.setdefault("h_first", h)
                moved = st["trial"] - st["beta"]
                st.update(beta=st["trial"].copy(), obj=obj, g=g, h=h, loss=loss, rows=n_rows)
                if prev is not None and abs(prev - obj) <= tol * max(1.0, abs(obj)) and \
                        float(np.abs(moved).max(initial=0.0)) <= settled * (1.0 + float(np.abs(st["beta"]).max())):
                    st.update(done=True, ok=True)
                elif not s.l1 and not s.l2 and _is_separated(h, st["h_first"]):
                    st.update(done=True, ok=False)
                else:
                    turning.append((st, g_full, h_full))
            else:
                st["step"] *= 0.5
                if st["step"] < 1e-6:
                    # No better point along the step: an optimum only if the full step was negligible.
                    small = float(np.abs(st["d"]).max(initial=0.0)) <= 1e-6 * (1.0 + float(np.abs(st["beta"]).max()))
                    st.update(done=True, ok=small)
                    continue
                st["trial"] = st["beta"] + st["step"] * st["d"]
        if turning:
            used, at = np.zeros((2, len(turning), k))
            for row, (st, _, _) in enumerate(turning):
                used[row, st["terms"]], at[row, st["terms"]] = 1, st["beta"]
            l1, l2 = np.array([[st["spec"].l1, st["spec"].l2] for st, _, _ in turning], float).T
            steps = newton_steps(np.array([g for _, g, _ in turning]), np.array([h for _, _, h in turning]), at, used > 0, l1, l2)
            for (st, _, _), step in zip(turning, steps):
                d = step[st["terms"]]
                if float(np.abs(d).max(initial=0.0)) <= 1e-12 * (1.0 + float(np.abs(st["beta"]).max())):
                    st.update(done=True, ok=True)
                else:
                    st.update(d=d, step=1.0, trial=st["beta"] + d)
        for st in active:
            if st["it"] >= max_iter and not st["done"]:
                st.update(done=True, ok=False)
    if blocks is not table:
        blocks.rows.unpersist()
    fits = []
    for st in states:
        s = st["spec"]
        names = [CONST] + list(s.terms)
        beta = {n: float(v) for n, v in zip(names, st["beta"])}
        separated = not s.l1 and not s.l2 and _is_separated(st["h"], st["h_first"])
        fits.append(Fit(s, beta, st["h"], st["loss"], st["obj"], st["ok"] and not separated, st["it"], st["rows"]))
    return fits


def has_unique_maximum(fit: Fit) -> bool:
    """True if the fit converged and its likelihood is curved in every direction, so no
    term is a combination of the others."""
    scale = np.sqrt(np.maximum(np.diag(fit.hessian), 1e-300))
    return fit.converged and bool(np.linalg.eigvalsh(fit.hessian / np.outer(scale, scale)).min() > 1e-10)


def classical_covariance(fit: Fit) -> np.ndarray:
    return np.linalg.pinv(fit.hessian)


def by_cluster(id_table: DataFrame, features: list[str], id_col: str = "id") -> DataFrame:
    """The table compressed per (id, features) in blocks with every cluster's rows together,
    for ``clustered_meat``."""
    rows = id_table.select(F.col(id_col).cast("long").alias("_id"), *(F.col(c).cast("double") for c in [*features, "_n", "_y"]))
    return _packed(rows.repartition("_id").sortWithinPartitions("_id"), with_ids=True)


def cluster_meat(id_table: DataFrame, features: list[str], fits: list[Fit], id_col: str = "id") -> tuple[list[np.ndarray], int]:
    """``clustered_meat`` of a table in any order."""
    return clustered_meat(by_cluster(id_table, features, id_col), features, fits)


def clustered_meat(clusters: DataFrame, features: list[str], fits: list[Fit]) -> tuple[list[np.ndarray], int]:
    """B = sum over clusters g of s_g s_g', s_g = sum_i x_i (y_i - p_i), for
    each fit, from the rows of ``by_cluster``; plus the number of clusters.  A task reads its clusters in order and holds the rows of one
    block and of the cluster at its end."""
    coefs = np.array([[fit.beta.get(t, 0.0) for t in [CONST, *features]] for fit in fits])
    terms = [[0, *(features.index(t) + 1 for t in fit.spec.terms)] for fit in fits]
    k = len(features) + 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meats, clusters = [np.zeros((len(t), len(t))) for t in terms], 0

        def add(ids: np.ndarray, values: np.ndarray) -> int:
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            x, n, y = values[:, :k], values[:, k, None], values[:, k + 1, None]
            left_over = y - n * np.exp(-np.logaddexp(0, -(x @ coefs.T)))
            for m, own in enumerate(terms):
                scores = np.add.reduceat(left_over[:, m, None] * x[:, own], starts)
                meats[m] += scores.T @ scores
            return len(starts)

        held_ids, held = np.empty(0, np.int64), np.empty((0, k + 2))
        for ids, values in _unpacked(batches, k + 2):
            held_ids, held = np.append(held_ids, ids), np.vstack([held, values])
            whole = int(np.searchsorted(held_ids, held_ids[-1])) if len(held_ids) else 0  # the last cluster may go on
            if whole:
                clusters += add(held_ids[:whole], held[:whole])
                held_ids, held = held_ids[whole:], held[whole:]
        if len(held_ids):
            clusters += add(held_ids, held)
            sums = np.concatenate([*(m.ravel() for m in meats), [clusters]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["cell", "value"])

    sizes = [len(t) ** 2 for t in terms]
    sums = total_over_tasks(clusters, summed, sum(sizes) + 1)
    parts = np.split(sums[:-1], np.cumsum(sizes)[:-1])
    return [part.reshape(len(t), len(t)) for part, t in zip(parts, terms)], int(sums[-1])


def cluster_robust_covariance(fit: Fit, meat: np.ndarray, n_clusters: int) -> np.ndarray:
    """c * A^-1 B A^-1 with c = G/(G-1) * (n-1)/(n-k)."""
    a_inv = np.linalg.pinv(fit.hessian)
    n, k, g = fit.n_rows, len(fit.terms), n_clusters
    c = (g / (g - 1.0)) * ((n - 1.0) / (n - k)) if g > 1 and n > k else float("nan")
    return c * a_inv @ meat @ a_inv


def coefficient_rows(fit: Fit, cov: np.ndarray | None, rename: dict[str, str] | None = None, interval: bool = False):
    """(term, estimate, std_error, z, p_value[, conf_low, conf_high]) tuples;
    all null when the fit did not converge."""
    rows = []
    for i, t in enumerate(fit.terms):
        name = (rename or {}).get(t, t)
        if not fit.converged or cov is None:
            rows.append((name, None, None, None, None) + ((None, None) if interval else ()))
            continue
        est = fit.beta[t]
        var = cov[i, i]
        se = math.sqrt(var) if var > 0 else None
        z = est / se if se else None
        p = normal_two_sided_p(z) if z is not None else None
        row = (name, est, se, z, p)
        if interval:
            row += ((est - Z_95 * se, est + Z_95 * se) if se else (None, None))
        rows.append(row)
    return rows


def score(df: DataFrame, features: list[str], fit: Fit) -> Column:
    """Predicted probability of the fitted model as a column expression."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(features, fit.beta)))


def held_out_scores(table: DataFrame, features: list[str], fits: list[Fit], part_col: str) -> DataFrame:
    """(model index, linear predictor, pos, neg) over each fit's hold-out rows.

    The coefficients travel as a small table with one row per model, whatever the data
    size, broadcast and joined on the part."""
    rows = [(fit.spec.holdout, m, *(float(fit.beta.get(t, 0.0)) for t in [CONST, *features])) for m, fit in enumerate(fits)]
    names = [f"_b{i}" for i in range(len(features) + 1)]
    coefs = table.sparkSession.createDataFrame(rows, f"`{part_col}` int, _m int, " + ", ".join(f"{b} double" for b in names))
    eta = F.col(names[0])
    for b, f in zip(names[1:], features):
        eta = eta + F.col(b) * F.col(f)
    scored = table.join(F.broadcast(coefs), part_col).withColumn("_eta", eta)
    return scored.groupBy("_m", "_eta").agg(F.sum("_y").alias("pos"), F.sum(F.col("_n") - F.col("_y")).alias("neg"))


def held_out_aucs(table: Blocks, fits: list[Fit], scores_per_task: int = SCORES_PER_TASK) -> list[float | None]:
    """Exact AUC of every fit on the part that it leaves out (ties count one half), null
    unless that has both outcomes.

    Tasks pass on pieces of scores, not single rows.  The scores of a large part are cut into
    ranges, each put in order by one task; the borders are guessed from a block of the
    table, for they only balance the load."""
    coefs = np.array([[fit.beta.get(t, 0.0) for t in [CONST, *table.features]] for fit in fits])
    users = {p: np.flatnonzero([fit.spec.holdout == p for fit in fits]) for p in table.sizes}
    k, width = coefs.shape[1], table.width

    def scores(use: np.ndarray, rows: np.ndarray) -> np.ndarray:
        eta = np.repeat(coefs[use, :1], len(rows), 1)
        for j in range(1, k):  # in one order, so that equal rows have equal scores
            eta += coefs[use, j, None] * rows[:, j]
        return eta

    borders = {}
    for p, use in users.items():
        ranges = math.ceil(table.sizes[p] / scores_per_task)
        if ranges > 1 and len(use):
            rows = np.frombuffer(table.rows.first()["block"]).reshape(-1, width)
            borders |= zip(use, np.quantile(scores(use, rows), np.arange(1, ranges) / ranges, axis=1).T)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in _unpacked(batches, width):
            found = []
            for p, use in users.items():
                own = values[values[:, -1] == p]
                for m, eta in zip(use, scores(use, own)):
                    piece = np.stack([eta, own[:, k + 1], own[:, k] - own[:, k + 1]])
                    at = np.searchsorted(borders.get(m, []), eta, "right")
                    found += [(m, r, piece[:, at == r].tobytes()) for r in np.unique(at)]
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], ["model", "range", "piece"])

    def ordered(pieces: pa.Table) -> pa.Table:
        eta, *counts = np.hstack([np.frombuffer(p.as_buffer()).reshape(3, -1) for p in pieces["piece"]])
        order = np.argsort(eta)
        starts = np.flatnonzero(np.append(True, np.diff(eta[order]) != 0))
        pos, neg = np.add.reduceat(np.array(counts)[:, order], starts, axis=1)
        row = [pieces["model"][0], pieces["range"][0], pos.sum(), neg.sum(), pos @ (np.cumsum(neg) - neg / 2)]
        return pa.table([pa.array([v]) for v in row], ["model", "range", "pos", "neg", "above"])

    pieces = table.rows.mapInArrow(scored, "model long, range long, piece binary")
    ranges = pieces.groupBy("model", "range").applyInArrow(ordered, "model long, range long, pos double, neg double, above double")
    totals = np.zeros((len(fits), 3))
    for m, _, pos, neg, above in sorted(ranges.collect()):
        totals[m] += pos, neg, above + pos * totals[m, 1]
    return [float(above / (pos * neg)) if pos and neg else None for pos, neg, above in totals]
