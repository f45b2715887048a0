"""K-means and PCA on a few numeric columns, distributed.

K-means starts on a random sample of bounded size: there every start of every k
settles in memory, and the best start of each k goes on over all rows. All ks share
each pass over the data. A pass is one ``mapInPandas`` stage in which every task
assigns its rows to the nearest centre of every fit with numpy and emits only
per-centre partial sums (count, coordinate sums, squared distances); a groupBy adds
the partials, so the shuffle and the driver see at most one row per centre and task.

Lloyd passes repeat until no centre moves, so the result is a fixed point:
each row's centre is its nearest one and each centre is the mean of its
rows. Besides the sample, only centres and a 6x6 covariance matrix reach the driver.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

#: Rows on which the starts of k-means compete, about.
SAMPLE_ROWS = 10_000


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features"
             ) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def nearest_centre(cols: Sequence[str], centres: np.ndarray) -> Column:
    """Index of the nearest centre (squared Euclidean; ties to the lower
    index) as a column expression, so assignment stays JVM-side."""
    dists = []
    for j, c in enumerate(centres):
        d = None
        for col, v in zip(cols, c):
            off = F.col(col) - F.lit(float(v))
            d = off * off if d is None else d + off * off
        dists.append(F.struct(d.alias("d"), F.lit(j).alias("j")))
    return F.array_min(F.array(*dists))["j"]


def _sq_dists(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of rows ``x`` (n x d) to ``centres`` (k x d)."""
    dists = np.zeros((len(x), len(centres)))
    for feature, at in zip(x.T, centres.T):
        dists += (feature[:, None] - at) ** 2
    return dists


def _partial_sums(fits: dict[int, np.ndarray], cols: Sequence[str]):
    """Task function: per fit and centre, row count, coordinate sums and
    the sum of squared distances of the rows assigned to it."""
    d = len(cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {m: (np.zeros(len(c)), np.zeros((len(c), d)), np.zeros(len(c)))
               for m, c in fits.items()}
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=float)
            if len(x) == 0:
                continue
            for m, centres in fits.items():
                dist = _sq_dists(x, centres)
                a = dist.argmin(axis=1)
                n, s, e = acc[m]
                n += np.bincount(a, minlength=len(centres))
                e += np.bincount(a, weights=dist[np.arange(len(x)), a],
                                 minlength=len(centres))
                for j in range(d):
                    s[:, j] += np.bincount(a, weights=x[:, j],
                                           minlength=len(centres))
        rows = [(m, j, int(n[j]), float(e[j]), *map(float, s[j]))
                for m, (n, s, e) in acc.items() for j in range(len(n))
                if n[j] > 0]
        yield pd.DataFrame(rows, columns=["m", "j", "n", "sse",
                                          *[f"s{i}" for i in range(d)]])
    return run


def _settle(x: np.ndarray, k: int, rng: np.random.Generator
            ) -> tuple[float, np.ndarray]:
    """Sum of squares and centres of one k-means start on rows held in memory.

    Centres are first drawn with a chance in proportion to the squared distance to
    those drawn before (k-means++).
    """
    centres = x[rng.integers(len(x), size=1)]
    while len(centres) < k:
        far = _sq_dists(x, centres).min(axis=1)
        chance = far / far.sum() if far.any() else None
        centres = np.vstack([centres, x[rng.choice(len(x), p=chance)]])
    before = np.inf
    while True:
        dists = _sq_dists(x, centres)
        nearest, total = dists.argmin(axis=1), dists.min(axis=1).sum()
        if total >= before * (1 - 1e-4):
            return total, centres
        before, n = total, np.bincount(nearest, minlength=k)
        means = np.stack([np.bincount(nearest, weights=f, minlength=k) for f in x.T], 1)
        centres = np.where(n[:, None] > 0, means / np.maximum(n, 1)[:, None], centres)


def _seed_centres(work: DataFrame, cols: Sequence[str], ks: Sequence[int],
                  n_init: int, seed: int) -> dict[int, np.ndarray]:
    """The best of ``n_init`` starts on a sample, for each of ``ks`` by its position."""
    share = min(1.0, SAMPLE_ROWS / max(work.count(), 1))
    x = work.sample(share, seed).toPandas().to_numpy(dtype=float)
    if not len(x):
        x = np.zeros((1, len(cols)))
    return {m: min((_settle(x, k, np.random.default_rng([seed, k, start]))
                    for start in range(n_init)), key=lambda fit: fit[0])[1]
            for m, k in enumerate(ks)}


def _lloyd_pass(work: DataFrame, cols: Sequence[str],
                fits: dict[int, np.ndarray]) -> dict[int, dict]:
    d = len(cols)
    schema = T.StructType(
        [T.StructField("m", T.IntegerType()), T.StructField("j", T.IntegerType()),
         T.StructField("n", T.LongType()), T.StructField("sse", T.DoubleType())]
        + [T.StructField(f"s{i}", T.DoubleType()) for i in range(d)])
    rows = (work.mapInPandas(_partial_sums(fits, cols), schema)
            .groupBy("m", "j")
            .agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"),
                 *[F.sum(f"s{i}").alias(f"s{i}") for i in range(d)])
            .collect())
    stats = {m: {"n": np.zeros(len(c)), "sum": np.zeros((len(c), d)),
                 "sse": 0.0} for m, c in fits.items()}
    for r in rows:
        st = stats[r["m"]]
        st["n"][r["j"]] = r["n"]
        st["sum"][r["j"]] = [r[f"s{i}"] for i in range(d)]
        st["sse"] += r["sse"]
    return stats


def _means(stats: dict, centres: np.ndarray) -> np.ndarray:
    """Means of the rows of each centre; a centre without rows stays."""
    n = stats["n"][:, None]
    return np.where(n > 0, stats["sum"] / np.maximum(n, 1), centres)


def kmeans_fits(work: DataFrame, cols: Sequence[str], ks: Sequence[int],
                n_init: int, seed: int = 42, tol: float = 0.0) -> list[dict]:
    """Fit k-means for every k in ``ks``, all sharing each data pass. Of ``n_init``
    starts the best on a sample is used. ``work`` should be cached by the caller.

    Passes go on until every fit has settled, however many that takes: each one
    lowers the within-cluster sum, so no assignment comes back. With
    ``tol == 0`` a fit stops only at an exact fixed point. A positive
    ``tol`` stops it once the summed squared shift of its centres is at most
    ``tol`` (on standardised features this is the usual relative tolerance,
    since every feature has unit variance); its size and within-cluster sum
    then belong to the assignment to the centres it stopped at.

    Returns one dict per k: ``k``, ``centres`` (k x d), ``sizes`` and ``sse``
    (within-cluster sum of squares).
    """
    settled = _refine(work, cols, _seed_centres(work, cols, ks, n_init, seed), tol)
    return [{"k": k, **settled[m]} for m, k in enumerate(ks)]


def _refine(work: DataFrame, cols: Sequence[str], centres: dict[int, np.ndarray],
            tol: float = 0.0) -> dict[int, dict]:
    """Passes over all rows from the given centres until every fit has settled."""
    done: dict[int, dict] = {}
    active = dict(centres)
    while active:
        stats = _lloyd_pass(work, cols, active)
        nxt = {}
        for m, c in active.items():
            st = stats[m]
            new = _means(st, c)
            shift = float(((new - c) ** 2).sum())
            if (shift <= tol if tol > 0
                    else np.allclose(new, c, rtol=0.0, atol=1e-12)):
                done[m] = {"centres": c, "sizes": st["n"], "sse": st["sse"]}
            else:
                nxt[m] = new
        active = nxt
    return done


def _after_best_move(work: DataFrame, cols: Sequence[str], fit: dict) -> np.ndarray | None:
    """Centres after the single change of cluster that lowers the sum of squares most;
    None if there is none.

    A row pulls its own centre towards itself, so another cluster can be the better one
    although its centre is no nearer.
    """
    centres, n = fit["centres"], fit["sizes"]
    leaves = np.where(n > 1, n / np.maximum(n - 1, 1), 0.0)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            if not len(x):
                continue
            dists, rows = _sq_dists(x, centres), np.arange(len(x))
            own = dists.argmin(axis=1)
            gain = dists[rows, own] * leaves[own]
            joins = dists * (n / (n + 1))
            joins[rows, own] = np.inf
            gain = gain - joins.min(axis=1)
            i = int(gain.argmax())
            yield pd.DataFrame({"gain": [gain[i]], "own": [own[i]],
                                "other": [joins[i].argmin()], "x": [x[i].tolist()]})

    top = work.select(*cols).mapInPandas(
        best, "gain double, own int, other int, x array<double>") \
        .agg(F.max(F.struct("gain", "own", "other", "x")).alias("top")).first()["top"]
    if top is None or top.gain <= 1e-12:
        return None
    moved, x = centres.copy(), np.array(top.x)
    moved[top.own] += (moved[top.own] - x) / (n[top.own] - 1)
    moved[top.other] += (x - moved[top.other]) / (n[top.other] + 1)
    return moved


def _near_borders(work: DataFrame, cols: Sequence[str], centres: np.ndarray, stats: dict,
                  new: np.ndarray) -> np.ndarray:
    """Passes from the centres ``new`` over only those rows that can change their cluster.

    ``stats`` has the sums of all rows at ``centres``. While no centre is further than
    ``reach`` from where it was then, a row that was nearer to its own centre than to any
    other by twice that keeps it, and counts with the sums alone.
    """
    drift = lambda: np.sqrt(((new - centres) ** 2).sum(axis=1)).max()
    reach = max(10 * drift(), 1e-3 * np.sqrt(stats["sse"] / max(stats["n"].sum(), 1)))

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            dists = np.sqrt(_sq_dists(pdf.to_numpy(dtype=float), centres))
            dists.sort(axis=1)
            yield pdf[dists[:, 1] - dists[:, 0] <= 2 * reach + 1e-9]

    rows = work.select(*cols).mapInPandas(near, work.select(*cols).schema).persist()
    try:
        own = _lloyd_pass(rows, cols, {0: centres})[0]
        kept = {x: stats[x] - own[x] for x in ("n", "sum")}
        while drift() <= reach:
            own = _lloyd_pass(rows, cols, {0: new})[0]
            n = kept["n"] + own["n"]
            means = _means({"n": n, "sum": kept["sum"] + own["sum"]}, new)
            if np.allclose(means, new, rtol=0.0, atol=1e-12):
                means = _after_best_move(rows, cols, {"centres": new, "sizes": n})
                if means is None:
                    break
            new = means
        return new
    finally:
        rows.unpersist()


def kmeans_assign(df: DataFrame, cols: Sequence[str], k: int,
                  n_init: int = 10, seed: int = 42) -> tuple[DataFrame, np.ndarray]:
    """Cluster rows of ``df`` on ``cols``: returns ``df`` with a ``cluster``
    column and the k x len(cols) centre matrix. Each row's centre is the nearest, and
    no row can change its cluster and lower the sum of squares.

    The last, small steps of the centres concern few rows. They are found from the rows
    near a border between clusters, and then confirmed on all rows. The feature columns
    are cached while fitting, so each pass reads them from memory instead of re-running
    the plan that produced them.
    """
    work = df.select(*cols).persist()
    try:
        centres = kmeans_fits(work, cols, [k], n_init, seed, tol=1e-3)[0]["centres"]
        while True:
            stats = _lloyd_pass(work, cols, {0: centres})[0]
            new = _means(stats, centres)
            if np.allclose(new, centres, rtol=0.0, atol=1e-12):
                new = _after_best_move(work, cols, {"centres": centres, "sizes": stats["n"]})
                if new is None:
                    break
            centres = new if k == 1 else _near_borders(work, cols, centres, stats, new)
    finally:
        work.unpersist()
    empty = int((stats["n"] == 0).sum())
    if empty:
        log.warning("k-means left %d of %d clusters empty", empty, k)
    return df.withColumn("cluster", nearest_centre(cols, centres)), centres


def inertia_by_k(df: DataFrame, cols: Sequence[str], ks: Sequence[int],
                 n_init: int = 10, seed: int = 42,
                 tol: float = 1e-4) -> list[tuple[int, float]]:
    """Best within-cluster sum of squares for each k."""
    work = df.select(*cols).persist()
    try:
        fits = kmeans_fits(work, cols, ks, n_init, seed, tol)
    finally:
        work.unpersist()
    return [(fit["k"], float(fit["sse"])) for fit in fits]


def silhouette_by_k(df: DataFrame, cols: Sequence[str], ks: Sequence[int],
                    n_init: int = 10, seed: int = 42,
                    tol: float = 1e-4) -> list[tuple[int, float]]:
    """Mean silhouette (squared Euclidean) of the best k-means fit per k.

    MLlib's evaluator computes this silhouette exactly in one linear pass
    from per-cluster sums (the mean squared distance to a cluster follows
    from its size, centroid and sum of squared norms), so every row is
    scored and no pair of rows is ever formed.
    """
    work = df.select(*cols).persist()
    try:
        best = {fit["k"]: fit for fit in kmeans_fits(work, cols, ks, n_init, seed, tol)}
        vec = assemble(work, cols).select(*cols, "features")
        out = []
        for k in ks:
            pred = vec.withColumn("prediction",
                                  nearest_centre(cols, best[k]["centres"]))
            score = ClusteringEvaluator(
                featuresCol="features", predictionCol="prediction",
                metricName="silhouette",
                distanceMeasure="squaredEuclidean").evaluate(pred)
            out.append((k, float(score)))
        return out
    finally:
        work.unpersist()


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Population covariance of ``cols`` from one aggregate pass."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = df.agg(*[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}")
                   for i, j in pairs]).collect()[0]
    cov = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        v = row[f"c{i}_{j}"]
        cov[i, j] = cov[j, i] = 0.0 if v is None else v
    return cov


def principal_components(cov: np.ndarray, n: int
                         ) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors of a covariance
    matrix; each vector's largest-magnitude loading is made positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for i in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, i])), i] < 0:
            vecs[:, i] = -vecs[:, i]
    return vals, vecs[:, :n]


# Task functions are shipped by value so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
