"""Model comparison by leave-one-out expected log predictive density, and
parameter summaries across fitted models.

A comparison needs only sums over the scored rows: of each model's scores, of
their products for every pair of models, and, for the stacking weights (Yao,
Vehtari, Simpson and Gelman, 2018), a gradient and a Hessian as large as the number
of models. Comparisons per site take these sums inside one task; a comparison
over all sites adds them up on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countflow.models.predict import SCORES
from countflow.session import ensure_checkpoint_dir, ship_code

# Two-sided 94% interval of a normal: the 3rd and 97th percentiles.
Z94 = 1.8807936081512509

COMPARISON = (
    "site_name string, year int, model string, rank int, n bigint, elpd_loo double, p_loo double, elpd_diff double, "
    "se double, dse double, weight double, settled boolean, max_pareto_k double, coverage_90 double"
)


def best_on_simplex(g: np.ndarray, H: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The weights (not negative, sum 1) with the largest value of a concave quadratic, by trying each set of positive ones."""
    k = len(g)
    curve = H - np.eye(k) * 1e-10 * max(1.0, float(np.trace(-H)))
    slope, best, value = g - curve @ at, at, -np.inf
    for size in range(1, k + 1):
        for chosen in map(list, combinations(range(k), size)):
            system = np.zeros((size + 1, size + 1))
            system[:size, :size] = curve[np.ix_(chosen, chosen)]
            system[size, :size] = system[:size, size] = 1.0
            solved = np.linalg.solve(system, np.append(-slope[chosen], 1.0))[:size]
            if (solved >= 0).all():
                point = np.zeros(k)
                point[chosen] = solved
                reached = float(slope @ point + 0.5 * point @ curve @ point)
                if reached > value:
                    best, value = point, reached
    return best


def stacking_weights(evaluate: Callable, models: int, rounds: int = 60, tol: float = 1e-7) -> tuple[np.ndarray, bool]:
    """The mixture of the models' leave-one-out predictions that gives the rows the highest density.

    ``evaluate(weights)`` returns the log density, its gradient and its Hessian. The
    second value says whether the optimum was reached: no model's gradient exceeds
    the number of rows, which is what the weighted gradients always add up to.
    """
    weights = np.full(models, 1.0 / models)
    value, g, H = evaluate(weights)
    for _ in range(rounds):
        if g.max() <= (g @ weights) * (1 + tol):
            return weights, True
        aim, share = best_on_simplex(g, H, weights), 1.0
        while share > 1e-9:
            moved = weights + share * (aim - weights)
            found = evaluate(moved)
            if found[0] > value:
                break
            share /= 2
        else:
            return weights, bool(g.max() <= (g @ weights) * (1 + 1e-4))
        weights, (value, g, H) = moved, found
    return weights, False


def log_density(elpd: np.ndarray, w: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log density of weighted rows (rows x models) under a mixture, with derivatives by its weights."""
    top = elpd.max(axis=1, keepdims=True)
    p = np.exp(elpd - top)
    mixed = p @ weights
    with np.errstate(divide="ignore"):
        share = p / mixed[:, None]
        return float(w @ (np.log(mixed) + top[:, 0])), w @ share, -(share.T * w) @ share


def row_sums(elpd: np.ndarray, lppd: np.ndarray, covered: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.concatenate([[w.sum()], w @ elpd, w @ lppd, w @ covered, ((elpd.T * w) @ elpd).ravel()])


def comparison(site: str | None, year: int | None, models: list[str], sums: np.ndarray, largest_k: np.ndarray, evaluate: Callable) -> list[dict]:
    """The ranking of models that follows from the sums over all their rows."""
    k = len(models)
    n, elpd, lppd, covered, products = sums[0], sums[1 : 1 + k], sums[1 + k : 1 + 2 * k], sums[1 + 2 * k : 1 + 3 * k], sums[1 + 3 * k :].reshape(k, k)
    weights, settled = stacking_weights(evaluate, k)
    order = sorted(range(k), key=lambda m: (-elpd[m], models[m]))
    best = order[0]
    # The deviation of a sum over n rows, from the mean and the mean square of its terms.
    deviation = lambda total, squares: float(np.sqrt(max(squares - total**2 / n, 0.0)))
    return [
        {
            "site_name": site, "year": year, "model": models[m], "rank": rank, "n": int(n), "elpd_loo": float(elpd[m]),
            "p_loo": float(lppd[m] - elpd[m]), "elpd_diff": float(elpd[best] - elpd[m]), "se": deviation(elpd[m], products[m, m]),
            "dse": deviation(elpd[best] - elpd[m], products[best, best] - 2 * products[best, m] + products[m, m]) if rank else 0.0,
            "weight": float(weights[m]), "settled": settled, "max_pareto_k": float(largest_k[m]), "coverage_90": float(covered[m] / n),
        }
        for rank, m in enumerate(order)
    ]


def scores_of(batch: pa.RecordBatch, number: int) -> tuple[list[str], dict[str, np.ndarray]]:
    """The models of one group and their scores: ``w`` per row, others rows x models."""
    scored = batch.column("scored")[number].as_py()
    found = {name: np.array([one[name] for one in scored], dtype=float).T for name in SCORES}
    return [one["model"] for one in scored], {**found, "w": np.array(scored[0]["w"], dtype=float)}


def compare_models(scores: DataFrame, per_site: bool = True) -> DataFrame:
    """Rank models that were scored on the same rows (see ``predict.loo_scores``).

    Each site, or site and year, is a comparison of its own; ``per_site=False`` makes
    one comparison over all of them. Repeated rows count as often as they occur, and a
    site without a name is a site like any other. ``dse`` is the standard error of the
    difference to the best model, and ``settled`` says whether the stacking weights are optimal.
    """
    ship_code()
    together = F.array_sort(F.collect_list(F.struct("model", "w", *SCORES))).alias("scored")
    groups = scores.groupBy("site_name", "year").agg(together)
    schema = [field.split(" ")[0] for field in COMPARISON.split(", ")]

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number in range(batch.num_rows):
                models, s = scores_of(batch, number)
                rows += comparison(
                    batch.column("site_name")[number].as_py(), batch.column("year")[number].as_py(), models,
                    row_sums(s["elpd_loo"], s["lppd"], s["covered"], s["w"]), s["pareto_k"].max(axis=0),
                    lambda weights: log_density(s["elpd_loo"], s["w"], weights),
                )
            table = pa.Table.from_pylist(rows).select(schema)
            for name, kind in (("site_name", pa.string()), ("year", pa.int32()), ("rank", pa.int32())):
                table = table.set_column(schema.index(name), name, table[name].cast(kind))
            yield from table.to_batches()

    if per_site:
        return groups.mapInArrow(each, COMPARISON)

    ensure_checkpoint_dir(scores.sparkSession)
    groups = groups.checkpoint()
    named = groups.select(F.transform("scored", lambda one: one["model"]).alias("models")).first()
    if named is None:
        return scores.sparkSession.createDataFrame([], COMPARISON)
    models = named["models"]

    def over_all(of_group: Callable[[dict], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Sums and maxima of what ``of_group`` returns, over all groups."""
        def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = np.array([of_group(scores_of(batch, number)[1]) for number in range(batch.num_rows)])
                at = pa.array(range(parts.shape[1]), pa.int32())
                yield pa.RecordBatch.from_arrays([at, pa.array(parts.sum(axis=0)), pa.array(parts.max(axis=0))], names=["at", "total", "most"])

        summed = groups.select("scored").mapInArrow(partial, "at int, total double, most double").groupBy("at").agg(F.sum("total"), F.max("most"))
        found = np.array(sorted(tuple(r) for r in summed.collect()))
        return found[:, 1], found[:, 2]

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def derivatives(s: dict) -> np.ndarray:
            value, g, H = log_density(s["elpd_loo"], s["w"], weights)
            return np.concatenate([[value], g, H.ravel()])

        total, k = over_all(derivatives)[0], len(models)
        return float(total[0]), total[1 : 1 + k], total[1 + k :].reshape(k, k)

    sums, _ = over_all(lambda s: row_sums(s["elpd_loo"], s["lppd"], s["covered"], s["w"]))
    _, largest_k = over_all(lambda s: s["pareto_k"].max(axis=0))
    rows = comparison(None, None, models, sums, largest_k, evaluate)
    return scores.sparkSession.createDataFrame([[row[name] for name in schema] for row in rows], COMPARISON)


def parameter_summary(fits: DataFrame) -> DataFrame:
    """Estimate, sd and 94% interval of every parameter of every fit, including
    the dispersion, for forest-style comparison across models."""
    terms = fits.select(
        "model", "site_name", "year",
        F.posexplode(F.arrays_zip(F.col("terms").alias("term"), F.col("estimate").alias("estimate"), F.col("sd").alias("sd"))).alias("pos", "p"),
    ).select("model", "site_name", "year", "pos", F.col("p.term").alias("term"), F.col("p.estimate").alias("estimate"), F.col("p.sd").alias("sd"))
    alpha = fits.select("model", "site_name", "year", F.size("terms").alias("pos"), F.lit("alpha").alias("term"),
                        F.col("alpha").alias("estimate"), F.col("alpha_sd").alias("sd"))
    both = terms.unionByName(alpha)
    return both.select(
        "model", "site_name", "year", "term", "estimate", "sd",
        (F.col("estimate") - Z94 * F.col("sd")).alias("lower_94"),
        (F.col("estimate") + Z94 * F.col("sd")).alias("upper_94"),
    )
