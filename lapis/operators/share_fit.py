"""Cost shares learned from the catalog by constrained least squares."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.functions.numeric import round_cents
from lapis.functions.schema import COMPONENTS, SHARE_NAMES
from lapis.functions.small import materialize
from lapis.operators.pricing import lookup_costs


def solve_shares(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Shares x >= 0 with a sum of at most 1 that minimize x'Gx - 2 x't, exactly.

    The best shares are the unrestricted best on some face of the feasible region: with
    some of them zero, and either adding up to 1 or not.  All faces are tried, which for
    seven shares is 256 small linear systems; there is no iteration to stop too early.
    """
    scale = max(float(np.abs(gram).max(initial=0.0)), 1e-300)
    gram, target = gram / scale, target / scale
    count = len(target)
    best, least = np.zeros(count), 0.0
    for size in range(1, count + 1):
        for some in map(list, combinations(range(count), size)):
            own, wanted = gram[np.ix_(some, some)], target[some]
            ones = np.ones((size, 1))
            full = np.block([[own, ones], [ones.T, np.zeros((1, 1))]])
            for found in (np.linalg.lstsq(own, wanted, rcond=None)[0], np.linalg.lstsq(full, np.r_[wanted, 1.0], rcond=None)[0][:size]):
                if found.min() < -1e-12 or found.sum() > 1 + 1e-12:
                    continue
                loss = found @ own @ found - 2 * found @ wanted
                if loss < least:
                    best, least = np.zeros(count), loss
                    best[some] = np.maximum(found, 0)
    return best


def learned_shares(catalog: DataFrame) -> dict[str, float] | None:
    """The share of each component and the overhead, adding up to 1; None without rows.

    A row's estimate is the share-weighted mean of the mean prices of its labels and of
    the whole catalog.  The executors sum one 7 by 7 matrix of these means' products,
    taken relative to the overall mean, so that the overhead is what the others leave.
    Rows that lack a label take no part.
    """
    rows = catalog.where(F.greatest(*[F.col(c).isNull() for c in COMPONENTS]) == F.lit(False)).select(*COMPONENTS, "price")
    labels = F.explode(F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).alias("value")) for c in COMPONENTS]))
    means = materialize(
        rows.select(labels.alias("l"), "price").groupBy("l.component", "l.value")
        .agg((F.sum("price").cast("double") / F.count(F.lit(1))).alias("cost"))
    )
    overall = rows.agg(F.sum("price").cast("double") / F.count(F.lit(1))).first()[0] if means.rows else None
    if overall is None:
        return None
    off = {c: F.col(f"_{c}_cost") - F.lit(overall) for c in COMPONENTS} | {"price": F.col("price") - F.lit(overall)}
    pairs = [(a, b) for i, a in enumerate(COMPONENTS) for b in [*COMPONENTS[i:], "price"]]
    sums = lookup_costs(rows, means).agg(*[F.avg(off[a] * off[b]) for a, b in pairs]).first()
    found = {p: s for p, s in zip(pairs, sums)} | {(b, a): s for (a, b), s in zip(pairs, sums)}
    gram = np.array([[found[a, b] for b in COMPONENTS] for a in COMPONENTS])
    shares = solve_shares(gram, np.array([found[a, "price"] for a in COMPONENTS])).tolist()
    return dict(zip(SHARE_NAMES, [*shares, max(0.0, 1.0 - sum(shares))]))


def component_cost_share_fit(catalog: DataFrame, cost_shares: DataFrame) -> DataFrame:
    """The fixed share of each component beside the one that fits the catalog best, in percent."""
    learned = learned_shares(catalog) or {}
    percent = F.lit(None).cast("double")
    for component, share in learned.items():
        percent = F.when(F.col("component") == component, round_cents(F.lit(100.0 * share))).otherwise(percent)
    return cost_shares.select("component", "share_pct", percent.alias("learned_pct"))
