"""Quality rules with robust multivariate outlier rejection.

Plain counts of every text give its base rules and a vector of transformed
statistics.  Per language and source, the minimum-covariance-determinant estimate of
centre and spread is fitted to all documents by concentration steps: distances under
the current estimate, the threshold below which three quarters of the documents
lie, then new moments from those documents only.  Every step is a grouped
aggregation, so a group that holds a third of the corpus is summed like any other.
Documents far outside the resulting ellipsoid are rejected.

Null and empty texts have no words and fail the base rules.  Null languages and
sources form groups of their own.  Repeated rows are judged, and counted, one by one.  Groups too small for an estimate use the one of
the whole corpus.
"""

from __future__ import annotations

import math
import warnings
from collections import Counter
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapis.llm.common import lookup, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

FEATURES = ("f_length", "f_word_length", "f_symbols", "f_dup_lines", "f_repeats")
# Spreads below these count as these.  Most texts have no symbols and no repeats at all,
# so their spread is near zero; a refrain or a repeated line is normal in prose, a text
# strewn with symbols is not.  Half the lines or nearly half the words repeated lie beyond
# ``MAX_DISTANCE`` even by themselves.
FLOORS = (0.5, 0.05, 0.02, 0.075, 0.07)

# Documents further than this many standard deviations from the centre are rejected.
MAX_DISTANCE = 9.0

# Part of each group that the estimate rests on, and the least size of a group.
CORE = 0.75
MIN_GROUP = 200
MAX_STEPS = 30

_NOT_CHARS = bytes(range(0x80, 0xC0)) + b" \t\n\r\x0b\x0c"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: bytes) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated 3-word windows, lines."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        end = 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (
        len(words),
        len(text.translate(None, _NOT_CHARS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        rows = np.array([text_counts(x.as_py() or b"") for x in texts], dtype=np.int64).reshape(-1, 6)
        words, chars, symbols, dups, repeats, lines = rows.T
        some = np.maximum(words, 1)
        features = (
            np.log1p(words),
            np.log(np.maximum(chars, 1) / some),
            np.sqrt(symbols / np.maximum(chars, 1)),
            np.sqrt(dups / np.maximum(lines, 1)),
            np.sqrt(repeats / some),
        )
        columns = [batch.column(i) for i in range(batch.num_columns - 1)]
        columns += [pa.array(rows[:, i]) for i in range(5)] + [pa.array(f.astype(float)) for f in features]
        names = [*batch.schema.names[:-1], *_COUNTS, *FEATURES]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def statistics(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts, base verdict and statistics vector of every text."""
    source = documents.select(key, "lang", "source", F.col("text").cast("binary").alias("text"))
    kinds = dict(documents.dtypes)
    schema = f"`{key}` {kinds[key]}, lang {kinds['lang']}, source {kinds['source']}, "
    schema += ", ".join(f"{c} long" for c in _COUNTS) + ", " + ", ".join(f"{c} double" for c in FEATURES)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return source.mapInArrow(_count_batches, schema).withColumn("base_failed", failed)


def chi_square_quantile(p: int, share: float) -> float:
    """Chi-square quantile for ``p`` degrees of freedom (Wilson and Hilferty)."""
    return p * (1 - 2 / (9 * p) + NormalDist().inv_cdf(share) * math.sqrt(2 / (9 * p))) ** 3


def chi_square_share(p: int, value: float) -> float:
    """Share of a chi-square distribution below ``value``."""
    return NormalDist().cdf(((value / p) ** (1 / 3) - 1 + 2 / (9 * p)) / math.sqrt(2 / (9 * p)))


_P = len(FEATURES)
_PAIRS = [(i, j) for i in range(_P) for j in range(i, _P)]
# The innermost part of a normal distribution is narrower than the whole by this factor.
_WIDEN = CORE / chi_square_share(_P + 2, chi_square_quantile(_P, CORE))
_MODEL = "all_groups boolean, lang string, source string, " + ", ".join(
    [f"m{i} double" for i in range(_P)] + [f"w{i}{j} double" for i, j in _PAIRS]
)


def _distance() -> Column:
    """Squared Mahalanobis distance of a row to the estimate joined to it."""
    away = [F.col(f) - F.col(f"m{i}") for i, f in enumerate(FEATURES)]
    return sum(((1 if i == j else 2) * F.col(f"w{i}{j}") * away[i] * away[j] for i, j in _PAIRS), F.lit(0.0))


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn each group's sums into its centre and inverse covariance."""
    for sums in batches:
        rows = []
        for row in sums.itertuples(index=False):
            mean = np.array([getattr(row, f"s{i}") for i in range(_P)]) / row.n
            cov = np.empty((_P, _P))
            for i, j in _PAIRS:
                cov[i, j] = cov[j, i] = getattr(row, f"s{i}{j}") / row.n - mean[i] * mean[j]
            cov *= _WIDEN
            lack = np.maximum(0, np.square(FLOORS) - np.diag(cov))
            inverse = np.linalg.inv(cov + np.diag(lack + 1e-9))
            rows.append([row.all_groups, row.lang, row.source, *mean, *(inverse[i, j] for i, j in _PAIRS)])
        names = [c.split()[0] for c in _MODEL.split(", ")]
        yield pd.DataFrame(rows, columns=names).astype({"lang": object, "source": object})


def _groups(rows: DataFrame) -> DataFrame:
    """Every row once for its own group and once for the whole corpus."""
    both = F.explode(F.array(F.lit(False), F.lit(True))).alias("all_groups")
    own = lambda c: F.when(~F.col("all_groups"), F.col(c).cast("string")).alias(c)
    return rows.select(both, "lang", "source", *FEATURES).select("all_groups", own("lang"), own("source"), *FEATURES)


def _with_model(rows: DataFrame, model: DataFrame, names: list[str]) -> DataFrame:
    same = rows["all_groups"] == model["all_groups"]
    for c in ("lang", "source"):
        same = same & rows[c].eqNullSafe(model[c])
    return rows.join(model, same).select(*[rows[c] for c in rows.columns], *[model[c] for c in names])


def _fit(rows: DataFrame) -> DataFrame:
    sums = [F.count("*").alias("n")] + [F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)]
    sums += [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"s{i}{j}") for i, j in _PAIRS]
    grouped = rows.groupBy("all_groups", "lang", "source").agg(*sums)
    return lookup(grouped.mapInPandas(_estimates, _MODEL), "quality-model")


def robust_model(stats: DataFrame) -> DataFrame:
    """Centre and inverse covariance per language and source, and of the whole corpus."""
    rows = _groups(stats.where(~F.col("base_failed")))
    keys = ["all_groups", "lang", "source"]
    names = [c.split()[0] for c in _MODEL.split(", ")][3:]
    medians = rows.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.percentile_approx(f, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f) for f in FEATURES]
    )
    # Start: medians and quartile ranges, which outliers cannot move.
    start = [F.col(f)[1].alias(f"m{i}") for i, f in enumerate(FEATURES)]
    spread = [F.greatest(F.lit(FLOORS[i]), (F.col(f)[2] - F.col(f)[0]) / 1.349) for i, f in enumerate(FEATURES)]
    start += [(1 / (spread[i] * spread[i]) if i == j else F.lit(0.0)).alias(f"w{i}{j}") for i, j in _PAIRS]
    sized = stored(medians.select(*keys, "n", *start), "quality-start")
    model = lookup(sized.where(F.col("n") >= MIN_GROUP).drop("n"), "quality-model")
    last = None
    for _ in range(MAX_STEPS):
        near = _with_model(rows, model, names).withColumn("d", _distance()).drop(*names)
        core = lookup(near.groupBy(*keys).agg(F.percentile_approx("d", F.lit(CORE), 1000).alias("core")), "quality-core")
        model = _fit(_with_model(near, core, ["core"]).where("d <= core"))
        # The covariances shrink with every step until the chosen documents stay the same.
        total = model.agg(F.sum(sum((F.col(f"w{i}{i}") for i in range(_P)), F.lit(0.0)))).first()[0] or 0.0
        if last is not None and abs(total - last) <= 1e-3 * abs(last):
            break
        last = total
    else:
        warnings.warn(f"the quality estimate still moved after {MAX_STEPS} steps", stacklevel=2)
    return model


def judge(stats: DataFrame, model: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Add ``distance``, from the centre of the row's group, and ``kept``."""
    names = [c for c in model.columns if c not in ("all_groups", "lang", "source")]
    own = model.where(~F.col("all_groups")).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *names)
    # The estimate of the whole corpus is one row; it serves rows whose group has none.
    whole = model.where(F.col("all_groups")).first()
    same = F.col("lang").cast("string").eqNullSafe(F.col("_lang")) & F.col("source").cast("string").eqNullSafe(F.col("_source"))
    joined = stats.join(own, same, "left")
    if whole is not None:
        joined = joined.withColumns({c: F.coalesce(F.col(c), F.lit(whole[c])) for c in names})
    within = F.coalesce(F.col("distance"), F.lit(0.0)) <= max_distance
    judged = joined.withColumn("distance", F.sqrt(F.abs(_distance()))).withColumn("kept", ~F.col("base_failed") & within)
    return judged.drop("_lang", "_source", *names)


def verdicts(documents: DataFrame, key: str = "doc_id", max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts, base verdict, distance and final verdict of every document."""
    stats = stored(statistics(documents, key), "quality-statistics")
    return judge(stats, robust_model(stats), max_distance)
