"""Multinomial naive Bayes as a grouped aggregate and a column expression.

Fitting is one ``groupBy(label)`` with a count and one sum per feature, so it
partially aggregates on every task and shuffles at most one row per label
per task.  The model has one row per label that occurs in training (at most
``NUM_CLASSES`` rows of ``width`` numbers); predicting applies it as literals in
a column expression, so scoring is a narrow projection inside whole-stage code
generation with no join, no broadcast table and no Python.

With ``N`` training rows, ``L`` distinct labels, ``n_c`` rows of label ``c``,
``S_cj`` the sum of (clamped) feature ``j`` over label ``c``, ``d`` features
and smoothing ``a``::

    log_prior_c        = ln((n_c + a) / (N + L * a))
    log_likelihood_cj  = ln((S_cj + a) / (sum_j S_cj + d * a))
    prediction         = argmax_c  log_prior_c + sum_j log_likelihood_cj * x_j

Ties go to the smaller label.  Features below 0 count as 0 both when fitting
and when predicting, as multinomial naive Bayes requires.  The prediction is
the label itself, never its position in the model's label list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.parsing import DEFAULT_WIDTH

PARAMS_SCHEMA = "label double, n bigint, log_prior double, log_likelihood array<double>"
KIND = "naive_bayes"
STORED_SCHEMA = (
    "kind string, num_features int, smoothing double, labels array<double>, counts array<bigint>, "
    "log_prior array<double>, log_likelihood array<array<double>>"
)


# Expressions over all labels and measures are written as SQL: as a chain of column
# calls, building them would take longer than running them on a small table.


def _number(value: float) -> str:
    """A double as SQL, exact for every value."""
    return f"double('{value!r}')"


def _counted(measure: str) -> str:
    """A measure as naive Bayes counts it: missing, negative, NaN and infinite ones are 0."""
    return f"if({measure} > 0 AND {measure} < double('Infinity'), {measure}, 0D)"


@dataclass(frozen=True)
class NaiveBayesModel:
    labels: tuple[float, ...]
    counts: tuple[int, ...]
    log_prior: tuple[float, ...]
    log_likelihood: tuple[tuple[float, ...], ...]
    num_features: int
    smoothing: float = 1.0

    @property
    def num_classes(self) -> int:
        return len(self.labels)

    def params(self, spark: SparkSession) -> DataFrame:
        """The model as a table: one row per label."""
        rows = [
            (lab, n, lp, list(ll))
            for lab, n, lp, ll in zip(self.labels, self.counts, self.log_prior, self.log_likelihood)
        ]
        return spark.createDataFrame(rows, PARAMS_SCHEMA)

    def transform(
        self, df: DataFrame, features_col: str = "features", prediction_col: str = "prediction"
    ) -> DataFrame:
        """Add the predicted label of each row's feature array.

        Callers use the prediction of usable arrays only; a missing measure counts
        as 0, so others don't fail but get no meaningful label.
        """
        if not self.labels:
            return df.withColumn(prediction_col, F.lit(None).cast("double"))
        names = [f"_measure_{j}" for j in range(self.num_features)]
        clean = [f"{_counted(f'get(`{features_col}`, {j})')} AS {name}" for j, name in enumerate(names)]
        # The generator keeps these columns apart.  Merged into the scores, the checks of
        # every measure would be repeated for every label, too much code to compile.
        measured = df.select("*", F.expr(f"inline(array(struct({', '.join(clean)})))"))
        scores = []
        for label, prior, weights in zip(self.labels, self.log_prior, self.log_likelihood):
            dot = " + ".join(f"{_number(w)} * {name}" for w, name in zip(weights, names))
            scores.append(f"struct({_number(prior)} + ({dot}) AS score, {_number(-label)} AS neg_label)")
        best = F.expr(f"-array_max(array({', '.join(scores)})).neg_label")
        return measured.withColumn(prediction_col, best).drop(*names)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one Parquet row at ``path``.

        The one write replaces everything the folder held, so nothing of an
        earlier model stays behind.
        """
        row = (KIND, self.num_features, self.smoothing, list(self.labels), list(self.counts),
               list(self.log_prior), [list(w) for w in self.log_likelihood])
        spark.createDataFrame([row], STORED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        row = spark.read.schema(STORED_SCHEMA).parquet(path).first()
        if row is None or row["kind"] != KIND:
            raise ValueError(f"{path} does not hold a naive Bayes model")
        return cls(
            labels=tuple(row["labels"]),
            counts=tuple(row["counts"]),
            log_prior=tuple(row["log_prior"]),
            log_likelihood=tuple(tuple(w) for w in row["log_likelihood"]),
            num_features=row["num_features"],
            smoothing=row["smoothing"],
        )


def class_statistics(
    examples: DataFrame,
    width: int = DEFAULT_WIDTH,
    features_col: str = "features",
    label_col: str = "label",
    more: tuple[str, ...] = (),
) -> DataFrame:
    """Per label, and per value of ``more`` columns: ``n`` and the sums of each clamped feature (``s_0..s_{d-1}``)."""
    sums = [F.expr(f"sum({_counted(f'get(`{features_col}`, {j})')}) AS s_{j}") for j in range(width)]
    return examples.groupBy(F.col(label_col).cast("double").alias("label"), *more).agg(
        F.count(F.lit(1)).alias("n"), *sums
    )


def _ln_ratio(num: float, den: float) -> float:
    """ln(num / den) with IEEE results for NaN, infinite and zero ratios."""
    ratio = num / den
    return -math.inf if ratio == 0 else math.log(ratio)


def fit_naive_bayes(
    examples: DataFrame,
    width: int = DEFAULT_WIDTH,
    smoothing: float = 1.0,
    features_col: str = "features",
    label_col: str = "label",
) -> NaiveBayesModel:
    """Fit over the labels that occur in ``examples``.

    Only the per-label statistics (at most one row per class) reach the
    driver; the logarithms are taken there.
    """
    stats = class_statistics(examples, width, features_col, label_col).orderBy("label").collect()
    return model_from_statistics([(r["label"], r["n"], [r[f"s_{j}"] for j in range(width)]) for r in stats], width, smoothing)


def model_from_statistics(
    stats: list[tuple[float, int, list[float | None]]], width: int = DEFAULT_WIDTH, smoothing: float = 1.0
) -> NaiveBayesModel:
    """The model for each label's number of examples and sums of features, labels ascending."""
    total = sum(n for _, n, _ in stats)
    labels, counts, priors, likelihoods = [], [], [], []
    for label, n, sums in stats:
        sums = [math.nan if s is None else float(s) for s in sums]
        row_total = sum(sums)
        labels.append(float(label))
        counts.append(int(n))
        priors.append(_ln_ratio(n + smoothing, total + len(stats) * smoothing))
        likelihoods.append(
            tuple(_ln_ratio(s + smoothing, row_total + width * smoothing) for s in sums)
        )
    return NaiveBayesModel(
        labels=tuple(labels),
        counts=tuple(counts),
        log_prior=tuple(priors),
        log_likelihood=tuple(likelihoods),
        num_features=width,
        smoothing=smoothing,
    )
