"""Ordinary least squares with an intercept, fitted in a single distributed pass over the training data."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, greatest, lit, sqrt, stddev_pop

from firnline.sources.tables import write_output

log = logging.getLogger(__name__)

# Eigenvalues of the standardised feature covariance matrix at or below this threshold indicate collinearity.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], target: str
    ) -> LinearModel | None:
        """Fit a model on null-free data, or return None if it is empty. Constant and collinear features are allowed.

        Spark aggregates the rows into means and covariances, so the driver only solves a small matrix.
        """
        training_df = df.select(*features, target)
        first_row = training_df.first()
        if first_row is None:
            return None
        intercept, *weights = _min_norm_solution(
            *_moments(training_df, np.array(first_row, dtype=float))
        ).tolist()
        return cls(intercept, dict(zip(features, weights)))

    def prediction(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


@dataclass(frozen=True)
class Backtest:
    """A fitted model and the holdout set, which contains both the `prediction` and the actual `target`."""

    model: LinearModel | None
    predictions: DataFrame
    target: str

    def scorecard(self) -> DataFrame:
        """Return one row of holdout metrics. A useful model's RMSE is well below the target's standard deviation."""
        error = col("prediction") - col(self.target)
        return self.predictions.agg(
            count("*").alias("n_rows"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(error).alias("bias"),
            stddev_pop(self.target).alias("target_deviation"),
        )

    def report(self, path: str) -> None:
        """Write the holdout metrics to the table at `path` and log them."""
        log.info(
            "Held-out errors of %s: %s",
            self.target,
            write_output(self.scorecard(), path).first().asDict(),
        )


def backtest(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    is_training: Column,
    at_least: float | None = None,
) -> Backtest:
    """Fit on the training rows and predict the holdout rows. Predictions are null if the training set is empty."""
    model = LinearModel.fit(df.where(is_training), features, target)
    if model is None:
        prediction = lit(None).cast("double")
    else:
        prediction = (
            model.prediction()
            if at_least is None
            else greatest(model.prediction(), lit(at_least))
        )
    return Backtest(
        model, df.where(~is_training).withColumn("prediction", prediction), target
    )


def _moments(df: DataFrame, origin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and covariance matrix, shifting by an actual row (`origin`) for numerical stability."""

    def compute_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix = np.column_stack(
                [np.ones(len(batch)), np.column_stack(batch.columns) - origin]
            )
            products = (design_matrix.T @ design_matrix).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(products)), "product": products}
            )

    cells = (
        df.mapInArrow(compute_cross_products, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .collect()
    )
    gram_matrix = np.array([total for _, total in sorted(cells)]).reshape(
        len(origin) + 1, -1
    )
    shifted_means = gram_matrix[0, 1:] / gram_matrix[0, 0]
    return origin + shifted_means, gram_matrix[1:, 1:] / gram_matrix[0, 0] - np.outer(
        shifted_means, shifted_means
    )


def _min_norm_solution(means: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares intercept and weights. The target must be last in both inputs."""
    variances = np.diag(covariance)[:-1]
    stddevs = np.sqrt(np.where(variances > 0, variances, 1))
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    )
    eigenvectors /= stddevs[:, None]
    # Changing the weights along an eigenvector also shifts the intercept, so the fit still passes through the means.
    basis = np.vstack([-means[:-1] @ eigenvectors, eigenvectors])
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    solution = basis[:, is_nonzero] @ (
        covariance[:-1, -1] @ eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]
    )
    solution[0] += means[-1]
    null_space = np.linalg.qr(basis[:, ~is_nonzero])[0]
    return solution - null_space @ (null_space.T @ solution)
