"""Ridge logistic regression of activation on one-hot encoded labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    struct,
)

from portal_uptake.operators.joins import Lookup, fits_broadcast
from portal_uptake.session import (
    get_broadcast_threshold,
    create_local_dataframe,
    materialize,
)

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-7
_ROUNDING = 1e-10

INTERCEPT = 0


@dataclass(frozen=True)
class _SparseHessian:
    """A sparse symmetric matrix, with entries only for terms that co-occur in at least one patient."""

    diagonal: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        upper = np.bincount(self.rows, self.values * vector[self.columns], len(vector))
        return (
            self.diagonal * vector
            + upper
            + np.bincount(self.columns, self.values * vector[self.rows], len(vector))
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``H @ x = rhs`` by conjugate gradients with a Jacobi (diagonal) preconditioner."""
        solution = np.zeros_like(rhs)
        residual = rhs
        direction = rhs / self.diagonal
        initial_sq_norm = sq_norm = residual @ direction
        for _ in range(10 * len(rhs) + 100):
            if sq_norm <= _ROUNDING**2 * initial_sq_norm:
                return solution
            hessian_product = self.times(direction)
            step_size = sq_norm / (direction @ hessian_product)
            solution = solution + step_size * direction
            residual = residual - step_size * hessian_product
            prev_sq_norm = sq_norm
            sq_norm = residual @ (residual / self.diagonal)
            direction = residual / self.diagonal + sq_norm / prev_sq_norm * direction
        raise ArithmeticError("A step of the logistic model did not converge.")


def with_terms(
    cells: DataFrame, terms: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Add a ``terms`` struct with the 1-based ``term`` index of the cell's label per dimension, null if unmatched."""
    is_small = fits_broadcast(terms)
    for dimension in dimensions:
        mapping = terms.filter(col("dimension") == dimension).select("label", "term")
        cells = Lookup(mapping.toDF(dimension, f"{dimension}_term"), is_small).join_to(
            cells, [dimension], "left"
        )
    term_cols = [f"{dimension}_term" for dimension in dimensions]
    return materialize(cells.withColumn("terms", struct(*term_cols)).drop(*term_cols))


def fit_logistic(
    cells: DataFrame, n_terms: int, n_folds: int | None = None
) -> np.ndarray:
    """Minimise the total log loss plus an L2 penalty: half the sum of squared coefficients, excluding the intercept.

    ``cells`` must have ``terms``, ``patients`` and ``activated``. Returns one row of coefficients per model,
    indexed by term. With ``n_folds``, model k holds out the cells whose ``fold`` is k.

    Newton's method fits all models together, to full precision, in a few passes over the cells, and raises
    ``ArithmeticError`` if it does not converge. The derivatives are aggregated in Spark and are sparse, so the same
    solver scales to any number of labels.
    """
    n_models = n_folds or 1
    model_ids = array_remove(lit(list(range(n_models))), col("fold") if n_folds else -1)
    cells = cells.select(
        "terms", "patients", "activated", explode(model_ids).alias("model")
    )
    penalty = np.ones((n_models, n_terms + 1))
    # A tiny penalty keeps the intercept finite when all outcomes are equal.
    penalty[:, INTERCEPT] = 1e-9
    coefficients = np.zeros_like(penalty)
    step = np.zeros_like(penalty)
    best_loss = np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = coefficients - step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            cells, candidate, penalty
        )
        if loss > best_loss * (1 + _ROUNDING):
            step /= 2
            continue
        coefficients, best_loss = candidate, loss
        step = hessian.solve(gradient).reshape(candidate.shape)
        if np.abs(step).max() < _TOLERANCE:
            return coefficients - step
    raise ArithmeticError(
        f"The logistic model did not converge in {_MAX_NEWTON_STEPS} steps."
    )


def score_held_out(cells: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Add ``score``: the activation probability predicted by the model that held out the cell's ``fold``."""
    scored = _with_log_odds(cells.withColumn("model", col("fold")), coefficients)
    return scored.select(
        *cells.columns, (1 / (1 + exp(-col("log_odds")))).alias("score")
    )


def _with_log_odds(cells: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Add each cell's ``log_odds`` under its ``model``. Join per term if coefficients are too large to broadcast."""
    spark = cells.sparkSession
    names = cells.schema["terms"].dataType.names
    n_coefs = coefficients.shape[1]
    if coefficients.nbytes <= get_broadcast_threshold(spark):
        model_coefs = create_local_dataframe(
            spark, enumerate(coefficients), "model int, coefficients array<double>"
        )
        exprs = (
            f"zeroifnull(coefficients[{term}])"
            for term in (INTERCEPT, *(f"terms.`{name}`" for name in names))
        )
        joined = cells.join(broadcast(model_coefs), "model")
        return joined.withColumn("log_odds", expr(" + ".join(exprs))).drop(
            "coefficients"
        )

    table = pa.table(
        {"slot": np.arange(coefficients.size), "coefficient": coefficients.ravel()}
    )
    lookup = Lookup(spark.createDataFrame(table), is_small=False)
    scored = cells.withColumn(
        "log_odds", lit(coefficients[:, INTERCEPT].tolist())[col("model")]
    )
    for name in names:
        slot = (col("model") * n_coefs + col("terms")[name]).alias("slot")
        slot_counts = cells.groupBy(slot).agg(count("*").alias("rows"))
        scored = lookup.join_to(scored.select("*", slot), ["slot"], "left", slot_counts)
        scored = scored.withColumn(
            "log_odds", expr("log_odds + zeroifnull(coefficient)")
        ).drop("slot", "coefficient")
    return scored


def _compute_loss_and_derivatives(
    cells: DataFrame, coefficients: np.ndarray, penalty: np.ndarray
) -> tuple[float, np.ndarray, _SparseHessian]:
    """Return the penalised loss of all models, with its gradient and Hessian over the flattened coefficients."""
    terms = [
        f"{INTERCEPT}L",
        *(f"terms.`{name}`" for name in cells.schema["terms"].dataType.names),
    ]
    pairs = ", ".join(
        f"struct({a} AS row, {b} AS column)"
        for a, b in combinations_with_replacement(terms, 2)
    )
    softplus_correction = "log1p(exp(-abs(log_odds)))"
    sums = (
        _with_log_odds(cells, coefficients)
        .selectExpr(
            "*",
            "patients - activated AS others",
            f"greatest(-log_odds, 0) + {softplus_correction} AS yes_loss",
            f"greatest(log_odds, 0) + {softplus_correction} AS no_loss",
        )
        .selectExpr(
            "model",
            "terms",
            "activated * yes_loss + others * no_loss AS loss",
            "others * exp(-yes_loss) - activated * exp(-no_loss) AS slope",
            "patients * exp(-yes_loss - no_loss) AS curvature",
        )
        .selectExpr("*", f"inline(array({pairs}))")
        .dropna(subset=["row", "column"])
        .groupBy("model", "row", "column")
        .sum("loss", "slope", "curvature")
    )
    model, row, column, loss, slope, curvature = (
        values.to_numpy() for values in sums.toArrow().columns
    )
    is_diag = row == column
    model_offset = model * coefficients.shape[1]
    row_idx = model_offset + row
    col_idx = model_offset + column
    gradient = (penalty * coefficients).ravel()
    diagonal = penalty.flatten()
    gradient[row_idx[is_diag]] += slope[is_diag]
    diagonal[row_idx[is_diag]] += curvature[is_diag]
    total_loss = (
        loss[is_diag & (row == INTERCEPT)].sum() + (penalty * coefficients**2).sum() / 2
    )
    return (
        total_loss,
        gradient,
        _SparseHessian(
            diagonal, row_idx[~is_diag], col_idx[~is_diag], curvature[~is_diag]
        ),
    )
