"""Linear algebra on a few numeric columns. Rows are aggregated in Spark; only a small matrix reaches the driver."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_second_moments(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return the second-moment matrix of ``columns`` (names or SQL expressions), or zeros if ``df`` is empty."""
    mean_products = [F.expr(f"avg(value * ({column}))") for column in columns]
    exploded_df = df.selectExpr(
        "*", f"posexplode(array({', '.join(columns)})) AS (position, value)"
    )
    matrix = np.zeros((len(columns), len(columns)))
    for position, *means in (
        exploded_df.groupBy("position").agg(*mean_products).collect()
    ):
        matrix[position] = means
    return matrix


def whitening(moments: np.ndarray, ridge: float) -> np.ndarray:
    """Return the symmetric (ZCA) whitening matrix for the given second moments.

    ``ridge`` is added to each eigenvalue to keep zero-variance directions numerically stable.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(moments)
    return (
        eigenvectors
        @ np.diag((eigenvalues.clip(min=0) + ridge) ** -0.5)
        @ eigenvectors.T
    )


def build_linear_map_exprs(matrix: np.ndarray, columns: Sequence[str]) -> list[str]:
    """Build one SQL expression per element of the matrix-vector product ``matrix @ columns``."""
    return [
        " + ".join(
            f"{coefficient:.17e}D * ({column})"
            for coefficient, column in zip(row, columns)
        )
        for row in matrix
    ]
