"""Grouped least-squares regression over a few terms, computed in a single aggregation."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A term is dropped as collinear if its residual variance, after regressing on the intercept and
# earlier terms, is at most this fraction of its mean square.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, target: Column, terms: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Fit an ordinary least-squares regression for each group.

    Returns one row per group with ``intercept``, a coefficient column named after each term,
    ``observations``, ``rmse`` and ``target_varies``. The target and terms must not be null.
    Only means and covariances are shuffled, and the normal equations are solved by Gaussian
    elimination in column expressions, which suits a small number of terms. A term that is
    constant or collinear with earlier terms gets a coefficient of 0.
    """
    variables = [*terms, "target"]
    fit_df = (
        df.withColumns({**terms, "target": target})
        .groupBy(*by)
        .agg(
            F.count("*").alias("observations"),
            (F.max("target") > F.min("target")).alias("target_varies"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(
                F.avg(F.col(name) * F.col(name)).alias(f"square_{name}")
                for name in terms
            ),
            *(F.covar_pop(a, b).alias(f"{a}_x_{b}") for a, b in _term_pairs(variables)),
        )
    )

    def divide_by_pivot(value: Column, name: str) -> Column:
        pivot = _moment(name, name)
        return F.when(
            pivot > _COLLINEARITY_TOLERANCE * F.col(f"square_{name}"), value / pivot
        ).otherwise(0.0)

    for next_index, name in enumerate(terms, start=1):
        fit_df = fit_df.withColumns(
            {
                f"{a}_x_{b}": _moment(a, b)
                - divide_by_pivot(_moment(name, a) * _moment(name, b), name)
                for a, b in _term_pairs(variables[next_index:])
            }
        )
    solved_terms: list[str] = []
    for name in reversed(list(terms)):
        explained_cov = sum(
            _moment(name, solved) * F.col(solved) for solved in solved_terms
        )
        fit_df = fit_df.withColumn(
            name, divide_by_pivot(_moment(name, "target") - explained_cov, name)
        )
        solved_terms.append(name)

    intercept = F.col("mean_target") - sum(
        F.col(name) * F.col(f"mean_{name}") for name in terms
    )
    rmse = F.sqrt(F.greatest(_moment("target", "target"), F.lit(0.0)))
    return fit_df.withColumns({"intercept": intercept, "rmse": rmse}).select(
        *by, "intercept", *terms, "observations", "rmse", "target_varies"
    )


def fitted_value(terms: Mapping[str, Column]) -> Column:
    """Return the prediction expression for rows containing ``fit_least_squares`` coefficients."""
    return F.col("intercept") + sum(F.col(name) * term for name, term in terms.items())


def _term_pairs(names: Sequence[str]) -> list[tuple[str, str]]:
    return list(combinations_with_replacement(names, 2))


def _moment(a: str, b: str) -> Column:
    return F.col(f"{a}_x_{b}")
