"""Standardisation of numeric features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketmill.functions.sql import Sql, named


def fit_standardisation(df: DataFrame, features: Mapping[str, Sql]) -> dict[str, Sql]:
    """Return expressions that scale each feature to zero mean and unit variance on `df`.

    Constant features become 0. Missing and infinite values also become 0, which is equivalent to mean imputation.
    """
    finite_exprs = {name: finite_or_null(feature) for name, feature in features.items()}
    moments = {
        name: f"array(avg({x}), IF(min({x}) < max({x}), stddev_pop({x}), 0))"
        for name, x in finite_exprs.items()
    }
    stats = df.agg(*named(**moments)).first().asDict()
    return {
        name: (
            f"coalesce(({finite_exprs[name]} - ({mean}D)) / {stddev}D, 0)"
            if stddev
            else "0D"
        )
        for name, (mean, stddev) in stats.items()
    }


def finite_or_null(value: Sql) -> Sql:
    """Cast `value` to double, replacing NaN and infinite values with null."""
    return f"IF(abs(double({value})) < double('Infinity'), double({value}), NULL)"
