"""Pooled linear regression of a ticker's next return on the current day's news and return.

Ordinary least squares needs only the variables' means and covariances, which Spark aggregates in
one pass. The three slopes are solved from that single row on the driver, without another job.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lead

from marketlake.functions.stats import varies
from marketlake.operators.prices import ticker_date_window
from marketlake.runtime import create_local_dataframe
from marketlake.schemas import DOUBLE, LONG, TEXT, struct_of

FEATURES = ("tone", "log_headlines", "same_day_return")
TARGET = "next_return"
MAX_RETURN = 50
FIT_SCHEMA = struct_of(
    term=TEXT, coefficient=DOUBLE, observations=LONG, r_squared=DOUBLE
)

_COLLINEARITY_TOLERANCE = 1e-11


def build_observations(
    daily_sentiment_df: DataFrame, returns_df: DataFrame
) -> DataFrame:
    """Build features and target per scored news day, dropping outliers (mostly bad prices)."""
    return_pairs_df = returns_df.select(
        "date",
        "ticker",
        col("return_pct").alias("same_day_return"),
        lead("return_pct").over(ticker_date_window()).alias(TARGET),
    ).filter((F.abs("same_day_return") <= MAX_RETURN) & (F.abs(TARGET) <= MAX_RETURN))
    news_df = daily_sentiment_df.filter("avg_sentiment IS NOT NULL").selectExpr(
        "date",
        "ticker",
        "double(avg_sentiment) AS tone",
        "ln(headline_count) AS log_headlines",
    )
    return news_df.join(return_pairs_df, ["date", "ticker"])


def fit(observations_df: DataFrame) -> DataFrame:
    """Return OLS coefficients, sample size and R-squared, or no rows if the fit is not unique."""
    variables = (*FEATURES, TARGET)
    pairs = combinations_with_replacement(variables, 2)
    moments = observations_df.agg(
        count("*").alias("size"),
        array(*map(avg, variables)).alias("means"),
        array(*map(varies, variables)).alias("varying"),
        array(*(covar_pop(x, y) for x, y in pairs)).alias("covariances"),
    ).collect()[0]
    return create_local_dataframe(
        observations_df.sparkSession, _solve_least_squares(moments), FIT_SCHEMA
    )


def _solve_least_squares(moments: Row) -> list[tuple]:
    *features_vary, target_varies = moments.varying
    if not all(features_vary):
        return []
    covariance = np.zeros((len(moments.means),) * 2)
    upper = np.triu_indices_from(covariance)
    covariance[upper] = covariance.T[upper] = moments.covariances
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1] * target_varies

    # Check collinearity on the correlation matrix so the result is independent of feature scale.
    scale = np.sqrt(np.diag(cov_xx))
    correlations = cov_xx / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return []
    slopes = np.linalg.solve(correlations, cov_xy / scale) / scale
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    r_squared = float(slopes @ cov_xy / covariance[-1, -1]) if target_varies else None
    terms = zip(("intercept", *FEATURES), (intercept, *slopes), strict=True)
    return [(term, float(value), moments.size, r_squared) for term, value in terms]
