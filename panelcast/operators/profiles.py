"""Fit baseline coefficients per series by least squares, then cluster them into a few shared profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit, try_element_at

from panelcast.functions.months import annual_seasonality, years_since_base_year
from panelcast.operators.features import OVER_WHOLE_SERIES
from panelcast.schema import TARGET

PROFILE_COEFFICIENTS = ("base_co2", "co2_trend", "co2_swing")

ALL_MONTHS_MASK = (1 << 12) - 1
KMEANS_ATTEMPTS = 10


def fit_trend_and_seasonality(panel: DataFrame) -> DataFrame:
    """Fit ``base_co2 + co2_trend * years + co2_swing * wave`` per series by least squares and report the ``rmse``.

    Identifying all three coefficients requires one full calendar year and at least one row in another year.
    Series that do not meet this requirement are dropped.
    """
    moments = {
        "mean_t": "avg(t)",
        "mean_wave": "avg(wave)",
        "mean_y": "avg(y)",
        "t_t": "var_pop(t)",
        "wave_wave": "var_pop(wave)",
        "t_wave": "covar_pop(t, wave)",
        "t_y": "covar_pop(t, y)",
        "wave_y": "covar_pop(wave, y)",
    }
    determinant = "t_t * wave_wave - t_wave * t_wave"
    fitted = (
        panel.filter(f"{TARGET} IS NOT NULL")
        .selectExpr("series_key", "obs_date", f"{TARGET} AS y")
        .withColumns(
            {
                "t": years_since_base_year("obs_date"),
                "wave": annual_seasonality("obs_date"),
            }
        )
        .selectExpr(
            "*",
            *[f"{sql} {OVER_WHOLE_SERIES} AS {name}" for name, sql in moments.items()],
        )
        .selectExpr(
            "*",
            f"try_divide(t_y * wave_wave - wave_y * t_wave, {determinant}) AS co2_trend",
            f"try_divide(wave_y * t_t - t_y * t_wave, {determinant}) AS co2_swing",
        )
        .selectExpr(
            "*", "mean_y - co2_trend * mean_t - co2_swing * mean_wave AS base_co2"
        )
    )
    yearly_stats = fitted.groupBy("series_key", *PROFILE_COEFFICIENTS, "t").agg(
        expr("count(*) AS n_rows"),
        expr(
            "sum(pow(y - base_co2 - co2_trend * t - co2_swing * wave, 2)) AS squared_error"
        ),
        expr("bit_or(shiftleft(1, month(obs_date) - 1)) AS months_seen"),
    )
    return (
        yearly_stats.groupBy("series_key", *PROFILE_COEFFICIENTS)
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sqrt(sum(squared_error) / sum(n_rows)) AS rmse"),
            expr(
                f"count(*) > 1 AND max(months_seen) = {ALL_MONTHS_MASK} AS is_identified"
            ),
        )
        .filter("is_identified")
        .select("series_key", "n_rows", *PROFILE_COEFFICIENTS, "rmse")
    )


def cluster_series(coefficients: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Run k-means on the standardised coefficients, adding the cluster ``group_no`` and ``distance`` to its centroid.

    Returns fewer than ``n_clusters`` clusters only if there are fewer distinct points. The input is scanned many
    times, so pass a stored or cached DataFrame.
    """
    series_df = coefficients.select("series_key", *PROFILE_COEFFICIENTS)
    points = series_df.withColumn("point", _standardised_point(series_df))
    n_clusters = points.select("point").distinct().limit(n_clusters).count()
    centroid_agg = array(
        *[expr(f"avg(point[{i}])") for i in range(len(PROFILE_COEFFICIENTS))]
    )
    for attempt in range(KMEANS_ATTEMPTS):
        clustered = _run_kmeans(points, n_clusters, attempt)
        centroids = dict(clustered.groupBy("group_no").agg(centroid_agg).collect())
        if len(centroids) == n_clusters:
            break
    else:
        raise RuntimeError(
            f"k-means left one of {n_clusters} groups empty in {KMEANS_ATTEMPTS} attempts."
        )
    centroid_array = lit([centroids[group_no] for group_no in sorted(centroids)]).cast(
        "array<array<double>>"
    )
    squared_distance = " + ".join(
        f"pow(point[{i}] - centre[{i}], 2)" for i in range(len(PROFILE_COEFFICIENTS))
    )
    return clustered.withColumn(
        "centre", try_element_at(centroid_array, "group_no")
    ).selectExpr(
        *series_df.columns, "group_no", f"sqrt({squared_distance}) AS distance"
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the size and mean coefficients of each cluster."""
    return clustered.groupBy("group_no").agg(
        count("*").alias("n_series"),
        *[avg(name).alias(name) for name in PROFILE_COEFFICIENTS],
    )


def _standardised_point(df: DataFrame) -> Column:
    stats = df.selectExpr(
        *[
            f"array(avg({name}), if(min({name}) = max({name}), 0, stddev_pop({name})))"
            for name in PROFILE_COEFFICIENTS
        ]
    ).first()
    return array(
        *[
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(PROFILE_COEFFICIENTS, stats)
        ]
    )


def _run_kmeans(points: DataFrame, n_clusters: int, attempt: int) -> DataFrame:
    if n_clusters < 2:
        return points.withColumn("group_no", lit(1))
    vectors = points.withColumn("features", array_to_vector(col("point")))
    kmeans = KMeans(k=n_clusters, maxIter=200, seed=attempt, initSteps=2 + attempt)
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .withColumn("group_no", expr("prediction + 1"))
    )
