"""Render charts without a plotting library, as SVG built by SQL expressions or as small PNG images."""

from typing import Literal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    format_string,
    least,
    length,
    lit,
    pandas_udf,
    transform,
    unix_date,
)

from panelcast.kernels.raster import BOTTOM, LEFT, RIGHT, TOP, render_line_chart

ImageFormat = Literal["svg", "png"]

_HOLDOUT_SVG_TEMPLATE = f"""<svg xmlns="http://www.w3.org/2000/svg" width="800" height="400" font-family="sans-serif" \
font-size="12">
<rect width="800" height="400" fill="white"/>
<rect x="{LEFT}" y="{TOP}" width="{RIGHT - LEFT}" height="{BOTTOM - TOP}" fill="none" stroke="lightgray"/>
<text x="{LEFT}" y="{TOP - 20}" font-size="%.2f">%s: actual and predicted CO2, tons per head</text>
<text x="{LEFT - 8}" y="{TOP + 4}" text-anchor="end">%.2f</text>
<text x="{LEFT - 8}" y="{BOTTOM + 4}" text-anchor="end">%.2f</text>
<text x="{LEFT}" y="{BOTTOM + 18}">%s</text>
<text x="{RIGHT}" y="{BOTTOM + 18}" text-anchor="end">%s</text>
<g fill="none" stroke-width="2" stroke-linecap="round" stroke-linejoin="round">
<g stroke="steelblue"><polyline id="actual" points="%s"/><path d="M320 378h28"/></g>
<g stroke="darkorange" stroke-dasharray="6 4"><polyline id="predicted" points="%s"/><path d="M420 378h28"/></g>
</g>
<text x="354" y="382">Actual</text>
<text x="454" y="382">Predicted</text>
</svg>
"""


def _escape_xml(col_name: str) -> Column:
    return expr(
        rf"replace(replace(regexp_replace({col_name}, r'\p{{Cntrl}}', ' '), '&', '&amp;'), '<', '&lt;')"
    )


def _polyline_points(value_field: str) -> Column:
    """Build a polyline's ``points`` attribute. A single point is duplicated so that it renders as a dot."""
    x_scaled = "coalesce(try_divide(datediff(p.target_date, first_date), datediff(last_date, first_date)), 0.5)"
    y_scaled = f"coalesce(try_divide(p.{value_field} - low, high - low), 0.5)"
    point = f"format_string('%.1f,%.1f', {LEFT} + {RIGHT - LEFT} * {x_scaled}, {BOTTOM} - {BOTTOM - TOP} * {y_scaled})"
    return expr(
        f"array_join(transform(if(size(points) = 1, points || points, points), p -> {point}), ' ')"
    )


def _render_svg() -> Column:
    date_labels = expr("string(first_date)"), expr("string(last_date)")
    polylines = _polyline_points("y"), _polyline_points("yhat")
    # Reduce the font size of long titles so that they fit within the image.
    title_size = least(lit(15.0), 1200 / (length("series_key") + 40))
    return format_string(
        _HOLDOUT_SVG_TEMPLATE,
        title_size,
        _escape_xml("series_key"),
        "high",
        "low",
        *date_labels,
        *polylines,
    )


def _render_png() -> Column:
    def render_chart(key: str, days, y, yhat) -> bytes:
        return render_line_chart(
            f"{key}: actual and predicted co2, tons per head",
            days,
            {"Actual": y, "Predicted": yhat},
        )

    @pandas_udf("binary")
    def render_charts_udf(
        keys: pd.Series, days: pd.Series, y: pd.Series, yhat: pd.Series
    ) -> pd.Series:
        return pd.Series(map(render_chart, keys, days, y, yhat), dtype=object)

    return render_charts_udf(
        "series_key",
        transform("points.target_date", unix_date),
        "points.y",
        "points.yhat",
    )


def holdout_charts(
    predictions: DataFrame, image_format: ImageFormat = "svg"
) -> DataFrame:
    """Render an actual-versus-predicted chart per series, with ``n_points``, ``file_name`` and the image as ``content``."""
    return (
        predictions.groupBy("series_key")
        .agg(
            expr("sort_array(collect_list(struct(target_date, y, yhat))) AS points"),
            expr("min(target_date) AS first_date"),
            expr("max(target_date) AS last_date"),
            expr("min(least(y, yhat)) AS low"),
            expr("max(greatest(y, yhat)) AS high"),
        )
        .select(
            "series_key",
            expr("size(points) AS n_points"),
            concat("series_key", lit(f"_forecast.{image_format}")).alias("file_name"),
            {"svg": _render_svg, "png": _render_png}[image_format]().alias("content"),
        )
    )
