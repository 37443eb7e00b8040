"""Forecast error metrics as aggregate expressions over the actual value ``y`` and a prediction column."""

from pyspark.sql import Column
from pyspark.sql.functions import count, expr, sqrt

# Added to the MAPE denominator so that an actual value of zero gives a very large but finite error.
MAPE_OFFSET = 1e-9


def mae(yhat: str = "yhat") -> Column:
    """Compute the mean absolute error."""
    return expr(f"avg(abs(y - {yhat}))")


def mse(yhat: str = "yhat", where: str = "true") -> Column:
    """Compute the mean squared error over the rows matching ``where``."""
    return expr(f"avg((y - {yhat}) * (y - {yhat})) FILTER (WHERE {where})")


def rmse(yhat: str = "yhat", where: str = "true") -> Column:
    """Compute the root mean squared error over the rows matching ``where``."""
    return sqrt(mse(yhat, where))


def mape(yhat: str = "yhat") -> Column:
    """Compute the mean absolute percentage error."""
    return expr(f"100 * avg(abs(try_divide(y - {yhat}, y + {MAPE_OFFSET})))")


def error_metrics(yhat: str = "yhat") -> list[Column]:
    """Return the standard metric columns: ``n_test``, ``mae``, ``rmse`` and ``mape``."""
    return [
        count("*").alias("n_test"),
        mae(yhat).alias("mae"),
        rmse(yhat).alias("rmse"),
        mape(yhat).alias("mape"),
    ]
