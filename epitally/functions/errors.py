"""Per-row prediction errors and aggregate regression metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnOrName, as_column
from epitally.functions.numeric import steady_mean, has_multiple_values


def residual(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> Column:
    """Return the signed error, which is positive when the model overpredicts."""
    return as_column(prediction) - as_column(actual)


def absolute_error(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> Column:
    return F.abs(residual(actual, prediction))


def squared_error(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> Column:
    error = residual(actual, prediction).cast("double")
    return error * error


def rmse(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> Column:
    """Aggregate: root mean squared error over rows where both values are non-null."""
    return F.sqrt(steady_mean(squared_error(actual, prediction)))


def r2(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> Column:
    """Aggregate: coefficient of determination (R2) over rows where both values are non-null.

    It is negative for a model worse than the mean baseline, and null if ``actual`` is constant.
    """
    label = F.when(as_column(prediction).isNotNull(), as_column(actual))
    unexplained_fraction = F.try_divide(
        F.avg(squared_error(actual, prediction)), F.var_pop(label)
    )
    return F.when(has_multiple_values(label), 1 - unexplained_fraction)


def identity_line_extent(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> Column:
    """Aggregate: the largest actual or predicted value, used to end a chart's identity line."""
    return F.max(F.greatest(actual, prediction))


def magnitude_band(value: ColumnOrName) -> Column:
    """Return the number of digits before the decimal point, or 0 for values below 1."""
    value = as_column(value)
    exponent = F.floor(F.log10(value))
    # Floating-point log10 rounds up to an integer for values just below a power of ten.
    n_digits = F.when(F.pow(10.0, exponent) > value, exponent).otherwise(exponent + 1)
    return F.when(value < 1, 0).otherwise(n_digits).cast("int")
