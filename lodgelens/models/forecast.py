"""Forecast each neighbourhood's listing count and occupancy at its city's next snapshot.

A neighbourhood has too few snapshots to fit its own model, so one pooled model is fitted per city:

    next = last + growth * last + pull * (neighbourhood running mean - last)

Residuals are scaled so that large and small neighbourhoods are comparable. Prediction intervals use
a quantile of the absolute scaled one-step residuals across all cities.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.sizing import broadcast_if_small
from lodgelens.schemas import NEIGHBOURHOOD_KEY
from lodgelens.storage.scratch import checkpointed

# Number of observed transitions at which a city's coefficients are halved. This shrinks forecasts
# based on little history towards the last observed value.
SHRINKAGE_STEPS = 20
DEFAULT_GAP_MONTHS = 3

_MEASURES = ("listing_count", "occupancy")


def forecast_supply(neighborhood_month: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Return the last value, forecast and prediction interval for each neighbourhood.

    Only neighbourhoods present in their city's latest month are included. ``coverage`` is the
    target probability that the interval contains the outcome. The interval is null if no
    neighbourhood has two months of data, and occupancy is null where it was not reported.
    ``neighborhood_month`` should be a materialised fact table.
    """
    transitions = checkpointed(_build_transitions(neighborhood_month))
    forecast = F.expr("greatest(last + coalesce(growth * last + pull * gap, 0), 0)")
    fitted = transitions.join(
        broadcast_if_small(_fit_coefficients(transitions)), ["city", "measure"], "left"
    )
    fitted = fitted.withColumn("forecast", forecast)
    scaled_residual = F.expr("abs(next - forecast) / unit")
    margins = fitted.groupBy("measure").agg(
        F.approx_percentile(scaled_residual, coverage).alias("margin")
    )
    forecasts = fitted.filter("period = latest_period").join(
        broadcast_if_small(margins), "measure"
    )

    output_exprs = {
        "last_{}": F.col("last"),
        "forecast_{}": F.col("forecast"),
        "{}_low": F.expr("if(margin * unit > forecast, 0, forecast - margin * unit)"),
        "{}_high": F.expr("forecast + margin * unit"),
    }
    columns = [
        F.max(F.when(F.col("measure") == measure, expr)).alias(
            name_template.format(measure)
        )
        for measure in _MEASURES
        for name_template, expr in output_exprs.items()
    ]
    return forecasts.groupBy(
        *NEIGHBOURHOOD_KEY,
        F.expr("int(target_period div 12)").alias("forecast_year"),
        F.expr("int(target_period % 12 + 1)").alias("forecast_month"),
    ).agg(*columns)


def _build_calendar(monthly_df: DataFrame) -> DataFrame:
    """Return the next, latest and forecast target periods for each city and ``period``."""
    city_window = Window.partitionBy("city")
    latest = F.max("period").over(city_window)
    median_gap = (
        F.median(F.col("next_period") - F.col("period")).over(city_window).cast("int")
    )
    return (
        monthly_df.select("city", "period")
        .distinct()
        .withColumn("next_period", F.lead("period").over(city_window.orderBy("period")))
        .select(
            "*",
            latest.alias("latest_period"),
            (latest + F.coalesce(median_gap, F.lit(DEFAULT_GAP_MONTHS))).alias(
                "target_period"
            ),
        )
    )


def _build_transitions(neighborhood_month: DataFrame) -> DataFrame:
    """Return the predictors and the ``next`` value for each neighbourhood, month and measure."""
    monthly_df = neighborhood_month.withColumn(
        "period", F.expr("12 * year + month - 1")
    )
    series_window = Window.partitionBy(*NEIGHBOURHOOD_KEY).orderBy("period")
    in_next_period = F.lead("period").over(series_window) == F.col("next_period")

    def build_transition(
        measure: str, value: Column, scale: Column, fill_value: float | None
    ) -> Column:
        next_value = F.when(in_next_period, F.lead(value).over(series_window))
        return F.struct(
            F.lit(measure).alias("measure"),
            value.alias("last"),
            (F.avg(value).over(series_window) - value).alias("gap"),
            scale.alias("unit"),
            next_value.when(F.isnotnull("next_period"), fill_value).alias("next"),
        )

    # The standard error scales with sqrt(n) for a count and with 1 / sqrt(n) for a mean.
    sqrt_n = F.expr("sqrt(greatest(listing_count, 1))")
    count = build_transition(
        "listing_count", F.col("listing_count").cast("double"), sqrt_n, fill_value=0.0
    )
    occupancy = build_transition(
        "occupancy", F.col("avg_estimated_occupancy"), 1 / sqrt_n, fill_value=None
    )
    return (
        monthly_df.join(
            broadcast_if_small(_build_calendar(monthly_df)), ["city", "period"]
        )
        .withColumn("steps", F.array(count, occupancy))
        .select(
            *NEIGHBOURHOOD_KEY,
            "period",
            "latest_period",
            "target_period",
            F.inline("steps"),
        )
        .filter("last IS NOT NULL")
    )


def _fit_coefficients(transitions: DataFrame) -> DataFrame:
    """Fit ``growth`` and ``pull`` (mean reversion) per city and measure by weighted least squares."""
    level, gap, change = (
        F.expr(f"({term}) / unit") for term in ("last", "gap", "next - last")
    )
    # A ridge penalty of 1 keeps the normal equations solvable when a city's data has no variation.
    level_level = F.sum(level * level) + 1
    gap_gap = F.sum(gap * gap) + 1
    level_gap = F.sum(level * gap)
    level_change = F.sum(level * change)
    gap_change = F.sum(gap * change)
    shrinkage_factor = F.count("*") / (F.count("*") + SHRINKAGE_STEPS)
    scale = F.try_divide(
        shrinkage_factor, level_level * gap_gap - level_gap * level_gap
    )
    return (
        transitions.filter("next IS NOT NULL")
        .groupBy("city", "measure")
        .agg(
            (scale * (level_change * gap_gap - gap_change * level_gap)).alias("growth"),
            (scale * (gap_change * level_level - level_change * level_gap)).alias(
                "pull"
            ),
        )
    )
