"""Correlate tract income with market metrics and fit an occupancy regression.

Both use single-pass, mergeable moment aggregates, so a city's rows are never shuffled to one task.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.sql import literal
from lodgelens.models.features import deviation
from lodgelens.schemas import ENTIRE_HOME, SNAPSHOT_KEY

# Features are treated as collinear unless their correlation matrix determinant exceeds this value.
COLLINEARITY_TOLERANCE = 1e-12


def correlation(a: str, b: str) -> Column:
    """Return Pearson's r over rows where both columns are non-null, or null if either is constant.

    Spark's built-in ``corr`` fails the job on a constant column.
    """
    paired = [
        F.when(F.isnotnull(other), F.col(column)) for column, other in ((a, b), (b, a))
    ]
    a_varies, b_varies = (F.min(values) < F.max(values) for values in paired)
    denominator = F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b))
    r = F.greatest(F.least(F.regr_sxy(a, b) / denominator, F.lit(1.0)), F.lit(-1.0))
    return F.when(a_varies & b_varies & (denominator > 0), r)


def income_correlations(silver: DataFrame) -> DataFrame:
    """Correlate tract income with occupancy, revenue and reviews per month for each snapshot."""
    return (
        silver.filter("median_income IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            correlation("median_income", "estimated_occupancy_l365d").alias(
                "corr_occupancy"
            ),
            correlation("median_income", "estimated_revenue_l365d").alias(
                "corr_revenue"
            ),
            correlation("median_income", "reviews_per_month").alias("corr_reviews"),
        )
    )


def occupancy_regression(silver: DataFrame) -> DataFrame:
    """Regress occupancy on income (in 10,000s), capacity and an entire-home indicator per city.

    The OLS normal equations are solved with Cramer's rule on the correlation matrix, so feature
    scales do not affect precision. All estimates are null if there is no unique solution. In the
    formulas, ``a``, ``b`` and ``c`` are the features, ``y`` is occupancy, and ``ab`` is the
    correlation of ``a`` and ``b``.
    """
    features = {
        "income": "median_income / 10000",
        "accommodates": "double(accommodates)",
        "entire_home": f"double(room_type = '{ENTIRE_HOME}')",
    }
    variables = dict(zip("abc", features.values()), y="estimated_occupancy_l365d")
    moments = (
        silver.selectExpr("city", *(f"{expr} AS {v}" for v, expr in variables.items()))
        .dropna(subset=list(variables))
        .groupBy("city")
        .agg(
            F.count("*").alias("row_count"),
            *(F.avg(v).alias(f"mean_{v}") for v in variables),
            *(deviation(v).alias(f"sd_{v}") for v in variables),
            *(
                F.covar_pop(u, v).alias(f"cov_{u}{v}")
                for u, v in combinations(variables, 2)
            ),
        )
    )
    correlations = moments.selectExpr(
        "*",
        *(
            f"try_divide(cov_{u}{v}, sd_{u} * sd_{v}) AS {u}{v}"
            for u, v in combinations("abc", 2)
        ),
        *(f"coalesce(try_divide(cov_{v}y, sd_{v} * sd_y), 0) AS {v}y" for v in "abc"),
    )
    standardised = correlations.selectExpr(
        "*",
        "1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc AS determinant",
        f"if(determinant > {literal(COLLINEARITY_TOLERANCE)}, determinant, NULL) AS divisor",
        "(ay * (1 - bc * bc) + by * (ac * bc - ab) + cy * (ab * bc - ac)) / divisor AS beta_a",
        "(ay * (ac * bc - ab) + by * (1 - ac * ac) + cy * (ab * ac - bc)) / divisor AS beta_b",
        "(ay * (ab * bc - ac) + by * (ab * ac - bc) + cy * (1 - ab * ab)) / divisor AS beta_c",
    )
    slopes = {v: f"try_divide(beta_{v} * sd_y, sd_{v})" for v in "abc"}
    return standardised.selectExpr(
        "city",
        "row_count",
        f"mean_y - {' - '.join(f'{slopes[v]} * mean_{v}' for v in 'abc')} AS intercept",
        *(f"{slope} AS coef_{name}" for name, slope in zip(features, slopes.values())),
        "if(sd_y > 0, beta_a * ay + beta_b * by + beta_c * cy, NULL) AS r_squared",
    )
