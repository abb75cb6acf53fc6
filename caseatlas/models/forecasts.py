"""One-week-ahead forecasts from linear models pooled across all places.

Each past week of each place is a training example, labelled with the following week's outcome.
Features use no data after ``cutoff``; the week after it is read only to report actuals.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseatlas.days import DayRange
from caseatlas.functions.bands import THRESHOLDS, band
from caseatlas.functions.dates import day_literal
from caseatlas.operators.cleaning import filter_valid_reports
from caseatlas.operators.filters import filter_date_range
from caseatlas.schema import DAY, PLACE
from caseatlas.session import materialize

# Sample weights decay by this factor per week of age, since epidemic dynamics change over time.
_WEEKLY_DECAY = 0.8
# Log-growth limit: more than doubling usually indicates a backlog, which is followed by a drop.
_STEADY_GROWTH_LIMIT = 0.7
# Log growth beyond this indicates a data error or reporting halt, which must not dominate the fit.
_EXTREME_GROWTH_LIMIT = 2.0
_REGULARISATION = 1e-4


def forecast_cases(reports: DataFrame, cutoff: date) -> DataFrame:
    """Forecast next week's cases for each place that reported in the seven days up to ``cutoff``.

    The model predicts log growth, so small and large places contribute equally to the fit.
    """
    history = _build_weekly_history(
        filter_valid_reports(reports), PLACE, "confirmed_change", cutoff
    )
    label = _clip(F.log1p("next_cases") - F.log1p("cases"), _EXTREME_GROWTH_LIMIT)
    estimator = LinearRegression(
        solver="normal", regParam=_REGULARISATION, weightCol="weight"
    )
    log_growth = _clip(
        _fit_linear_predictor(estimator, history, _trend_features(), label),
        _EXTREME_GROWTH_LIMIT,
    )
    return history.filter(F.col("week") == 0).select(
        *PLACE,
        F.col("cases").alias("last_week"),
        F.greatest(F.expm1(F.log1p("cases") + log_growth), F.lit(0)).alias("forecast"),
        F.col("next_cases").alias("actual"),
    )


def band_rise_odds(regional: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of a higher band next week for each region below the top band."""
    thresholds = THRESHOLDS["confirmed"]
    history = (
        _build_weekly_history(regional, ["region"], "confirmed", cutoff)
        .withColumn("band", band(F.col("cases")))
        .withColumn("rose", band(F.col("next_cases")) > F.col("band"))
        .filter(F.col("band") < len(thresholds))
    )
    log_next_threshold = _safe_log1p(F.get(F.lit(list(thresholds)), "band"))
    threshold_gap = log_next_threshold - _safe_log1p(F.col("cases"))
    was_higher = F.coalesce(band(F.col("before.cases")) > F.col("band"), F.lit(False))
    features = [
        threshold_gap,
        F.sqrt(threshold_gap),
        was_higher.cast("int"),
        *_trend_features(),
    ]
    estimator = LogisticRegression(
        regParam=_REGULARISATION, tol=1e-4, weightCol="weight"
    )
    log_odds = _fit_linear_predictor(
        estimator, history, features, F.col("rose").cast("double")
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return history.filter(F.col("week") == 0).select(
        "region", "band", probability, "rose"
    )


def _build_weekly_history(
    df: DataFrame, keys: Sequence[str], cases_col: str, cutoff: date
) -> DataFrame:
    """Aggregate by key and reported week, adding two lagged weeks and the next week's cases.

    ``week`` is 0 for the seven days up to ``cutoff`` and negative for earlier weeks.
    ``late_cases`` covers the last three days of the week. ``days`` counts the reported days with a
    bitmask, which avoids the extra shuffle of a distinct count.
    """
    day_offset = F.datediff(DAY, day_literal(cutoff)) + 6
    day_in_week = F.pmod(day_offset, F.lit(7))
    weekly_totals = (
        filter_date_range(df, DayRange(last=cutoff + timedelta(weeks=1)))
        .groupBy(*keys, F.floor(day_offset / 7).alias("week"))
        .agg(
            F.sum(cases_col).alias("cases"),
            F.sum(F.when(day_in_week >= 4, F.col(cases_col)).otherwise(0)).alias(
                "late_cases"
            ),
            F.bit_count(
                F.bit_or(F.call_function("shiftleft", F.lit(1), day_in_week))
            ).alias("days"),
        )
    )

    def get_week_at_offset(offset: int) -> Column:
        window = Window.partitionBy(*keys).orderBy("week").rangeBetween(offset, offset)
        return F.first(F.struct("cases", "late_cases", "days")).over(window)

    lag_lead_columns = {
        "before": get_week_at_offset(-1),
        "earlier": get_week_at_offset(-2),
        "next_cases": F.zeroifnull(get_week_at_offset(1)["cases"]),
    }
    return materialize(weekly_totals.withColumns(lag_lead_columns))


def _safe_log1p(cases: Column) -> Column:
    return F.when(cases < 0, 0).otherwise(F.log1p(cases))


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def _trend_features() -> list[Column]:
    def log_growth(current_col: str, previous_col: str) -> Column:
        return _clip(
            F.zeroifnull(
                _safe_log1p(F.col(current_col)) - _safe_log1p(F.col(previous_col))
            ),
            _EXTREME_GROWTH_LIMIT,
        )

    log_cases = F.least(_safe_log1p(F.col("cases")), F.lit(10))
    latest_growth = log_growth("cases", "before.cases")
    # A name seen on at most two days and absent the week before is usually a one-off misspelling.
    is_likely_typo = (F.col("days") <= 2) & F.isnull("before")
    return [
        log_cases,
        _clip(latest_growth, _STEADY_GROWTH_LIMIT),
        F.greatest(latest_growth - _STEADY_GROWTH_LIMIT, F.lit(0)),
        F.least(latest_growth + _STEADY_GROWTH_LIMIT, F.lit(0)),
        _clip(log_growth("before.cases", "earlier.cases"), _STEADY_GROWTH_LIMIT),
        _clip(log_growth("late_cases", "before.late_cases"), _STEADY_GROWTH_LIMIT),
        F.zeroifnull(F.col("days") - F.col("before.days")) / 7,
        F.when(is_likely_typo, log_cases).otherwise(0),
    ]


def _fit_linear_predictor(
    estimator: Predictor, history: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit on the weeks with known labels and return the linear predictor as a column expression.

    The predictor is 0 if there is no training data. Coefficients are rounded so that they don't
    depend on the order in which partitions were summed.
    """
    training_data = history.filter(F.col("week") < 0).select(
        array_to_vector(F.array(*features)).alias("features"),
        label.alias("label"),
        F.greatest(F.pow(_WEEKLY_DECAY, -F.col("week")), F.lit(1e-9)).alias("weight"),
    )
    if training_data.isEmpty():
        return F.lit(0.0)
    model = estimator.fit(training_data)
    terms = zip(features, model.coefficients.toArray().round(6).tolist(), strict=True)
    return sum(feature * coefficient for feature, coefficient in terms) + round(
        model.intercept, 6
    )
