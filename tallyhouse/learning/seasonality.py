"""Seasonal fitting and anomaly scoring for one daily revenue series. Runs in Spark's Python workers."""

import numpy as np
import pandas as pd

# Minimum number of days with revenue needed to identify an outlier.
_MIN_TRADING_DAYS = 3
_INSUFFICIENT_DATA_REASON = f"fewer than {_MIN_TRADING_DAYS} days with revenue"
_FIT_ITERATIONS = 12
# Huber threshold: days beyond this many standard deviations are down-weighted so anomalies do not skew the fit.
_FULL_WEIGHT_SCORE = 2.0
# Factors converting median and mean absolute deviation to standard deviation, assuming a normal distribution.
_PER_MEDIAN_DEVIATION = 1.4826
_PER_MEAN_DEVIATION = 1.2533
_RIDGE_PENALTY = 0.5
# Noise floor, even for a perfectly regular series, as a fraction of the square root of a typical day's revenue.
_MIN_SPREAD = 0.005


def _build_design_matrix(series: pd.DataFrame) -> np.ndarray:
    """Build columns for the intercept, linear trend, and weekday, month and month-end indicators."""
    days = series["date"].to_numpy("datetime64[D]")
    months = days.astype("datetime64[M]")
    epoch_days = days.astype(int)
    days_to_next_month = ((months + 1).astype("datetime64[D]") - days).astype(int)
    return np.column_stack(
        [
            np.ones(len(days)),
            (epoch_days - epoch_days.mean()) / max(np.ptp(epoch_days), 365),
            np.eye(7)[epoch_days % 7],
            np.eye(12)[months.astype(int) % 12],
            days_to_next_month[:, None] == np.arange(1, 4),
        ]
    )


def _standardize_residuals(
    observed: np.ndarray, expected: np.ndarray, fit_mask: np.ndarray
) -> np.ndarray:
    """Scale residuals by the robust standard deviation of fitted days or days with revenue, whichever is larger.

    The latter keeps normal sales in an intermittent series from looking anomalous against its zero-revenue days.
    The mean absolute deviation replaces the median when most days are fitted exactly. It excludes the largest
    residual, which in a short series would mask itself by inflating the scale.
    """
    abs_residuals = np.abs(observed - expected)
    scale = max(
        max(
            _PER_MEDIAN_DEVIATION * np.median(subset),
            _PER_MEAN_DEVIATION * np.sort(subset)[:-1].mean(),
            _MIN_SPREAD,
        )
        for subset in (abs_residuals[fit_mask], abs_residuals[observed > 0])
    )
    return (observed - expected) / scale


def score_series(series: pd.DataFrame) -> pd.DataFrame:
    """Add `expected_ngn` and a z-score (`score`) to each day, or set `unscored_because` if data is insufficient.

    Daily revenue is a sum of sales, so its variance grows with its level; a square-root transform stabilizes it.
    The transformed series is fitted as a product of trend and seasonal factors using robust Gauss-Newton steps.
    Expected revenue is zero on weekdays that never have revenue. Days after the last sale are scored but excluded
    from the fit, so that a series that has stopped is not mistaken for a downward trend.
    """
    sqrt_revenue = np.sqrt(series["revenue_ngn"].to_numpy(float).clip(min=0))
    if np.count_nonzero(sqrt_revenue) < _MIN_TRADING_DAYS:
        return series.assign(
            expected_ngn=np.nan,
            score=np.nan,
            unscored_because=_INSUFFICIENT_DATA_REASON,
        )

    epoch_days = series["date"].to_numpy("datetime64[D]").astype(int)
    is_trading_weekday = np.isin(epoch_days % 7, epoch_days[sqrt_revenue > 0] % 7)
    fit_mask = is_trading_weekday & (epoch_days <= epoch_days[sqrt_revenue > 0].max())
    scale = np.median(sqrt_revenue[sqrt_revenue > 0])
    observed = sqrt_revenue / scale
    design_matrix = _build_design_matrix(series)
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (design_matrix.shape[1] - 1))
    coefficients = np.zeros(design_matrix.shape[1])
    expected = is_trading_weekday.astype(float)
    for _ in range(_FIT_ITERATIONS):
        scores = np.abs(_standardize_residuals(observed, expected, fit_mask))
        weights = fit_mask * _FULL_WEIGHT_SCORE / np.maximum(scores, _FULL_WEIGHT_SCORE)
        jacobian = design_matrix * expected[:, None]
        neg_gradient = (
            jacobian.T @ (weights * (observed - expected)) - penalty @ coefficients
        )
        coefficients += np.linalg.solve(
            jacobian.T @ (jacobian * weights[:, None]) + penalty, neg_gradient
        ).clip(-1, 1)
        expected = is_trading_weekday * np.exp(design_matrix @ coefficients)
    scores = _standardize_residuals(observed, expected, fit_mask)
    return series.assign(
        expected_ngn=(expected * scale) ** 2, score=scores, unscored_because=None
    )
