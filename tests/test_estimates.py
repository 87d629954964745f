"""Tests that approximate results stay within their stated error bounds of the exact results."""

import pytest

from tallyhouse.jobs import analytics
from tests.support.compare import rows_of, select

parametrize_folders = pytest.mark.parametrize("folder", ["large_dir", "messy_dir"])


@pytest.mark.parametrize(
    "folder, report_share, ignore_share",
    [
        ("large_dir", 0.001, 0.0005),
        ("large_dir", 0.004, 0.002),
        ("messy_dir", 0.02, 0.015),
    ],
)
def test_approx_heavy_return_pairs_meets_error_bounds(
    spark, request, folder, report_share, ignore_share
):
    data_dir = request.getfixturevalue(folder)
    exact_rows = select(
        data_dir,
        """SELECT distributor_id, product_id, count(*) FROM stage_transactions
           WHERE is_returned AND distributor_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL""",
    )
    exact_counts = {
        (distributor, product): count for distributor, product, count in exact_rows
    }
    total = sum(exact_counts.values())
    approx_rows = rows_of(
        analytics.approx_heavy_return_pairs(spark, data_dir, report_share, ignore_share)
    )
    estimates = {
        (distributor, product): count for distributor, product, count in approx_rows
    }
    heavy_hitters = {
        pair for pair, count in exact_counts.items() if count >= report_share * total
    }
    assert (
        heavy_hitters
        and heavy_hitters <= estimates.keys()
        and len(estimates) == len(approx_rows)
    )
    for pair, estimate in estimates.items():
        assert (
            exact_counts[pair]
            >= ignore_share * total
            >= abs(estimate - exact_counts[pair])
        )
