"""Test that jobs do not drop or duplicate rows when Spark recomputes lost shuffle output."""

import pytest

from forkline.plans.coverage import pairs
from forkline.plans.coverage.sql import COVERAGE, HOME_METRO_COVERAGE
from tests.comparison import assert_matches_sql
from tests.failures import losing_shuffle_output

EXPECTED = {
    pairs.delivery_coverage: HOME_METRO_COVERAGE,
    pairs.publish_delivery_coverage: COVERAGE,
}


@pytest.mark.parametrize("job", EXPECTED)
def test_results_are_correct_after_shuffle_output_loss(spark, small_dir, job):
    with losing_shuffle_output(spark):
        assert_matches_sql(job(spark, small_dir), EXPECTED[job], small_dir)
