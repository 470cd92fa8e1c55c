"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from support import assert_same_rows, duck
from vigil.jobs import  routing


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "sf_odd"])
def test_standin_backfill_matches_reference_sql(spark, request, which):
    # A running variance differs in its last digits with the order of summing, hence the wider tolerance.
    root = request.getfixturevalue(which)
    assert_same_rows(
        routing.standin_alert_backfill(spark, root), duck(root, routing.STANDIN_ALERT_BACKFILL_SQL), rel=5e-6
    )
