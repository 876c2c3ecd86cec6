"""Quality checks against their DuckDB cross-check SQL."""

import pytest

from tessera.operators import quality
from tessera.plans import quality_jobs as q
from tests.helpers import assert_same

CASES = [
    (q.run_check_user_behavior, quality.CHECK_USER_BEHAVIOR_SQL),
    (q.run_check_event_formats, quality.CHECK_EVENT_FORMATS_SQL),
    (q.run_check_completeness, quality.CHECK_COMPLETENESS_SQL),
    (q.run_check_timeliness, quality.CHECK_TIMELINESS_SQL),
    (q.run_check_duplicates, quality.CHECK_DUPLICATES_SQL),
    (q.run_check_references, quality.CHECK_REFERENCES_SQL),
    (q.run_profile_columns, quality.PROFILE_COLUMNS_SQL),
    (q.run_flag_outliers, quality.FLAG_OUTLIERS_SQL),
    (q.run_audit_report, quality.AUDIT_REPORT_SQL),
    (q.run_reconcile_layers, quality.RECONCILE_LAYERS_SQL),
    (q.run_check_product_analytics, quality.CHECK_PRODUCT_ANALYTICS_SQL),
    (q.run_validate_expectations, quality.VALIDATE_EXPECTATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert assert_same(job(spark, source), source, sql) > 0
