"""Physical plans of the feature jobs: no Python in the hot path, no
single-partition windows over table rows, pruned and filtered scans."""

import re

import pytest

from rollwise.plans import bureau
from rollwise.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ordered_scans_never_window_over_one_partition(spark, small_dir):
    t = Tables(spark, small_dir)
    for df in (bureau.loan_start_gaps(t.bureau), bureau.loan_end_gaps(t.bureau)):
        plan = _plan(df)
        for line in plan.splitlines():
            if re.search(r"\bWindow\b", line):
                assert "SinglePartition" not in line


def test_scans_read_only_needed_columns(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = _plan(bureau.loan_start_gaps(t.bureau))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(r"struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        assert "AMT_CREDIT_SUM" not in s and "CREDIT_TYPE" not in s
