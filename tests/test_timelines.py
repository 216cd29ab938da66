"""The list of the riskiest loans, on a few made-up loans, and how decision-time features are summed."""

from rollwise.plans.timelines import riskiest_loans, run_decision_time_features


def test_riskiest_loans(spark):
    scores = [(1, 10, 0.5, 0, 1), (2, 10, 0.5 + 1e-12, 1, 1), (3, None, 2.0, None, 0), (4, 11, 1.0, 1, 1), (5, 12, 0.1, 0, 1)]
    table = spark.createDataFrame(scores, "SK_ID_BUREAU long, SK_ID_CURR long, RISK_SCORE double, TARGET int, TRAIN int")
    bureau = spark.createDataFrame([(i, "Active", "Car loan", None) for i in range(1, 6)], "SK_ID_BUREAU long, CREDIT_ACTIVE string, CREDIT_TYPE string, AMT_CREDIT_SUM_DEBT double")
    months = spark.createDataFrame([(i, -m, s) for i in range(1, 6) for m, s in enumerate("1C5")] + [(4, 0, "1")], "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    got = sorted((r.RANK, r.SK_ID_BUREAU, r.RELATIVE_RISK, r.LATE_MONTHS) for r in riskiest_loans(table, bureau, months, 3).collect())
    assert [g[:2] for g in got] == [(1, 4), (2, 1), (3, 2)]
    assert got[0][2:] == (0.5, 2)


def test_days_are_summed_after_rows_are_dealt_to_small_tasks(spark, small_dir):
    plan = run_decision_time_features(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    events = plan[plan.index("Union") :]
    assert "payments" in events and "Aggregate" not in events
