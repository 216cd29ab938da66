"""The wide feature tables, value by value, against pandas on the tables with nulls, repeated rows and repeated keys.

Each column's name says what it holds, so its values are worked out anew from its name.
"""

import os

import numpy as np
import pandas as pd
import pytest

from rollwise.plans import bureau, history
from tests.oracle import duck

APPLICANT, LOAN = "SK_ID_CURR", "SK_ID_BUREAU"


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def column_named(rows: pd.DataFrame, name: str) -> pd.Series:
    """A column of ``rows``, or the indicator of one value of a text column."""
    if name in rows:
        return rows[name].astype(float)
    source = max((c for c in rows if name.startswith(f"{c}_") and not pd.api.types.is_numeric_dtype(rows[c])), key=len)
    value = name[len(source) + 1 :]
    return (rows[source].isna() if value == "nan" else rows[source] == value).astype(float)


def statistic(values: pd.Series, keys: pd.Series, name: str) -> pd.Series:
    groups = values.groupby(keys)
    with np.errstate(invalid="ignore"):
        if name == "MEAN":
            return groups.apply(lambda v: v.dropna().to_numpy().mean() if v.notna().any() else np.nan)
        if name == "VAR":
            return groups.apply(lambda v: np.var(v.dropna().to_numpy(), ddof=1) if v.count() > 1 else np.nan)
        return getattr(groups, name.lower())()


def assert_rollup(found, rows: pd.DataFrame, prefixes: dict, columns: int) -> None:
    """Compare every column of a table with one row per applicant; ``prefixes`` give the rows that each covers."""
    found = found.toPandas().set_index(APPLICANT)
    rows = rows[rows[APPLICANT].notna()]
    assert sorted(found.index) == sorted(rows[APPLICANT].unique())
    assert len(found.columns) >= columns
    for name in found:
        prefix = next(p for p in prefixes if name.startswith(p))
        some = rows if prefixes[prefix] is None else rows[rows[prefixes[prefix][0]] == prefixes[prefix][1]]
        if name == f"{prefix}COUNT":
            expected = some.groupby(APPLICANT).size()
        elif name.endswith("_SIZE") and name[len(prefix) : -5] in rows:
            expected = some.groupby(APPLICANT).size()
        else:
            source, stat = name[len(prefix) :].rsplit("_", 1)
            expected = statistic(column_named(some, source), some[APPLICANT], stat)
        expected = expected.reindex(found.index).astype(float)
        np.testing.assert_allclose(found[name].astype(float), expected, rtol=1e-8, atol=1e-8, err_msg=name)


def test_previous_application_features(spark, odd_dir):
    rows = table(odd_dir, "previous_application")
    for c in history.PREVIOUS_SENTINEL_COLUMNS:
        rows[c] = rows[c].where(rows[c] != 365243)
    rows["APP_CREDIT_PERC"] = rows["AMT_APPLICATION"].astype(float) / rows["AMT_CREDIT"].astype(float)
    status = "NAME_CONTRACT_STATUS"
    prefixes = {"PREV_": None, "APPROVED_": (status, "Approved"), "REFUSED_": (status, "Refused")}
    assert_rollup(history.run_previous_application_features(spark, odd_dir), rows, prefixes, 100)


def test_monthly_balance_features(spark, odd_dir):
    assert_rollup(history.run_monthly_balance_features(spark, odd_dir), table(odd_dir, "pos_cash_balance"), {"POS_": None}, 10)


def test_card_balance_features(spark, odd_dir):
    assert_rollup(history.run_card_balance_features(spark, odd_dir), table(odd_dir, "credit_card_balance"), {"CC_": None}, 100)


def test_credit_history_rollup(spark, odd_dir):
    months = table(odd_dir, "bureau_balance")
    groups = months.groupby(LOAN)
    per_loan = groups["MONTHS_BALANCE"].agg(MONTHS_BALANCE_MIN="min", MONTHS_BALANCE_MAX="max", MONTHS_BALANCE_SIZE="size")
    for status in [*months["STATUS"].dropna().unique(), "nan"]:
        per_loan[f"STATUS_{status}_MEAN"] = column_named(months, f"STATUS_{status}").groupby(months[LOAN]).mean()
    rows = table(odd_dir, "bureau").merge(per_loan, "left", left_on=LOAN, right_index=True)
    prefixes = {"BURO_": None, "ACTIVE_": ("CREDIT_ACTIVE", "Active"), "CLOSED_": ("CREDIT_ACTIVE", "Closed")}
    assert_rollup(bureau.run_credit_history_rollup(spark, odd_dir), rows, prefixes, 70)


def test_balance_history(spark, odd_dir):
    found = bureau.run_balance_history(spark, odd_dir).toPandas()
    scores = duck(odd_dir, bureau.LOAN_RISK_SCORES_SQL)
    keys = [LOAN, APPLICANT]
    found, scores = (df.sort_values(keys).reset_index(drop=True) for df in (found, scores))
    for c in scores:
        np.testing.assert_allclose(found[c].astype(float), scores[c].astype(float), rtol=1e-9, atol=1e-12, err_msg=c)
    rows = table(odd_dir, "bureau_balance")
    weight = {"C": 0, "X": 0.1, "0": 0, "1": 1, "2": 2, "3": 3, "4": 4, "5": 5}
    cells = {(loan, -month): weight.get(status, -3) for loan, month, status in rows[[LOAN, "MONTHS_BALANCE", "STATUS"]].itertuples(index=False)}
    ages = [c for c in found if c.isdigit()]
    assert {int(a) for a in ages} == {-m for m in rows["MONTHS_BALANCE"]}
    for age in ages:
        assert found[age].tolist() == [cells.get((loan, int(age)), -3) for loan in found[LOAN]]


def test_category_shares(spark, odd_dir):
    found = {tuple(r[:4]): r[4] for r in history.run_category_shares(spark, odd_dir).collect()}
    expected = {}
    for name in ("bureau", "previous_application", "pos_cash_balance", "credit_card_balance"):
        rows = table(odd_dir, name)
        for c in rows.select_dtypes(exclude="number"):
            shares = rows[c].groupby(rows[APPLICANT]).value_counts(normalize=True, dropna=False)
            expected |= {(name, a, c, None if pd.isna(v) else v): s for (a, v), s in shares.items()}
    assert found == pytest.approx(expected)
