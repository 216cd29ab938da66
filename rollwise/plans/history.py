"""Rollups of the lender's own histories: earlier applications, monthly
cash/consumer and card balances, and instalment payments.

Each history is reduced to one row per applicant by a single aggregation
keyed by ``SK_ID_CURR``: numeric statistics from a spec, shares of every text
value and a row count. Subsets (approved and refused applications) are
conditional aggregates inside the same pass. Hot applicants are harmless
here: every statistic is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.scalar import positive_part, ratio, sentinel_to_null
from rollwise.operators.aggregate import long_shares, share_columns, spec_columns
from rollwise.operators.encode import fit_one_hot, fit_vocabulary, string_columns, vocabulary_table
from rollwise.sources.sinks import write_table
from rollwise.sources.tables import Tables
from rollwise.session import output_dir

CURR = "SK_ID_CURR"
PREV = "SK_ID_PREV"

PREVIOUS_SENTINEL_COLUMNS = [
    "DAYS_FIRST_DRAWING",
    "DAYS_FIRST_DUE",
    "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE",
    "DAYS_TERMINATION",
]

PREVIOUS_NUMERIC_SPEC = {
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_APPLICATION": ["min", "max", "mean"],
    "AMT_CREDIT": ["min", "max", "mean"],
    "APP_CREDIT_PERC": ["min", "max", "mean", "var"],
    "AMT_DOWN_PAYMENT": ["min", "max", "mean"],
    "AMT_GOODS_PRICE": ["min", "max", "mean"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["min", "max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
}

POS_SPEC = {
    "MONTHS_BALANCE": ["max", "mean", "size"],
    "SK_DPD": ["max", "mean"],
    "SK_DPD_DEF": ["max", "mean"],
}

INSTALMENT_SPEC = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "DPD": ["max", "mean", "sum"],
    "DBD": ["max", "mean", "sum"],
    "PAYMENT_PERC": ["max", "mean", "sum", "var"],
    "PAYMENT_DIFF": ["max", "mean", "sum", "var"],
    "AMT_INSTALMENT": ["max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum"],
}

CARD_STATISTICS = ["min", "max", "mean", "sum", "var"]


# --- earlier applications ---------------------------------------------------------


def clean_previous_applications(previous: DataFrame) -> DataFrame:
    """Clear the 365243 sentinel in five day columns; add asked-over-granted ratio."""
    return previous.withColumns(
        {c: sentinel_to_null(c) for c in PREVIOUS_SENTINEL_COLUMNS}
        | {"APP_CREDIT_PERC": ratio("AMT_APPLICATION", "AMT_CREDIT")}
    )


def run_previous_application_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    prev = clean_previous_applications(Tables(spark, tables_dir).previous_application)
    return prev.select(PREV, CURR, *PREVIOUS_SENTINEL_COLUMNS, "APP_CREDIT_PERC")


PREVIOUS_APPLICATION_CLEANING_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR,
       nullif(DAYS_FIRST_DRAWING, 365243) AS DAYS_FIRST_DRAWING,
       nullif(DAYS_FIRST_DUE, 365243) AS DAYS_FIRST_DUE,
       nullif(DAYS_LAST_DUE_1ST_VERSION, 365243) AS DAYS_LAST_DUE_1ST_VERSION,
       nullif(DAYS_LAST_DUE, 365243) AS DAYS_LAST_DUE,
       nullif(DAYS_TERMINATION, 365243) AS DAYS_TERMINATION,
       CASE WHEN AMT_CREDIT = 0 THEN (CASE WHEN AMT_APPLICATION > 0 THEN 'inf'::DOUBLE
                                           WHEN AMT_APPLICATION < 0 THEN '-inf'::DOUBLE END)
            ELSE AMT_APPLICATION / AMT_CREDIT END AS APP_CREDIT_PERC
FROM previous_application
"""


def previous_application_features(previous: DataFrame, nan_as_category: bool = True) -> DataFrame:
    """Per applicant: numeric aggregates under PREV_, APPROVED_ and REFUSED_ and
    the share of every category value under PREV_, in one aggregation."""
    prev = clean_previous_applications(previous)
    vocab = fit_vocabulary(prev, string_columns(prev))
    status = F.col("NAME_CONTRACT_STATUS")
    aggs = spec_columns(PREVIOUS_NUMERIC_SPEC, "PREV_")
    aggs += share_columns(vocab, "PREV_", nan_indicator=nan_as_category)
    aggs += spec_columns(PREVIOUS_NUMERIC_SPEC, "APPROVED_", segment=status.eqNullSafe("Approved"))
    aggs += spec_columns(PREVIOUS_NUMERIC_SPEC, "REFUSED_", segment=status.eqNullSafe("Refused"))
    return prev.filter(F.col(CURR).isNotNull()).groupBy(CURR).agg(*aggs)


def run_previous_application_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return previous_application_features(Tables(spark, tables_dir).previous_application)


def run_one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the indicator vocabulary of the earlier applications."""
    prev = Tables(spark, tables_dir).previous_application
    return write_table(vocabulary_table(prev, string_columns(prev)), output_dir(spark, "one_hot_vocabulary"))


# --- monthly cash and consumer loan balances ------------------------------------------


def monthly_balance_features(pos_cash: DataFrame, nan_as_category: bool = True) -> DataFrame:
    """Per applicant: month and days-past-due statistics, status shares, row count."""
    vocab = fit_vocabulary(pos_cash, string_columns(pos_cash))
    aggs = spec_columns(POS_SPEC, "POS_")
    aggs += share_columns(vocab, "POS_", nan_indicator=nan_as_category)
    aggs.append(F.count(F.lit(1)).alias("POS_COUNT"))
    return pos_cash.filter(F.col(CURR).isNotNull()).groupBy(CURR).agg(*aggs)


def run_monthly_balance_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_balance_features(Tables(spark, tables_dir).pos_cash_balance)


# --- instalment payments ------------------------------------------------------------


def payment_derivations(payments: DataFrame) -> DataFrame:
    """Per payment: paid fraction, shortfall, days late and days early."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    early = F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT")
    return payments.withColumns(
        {
            "PAYMENT_PERC": ratio("AMT_PAYMENT", "AMT_INSTALMENT"),
            "PAYMENT_DIFF": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"),
            "DPD": positive_part(late).cast("long"),
            "DBD": positive_part(early).cast("long"),
        }
    )


def run_payment_derivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_derivations(Tables(spark, tables_dir).installments_payments)


PAYMENT_DERIVATIONS_SQL = """
SELECT *,
       CASE WHEN AMT_INSTALMENT = 0 THEN (CASE WHEN AMT_PAYMENT > 0 THEN 'inf'::DOUBLE
                                               WHEN AMT_PAYMENT < 0 THEN '-inf'::DOUBLE END)
            ELSE AMT_PAYMENT / AMT_INSTALMENT END AS PAYMENT_PERC,
       AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
       CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0 END AS DPD,
       CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0 END AS DBD
FROM installments_payments
"""


def installment_feature_aggregates(nan_vocab: dict | None = None) -> list:
    aggs = spec_columns(INSTALMENT_SPEC, "INSTAL_")
    if nan_vocab:
        aggs += share_columns(nan_vocab, "INSTAL_")
    aggs.append(F.count(F.lit(1)).alias("INSTAL_COUNT"))
    return aggs


def installment_rows(payments: DataFrame) -> DataFrame:
    """Derived per-payment columns, with day counts as doubles for averaging."""
    d = payment_derivations(payments)
    return d.withColumns(
        {
            "DPD": F.col("DPD").cast("double"),
            "DBD": F.col("DBD").cast("double"),
            "DAYS_ENTRY_PAYMENT": F.col("DAYS_ENTRY_PAYMENT").cast("double"),
        }
    )


def installment_features(payments: DataFrame, nan_as_category: bool = True) -> DataFrame:
    """Per applicant: 25 payment statistics and the row count, prefixed INSTAL_."""
    cats = string_columns(payments)
    vocab = fit_vocabulary(payments, cats) if cats else None
    rows = installment_rows(payments)
    return rows.filter(F.col(CURR).isNotNull()).groupBy(CURR).agg(*installment_feature_aggregates(vocab))


def run_installment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = installment_features(Tables(spark, tables_dir).installments_payments)
    return write_table(table, output_dir(spark, "installment_features"))


def _installment_features_sql() -> str:
    names = {"min": "min", "max": "max", "mean": "avg", "sum": "sum", "var": "var_samp", "nunique": "count"}
    cols = []
    for c, stats in INSTALMENT_SPEC.items():
        for s in stats:
            expr = c if c not in ("DPD", "DBD", "DAYS_ENTRY_PAYMENT") else f"{c}::DOUBLE"
            if s == "nunique":
                cols.append(f"count(DISTINCT {c}) AS INSTAL_{c}_NUNIQUE")
            elif s == "sum":
                cols.append(f"coalesce(sum({expr}), 0) AS INSTAL_{c}_SUM")
            elif s == "var":
                cols.append(
                    f"CASE WHEN bool_or(isinf({expr})) THEN NULL ELSE var_samp({expr}) END AS INSTAL_{c}_VAR"
                )
            else:
                cols.append(f"{names[s]}({expr}) AS INSTAL_{c}_{s.upper()}")
    return (
        "WITH d AS (" + PAYMENT_DERIVATIONS_SQL + ")\nSELECT SK_ID_CURR,\n  "
        + ",\n  ".join(cols)
        + ",\n  count(*) AS INSTAL_COUNT\nFROM d GROUP BY SK_ID_CURR"
    )


INSTALLMENT_FEATURES_SQL = _installment_features_sql()


# --- card balances ---------------------------------------------------------------------


def card_balance_features(cards: DataFrame, nan_as_category: bool = True) -> DataFrame:
    """Per applicant: min, max, mean, sum and variance of every card column and
    status indicator, prefixed CC_, and the row count."""
    model = fit_one_hot(cards, string_columns(cards), nan_indicator=nan_as_category)
    d = model.transform(cards).drop(PREV)
    spec = {c: CARD_STATISTICS for c in d.columns if c != CURR}
    aggs = spec_columns(spec, "CC_") + [F.count(F.lit(1)).alias("CC_COUNT")]
    return d.filter(F.col(CURR).isNotNull()).groupBy(CURR).agg(*aggs)


def run_card_balance_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_balance_features(Tables(spark, tables_dir).credit_card_balance)


# --- long-form category shares and coverage ------------------------------------------

SHARE_TABLES = ["bureau", "previous_application", "pos_cash_balance", "credit_card_balance"]


def category_shares(tables: dict[str, DataFrame]) -> DataFrame:
    """Per source table, applicant, text column and observed value: its share."""
    parts = []
    for name, df in tables.items():
        shares = long_shares(df, CURR, string_columns(df))
        parts.append(shares.select(F.lit(name).alias("SOURCE_TABLE"), CURR, "COLUMN_NAME", "VALUE", "SHARE"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return category_shares({n: t.get(n) for n in SHARE_TABLES})


def history_coverage(apps: DataFrame, t: Tables) -> DataFrame:
    """Per application: rows of each history table that refer to it, 0 when none."""

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.filter(F.col(CURR).isNotNull()).groupBy(CURR).agg(F.count(F.lit(1)).alias(name))

    per_loan = t.bureau_balance.groupBy("SK_ID_BUREAU").agg(F.count(F.lit(1)).alias("_m"))
    months = (
        t.bureau.select("SK_ID_BUREAU", CURR)
        .join(per_loan, "SK_ID_BUREAU", "inner")
        .groupBy(CURR)
        .agg(F.sum("_m").alias("BALANCE_MONTHS"))
    )
    out = apps.select(CURR, "DATASET")
    parts = [
        (counts(t.bureau, "BUREAU_LOANS"), "BUREAU_LOANS"),
        (months, "BALANCE_MONTHS"),
        (counts(t.previous_application, "PREVIOUS_APPLICATIONS"), "PREVIOUS_APPLICATIONS"),
        (counts(t.pos_cash_balance, "POS_ROWS"), "POS_ROWS"),
        (counts(t.installments_payments, "INSTALMENT_ROWS"), "INSTALMENT_ROWS"),
        (counts(t.credit_card_balance, "CARD_ROWS"), "CARD_ROWS"),
    ]
    for df, name in parts:
        out = out.join(df, CURR, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    return out


def run_history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rollwise.plans.application import stack_applications

    t = Tables(spark, tables_dir)
    apps = stack_applications(t.application_train, t.application_test)
    return history_coverage(apps, t)


HISTORY_COVERAGE_SQL = """
WITH a AS (SELECT SK_ID_CURR, 'train' AS DATASET FROM application_train
           UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
bm AS (SELECT b.SK_ID_CURR, count(*) AS n FROM bureau b JOIN bureau_balance bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
       GROUP BY b.SK_ID_CURR)
SELECT a.SK_ID_CURR, a.DATASET,
  (SELECT count(*) FROM bureau x WHERE x.SK_ID_CURR = a.SK_ID_CURR) AS BUREAU_LOANS,
  coalesce((SELECT n FROM bm WHERE bm.SK_ID_CURR = a.SK_ID_CURR), 0) AS BALANCE_MONTHS,
  (SELECT count(*) FROM previous_application x WHERE x.SK_ID_CURR = a.SK_ID_CURR) AS PREVIOUS_APPLICATIONS,
  (SELECT count(*) FROM pos_cash_balance x WHERE x.SK_ID_CURR = a.SK_ID_CURR) AS POS_ROWS,
  (SELECT count(*) FROM installments_payments x WHERE x.SK_ID_CURR = a.SK_ID_CURR) AS INSTALMENT_ROWS,
  (SELECT count(*) FROM credit_card_balance x WHERE x.SK_ID_CURR = a.SK_ID_CURR) AS CARD_ROWS
FROM a
"""


def key_coverage_row(child: DataFrame, child_name: str, key: str, parent: DataFrame, parent_name: str,
                     parent_key: str | None = None) -> DataFrame:
    """How the distinct child keys match the distinct parent keys (one full outer join)."""
    parent_key = parent_key or key
    c = child.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct().withColumn("_c", F.lit(True))
    p = parent.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct().withColumn("_p", F.lit(True))
    j = c.join(p, "_k", "full_outer")
    in_c = F.coalesce(F.col("_c"), F.lit(False))
    in_p = F.coalesce(F.col("_p"), F.lit(False))
    return j.agg(
        F.count_if(in_c).alias("CHILD_KEYS"),
        F.count_if(in_c & in_p).alias("MATCHED"),
        F.count_if(in_c & ~in_p).alias("UNMATCHED"),
        F.count_if(in_p).alias("PARENT_KEYS"),
        F.count_if(in_p & ~in_c).alias("PARENTS_WITHOUT_CHILD"),
    ).select(
        F.lit(child_name).alias("CHILD_TABLE"), F.lit(key).alias("KEY_COLUMN"), F.lit(parent_name).alias("PARENT_TABLE"),
        "CHILD_KEYS", "MATCHED", "UNMATCHED", "PARENT_KEYS", "PARENTS_WITHOUT_CHILD",
    )


def run_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    apps = t.application_train.select(CURR).unionByName(t.application_test.select(CURR))
    rows = [
        key_coverage_row(t.bureau_balance, "bureau_balance", "SK_ID_BUREAU", t.bureau, "bureau"),
        key_coverage_row(t.bureau, "bureau", CURR, apps, "applications"),
        key_coverage_row(t.previous_application, "previous_application", CURR, apps, "applications"),
        key_coverage_row(t.pos_cash_balance, "pos_cash_balance", PREV, t.previous_application, "previous_application"),
        key_coverage_row(t.installments_payments, "installments_payments", PREV, t.previous_application, "previous_application"),
        key_coverage_row(t.credit_card_balance, "credit_card_balance", PREV, t.previous_application, "previous_application"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _key_coverage_sql() -> str:
    rel = [
        ("bureau_balance", "SK_ID_BUREAU", "bureau", "SELECT SK_ID_BUREAU AS k FROM bureau"),
        ("bureau", "SK_ID_CURR", "applications",
         "SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test"),
        ("previous_application", "SK_ID_CURR", "applications",
         "SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test"),
        ("pos_cash_balance", "SK_ID_PREV", "previous_application", "SELECT SK_ID_PREV AS k FROM previous_application"),
        ("installments_payments", "SK_ID_PREV", "previous_application", "SELECT SK_ID_PREV AS k FROM previous_application"),
        ("credit_card_balance", "SK_ID_PREV", "previous_application", "SELECT SK_ID_PREV AS k FROM previous_application"),
    ]
    parts = []
    for child, key, parent, psql in rel:
        parts.append(
            f"""SELECT '{child}' AS CHILD_TABLE, '{key}' AS KEY_COLUMN, '{parent}' AS PARENT_TABLE,
  count(*) FILTER (WHERE c.k IS NOT NULL) AS CHILD_KEYS,
  count(*) FILTER (WHERE c.k IS NOT NULL AND p.k IS NOT NULL) AS MATCHED,
  count(*) FILTER (WHERE c.k IS NOT NULL AND p.k IS NULL) AS UNMATCHED,
  count(*) FILTER (WHERE p.k IS NOT NULL) AS PARENT_KEYS,
  count(*) FILTER (WHERE p.k IS NOT NULL AND c.k IS NULL) AS PARENTS_WITHOUT_CHILD
FROM (SELECT DISTINCT {key} AS k FROM {child} WHERE {key} IS NOT NULL) c
FULL OUTER JOIN (SELECT DISTINCT k FROM ({psql}) WHERE k IS NOT NULL) p ON c.k = p.k"""
        )
    return "\nUNION ALL\n".join(parts)


KEY_COVERAGE_SQL = _key_coverage_sql()


def label_rate_by_history(train: DataFrame, bureau: DataFrame, previous: DataFrame) -> DataFrame:
    """Default rate of labelled applications by presence of each history."""
    has_b = bureau.select(CURR).distinct().withColumn("_b", F.lit(1))
    has_p = previous.select(CURR).distinct().withColumn("_pr", F.lit(1))
    d = (
        train.select(CURR, "TARGET")
        .join(has_b, CURR, "left")
        .join(has_p, CURR, "left")
        .select(
            F.coalesce(F.col("_b"), F.lit(0)).alias("HAS_BUREAU"),
            F.coalesce(F.col("_pr"), F.lit(0)).alias("HAS_PREVIOUS"),
            "TARGET",
        )
    )
    return d.groupBy("HAS_BUREAU", "HAS_PREVIOUS").agg(
        F.count(F.lit(1)).alias("APPLICATIONS"),
        F.count_if(F.col("TARGET") == 1).alias("POSITIVES"),
    ).withColumn("RATE", F.col("POSITIVES") / F.col("APPLICATIONS"))


def run_label_rate_by_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return label_rate_by_history(t.application_train, t.bureau, t.previous_application)


LABEL_RATE_BY_HISTORY_SQL = """
WITH d AS (
  SELECT t.TARGET,
         CASE WHEN EXISTS (SELECT 1 FROM bureau b WHERE b.SK_ID_CURR = t.SK_ID_CURR) THEN 1 ELSE 0 END AS HAS_BUREAU,
         CASE WHEN EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_CURR = t.SK_ID_CURR) THEN 1 ELSE 0 END
           AS HAS_PREVIOUS
  FROM application_train t)
SELECT HAS_BUREAU, HAS_PREVIOUS, count(*) AS APPLICATIONS, count(*) FILTER (WHERE TARGET = 1) AS POSITIVES,
       count(*) FILTER (WHERE TARGET = 1) / count(*) AS RATE
FROM d GROUP BY ALL
"""
