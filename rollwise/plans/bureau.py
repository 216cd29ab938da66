"""Credit-bureau history: loans reported by other lenders and their months.

Jobs here turn ``bureau`` (one row per reported loan) and ``bureau_balance``
(one row per loan and month) into per-loan and per-applicant features:
recency-weighted risk scores, month pivots, gaps between loan starts and
planned ends, status counts and the two-level month rollup.

Shuffles are keyed so they can be reused: everything per loan is partitioned by
``SK_ID_BUREAU`` once, everything per applicant by ``SK_ID_CURR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.scalar import flag_unless_equal, map_values, ratio
from rollwise.operators.aggregate import share_columns, spec_columns
from rollwise.operators.encode import fit_vocabulary, string_columns
from rollwise.operators.sequence import consecutive_diff
from rollwise.sources.sinks import write_table
from rollwise.sources.tables import Tables
from rollwise.session import output_dir

CURR = "SK_ID_CURR"
LOAN = "SK_ID_BUREAU"
MONTH = "MONTHS_BALANCE"
STATUS = "STATUS"

# Monthly status to delay weight: closed and on time weigh nothing, unknown
# weighs a little, and the delay buckets 1..5 weigh their own number.
STATUS_WEIGHTS = {"C": 0.0, "X": 0.1, "0": 0.0, "1": 1.0, "2": 2.0, "3": 3.0, "4": 4.0, "5": 5.0}


# --- per (loan, month) --------------------------------------------------------


def loan_months(bureau_balance: DataFrame) -> DataFrame:
    """One row per delivered (loan, month), exact repeats collapsed: the month's
    status weight ``WEIGHT`` and ``CONFLICT``, set when the month was delivered
    with two different statuses (missing counting as a status).

    Statuses are compared through a 64-bit hash so that every aggregate buffer
    is fixed-width and Spark can hash-aggregate instead of sorting. The rows are
    hash-partitioned by loan, so every later per-loan aggregation reuses this
    single shuffle.
    """
    bb = bureau_balance.select(LOAN, MONTH, STATUS).filter(F.col(LOAN).isNotNull()).repartition(LOAN)
    s = F.col(STATUS)
    h = F.xxhash64(s)
    return bb.groupBy(LOAN, MONTH).agg(
        F.max(map_values(s, STATUS_WEIGHTS)).alias("WEIGHT"),
        (F.coalesce(F.min(F.when(s.isNotNull(), h)) != F.max(F.when(s.isNotNull(), h)), F.lit(False))
         | ((F.count(s) > 0) & (F.count(s) < F.count(F.lit(1))))).alias("CONFLICT"),
    )


def loan_risk_table(bureau_balance: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recency-weighted delay score per loan, and the loans set aside.

    Per month: ``age = -MONTHS_BALANCE``, weight from ``STATUS_WEIGHTS``,
    ``raw = (A - age) * weight`` with A the largest age in the table; the
    score is the loan's sum of ``raw / R``, R the largest raw in the table
    (0 for every loan when R is 0). Loans with a month of two statuses are
    excluded from the maxima and returned separately.

    The two table-wide maxima come from a per-loan summary (largest age and,
    per positive weight, smallest age), so the months are shuffled once.
    """
    months = loan_months(bureau_balance)
    age = -F.col(MONTH)
    weight = F.col("WEIGHT")
    positive = sorted({w for w in STATUS_WEIGHTS.values() if w > 0})
    per_loan = months.groupBy(LOAN).agg(
        F.max("CONFLICT").alias("_bad"),
        F.max(age).alias("_max_age"),
        F.max((weight == 0).cast("int")).alias("_has_zero"),
        *[F.min(F.when(weight == F.lit(w), age)).alias(f"_min_age_{i}") for i, w in enumerate(positive)],
    )
    clean = per_loan.filter(~F.col("_bad"))
    a = clean.agg(
        F.max("_max_age").alias("_A"),
        F.max("_has_zero").alias("_zero"),
        *[F.min(f"_min_age_{i}").alias(f"_m{i}") for i in range(len(positive))],
    )
    candidates = [F.lit(w) * (F.col("_A") - F.col(f"_m{i}")) for i, w in enumerate(positive)]
    if len(candidates) > 1:
        largest = F.greatest(*candidates)
    else:
        largest = candidates[0]
    zero = F.when(F.col("_zero") == 1, F.lit(0.0))
    stats = a.select("_A", F.coalesce(largest, zero).alias("_R"))

    raw = (F.col("_A") - age) * weight
    scored = (
        months.crossJoin(F.broadcast(stats))
        .groupBy(LOAN)
        .agg(
            F.max("CONFLICT").alias("_bad"),
            F.when(F.first("_R") > 0, F.coalesce(F.sum(raw / F.col("_R")), F.lit(0.0)))
            .otherwise(F.lit(0.0))
            .alias("RISK_SCORE"),
        )
    )
    good = scored.filter(~F.col("_bad")).select(LOAN, "RISK_SCORE")
    bad_loans = per_loan.filter(F.col("_bad")).select(LOAN)
    quarantine = months.join(bad_loans, LOAN, "left_semi").filter(F.col("CONFLICT")).select(LOAN, MONTH)
    quarantine = quarantine.join(bureau_balance.select(LOAN, MONTH, STATUS), [LOAN, MONTH]).distinct()
    return good, quarantine


def attach_applicant(per_loan: DataFrame, bureau: DataFrame, train: DataFrame) -> DataFrame:
    """Add the loan's applicant, label and 0/1 train flag (left joins)."""
    parents = bureau.select(LOAN, CURR)
    labels = train.select(CURR, F.col("TARGET").cast("int").alias("TARGET"), F.lit(1).alias("_train"))
    return (
        per_loan.join(parents, LOAN, "left")
        .join(labels, CURR, "left")
        .withColumn("TRAIN", F.coalesce(F.col("_train"), F.lit(0)).cast("int"))
        .drop("_train")
    )


def loan_risk_scores(bureau_balance: DataFrame, bureau: DataFrame, train: DataFrame) -> DataFrame:
    """Per loan: RISK_SCORE with SK_ID_CURR, TARGET and TRAIN attached."""
    scores, _ = loan_risk_table(bureau_balance)
    return attach_applicant(scores, bureau, train).select(LOAN, CURR, "RISK_SCORE", "TARGET", "TRAIN")


def run_loan_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-loan scores and the quarantined months, return the scores."""
    t = Tables(spark, tables_dir)
    scores, quarantine = loan_risk_table(t.bureau_balance)
    table = attach_applicant(scores, t.bureau, t.application_train).select(LOAN, CURR, "RISK_SCORE", "TARGET", "TRAIN")
    out = output_dir(spark, "loan_risk_scores")
    write_table(quarantine, f"{out}/quarantine")
    return write_table(table, f"{out}/scores")


LOAN_RISK_SCORES_SQL = """
WITH d AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
bad AS (SELECT DISTINCT SK_ID_BUREAU FROM d GROUP BY SK_ID_BUREAU, MONTHS_BALANCE HAVING count(*) > 1),
c AS (
  SELECT SK_ID_BUREAU, -MONTHS_BALANCE AS age,
         CASE STATUS WHEN 'C' THEN 0.0 WHEN 'X' THEN 0.1 WHEN '0' THEN 0.0 WHEN '1' THEN 1.0
                     WHEN '2' THEN 2.0 WHEN '3' THEN 3.0 WHEN '4' THEN 4.0 WHEN '5' THEN 5.0 END AS w
  FROM d WHERE SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bad)),
a AS (SELECT max(age) AS big_a FROM c),
r AS (SELECT max((big_a - age) * w) AS big_r FROM c, a),
s AS (
  SELECT SK_ID_BUREAU,
         CASE WHEN max(big_r) > 0 THEN coalesce(sum((big_a - age) * w / big_r), 0) ELSE 0 END AS RISK_SCORE
  FROM c, a, r GROUP BY SK_ID_BUREAU)
SELECT s.SK_ID_BUREAU, b.SK_ID_CURR, s.RISK_SCORE, t.TARGET,
       CASE WHEN t.SK_ID_CURR IS NULL THEN 0 ELSE 1 END AS TRAIN
FROM s LEFT JOIN bureau b ON s.SK_ID_BUREAU = b.SK_ID_BUREAU
LEFT JOIN application_train t ON b.SK_ID_CURR = t.SK_ID_CURR
"""


def balance_history(bureau_balance: DataFrame, bureau: DataFrame, train: DataFrame) -> DataFrame:
    """One row per loan, one column per month age (``"0"`` = current month).

    Cells hold the status weight; months without a row (or with an unknown
    status) hold -3. Loans with conflicting statuses are left out, as in the
    risk scores, which are attached together with applicant, label and flag.
    The month ages come from a small distinct job (bounded by the history
    length) so that the pivot has a fixed schema.
    """
    months = loan_months(bureau_balance)
    ages = sorted(r[0] for r in months.select((-F.col(MONTH)).alias("a")).distinct().collect())
    weight = F.col("WEIGHT")
    age = -F.col(MONTH)
    pivot = months.groupBy(LOAN).agg(
        F.max("CONFLICT").alias("_bad"),
        *[F.coalesce(F.max(F.when(age == F.lit(a), weight)), F.lit(-3.0)).alias(str(a)) for a in ages],
    )
    pivot = pivot.filter(~F.col("_bad")).drop("_bad")
    scores, _ = loan_risk_table(bureau_balance)
    table = pivot.join(scores, LOAN, "inner")
    return attach_applicant(table, bureau, train)


def run_balance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return balance_history(t.bureau_balance, t.bureau, t.application_train)


# --- per loan, ordered within the applicant -----------------------------------


def loan_start_gaps(bureau: DataFrame, bucket_width: int = 32) -> DataFrame:
    """Days since the applicant's next newer loan started, and recency rank.

    Loans are ordered newest first (``DAYS_CREDIT`` descending, missing last,
    ties by ``SK_ID_BUREAU``); ``DAYS_DIFF`` is the previous start minus this
    one, 0 for the first loan and for a missing start.
    """
    base = bureau.select(LOAN, CURR, "DAYS_CREDIT")
    return consecutive_diff(
        base, CURR, "DAYS_CREDIT", LOAN, descending=True, out="DAYS_DIFF", position="LOAN_ORDER",
        bucket_width=bucket_width,
    ).select(LOAN, CURR, "DAYS_CREDIT", "LOAN_ORDER", "DAYS_DIFF")


def run_loan_start_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_start_gaps(Tables(spark, tables_dir).bureau)


LOAN_START_GAPS_SQL = """
SELECT SK_ID_BUREAU, SK_ID_CURR, DAYS_CREDIT,
       CAST(row_number() OVER w AS INTEGER) AS LOAN_ORDER,
       coalesce(lag(DAYS_CREDIT) OVER w - DAYS_CREDIT, 0) AS DAYS_DIFF
FROM bureau
WINDOW w AS (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT DESC NULLS LAST, SK_ID_BUREAU)
"""


def end_qualifies() -> F.Column:
    """A loan whose planned end is missing or not in the past."""
    end = F.col("DAYS_CREDIT_ENDDATE")
    return end.isNull() | (end >= 0)


def loan_end_gaps(bureau: DataFrame, bucket_width: int = 32) -> DataFrame:
    """Days between consecutive planned ends of the applicant's open loans.

    Qualifying loans (planned end missing or not past) are ordered by end
    ascending, missing last, ties by ``SK_ID_BUREAU``; the gap is this end
    minus the previous one, 0 for the first and for a missing end. Other
    loans get a missing gap.
    """
    base = bureau.select(LOAN, CURR, "DAYS_CREDIT_ENDDATE").withColumn("QUALIFIES", end_qualifies().cast("int"))
    q = consecutive_diff(
        base.filter(F.col("QUALIFIES") == 1), CURR, "DAYS_CREDIT_ENDDATE", LOAN, descending=False,
        out="DAYS_ENDDATE_DIFF", bucket_width=bucket_width,
    )
    rest = base.filter(F.col("QUALIFIES") == 0).withColumn("DAYS_ENDDATE_DIFF", F.lit(None).cast("long"))
    return q.unionByName(rest).select(LOAN, CURR, "DAYS_CREDIT_ENDDATE", "QUALIFIES", "DAYS_ENDDATE_DIFF")


def run_loan_end_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_end_gaps(Tables(spark, tables_dir).bureau)


LOAN_END_GAPS_SQL = """
WITH b AS (
  SELECT SK_ID_BUREAU, SK_ID_CURR, DAYS_CREDIT_ENDDATE,
         CASE WHEN DAYS_CREDIT_ENDDATE IS NULL OR DAYS_CREDIT_ENDDATE >= 0 THEN 1 ELSE 0 END AS QUALIFIES
  FROM bureau)
SELECT SK_ID_BUREAU, SK_ID_CURR, DAYS_CREDIT_ENDDATE, QUALIFIES,
       CASE WHEN QUALIFIES = 1 THEN coalesce(DAYS_CREDIT_ENDDATE - lag(DAYS_CREDIT_ENDDATE) OVER (
              PARTITION BY SK_ID_CURR, QUALIFIES ORDER BY DAYS_CREDIT_ENDDATE NULLS LAST, SK_ID_BUREAU), 0)
       END AS DAYS_ENDDATE_DIFF
FROM b
"""


# --- per applicant ----------------------------------------------------------------


def loan_status_summary(bureau: DataFrame) -> DataFrame:
    """Loan counts by status, mean start gap and mean planned loan length."""
    rows = consecutive_diff(
        bureau.select(LOAN, CURR, "DAYS_CREDIT", "CREDIT_ACTIVE", "DAYS_CREDIT_ENDDATE"),
        CURR, "DAYS_CREDIT", LOAN, descending=True, out="DAYS_DIFF",
    )
    status = F.col("CREDIT_ACTIVE")
    return rows.groupBy(CURR).agg(
        F.count(F.lit(1)).alias("BUREAU_NUMBER_OF_LOANS"),
        F.count_if(status == "Closed").alias("BUREAU_NUMBER_OF_CLOSED_LOANS"),
        F.count_if(status == "Active").alias("BUREAU_NUMBER_OF_ACTIVE_LOANS"),
        F.count_if(status == "Sold").alias("BUREAU_NUMBER_OF_SOLD_LOANS"),
        F.avg("DAYS_DIFF").alias("DAYS_CREDIT_DIFF_MEAN"),
        F.avg(F.coalesce(F.col("DAYS_CREDIT_ENDDATE"), F.lit(0)) - F.col("DAYS_CREDIT")).alias("MEAN_OF_LOAN_DAYS"),
    )


def run_loan_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = loan_status_summary(Tables(spark, tables_dir).bureau)
    return write_table(table, output_dir(spark, "loan_status_summary"))


LOAN_STATUS_SUMMARY_SQL = """
WITH g AS (
  SELECT *, coalesce(lag(DAYS_CREDIT) OVER (PARTITION BY SK_ID_CURR
           ORDER BY DAYS_CREDIT DESC NULLS LAST, SK_ID_BUREAU) - DAYS_CREDIT, 0) AS gap
  FROM bureau)
SELECT SK_ID_CURR,
       count(*) AS BUREAU_NUMBER_OF_LOANS,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS BUREAU_NUMBER_OF_CLOSED_LOANS,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BUREAU_NUMBER_OF_ACTIVE_LOANS,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Sold') AS BUREAU_NUMBER_OF_SOLD_LOANS,
       avg(gap) AS DAYS_CREDIT_DIFF_MEAN,
       avg(coalesce(DAYS_CREDIT_ENDDATE, 0) - DAYS_CREDIT) AS MEAN_OF_LOAN_DAYS
FROM g GROUP BY SK_ID_CURR
"""


def category_counts(bureau: DataFrame, column: str = "CREDIT_ACTIVE") -> DataFrame:
    """Per applicant and status seen anywhere in the table: loans in it, zero-filled.

    Counted with one conditional aggregate per status (the status list is a
    small fitted vocabulary), then unpivoted, so no applicant-by-status cross
    product is ever materialised.
    """
    values = fit_vocabulary(bureau, [column])[column]
    if not values:
        return bureau.sparkSession.createDataFrame(
            [], f"{CURR} bigint, {column} string, COLUMN_NAME string, LOANS bigint"
        )
    wide = bureau.filter(F.col(CURR).isNotNull()).groupBy(CURR).agg(
        *[F.count_if(F.col(column) == F.lit(v)).alias(f"_v{i}") for i, v in enumerate(values)]
    )
    pairs = F.explode(
        F.array(*[F.struct(F.lit(v).alias(column), F.col(f"_v{i}").alias("LOANS")) for i, v in enumerate(values)])
    )
    long = wide.select(CURR, pairs.alias("_p")).select(CURR, f"_p.{column}", "_p.LOANS")
    name = F.concat(F.lit("BUREAU_NUMBER_OF_"), F.regexp_replace(F.upper(F.col(column)), " ", "_"), F.lit("_LOANS"))
    return long.select(CURR, column, name.alias("COLUMN_NAME"), "LOANS")


def run_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_counts(Tables(spark, tables_dir).bureau)


CATEGORY_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT CREDIT_ACTIVE FROM bureau WHERE CREDIT_ACTIVE IS NOT NULL),
a AS (SELECT DISTINCT SK_ID_CURR FROM bureau)
SELECT a.SK_ID_CURR, v.CREDIT_ACTIVE,
       'BUREAU_NUMBER_OF_' || replace(upper(v.CREDIT_ACTIVE), ' ', '_') || '_LOANS' AS COLUMN_NAME,
       (SELECT count(*) FROM bureau b WHERE b.SK_ID_CURR = a.SK_ID_CURR AND b.CREDIT_ACTIVE = v.CREDIT_ACTIVE) AS LOANS
FROM a CROSS JOIN v
"""


def credit_history_features(bureau: DataFrame, scores: DataFrame, bucket_width: int = 32) -> DataFrame:
    """25 per-applicant features of reported loans.

    Counts and kinds of loans, the share still active, statistics of the gaps
    between loan starts and between planned ends of open loans, debt and
    overdue totals and ratios, prolongations and statistics of the loans'
    risk scores. All of it is one aggregation over the loans, which carry
    their two gaps (ordered scans) and their score (join on the loan key).
    """
    needed = [LOAN, CURR, "DAYS_CREDIT", "DAYS_CREDIT_ENDDATE", "CREDIT_TYPE", "CREDIT_ACTIVE",
              "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_OVERDUE", "CNT_CREDIT_PROLONG"]
    # The loans carry their own columns through both ordered scans, so no
    # join back to the loan table is needed.
    starts = consecutive_diff(
        bureau.select(*needed), CURR, "DAYS_CREDIT", LOAN, descending=True, out="DAYS_DIFF",
        bucket_width=bucket_width,
    ).withColumn("QUALIFIES", end_qualifies().cast("int"))
    open_loans = consecutive_diff(
        starts.filter(F.col("QUALIFIES") == 1), CURR, "DAYS_CREDIT_ENDDATE", LOAN, descending=False,
        out="DAYS_ENDDATE_DIFF", bucket_width=bucket_width,
    )
    others = starts.filter(F.col("QUALIFIES") == 0).withColumn("DAYS_ENDDATE_DIFF", F.lit(None).cast("long"))
    loans = open_loans.unionByName(others).join(scores.select(LOAN, "RISK_SCORE"), LOAN, "left")
    q = F.col("QUALIFIES") == 1
    end_gap = F.col("DAYS_ENDDATE_DIFF").cast("double")
    gap = F.col("DAYS_DIFF").cast("double")
    risk = F.col("RISK_SCORE")
    agg = loans.filter(F.col(CURR).isNotNull()).groupBy(CURR).agg(
        F.count("DAYS_CREDIT").alias("BUREAU_LOAN_COUNT"),
        F.count_distinct("CREDIT_TYPE").alias("BUREAU_LOAN_TYPES"),
        F.avg(flag_unless_equal("CREDIT_ACTIVE", "Closed").cast("double")).alias("ACTIVE_LOANS_PERCENTAGE"),
        F.min(gap).alias("MIN_DAYS_DIFF"),
        F.max(gap).alias("MAX_DAYS_DIFF"),
        F.avg(gap).alias("MEAN_DAYS_DIFF"),
        F.stddev_samp(gap).alias("STD_DAYS_DIFF"),
        F.avg(F.col("QUALIFIES").cast("double")).alias("CREDIT_ENDDATE_PERCENTAGE"),
        F.min(F.when(q, end_gap)).alias("MIN_DAYS_ENDDATE_DIFF"),
        F.max(F.when(q, end_gap)).alias("MAX_DAYS_ENDDATE_DIFF"),
        F.avg(F.when(q, end_gap)).alias("MEAN_DAYS_ENDDATE_DIFF"),
        F.stddev_samp(F.when(q, end_gap)).alias("STD_DAYS_ENDDATE_DIFF"),
        F.coalesce(F.sum("AMT_CREDIT_SUM_DEBT"), F.lit(0.0)).alias("TOTAL_CUSTOMER_DEBT"),
        F.coalesce(F.sum("AMT_CREDIT_SUM"), F.lit(0.0)).alias("TOTAL_CUSTOMER_CREDIT"),
        F.coalesce(F.sum("AMT_CREDIT_SUM_OVERDUE"), F.lit(0.0)).alias("TOTAL_CUSTOMER_OVERDUE"),
        F.avg(F.coalesce(F.col("CNT_CREDIT_PROLONG"), F.lit(0)).cast("double")).alias("AVG_CREDITDAYS_PROLONGED"),
        F.min(risk).alias("MIN_RISK_SCORE"),
        F.max(risk).alias("MAX_RISK_SCORE"),
        F.avg(risk).alias("MEAN_RISK_SCORE"),
        F.stddev_samp(risk).alias("STD_RISK_SCORE"),
        F.coalesce(F.sum(risk), F.lit(0.0)).alias("SUM_RISK_SCORE"),
    )
    return agg.select(
        CURR,
        "BUREAU_LOAN_COUNT",
        "BUREAU_LOAN_TYPES",
        ratio("BUREAU_LOAN_COUNT", "BUREAU_LOAN_TYPES").alias("AVERAGE_LOAN_TYPE"),
        "ACTIVE_LOANS_PERCENTAGE",
        "MIN_DAYS_DIFF",
        "MAX_DAYS_DIFF",
        "MEAN_DAYS_DIFF",
        "STD_DAYS_DIFF",
        "CREDIT_ENDDATE_PERCENTAGE",
        "MIN_DAYS_ENDDATE_DIFF",
        "MAX_DAYS_ENDDATE_DIFF",
        "MEAN_DAYS_ENDDATE_DIFF",
        "STD_DAYS_ENDDATE_DIFF",
        F.col("MEAN_DAYS_ENDDATE_DIFF").alias("AVG_ENDDATE_FUTURE"),
        "TOTAL_CUSTOMER_DEBT",
        "TOTAL_CUSTOMER_CREDIT",
        ratio("TOTAL_CUSTOMER_DEBT", "TOTAL_CUSTOMER_CREDIT").alias("DEBT_CREDIT_RATIO"),
        "TOTAL_CUSTOMER_OVERDUE",
        ratio("TOTAL_CUSTOMER_OVERDUE", "TOTAL_CUSTOMER_DEBT").alias("OVERDUE_DEBT_RATIO"),
        "AVG_CREDITDAYS_PROLONGED",
        "MIN_RISK_SCORE",
        "MAX_RISK_SCORE",
        "MEAN_RISK_SCORE",
        "STD_RISK_SCORE",
        "SUM_RISK_SCORE",
    )


def run_credit_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    scores, _ = loan_risk_table(t.bureau_balance)
    table = credit_history_features(t.bureau, scores)
    return write_table(table, output_dir(spark, "credit_history_features"))


CREDIT_HISTORY_FEATURES_SQL = (
    "WITH scores AS (" + LOAN_RISK_SCORES_SQL + """),
g AS (
  SELECT b.*, s.RISK_SCORE,
         coalesce(lag(DAYS_CREDIT) OVER (PARTITION BY b.SK_ID_CURR
                  ORDER BY DAYS_CREDIT DESC NULLS LAST, b.SK_ID_BUREAU) - DAYS_CREDIT, 0) AS gap,
         CASE WHEN DAYS_CREDIT_ENDDATE IS NULL OR DAYS_CREDIT_ENDDATE >= 0 THEN 1 ELSE 0 END AS q
  FROM bureau b LEFT JOIN scores s ON b.SK_ID_BUREAU = s.SK_ID_BUREAU),
e AS (
  SELECT *, CASE WHEN q = 1 THEN coalesce(DAYS_CREDIT_ENDDATE - lag(DAYS_CREDIT_ENDDATE) OVER (
              PARTITION BY SK_ID_CURR, q ORDER BY DAYS_CREDIT_ENDDATE NULLS LAST, SK_ID_BUREAU), 0) END AS egap
  FROM g),
a AS (
  SELECT SK_ID_CURR,
         count(DAYS_CREDIT) AS BUREAU_LOAN_COUNT,
         count(DISTINCT CREDIT_TYPE) AS BUREAU_LOAN_TYPES,
         avg(CASE WHEN CREDIT_ACTIVE IS NOT DISTINCT FROM 'Closed' THEN 0.0 ELSE 1.0 END) AS ACTIVE_LOANS_PERCENTAGE,
         min(gap)::DOUBLE AS MIN_DAYS_DIFF, max(gap)::DOUBLE AS MAX_DAYS_DIFF,
         avg(gap) AS MEAN_DAYS_DIFF, stddev_samp(gap) AS STD_DAYS_DIFF,
         avg(q) AS CREDIT_ENDDATE_PERCENTAGE,
         min(egap)::DOUBLE AS MIN_DAYS_ENDDATE_DIFF, max(egap)::DOUBLE AS MAX_DAYS_ENDDATE_DIFF,
         avg(egap) AS MEAN_DAYS_ENDDATE_DIFF, stddev_samp(egap) AS STD_DAYS_ENDDATE_DIFF,
         coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS TOTAL_CUSTOMER_DEBT,
         coalesce(sum(AMT_CREDIT_SUM), 0) AS TOTAL_CUSTOMER_CREDIT,
         coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0) AS TOTAL_CUSTOMER_OVERDUE,
         avg(coalesce(CNT_CREDIT_PROLONG, 0)) AS AVG_CREDITDAYS_PROLONGED,
         min(RISK_SCORE) AS MIN_RISK_SCORE, max(RISK_SCORE) AS MAX_RISK_SCORE,
         avg(RISK_SCORE) AS MEAN_RISK_SCORE, stddev_samp(RISK_SCORE) AS STD_RISK_SCORE,
         coalesce(sum(RISK_SCORE), 0) AS SUM_RISK_SCORE
  FROM e GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, BUREAU_LOAN_COUNT, BUREAU_LOAN_TYPES,
       CASE WHEN BUREAU_LOAN_TYPES = 0 THEN (CASE WHEN BUREAU_LOAN_COUNT > 0 THEN 'inf'::DOUBLE END)
            ELSE BUREAU_LOAN_COUNT / BUREAU_LOAN_TYPES END AS AVERAGE_LOAN_TYPE,
       ACTIVE_LOANS_PERCENTAGE, MIN_DAYS_DIFF, MAX_DAYS_DIFF, MEAN_DAYS_DIFF, STD_DAYS_DIFF,
       CREDIT_ENDDATE_PERCENTAGE, MIN_DAYS_ENDDATE_DIFF, MAX_DAYS_ENDDATE_DIFF, MEAN_DAYS_ENDDATE_DIFF,
       STD_DAYS_ENDDATE_DIFF, MEAN_DAYS_ENDDATE_DIFF AS AVG_ENDDATE_FUTURE,
       TOTAL_CUSTOMER_DEBT, TOTAL_CUSTOMER_CREDIT,
       CASE WHEN TOTAL_CUSTOMER_CREDIT = 0 THEN (CASE WHEN TOTAL_CUSTOMER_DEBT > 0 THEN 'inf'::DOUBLE
            WHEN TOTAL_CUSTOMER_DEBT < 0 THEN '-inf'::DOUBLE END)
            ELSE TOTAL_CUSTOMER_DEBT / TOTAL_CUSTOMER_CREDIT END AS DEBT_CREDIT_RATIO,
       TOTAL_CUSTOMER_OVERDUE,
       CASE WHEN TOTAL_CUSTOMER_DEBT = 0 THEN (CASE WHEN TOTAL_CUSTOMER_OVERDUE > 0 THEN 'inf'::DOUBLE
            WHEN TOTAL_CUSTOMER_OVERDUE < 0 THEN '-inf'::DOUBLE END)
            ELSE TOTAL_CUSTOMER_OVERDUE / TOTAL_CUSTOMER_DEBT END AS OVERDUE_DEBT_RATIO,
       AVG_CREDITDAYS_PROLONGED, MIN_RISK_SCORE, MAX_RISK_SCORE, MEAN_RISK_SCORE, STD_RISK_SCORE, SUM_RISK_SCORE
FROM a
"""
)


def loan_month_summary(bureau_balance: DataFrame) -> DataFrame:
    """Per loan: earliest and latest month and the delivered row count."""
    return bureau_balance.filter(F.col(LOAN).isNotNull()).groupBy(LOAN).agg(
        F.min(MONTH).alias("MONTHS_BALANCE_MIN"),
        F.max(MONTH).alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
    )


def balance_months_rollup(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Months to loans, then loans to applicants (unweighted mean of sizes)."""
    per_loan = loan_month_summary(bureau_balance)
    loans = bureau.select(LOAN, CURR).join(per_loan, LOAN, "left")
    return loans.filter(F.col(CURR).isNotNull()).groupBy(CURR).agg(
        F.min("MONTHS_BALANCE_MIN").alias("BURO_MONTHS_BALANCE_MIN_MIN"),
        F.max("MONTHS_BALANCE_MAX").alias("BURO_MONTHS_BALANCE_MAX_MAX"),
        F.avg("MONTHS_BALANCE_SIZE").alias("BURO_MONTHS_BALANCE_SIZE_MEAN"),
        F.coalesce(F.sum("MONTHS_BALANCE_SIZE"), F.lit(0)).alias("BURO_MONTHS_BALANCE_SIZE_SUM"),
    )


def run_balance_months_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return balance_months_rollup(t.bureau, t.bureau_balance)


BALANCE_MONTHS_ROLLUP_SQL = """
WITH l AS (SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS mn, max(MONTHS_BALANCE) AS mx, count(*) AS n
           FROM bureau_balance GROUP BY SK_ID_BUREAU)
SELECT b.SK_ID_CURR, min(mn) AS BURO_MONTHS_BALANCE_MIN_MIN, max(mx) AS BURO_MONTHS_BALANCE_MAX_MAX,
       avg(n) AS BURO_MONTHS_BALANCE_SIZE_MEAN, coalesce(sum(n), 0)::BIGINT AS BURO_MONTHS_BALANCE_SIZE_SUM
FROM bureau b LEFT JOIN l ON b.SK_ID_BUREAU = l.SK_ID_BUREAU
GROUP BY b.SK_ID_CURR
"""


def status_vocabulary(bureau_balance: DataFrame) -> tuple[list[str], bool]:
    """Distinct statuses of the whole table and whether a missing one occurs."""
    values = fit_vocabulary(bureau_balance, [STATUS])[STATUS]
    has_null = bureau_balance.filter(F.col(STATUS).isNull()).limit(1).count() > 0
    return values, has_null


def balance_status_shares(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Per applicant and status: mean over its loans of the loan's status share."""
    values, has_null = status_vocabulary(bureau_balance)
    labels: list[str | None] = list(values) + ([None] if has_null else [])
    s = F.col(STATUS)
    per_loan = bureau_balance.filter(F.col(LOAN).isNotNull()).groupBy(LOAN).agg(
        *[
            (F.count_if(s.isNull() if v is None else s == F.lit(v)) / F.count(F.lit(1))).alias(f"_s{i}")
            for i, v in enumerate(labels)
        ]
    )
    loans = bureau.select(LOAN, CURR).filter(F.col(CURR).isNotNull()).join(per_loan, LOAN, "inner")
    wide = loans.groupBy(CURR).agg(*[F.avg(f"_s{i}").alias(f"_m{i}") for i in range(len(labels))])
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(v).cast("string").alias(STATUS), F.col(f"_m{i}").alias("MEAN_SHARE"))
                for i, v in enumerate(labels)
            ]
        )
    )
    return wide.select(CURR, pairs.alias("_p")).select(CURR, f"_p.{STATUS}", "_p.MEAN_SHARE")


def run_balance_status_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return balance_status_shares(t.bureau, t.bureau_balance)


BALANCE_STATUS_SHARES_SQL = """
WITH v AS (SELECT DISTINCT STATUS FROM bureau_balance),
n AS (SELECT SK_ID_BUREAU, count(*) AS total FROM bureau_balance GROUP BY SK_ID_BUREAU),
c AS (SELECT SK_ID_BUREAU, STATUS, count(*) AS k FROM bureau_balance GROUP BY SK_ID_BUREAU, STATUS),
s AS (
  SELECT n.SK_ID_BUREAU, v.STATUS, coalesce(c.k, 0) / n.total AS share
  FROM n CROSS JOIN v
  LEFT JOIN c ON c.SK_ID_BUREAU = n.SK_ID_BUREAU AND c.STATUS IS NOT DISTINCT FROM v.STATUS)
SELECT b.SK_ID_CURR, s.STATUS, avg(share) AS MEAN_SHARE
FROM bureau b JOIN s ON b.SK_ID_BUREAU = s.SK_ID_BUREAU
GROUP BY b.SK_ID_CURR, s.STATUS
"""


def distinct_balance_rows(bureau_balance: DataFrame) -> DataFrame:
    """Distinct (loan, month, status) rows with copy counts and a conflict flag.

    One shuffle by loan serves both the duplicate count and the check for a
    second status in the same month.
    """
    bb = bureau_balance.select(LOAN, MONTH, STATUS).repartition(LOAN)
    copies = bb.groupBy(LOAN, MONTH, STATUS).agg(F.count(F.lit(1)).alias("COPIES"))
    s = F.col(STATUS)
    h = F.xxhash64(s)
    per_month = bb.groupBy(LOAN, MONTH).agg(
        (F.coalesce(F.min(F.when(s.isNotNull(), h)) != F.max(F.when(s.isNotNull(), h)), F.lit(False))
         | ((F.count(s) > 0) & (F.count(s) < F.count(F.lit(1))))).cast("int").alias("CONFLICT")
    )
    return copies.join(per_month, [LOAN, MONTH], "inner").select(LOAN, MONTH, STATUS, "COPIES", "CONFLICT")


def run_distinct_balance_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_balance_rows(Tables(spark, tables_dir).bureau_balance)


DISTINCT_BALANCE_ROWS_SQL = """
WITH c AS (SELECT SK_ID_BUREAU, MONTHS_BALANCE, STATUS, count(*) AS COPIES
           FROM bureau_balance GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER (PARTITION BY SK_ID_BUREAU, MONTHS_BALANCE) > 1 THEN 1 ELSE 0 END AS CONFLICT
FROM c
"""


# --- the wide rollup of the single-run scorer --------------------------------------

BUREAU_NUMERIC_SPEC = {
    "DAYS_CREDIT": ["min", "max", "mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["min", "max", "mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}


def credit_history_rollup(bureau: DataFrame, bureau_balance: DataFrame, nan_as_category: bool = True) -> DataFrame:
    """Per applicant: numeric aggregates of loans under ``BURO_``, ``ACTIVE_`` and
    ``CLOSED_``, the shares of every loan category and the mean per-loan
    shares of every monthly status.

    Months are first rolled up per loan (range, count, status shares), joined to
    the loans, and everything per applicant is a single aggregation in which
    the active and closed subsets are conditional aggregates.
    """
    status_values = fit_vocabulary(bureau_balance, [STATUS])[STATUS]
    s = F.col(STATUS)
    status_labels = [(v, f"STATUS_{v}") for v in status_values]
    if nan_as_category:
        status_labels.append((None, "STATUS_nan"))
    per_loan = bureau_balance.filter(F.col(LOAN).isNotNull()).groupBy(LOAN).agg(
        F.min(MONTH).alias("MONTHS_BALANCE_MIN"),
        F.max(MONTH).alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
        *[F.avg((s.isNull() if v is None else s.eqNullSafe(F.lit(v))).cast("double")).alias(f"{n}_MEAN") for v, n in status_labels],
    )
    loans = bureau.join(per_loan, LOAN, "left")
    cats = string_columns(bureau)
    vocab = fit_vocabulary(bureau, cats)
    active = F.col("CREDIT_ACTIVE").eqNullSafe("Active")
    closed = F.col("CREDIT_ACTIVE").eqNullSafe("Closed")
    aggs = spec_columns(BUREAU_NUMERIC_SPEC, "BURO_")
    aggs += share_columns(vocab, "BURO_", nan_indicator=nan_as_category)
    aggs += [F.avg(f"{n}_MEAN").alias(f"BURO_{n}_MEAN_MEAN") for _, n in status_labels]
    aggs += spec_columns(BUREAU_NUMERIC_SPEC, "ACTIVE_", segment=active)
    aggs += spec_columns(BUREAU_NUMERIC_SPEC, "CLOSED_", segment=closed)
    return loans.filter(F.col(CURR).isNotNull()).groupBy(CURR).agg(*aggs)


def run_credit_history_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return credit_history_rollup(t.bureau, t.bureau_balance)


def applicant_max_loan_score(scores: DataFrame, bureau: DataFrame, applications: DataFrame) -> DataFrame:
    """Each application gets the highest score among its scored loans."""
    per_app = (
        scores.select(LOAN, "RISK_SCORE")
        .join(bureau.select(LOAN, CURR), LOAN, "inner")
        .groupBy(CURR)
        .agg(F.count("RISK_SCORE").alias("SCORED_LOANS"), F.max("RISK_SCORE").alias("MAX_LOAN_SCORE"))
    )
    return (
        applications.select(CURR, "TARGET")
        .join(per_app, CURR, "left")
        .select(
            CURR,
            F.col("TARGET").cast("int").alias("TARGET"),
            F.coalesce(F.col("SCORED_LOANS"), F.lit(0)).alias("SCORED_LOANS"),
            "MAX_LOAN_SCORE",
        )
    )


def run_applicant_max_loan_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rollwise.plans.application import stack_applications

    t = Tables(spark, tables_dir)
    scores, _ = loan_risk_table(t.bureau_balance)
    apps = stack_applications(t.application_train, t.application_test)
    return applicant_max_loan_score(scores, t.bureau, apps)


APPLICANT_MAX_LOAN_SCORE_SQL = (
    "WITH scores AS (" + LOAN_RISK_SCORES_SQL + """),
apps AS (SELECT SK_ID_CURR, TARGET FROM application_train
         UNION ALL SELECT SK_ID_CURR, NULL::INTEGER FROM application_test),
p AS (SELECT b.SK_ID_CURR, count(s.RISK_SCORE) AS n, max(s.RISK_SCORE) AS mx
      FROM scores s JOIN bureau b ON s.SK_ID_BUREAU = b.SK_ID_BUREAU GROUP BY b.SK_ID_CURR)
SELECT a.SK_ID_CURR, a.TARGET, coalesce(p.n, 0) AS SCORED_LOANS, p.mx AS MAX_LOAN_SCORE
FROM apps a LEFT JOIN p ON a.SK_ID_CURR = p.SK_ID_CURR
"""
)


# --- per-loan summaries that can be maintained incrementally -------------------------

POSITIVE_WEIGHTS = sorted({w for w in STATUS_WEIGHTS.values() if w > 0})


def loan_score_summary(months: DataFrame) -> DataFrame:
    """Per loan, everything its score needs, from its (loan, month) rows.

    Because ``raw = (A - age) * w``, a loan's score is
    ``(A * sum(w) - sum(age * w)) / R``, and the table-wide maxima A and R follow
    from each loan's largest age and, per positive weight, smallest age. A
    loan's summary therefore only changes when its own months change.
    """
    age = -F.col(MONTH)
    weight = F.col("WEIGHT")
    return months.groupBy(LOAN).agg(
        F.max("CONFLICT").alias("CONFLICT"),
        F.max(age).alias("MAX_AGE"),
        F.max((weight == 0).cast("int")).alias("HAS_ZERO"),
        F.sum(weight).alias("SUM_W"),
        F.sum(weight * age).alias("SUM_AW"),
        *[F.min(F.when(weight == F.lit(w), age)).alias(f"MIN_AGE_{i}") for i, w in enumerate(POSITIVE_WEIGHTS)],
    )


def scores_from_summaries(summary: DataFrame) -> DataFrame:
    """SK_ID_BUREAU, RISK_SCORE for the loans without conflicting months."""
    clean = summary.filter(~F.col("CONFLICT"))
    g = clean.agg(
        F.max("MAX_AGE").alias("_A"),
        F.max("HAS_ZERO").alias("_zero"),
        *[F.min(f"MIN_AGE_{i}").alias(f"_m{i}") for i in range(len(POSITIVE_WEIGHTS))],
    )
    candidates = [F.lit(w) * (F.col("_A") - F.col(f"_m{i}")) for i, w in enumerate(POSITIVE_WEIGHTS)]
    largest = F.greatest(*candidates) if len(candidates) > 1 else candidates[0]
    stats = g.select("_A", F.coalesce(largest, F.when(F.col("_zero") == 1, F.lit(0.0))).alias("_R"))
    score = F.when(
        F.col("_R") > 0,
        F.coalesce((F.col("_A") * F.col("SUM_W") - F.col("SUM_AW")) / F.col("_R"), F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    return clean.crossJoin(F.broadcast(stats)).select(LOAN, score.alias("RISK_SCORE"))
