"""Jobs that follow applicants, loans and instalments through time.

What happened to an applicant is first summed up by day. An applicant then has no more rows
than days of history, however many events there are, and running totals over the days tell
what was true on any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.operators.columns import attach_group_stat, first_rows
from rollwise.operators.sequence import ordered_scan, sort_within_groups, value_bucket
from rollwise.plans.bureau import loan_risk_scores
from rollwise.session import cut_lineage, output_dir
from rollwise.sources.sinks import write_table
from rollwise.sources.tables import Tables

CURR, LOAN, PREV = "SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV"
#: Amounts closer than this are equal.
CENT = 0.0005


def zero(c: str | Column) -> Column:
    return F.coalesce(c, F.lit(0))


# --- reported loans among the applicant's others ------------------------------------------


def open_on_day(bureau: DataFrame) -> DataFrame:
    """(SK_ID_CURR, DAYS_CREDIT, _open): loans open on each day that one starts, both ends included."""
    end = F.col("DAYS_ENDDATE_FACT")
    lasting = bureau.filter(end.isNull() | (end >= F.col("DAYS_CREDIT")))
    starts = bureau.select(CURR, F.col("DAYS_CREDIT").alias("_day"), F.when(end < F.col("DAYS_CREDIT"), 0).otherwise(1).alias("_change"))
    ends = lasting.filter(end.isNotNull()).select(CURR, (end + 1).alias("_day"), F.lit(-1).alias("_change"))
    days = starts.union(ends).groupBy(CURR, "_day").agg(F.sum("_change").alias("_change"))
    so_far = Window.partitionBy(CURR).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(CURR, F.col("_day").alias("DAYS_CREDIT"), F.sum("_change").over(so_far).alias("_open"))


def loan_context_table(bureau: DataFrame, train: DataFrame) -> DataFrame:
    """Every reported loan with its applicant's label, loan counts and totals, and the other loans open when it began."""
    stats = bureau.groupBy(CURR).agg(
        F.count_distinct("CREDIT_TYPE").alias("BUREAU_LOAN_TYPES"),
        F.count_if(F.col("CREDIT_DAY_OVERDUE") > 0).alias("OVERDUE_LOANS"),
        *(zero(F.sum(c)).cast("double").alias(out) for out, c in (
            ("TOTAL_CUSTOMER_DEBT", "AMT_CREDIT_SUM_DEBT"), ("TOTAL_CUSTOMER_CREDIT", "AMT_CREDIT_SUM"), ("TOTAL_CUSTOMER_OVERDUE", "AMT_CREDIT_SUM_OVERDUE"),
        )),
    )
    itself = (F.col("DAYS_ENDDATE_FACT").isNull() | (F.col("DAYS_ENDDATE_FACT") >= F.col("DAYS_CREDIT"))).cast("int")
    loans = attach_group_stat(bureau.select(LOAN, CURR, "DAYS_CREDIT", itself.alias("_itself")), CURR, None, "size", "BUREAU_LOAN_COUNT")
    found = loans.join(stats, CURR).join(open_on_day(bureau), [CURR, "DAYS_CREDIT"]).join(train.select(CURR, F.col("TARGET").cast("int").alias("TARGET")), CURR, "left")
    return found.select(LOAN, CURR, "TARGET", "BUREAU_LOAN_COUNT", *stats.columns[1:], (F.col("_open") - F.col("_itself")).cast("long").alias("OPEN_AT_START"))


def run_loan_context_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return loan_context_table(t.bureau, t.application_train)


LOAN_CONTEXT_TABLE_SQL = """
WITH s AS (
  SELECT SK_ID_CURR, count(*) AS BUREAU_LOAN_COUNT, count(DISTINCT CREDIT_TYPE) AS BUREAU_LOAN_TYPES,
         count(*) FILTER (CREDIT_DAY_OVERDUE > 0) AS OVERDUE_LOANS, coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS TOTAL_CUSTOMER_DEBT,
         coalesce(sum(AMT_CREDIT_SUM), 0) AS TOTAL_CUSTOMER_CREDIT, coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0) AS TOTAL_CUSTOMER_OVERDUE
  FROM bureau GROUP BY SK_ID_CURR),
o AS (
  SELECT a.SK_ID_BUREAU, count(b.SK_ID_BUREAU) AS OPEN_AT_START
  FROM bureau a LEFT JOIN bureau b ON a.SK_ID_CURR = b.SK_ID_CURR AND a.SK_ID_BUREAU <> b.SK_ID_BUREAU
    AND b.DAYS_CREDIT <= a.DAYS_CREDIT AND (b.DAYS_ENDDATE_FACT IS NULL OR b.DAYS_ENDDATE_FACT >= a.DAYS_CREDIT)
  GROUP BY a.SK_ID_BUREAU)
SELECT b.SK_ID_BUREAU, s.*, t.TARGET, o.OPEN_AT_START
FROM bureau b JOIN s USING (SK_ID_CURR) JOIN o USING (SK_ID_BUREAU) LEFT JOIN application_train t USING (SK_ID_CURR)
"""


def riskiest_loans(scores: DataFrame, bureau: DataFrame, bureau_balance: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` labelled loans with the highest risk score and what is known about them; ties to nine decimals go to the smaller id."""
    scores = cut_lineage(scores)
    highest = scores.agg(F.max("RISK_SCORE").alias("_highest"))
    relative = F.when(F.col("_highest") > 0, F.col("RISK_SCORE") / F.col("_highest")).otherwise(0.0)
    order = [F.round("RISK_SCORE", 9).desc(), F.col(LOAN).asc()]
    labelled = scores.crossJoin(F.broadcast(highest)).filter(F.col(CURR).isNotNull() & F.col("TARGET").isNotNull())
    top = cut_lineage(first_rows(labelled.withColumn("RELATIVE_RISK", relative), n, order).withColumn("RANK", F.row_number().over(Window.orderBy(*order))))
    months = bureau_balance.join(F.broadcast(top.select(LOAN)), LOAN, "left_semi").distinct()  # n loans at most
    late = months.groupBy(LOAN).agg(F.count_if(F.col("STATUS").isin("1", "2", "3", "4", "5")).alias("LATE_MONTHS"))
    known = bureau.select(LOAN, "CREDIT_ACTIVE", "CREDIT_TYPE", "AMT_CREDIT_SUM_DEBT").join(F.broadcast(top), LOAN)
    return known.join(late, LOAN).select("RANK", LOAN, CURR, "TARGET", "RISK_SCORE", "RELATIVE_RISK", "LATE_MONTHS", "CREDIT_ACTIVE", "CREDIT_TYPE", "AMT_CREDIT_SUM_DEBT")


def run_riskiest_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return riskiest_loans(loan_risk_scores(t.bureau_balance, t.bureau, t.application_train), t.bureau, t.bureau_balance)


def status_transition_rates(bureau_balance: DataFrame) -> DataFrame:
    """How often a loan in one status is in each status a month later; loans with two statuses in a month are set aside."""
    months = bureau_balance.select(LOAN, "MONTHS_BALANCE", "STATUS").distinct()
    in_order = Window.partitionBy(LOAN).orderBy("MONTHS_BALANCE", "STATUS")  # a row for each month of the loan
    step = F.lead("MONTHS_BALANCE").over(in_order) - F.col("MONTHS_BALANCE")
    pairs = months.select(LOAN, F.col("STATUS").alias("FROM_STATUS"), F.lead("STATUS").over(in_order).alias("TO_STATUS"), step.alias("_step"))
    pairs = pairs.withColumn("_twice", F.max(F.col("_step") == 0).over(Window.partitionBy(LOAN))).filter("_step = 1 AND NOT _twice")
    by_loan = pairs.groupBy("FROM_STATUS", "TO_STATUS", LOAN).count()
    found = by_loan.groupBy("FROM_STATUS", "TO_STATUS").agg(F.sum("count").alias("TRANSITIONS"), F.count("*").alias("LOANS"))
    return found.withColumn("RATE", F.col("TRANSITIONS") / F.sum("TRANSITIONS").over(Window.partitionBy("FROM_STATUS")))


def run_status_transition_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_transition_rates(Tables(spark, tables_dir).bureau_balance)


STATUS_TRANSITION_RATES_SQL = """
WITH d AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
bad AS (SELECT SK_ID_BUREAU FROM d GROUP BY SK_ID_BUREAU, MONTHS_BALANCE HAVING count(*) > 1),
p AS (
  SELECT a.STATUS AS FROM_STATUS, b.STATUS AS TO_STATUS, count(*) AS TRANSITIONS, count(DISTINCT a.SK_ID_BUREAU) AS LOANS
  FROM d a JOIN d b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
  WHERE a.SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bad) GROUP BY ALL)
SELECT *, TRANSITIONS / sum(TRANSITIONS) OVER (PARTITION BY FROM_STATUS) AS RATE FROM p
"""


# --- what was known on the day of a decision ------------------------------------------------


def decision_time_features(applications: DataFrame, bureau: DataFrame, payments: DataFrame) -> DataFrame:
    """For every earlier application, what was known about the applicant strictly before its decision."""
    totals = ["PRIOR_APPLICATIONS", "PRIOR_REFUSALS", "PRIOR_LOANS", "PRIOR_CREDIT", "OPEN_LOANS", "PRIOR_PAYMENTS", "PRIOR_LATE", "PRIOR_PAID"]

    def by_day(rows: DataFrame, day: Column, **found: Column) -> DataFrame:
        columns = [found.get(c, F.lit(0)).cast("double" if c in ("PRIOR_CREDIT", "PRIOR_PAID") else "long") for c in totals]
        days = rows.select(CURR, day.alias("_day"), *(x.alias(c) for x, c in zip(columns, totals))).filter("_day IS NOT NULL")
        paid = F.col("_day") if "PRIOR_PAYMENTS" in found else F.lit(None)
        return days.withColumn("_paid_day", paid.cast("long"))

    one, entry, closed = F.lit(1), F.col("DAYS_ENTRY_PAYMENT"), F.greatest("DAYS_CREDIT", "DAYS_ENDDATE_FACT")
    events = by_day(applications, F.col("DAYS_DECISION"), PRIOR_APPLICATIONS=one, PRIOR_REFUSALS=(F.col("NAME_CONTRACT_STATUS") == "Refused").cast("int"))
    events = events.union(by_day(bureau, F.col("DAYS_CREDIT"), PRIOR_LOANS=one, PRIOR_CREDIT=zero("AMT_CREDIT_SUM"), OPEN_LOANS=one))
    events = events.union(by_day(bureau.filter("DAYS_ENDDATE_FACT IS NOT NULL"), closed, OPEN_LOANS=F.lit(-1)))
    events = events.union(by_day(payments, entry, PRIOR_PAYMENTS=one, PRIOR_LATE=zero((entry > F.col("DAYS_INSTALMENT")).cast("int")), PRIOR_PAID=zero("AMT_PAYMENT")))
    # Nearly every row has a day of its own, so sums over a whole piece of a file would need memory for all its rows.
    # Rows are dealt to smaller tasks first; their source is part of the key, lest a day with very many rows meet in one.
    events = events.withColumn("_source", F.spark_partition_id()).repartition(CURR, "_day", "_source")
    days = events.groupBy(CURR, "_day").agg(*(F.sum(c).alias(c) for c in totals), F.max("_paid_day").alias("_paid_day"))
    before = Window.partitionBy(CURR).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(CURR, F.col("_day").alias("DAYS_DECISION"), *(zero(F.sum(c).over(before)).alias(c) for c in totals), F.max("_paid_day").over(before).alias("_paid_day"))
    rows = applications.select(PREV, CURR, "DAYS_DECISION", F.col("NAME_CONTRACT_STATUS").alias("OUTCOME"))
    since = (F.col("DAYS_DECISION") - F.col("_paid_day")).alias("DAYS_SINCE_PAYMENT")
    return rows.join(known, [CURR, "DAYS_DECISION"]).select(PREV, CURR, "DAYS_DECISION", "OUTCOME", *totals, since)


def run_decision_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return decision_time_features(t.previous_application, t.bureau, t.installments_payments)


DECISION_TIME_FEATURES_SQL = """
SELECT p.SK_ID_PREV, p.SK_ID_CURR, p.DAYS_DECISION, p.NAME_CONTRACT_STATUS AS OUTCOME, a.*, b.*, i.*
FROM previous_application p,
LATERAL (SELECT count(*) AS PRIOR_APPLICATIONS, count(*) FILTER (NAME_CONTRACT_STATUS = 'Refused') AS PRIOR_REFUSALS
         FROM previous_application q WHERE q.SK_ID_CURR = p.SK_ID_CURR AND q.DAYS_DECISION < p.DAYS_DECISION) a,
LATERAL (SELECT count(*) AS PRIOR_LOANS, coalesce(sum(AMT_CREDIT_SUM), 0) AS PRIOR_CREDIT,
                count(*) FILTER (DAYS_ENDDATE_FACT IS NULL OR DAYS_ENDDATE_FACT >= p.DAYS_DECISION) AS OPEN_LOANS
         FROM bureau q WHERE q.SK_ID_CURR = p.SK_ID_CURR AND q.DAYS_CREDIT < p.DAYS_DECISION) b,
LATERAL (SELECT count(*) AS PRIOR_PAYMENTS, count(*) FILTER (DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS PRIOR_LATE,
                coalesce(sum(AMT_PAYMENT), 0) AS PRIOR_PAID, p.DAYS_DECISION - max(DAYS_ENTRY_PAYMENT) AS DAYS_SINCE_PAYMENT
         FROM installments_payments q WHERE q.SK_ID_CURR = p.SK_ID_CURR AND q.DAYS_ENTRY_PAYMENT < p.DAYS_DECISION) i
"""


# --- one record of all events -------------------------------------------------------------


def applicant_timeline(bureau: DataFrame, applications: DataFrame, payments: DataFrame) -> DataFrame:
    """Every dated event of each applicant, numbered by day, kind, reference and amount."""

    def events(rows: DataFrame, name: str, day: str, ref: str, amount: str | None) -> DataFrame:
        value = (F.col(amount) if amount else F.lit(None)).cast("double")
        return rows.filter(F.col(day).isNotNull()).select(CURR, F.col(day).cast("long").alias("DAY"), F.lit(name).alias("EVENT"), F.col(ref).alias("REF_ID"), value.alias("AMOUNT"))

    found = events(bureau, "loan_start", "DAYS_CREDIT", LOAN, "AMT_CREDIT_SUM").union(events(bureau, "loan_end", "DAYS_ENDDATE_FACT", LOAN, None))
    found = found.union(events(applications, "application", "DAYS_DECISION", PREV, "AMT_APPLICATION")).union(events(payments, "payment", "DAYS_ENTRY_PAYMENT", PREV, "AMT_PAYMENT"))
    order = [F.col(c).asc_nulls_first() for c in ("DAY", "EVENT", "REF_ID", "AMOUNT")]
    numbered = ordered_scan(found, [CURR], order, value_bucket(F.col("DAY"), 32), position="POSITION", prefix="_tl")
    return numbered.select(CURR, F.col("POSITION").cast("long").alias("POSITION"), "DAY", "EVENT", "REF_ID", "AMOUNT")


def run_applicant_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the timeline so that each applicant's events lie together in order."""
    t = Tables(spark, tables_dir)
    timeline = applicant_timeline(t.bureau, t.previous_application, t.installments_payments)
    return write_table(sort_within_groups(timeline, CURR, ["POSITION"]), f"{output_dir(spark, 'applicant_timeline')}/events")


APPLICANT_TIMELINE_SQL = """
WITH e AS (
  SELECT SK_ID_CURR, DAYS_CREDIT AS DAY, 'loan_start' AS EVENT, SK_ID_BUREAU AS REF_ID, AMT_CREDIT_SUM AS AMOUNT FROM bureau
  UNION ALL SELECT SK_ID_CURR, DAYS_ENDDATE_FACT, 'loan_end', SK_ID_BUREAU, NULL FROM bureau WHERE DAYS_ENDDATE_FACT IS NOT NULL
  UNION ALL SELECT SK_ID_CURR, DAYS_DECISION, 'application', SK_ID_PREV, AMT_APPLICATION FROM previous_application
  UNION ALL SELECT SK_ID_CURR, DAYS_ENTRY_PAYMENT, 'payment', SK_ID_PREV, AMT_PAYMENT FROM installments_payments WHERE DAYS_ENTRY_PAYMENT IS NOT NULL)
SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAY, EVENT, REF_ID, AMOUNT NULLS FIRST) AS POSITION FROM e
"""


# --- instalments and their payments -------------------------------------------------------


def instalment_settlement(payments: DataFrame) -> DataFrame:
    """For each instalment what was due, what was paid and when payments first reached the amount due."""
    keys = [CURR, PREV, "NUM_INSTALMENT_NUMBER"]
    paid = F.when(F.col("DAYS_ENTRY_PAYMENT").isNotNull(), F.col("AMT_PAYMENT"))
    day = F.when(paid.isNotNull(), F.col("DAYS_ENTRY_PAYMENT"))
    days = payments.distinct().groupBy(*keys, day.alias("_day")).agg(
        F.max("AMT_INSTALMENT").alias("_due"), F.max("DAYS_INSTALMENT").alias("_due_day"), F.count(paid).alias("_n"), zero(F.sum(paid)).alias("_paid")
    )
    whole = Window.partitionBy(*keys)
    so_far = whole.orderBy(F.asc_nulls_first("_day")).rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({"_so_far": F.sum("_paid").over(so_far), "AMT_DUE": F.max("_due").over(whole)})
    settled = F.min(F.when(F.col("_so_far") > F.col("AMT_DUE") - CENT, F.col("_day")))
    found = days.groupBy(*keys).agg(
        F.max("AMT_DUE").alias("AMT_DUE"), F.max("_due_day").alias("DUE_DAY"), F.sum("_n").alias("PAYMENTS"), F.sum("_paid").cast("double").alias("AMT_PAID"), settled.alias("SETTLED_DAY")
    )
    late = F.when(F.col("SETTLED_DAY").isNotNull(), F.greatest(F.col("SETTLED_DAY") - F.col("DUE_DAY"), F.lit(0)))
    short = F.col("AMT_DUE") - F.col("AMT_PAID")
    return found.withColumns({"DAYS_LATE": late, "SHORTFALL": F.when(short < CENT, 0.0).otherwise(short)})


def run_instalment_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return instalment_settlement(Tables(spark, tables_dir).installments_payments)


INSTALMENT_SETTLEMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM installments_payments),
i AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, max(AMT_INSTALMENT) AS AMT_DUE, max(DAYS_INSTALMENT) AS DUE_DAY,
         count(AMT_PAYMENT) FILTER (DAYS_ENTRY_PAYMENT IS NOT NULL) AS PAYMENTS,
         coalesce(sum(AMT_PAYMENT) FILTER (DAYS_ENTRY_PAYMENT IS NOT NULL), 0) AS AMT_PAID
  FROM d GROUP BY ALL),
s AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, min(a.DAYS_ENTRY_PAYMENT) AS SETTLED_DAY
  FROM d a JOIN i USING (SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER)
  WHERE a.DAYS_ENTRY_PAYMENT IS NOT NULL AND a.AMT_PAYMENT IS NOT NULL AND AMT_DUE - 0.0005 < (
    SELECT sum(b.AMT_PAYMENT) FROM d b WHERE b.SK_ID_CURR = a.SK_ID_CURR AND b.SK_ID_PREV = a.SK_ID_PREV
      AND b.NUM_INSTALMENT_NUMBER = a.NUM_INSTALMENT_NUMBER AND b.DAYS_ENTRY_PAYMENT <= a.DAYS_ENTRY_PAYMENT)
  GROUP BY ALL)
SELECT i.*, s.SETTLED_DAY, CASE WHEN s.SETTLED_DAY IS NOT NULL THEN greatest(s.SETTLED_DAY - DUE_DAY, 0) END AS DAYS_LATE,
       CASE WHEN AMT_DUE - AMT_PAID < 0.0005 THEN 0 ELSE AMT_DUE - AMT_PAID END AS SHORTFALL
FROM i LEFT JOIN s USING (SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER)
"""
