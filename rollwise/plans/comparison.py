"""Jobs that compare applications with each other: train with test, and each with those most like it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollwise.functions.scalar import ratio
from rollwise.operators.columns import union_tagged
from rollwise.operators.drift import column_drift
from rollwise.operators.encode import standard_scale
from rollwise.operators.neighbours import neighbour_mean
from rollwise.sources.schemas import schema_of
from rollwise.sources.tables import Tables

CURR, LABEL = "SK_ID_CURR", "TARGET"
SCORES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def train_test_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """How far each application column's distribution differs between train and test."""
    found = column_drift(train, test, [c for c in test.columns if c != CURR])
    return found.select("COLUMN_NAME", "KIND", F.col("_missing_left").alias("MISSING_TRAIN"), F.col("_missing_right").alias("MISSING_TEST"), "DISTANCE")


def run_train_test_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return train_test_drift(t.application_train, t.application_test)


def _train_test_drift_sql() -> str:
    fields = [f for f in schema_of("application_test").fields if f.name != CURR]
    text = [f.name for f in fields if isinstance(f.dataType, StringType)]

    def values(names: list[str], kind: str) -> str:
        return "\nUNION ALL ".join(
            f"SELECT '{c}' AS c, {c}::{kind} AS v, {int(t == 'train')} AS l FROM application_{t}" for c in names for t in ("train", "test")
        )

    return f"""
WITH n AS ({values([f.name for f in fields if f.name not in text], "DOUBLE")}),
t AS ({values(text, "VARCHAR")}),
np AS (SELECT c, avg((v IS NULL)::INT) FILTER (l = 1) AS a, avg((v IS NULL)::INT) FILTER (l = 0) AS b,
              count(v) FILTER (l = 1) AS nl, count(v) FILTER (l = 0) AS nr FROM n GROUP BY c),
nv AS (SELECT c, v, sum(l) AS x, sum(1 - l) AS y FROM n WHERE v IS NOT NULL GROUP BY c, v),
nc AS (SELECT c, sum(x) OVER w AS x, sum(y) OVER w AS y FROM nv WINDOW w AS (PARTITION BY c ORDER BY v)),
tp AS (SELECT c, avg((v IS NULL)::INT) FILTER (l = 1) AS a, avg((v IS NULL)::INT) FILTER (l = 0) AS b,
              sum(l) AS nl, sum(1 - l) AS nr FROM t GROUP BY c),
tv AS (SELECT c, v, sum(l) AS x, sum(1 - l) AS y FROM t GROUP BY c, v)
SELECT c AS COLUMN_NAME, 'numeric' AS KIND, any_value(a) AS MISSING_TRAIN, any_value(b) AS MISSING_TEST,
       max(CASE WHEN nl > 0 AND nr > 0 THEN abs(x / nl - y / nr) END) AS DISTANCE FROM np LEFT JOIN nc USING (c) GROUP BY c
UNION ALL
SELECT c, 'text', any_value(a), any_value(b), sum(abs(x / nl - y / nr)) / 2 FROM tp JOIN tv USING (c) GROUP BY c
"""


TRAIN_TEST_DRIFT_SQL = _train_test_drift_sql()


def neighbour_default_rate(train: DataFrame, test: DataFrame, k: int = 500) -> DataFrame:
    """The default rate among the ``k`` labelled applications most like each application.

    Alike means close in the three external scores and the credit's term, each as a z-score over both
    tables, with 0 for what is missing.
    """
    both = union_tagged({"train": train, "test": test}, "DATASET")
    term = ratio(F.col("AMT_CREDIT").cast("double"), F.col("AMT_ANNUITY").cast("double"))
    known = both.select(CURR, "DATASET", F.col(LABEL).cast("double").alias(LABEL), *(F.col(c).cast("double").alias(c) for c in SCORES),
                        F.when(F.col("AMT_ANNUITY") != 0, term).alias("TERM"))
    sides = [*SCORES, "TERM"]
    scaled = standard_scale(known.withColumns({c: F.nanvl(c, F.lit(None)) for c in sides}), sides)
    scaled = scaled.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in sides})
    found = neighbour_mean(scaled, CURR, sides, LABEL, k, "NEIGHBOURS", "NEIGHBOUR_RATE")
    return found.select(CURR, "DATASET", "NEIGHBOURS", "NEIGHBOUR_RATE")


def run_neighbour_default_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return neighbour_default_rate(t.application_train, t.application_test)


NEIGHBOUR_DEFAULT_RATE_SQL = """
WITH a AS (
  SELECT SK_ID_CURR, 'train' AS d, TARGET, EXT_SOURCE_1 AS e1, EXT_SOURCE_2 AS e2, EXT_SOURCE_3 AS e3, AMT_CREDIT / nullif(AMT_ANNUITY, 0) AS e4 FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, 'test', NULL, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, AMT_CREDIT / nullif(AMT_ANNUITY, 0) FROM application_test),
s AS (SELECT avg(e1) AS m1, stddev_pop(e1) AS s1, avg(e2) AS m2, stddev_pop(e2) AS s2,
             avg(e3) AS m3, stddev_pop(e3) AS s3, avg(e4) AS m4, stddev_pop(e4) AS s4 FROM a),
z AS (SELECT SK_ID_CURR, d, TARGET, coalesce((e1 - m1) / nullif(s1, 0), 0) AS z1, coalesce((e2 - m2) / nullif(s2, 0), 0) AS z2,
             coalesce((e3 - m3) / nullif(s3, 0), 0) AS z3, coalesce((e4 - m4) / nullif(s4, 0), 0) AS z4 FROM a, s),
p AS (SELECT q.SK_ID_CURR, q.d, n.TARGET,
             row_number() OVER (PARTITION BY q.SK_ID_CURR, q.d ORDER BY (q.z1 - n.z1) ** 2 + (q.z2 - n.z2) ** 2 + (q.z3 - n.z3) ** 2 + (q.z4 - n.z4) ** 2, n.SK_ID_CURR) AS r
      FROM z q LEFT JOIN z n ON n.d = 'train' AND (q.d = 'test' OR q.SK_ID_CURR <> n.SK_ID_CURR))
SELECT SK_ID_CURR, d AS DATASET, count(TARGET) AS NEIGHBOURS, avg(TARGET) AS NEIGHBOUR_RATE FROM p WHERE r <= 500 GROUP BY SK_ID_CURR, d
"""
