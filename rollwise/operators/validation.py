"""Cross-validated prediction with any fit/score pair.

Training rows carry a fold number. For each fold a model is fitted on the
other folds and scores the held-out fold; test rows get the mean of the
k models' scores. The result has one row per key: DATASET ('train' or
'test'), FOLD (missing for test rows) and SCORE, so no training row is scored
by a model that saw its label.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


Scorer = Callable[[DataFrame], DataFrame]


def cross_val_predict(
    train: DataFrame,
    test: DataFrame,
    fit: Callable[[DataFrame], Scorer],
    k: int,
    key: str = "SK_ID_CURR",
    fold: str = "FOLD",
    score: str = "SCORE",
) -> DataFrame:
    """Out-of-fold scores for ``train`` and fold-averaged scores for ``test``.

    ``fit(rows)`` returns a function that adds ``score`` to a DataFrame.
    """
    oof, tests = [], []
    for f in range(1, k + 1):
        model = fit(train.filter(F.col(fold) != f))
        held = train.filter(F.col(fold) == f)
        oof.append(model(held).select(key, F.lit("train").alias("DATASET"), F.lit(f).alias(fold), score))
        tests.append(model(test).select(key, score))
    out_train = oof[0]
    for o in oof[1:]:
        out_train = out_train.unionByName(o)
    stacked = tests[0]
    for t in tests[1:]:
        stacked = stacked.unionByName(t)
    out_test = stacked.groupBy(key).agg(F.avg(score).alias(score)).select(
        key, F.lit("test").alias("DATASET"), F.lit(None).cast("int").alias(fold), score
    )
    return out_train.select(key, "DATASET", F.col(fold).cast("int"), score).unionByName(out_test)


@dataclass(frozen=True)
class LabelMeanScorer:
    """Scores a row by the mean label of its category in the fitted rows.

    Missing is a category of its own; an unseen category gets the mean label
    of all fitted rows. The fitted table has one row per category.
    """

    column: str
    label: str = "TARGET"

    def fit(self, rows: DataFrame) -> Scorer:
        means = rows.groupBy(F.col(self.column).alias("_cat")).agg(
            F.avg(F.col(self.label).cast("double")).alias("_m")
        )
        prior = rows.agg(F.avg(F.col(self.label).cast("double")).alias("_p"))
        column = self.column

        def score(df: DataFrame, out: str = "SCORE") -> DataFrame:
            j = df.crossJoin(F.broadcast(prior)).join(
                means, F.col(column).eqNullSafe(F.col("_cat")), "left"
            )
            return j.withColumn(out, F.coalesce(F.col("_m"), F.col("_p"))).drop("_cat", "_m", "_p")

        return score

    def cross_val(self, train: DataFrame, test: DataFrame, k: int, key: str = "SK_ID_CURR",
                  fold: str = "FOLD") -> DataFrame:
        """The k fold models from one aggregation by (category, fold).

        The model that leaves out fold f sees, per category, the overall label
        count and sum minus those of fold f. Same result as fitting
        :meth:`fit` once per fold.
        """
        lbl = F.col(self.label).cast("double")
        cat = F.col(self.column)
        per = train.groupBy(cat.alias("_cat"), F.col(fold).alias("_f")).agg(
            F.count(F.lit(1)).alias("_n"), F.sum(lbl).alias("_s")
        )
        folds = per.groupBy("_f").agg(F.sum("_n").alias("_fn"), F.sum("_s").alias("_fs"))
        totals = folds.agg(F.sum("_fn").alias("_an"), F.sum("_fs").alias("_as"))
        priors = folds.crossJoin(totals).select(
            "_f", ((F.col("_as") - F.col("_fs")) / (F.col("_an") - F.col("_fn"))).alias("_prior")
        )
        per_cat = per.groupBy("_cat").agg(F.sum("_n").alias("_tn"), F.sum("_s").alias("_ts"))
        grid = per_cat.crossJoin(priors)
        own = per.withColumnsRenamed({"_cat": "_pc", "_f": "_pf"})
        models = grid.join(own, grid["_cat"].eqNullSafe(own["_pc"]) & (grid["_f"] == own["_pf"]), "left").select(
            "_cat", "_f",
            F.when(
                F.col("_tn") - F.coalesce(F.col("_n"), F.lit(0)) > 0,
                (F.col("_ts") - F.coalesce(F.col("_s"), F.lit(0.0)))
                / (F.col("_tn") - F.coalesce(F.col("_n"), F.lit(0))),
            ).otherwise(F.col("_prior")).alias("_m"),
        )
        scored_train = (
            train.join(models, cat.eqNullSafe(F.col("_cat")) & (F.col(fold) == F.col("_f")), "left")
            .join(F.broadcast(priors.withColumnRenamed("_f", "_pf")), F.col(fold) == F.col("_pf"))
            .select(key, F.lit("train").alias("DATASET"), F.col(fold).cast("int").alias(fold),
                    F.coalesce(F.col("_m"), F.col("_prior")).alias("SCORE"))
        )
        test_models = models.groupBy("_cat").agg(F.avg("_m").alias("_tm"))
        unseen = priors.agg(F.avg("_prior").alias("_up"))
        scored_test = (
            test.join(test_models, cat.eqNullSafe(F.col("_cat")), "left")
            .crossJoin(F.broadcast(unseen))
            .select(key, F.lit("test").alias("DATASET"), F.lit(None).cast("int").alias(fold),
                    F.coalesce(F.col("_tm"), F.col("_up")).alias("SCORE"))
        )
        return scored_train.unionByName(scored_test)


def error_analysis(scored: DataFrame, label: str = "TARGET", score: str = "SCORE", cutoff: float = 0.5) -> DataFrame:
    """PREDICTED (score >= cutoff), CORRECT and the table-wide ERROR_PERCENT."""
    d = scored.withColumn("PREDICTED", (F.col(score) >= cutoff).cast("int")).withColumn(
        "CORRECT", (F.col("PREDICTED") == F.col(label)).cast("int")
    )
    err = d.agg((F.lit(100.0) * F.avg((F.col("CORRECT") == 0).cast("double"))).alias("ERROR_PERCENT"))
    return d.crossJoin(F.broadcast(err))


def fold_target_encoding(
    train: DataFrame,
    test: DataFrame,
    columns: Sequence[str],
    k: int,
    key: str = "SK_ID_CURR",
    label: str = "TARGET",
    fold: str = "FOLD",
    min_samples_leaf: float = 1.0,
    smoothing: float = 1.0,
) -> DataFrame:
    """Out-of-fold smoothed target encoding.

    Per category the statistics of the rows outside fold f are the overall
    statistics minus those of fold f, so one aggregation by (category, fold)
    serves all folds. Test rows use all training rows.
    """
    from rollwise.operators.encode import smoothing_weight

    lbl = F.col(label).cast("double")
    fold_tot = train.groupBy(fold).agg(F.count(F.lit(1)).alias("_fn"), F.sum(lbl).alias("_fs"))
    all_tot = train.agg(F.count(F.lit(1)).alias("_an"), F.sum(lbl).alias("_as"))
    priors = fold_tot.crossJoin(all_tot).select(
        F.col(fold).alias("_pf"), ((F.col("_as") - F.col("_fs")) / (F.col("_an") - F.col("_fn"))).alias("_prior")
    )
    test_prior = all_tot.select((F.col("_as") / F.col("_an")).alias("_prior"))
    tr = train.select(key, fold, *columns).join(F.broadcast(priors), F.col(fold) == F.col("_pf")).drop("_pf")
    te = test.select(key, *columns).withColumn(fold, F.lit(None).cast("int")).crossJoin(F.broadcast(test_prior))
    for c in columns:
        per = train.groupBy(F.col(c).alias("_cat"), F.col(fold).alias("_f")).agg(
            F.count(F.lit(1)).alias("_n"), F.sum(lbl).alias("_s")
        )
        tot = per.groupBy("_cat").agg(F.sum("_n").alias("_tn"), F.sum("_s").alias("_ts"))
        folds = priors.select(F.col("_pf").alias("_f"))
        grid = tot.crossJoin(folds)
        per_f = per.withColumnsRenamed({"_cat": "_pcat", "_f": "_pf2"})
        cond = grid["_cat"].eqNullSafe(per_f["_pcat"]) & (grid["_f"] == per_f["_pf2"])
        oof = grid.join(per_f, cond, "left").select(
            "_cat", "_f",
            (F.col("_tn") - F.coalesce(F.col("_n"), F.lit(0))).alias("_on"),
            (F.col("_ts") - F.coalesce(F.col("_s"), F.lit(0.0))).alias("_os"),
        ).filter(F.col("_on") > 0)
        w = smoothing_weight(F.col("_on"), min_samples_leaf, smoothing)
        tr = tr.join(oof, F.col(c).eqNullSafe(F.col("_cat")) & (F.col(fold) == F.col("_f")), "left")
        tr = tr.withColumn(
            f"{c}_TE",
            F.when(F.col("_on").isNull(), F.col("_prior")).otherwise(
                w * (F.col("_os") / F.col("_on")) + (F.lit(1.0) - w) * F.col("_prior")
            ),
        ).drop("_cat", "_f", "_on", "_os")
        wt = smoothing_weight(F.col("_tn"), min_samples_leaf, smoothing)
        te = te.join(tot, F.col(c).eqNullSafe(F.col("_cat")), "left")
        te = te.withColumn(
            f"{c}_TE",
            F.when(F.col("_tn").isNull(), F.col("_prior")).otherwise(
                wt * (F.col("_ts") / F.col("_tn")) + (F.lit(1.0) - wt) * F.col("_prior")
            ),
        ).drop("_cat", "_tn", "_ts")
    cols = [key, F.col(fold).cast("int").alias(fold), *[f"{c}_TE" for c in columns]]
    return tr.select(*cols).unionByName(te.select(*cols))
