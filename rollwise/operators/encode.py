"""Categorical encoders and fitted numeric transforms.

Each encoder has a distributed *fit* and a *transform* that is a projection or a
join with the fitted state. Codes and category statistics stay distributed
tables, whatever their size, and Spark picks the join. Only vocabularies are
collected, because each of their values becomes a column of the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollwise.functions.scalar import ratio
from rollwise.session import cut_lineage


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """The text columns of ``df`` in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).cast("string").alias("VALUE")) for c in columns])
    )
    return df.select(pairs.alias("_p")).select("_p.COLUMN_NAME", "_p.VALUE")


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column, from one distributed job.

    Values compare verbatim and sort by code point. They are collected, as each
    stands for a column of the tables built from them.
    """
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    if not columns:
        return vocab
    rows = _unpivot_values(df, columns).filter(F.col("VALUE").isNotNull()).distinct().collect()
    for r in rows:
        vocab[r["COLUMN_NAME"]].append(r["VALUE"])
    for c in vocab:
        vocab[c].sort()
    return vocab


def indicator_names(
    vocabulary: Mapping[str, Sequence[str]], nan_indicator: bool
) -> list[tuple[str, str | None, str]]:
    """(source column, value or None for missing, indicator name) in order."""
    out = []
    for column, values in vocabulary.items():
        for v in values:
            out.append((column, v, f"{column}_{v}"))
        if nan_indicator:
            out.append((column, None, f"{column}_nan"))
    return out


def check_unique_names(names: Sequence[str], existing: Sequence[str] = (), case_sensitive: bool = False) -> None:
    """Fail when generated names collide with each other or with ``existing``."""
    fold = str if case_sensitive else str.lower
    seen: dict[str, str] = {fold(n): n for n in existing}
    clashes = []
    for n in names:
        k = fold(n)
        if k in seen:
            clashes.append((seen[k], n))
        seen[k] = n
    if clashes:
        raise ValueError(f"generated column names collide: {clashes[:10]}")


@dataclass(frozen=True)
class OneHotModel:
    """A fitted one-hot vocabulary; unseen values give all zeros."""

    vocabulary: dict[str, list[str]]
    nan_indicator: bool

    def indicators(self) -> list[tuple[str, str | None, str]]:
        return indicator_names(self.vocabulary, self.nan_indicator)

    def columns(self) -> list[Column]:
        out = []
        for column, value, name in self.indicators():
            c = F.col(column)
            flag = c.isNull() if value is None else c.eqNullSafe(F.lit(value))
            out.append(flag.cast("int").alias(name))
        return out

    def transform(self, df: DataFrame, keep_original: bool = False) -> DataFrame:
        """Replace (or, with ``keep_original``, extend) the text columns by indicators."""
        names = [n for _, _, n in self.indicators()]
        kept = [c for c in df.columns if keep_original or c not in self.vocabulary]
        check_unique_names(names, kept, df.sparkSession.conf.get("spark.sql.caseSensitive") == "true")
        return df.select(*[F.col(f"`{c}`") for c in kept], *self.columns())


def fit_one_hot(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    nan_indicator: bool = True,
) -> OneHotModel:
    """Fit indicators for ``columns`` (default: every text column).

    Values that differ in case only are indicators of their own. Building columns
    from them needs a session that tells such names apart (``spark.sql.caseSensitive``).
    Two indicators of exactly the same name are an error.
    """
    columns = string_columns(df) if columns is None else list(columns)
    model = OneHotModel(fit_vocabulary(df, columns), nan_indicator)
    check_unique_names([n for _, _, n in model.indicators()], case_sensitive=True)
    return model


def one_hot(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    nan_indicator: bool = True,
    keep_original: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Fit and apply in one call; returns the table and the new column names."""
    model = fit_one_hot(df, columns, nan_indicator)
    return model.transform(df, keep_original), [n for _, _, n in model.indicators()]


def bounded_categoricals(df: DataFrame, low: int = 3, high: int = 30) -> list[str]:
    """Text columns whose number of distinct values, missing counted as one,
    lies between ``low`` and ``high``."""
    cols = string_columns(df)
    if not cols:
        return []
    aggs = [
        (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(c) for c in cols
    ]
    row = df.agg(*aggs).first()
    return [c for c in cols if low <= row[c] <= high]


# --- integer codes -------------------------------------------------------


@dataclass(frozen=True)
class CodeModel:
    """Integer codes as a table (COLUMN_NAME, VALUE, CODE); missing and unseen values give -1."""

    columns: list[str]
    codes: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        for c in self.columns:
            own = self.codes.filter(F.col("COLUMN_NAME") == c).select(F.col("VALUE").alias("_value"), F.col("CODE").alias("_code"))
            df = df.join(own, F.col(f"`{c}`") == F.col("_value"), "left")
            df = df.withColumn(c, F.coalesce("_code", F.lit(-1))).drop("_value", "_code")
        return df


def number_values(values: DataFrame, order: str) -> DataFrame:
    """Number the values of each column from 0 along ``order``: (COLUMN_NAME, VALUE, CODE).

    The rows are dealt out in ranges of the order and numbered within each range; only
    the ranges' row counts are summed up in sequence, so no task sees all values.
    """
    ranged = values.repartitionByRange("COLUMN_NAME", order).withColumn("_range", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    so_far = Window.partitionBy("COLUMN_NAME").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    before = ranged.groupBy("COLUMN_NAME", "_range").count().withColumn("_before", F.sum("count").over(so_far) - F.col("count"))
    within = F.row_number().over(Window.partitionBy("COLUMN_NAME", "_range").orderBy(order))
    numbered = ranged.withColumn("_n", within).join(before, ["COLUMN_NAME", "_range"])
    return numbered.select("COLUMN_NAME", "VALUE", (F.col("_before") + F.col("_n") - 1).cast("int").alias("CODE"))


def fit_label_codes(df: DataFrame, columns: Sequence[str] | None = None) -> CodeModel:
    """0-based rank of each distinct non-null value in code-point order."""
    columns = string_columns(df) if columns is None else list(columns)
    if not columns:
        return CodeModel([], df.sparkSession.createDataFrame([], "COLUMN_NAME string, VALUE string, CODE int"))
    values = _unpivot_values(df, columns).filter(F.col("VALUE").isNotNull()).distinct()
    return CodeModel(columns, cut_lineage(number_values(values, "VALUE")))


def first_appearances(df: DataFrame, columns: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """(COLUMN_NAME, VALUE, _first): the first position of every non-null value along ``order``.

    Positions are grouped minima, combined before the shuffle, so rows need no global sort.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).cast("string").alias("VALUE")) for c in columns])
    )
    rows = df.select(F.struct(*order).alias("_order"), pairs.alias("_p")).select("_p.COLUMN_NAME", "_p.VALUE", "_order")
    return rows.filter(F.col("VALUE").isNotNull()).groupBy("COLUMN_NAME", "VALUE").agg(F.min("_order").alias("_first"))


def vocabulary_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The indicators of ``columns`` in order: SOURCE_COLUMN, VALUE (missing for the last of each column), INDICATOR, POSITION.

    The values stay a distributed table, however many there are. Two indicators of one name are an error.
    """
    codes = fit_label_codes(df, columns).codes
    sizes = dict(codes.groupBy("COLUMN_NAME").count().collect())
    starts, start = [], 1
    for c in columns:
        starts.append((c, start, start + sizes.get(c, 0)))
        start = starts[-1][2] + 1
    first = df.sparkSession.createDataFrame(starts, "COLUMN_NAME string, _first int, _missing int")
    values = codes.join(first, "COLUMN_NAME").select("COLUMN_NAME", "VALUE", (F.col("_first") + F.col("CODE")).alias("POSITION"))
    both = values.union(first.select("COLUMN_NAME", F.lit(None), "_missing"))
    name = F.concat_ws("_", "COLUMN_NAME", F.coalesce("VALUE", F.lit("nan")))
    out = both.select(F.col("COLUMN_NAME").alias("SOURCE_COLUMN"), "VALUE", name.alias("INDICATOR"), "POSITION")
    clashes = [r[0] for r in out.groupBy("INDICATOR").count().filter("count > 1").limit(10).collect()]
    if clashes:
        raise ValueError(f"indicator names collide: {clashes}")
    return out


def fit_factorize(df: DataFrame, columns: Sequence[str], order: Sequence[Column]) -> CodeModel:
    """0-based code by order of first appearance along ``order``, from one pass over the rows."""
    return CodeModel(list(columns), cut_lineage(number_values(first_appearances(df, columns, order), "_first")))


def fit_codes_and_indicators(
    df: DataFrame,
    factorized: Sequence[str],
    one_hot_columns: Sequence[str],
    order: Sequence[Column],
    nan_indicator: bool = False,
) -> tuple[CodeModel, OneHotModel]:
    """Fit factorisation codes and one-hot indicators from one pass over the rows.

    Codes follow first appearance, indicators the sorted values.
    """
    columns = list(factorized) + [c for c in one_hot_columns if c not in set(factorized)]
    firsts = cut_lineage(first_appearances(df, columns, order))
    codes = cut_lineage(number_values(firsts.filter(F.col("COLUMN_NAME").isin(*factorized)), "_first"))
    vocab: dict[str, list[str]] = {c: [] for c in one_hot_columns}
    for r in firsts.filter(F.col("COLUMN_NAME").isin(*one_hot_columns)).select("COLUMN_NAME", "VALUE").collect():
        vocab[r["COLUMN_NAME"]].append(r["VALUE"])
    return CodeModel(list(factorized), codes), OneHotModel({c: sorted(v) for c, v in vocab.items()}, nan_indicator)


# --- label-dependent encodings ---------------------------------------------


def smoothing_weight(n: Column, min_samples_leaf: float = 1.0, smoothing: float = 1.0) -> Column:
    """Sigmoid blend weight ``1 / (1 + exp(-(n - k) / f))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(n - F.lit(min_samples_leaf)) / F.lit(smoothing)))


def target_statistics(df: DataFrame, column: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows and label sum per category (missing is its own category)."""
    return df.groupBy(*by, F.col(column).alias("_cat")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("double")).alias("_s")
    )


def target_encode(
    train: DataFrame,
    apply_to: DataFrame,
    columns: Sequence[str],
    label: str = "TARGET",
    min_samples_leaf: float = 1.0,
    smoothing: float = 1.0,
    suffix: str = "_TE",
) -> DataFrame:
    """Replace categories by a smoothed label mean learned from ``train`` only.

    A category with n rows and label mean m gets ``w m + (1 - w) p`` with
    ``w = 1 / (1 + exp(-(n - k) / f))`` and p the overall label mean; a
    category absent from ``train`` gets p. The fitted tables hold one row per
    category and join like any other table.
    """
    prior = train.agg(F.avg(F.col(label).cast("double")).alias("_p"))
    out = apply_to.crossJoin(F.broadcast(prior))
    for c in columns:
        stats = target_statistics(train, c, label)
        stats = stats.select(
            F.col("_cat").alias(f"_cat_{c}"), F.col("_n").alias(f"_n_{c}"), (F.col("_s") / F.col("_n")).alias(f"_m_{c}")
        )
        out = out.join(stats, F.col(c).eqNullSafe(F.col(f"_cat_{c}")), "left")
        w = smoothing_weight(F.col(f"_n_{c}"), min_samples_leaf, smoothing)
        value = F.when(F.col(f"_n_{c}").isNull(), F.col("_p")).otherwise(
            w * F.col(f"_m_{c}") + (F.lit(1.0) - w) * F.col("_p")
        )
        out = out.withColumn(f"{c}{suffix}", value).drop(f"_cat_{c}", f"_n_{c}", f"_m_{c}")
    return out.drop("_p")


# --- numeric transforms ----------------------------------------------------


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with the column mean; output columns are doubles.

    The means come from one aggregate (a single row, broadcast). A column with
    no value at all stays missing.
    """
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in columns])
    out = df.crossJoin(F.broadcast(means))
    out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{c}")) for c in columns})
    return out.drop(*[f"_mean_{c}" for c in columns])


def standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Z-score with the mean and population deviation; zero spread gives 0."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_mu_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}") for c in columns],
    )
    out = df.crossJoin(F.broadcast(stats))
    scaled = {}
    for c in columns:
        x = F.col(c).cast("double")
        sd = F.col(f"_sd_{c}")
        scaled[c] = F.when(x.isNull(), F.lit(None).cast("double")).when(sd == 0, F.lit(0.0)).otherwise(
            (x - F.col(f"_mu_{c}")) / sd
        )
    out = out.withColumns(scaled)
    return out.drop(*[f"_mu_{c}" for c in columns], *[f"_sd_{c}" for c in columns])


def max_normalize(df: DataFrame, column: str, out: str, subtract: bool = False) -> DataFrame:
    """``column / max`` or ``max - column`` with the table-wide maximum."""
    mx = df.agg(F.max(column).alias("_max"))
    d = df.crossJoin(F.broadcast(mx))
    value = (F.col("_max") - F.col(column)) if subtract else ratio(F.col(column), F.col("_max"))
    return d.withColumn(out, value).drop("_max")
