"""Jobs that turn the cleaned entries into the classifiers' input.

The modelling table (cleaned entries with exact median fills) is written once per
application and source; the fitted :class:`EntryFeaturizer` and the written feature
table (label, feature vector, keyed split and fold) are shared by every job that
needs them.  Statistics are fitted on all usable rows, which defines the
modelling table; :mod:`paddock.plans.models` also offers a leak-free nested evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.cleaning import CATEGORICAL_COLUMNS, ID_COLUMN, NUMERIC_COLUMNS, TARGET_COLUMN, parsed_entries
from paddock.operators.features import (
    EntryFeaturizer,
    EntryFeaturizerModel,
    category_counts,
    feature_array,
    feature_roles,
    interquartile_ranges,
    label_column,
    no_null,
    robust_scale_column,
    stacked_categories,
    with_fold,
    with_split,
)
from paddock.plans.entries import MEDIAN_IMPUTED_ENTRIES_SQL, imputed_entries, merged_entries, sql_lower_quantile
from paddock.plans.memo import remembered
from paddock.sources.store import save_run_table

# ---------------------------------------------------------------------------
# Shared, written intermediate tables.


def modelling_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned entries with exact median fills and the race season, written once per application."""
    return remembered(
        spark, source_dir, "modelling_rows",
        lambda: save_run_table(spark, imputed_entries(spark, source_dir, with_year=True), "modelling_rows"),
    )


def fitted_featurizer(spark: SparkSession, source_dir: str) -> EntryFeaturizerModel:
    """The featurizer fitted on all usable modelling rows."""
    return remembered(spark, source_dir, "featurizer", lambda: EntryFeaturizer(fillCols=[]).fit(modelling_rows(spark, source_dir)))


def feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written table of ``resultId, label, features, race_year, split, fold`` (fold NULL for test rows)."""

    def build() -> DataFrame:
        model = fitted_featurizer(spark, source_dir)
        featurized = model.transform(modelling_rows(spark, source_dir))
        split = with_fold(with_split(featurized.select(ID_COLUMN, "label", "features", "race_year")))
        split = split.withColumn("fold", F.when(F.col("split") == "train", F.col("fold")))
        return save_run_table(spark, split, "feature_rows")

    return remembered(spark, source_dir, "feature_rows", build)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the modelling table.

_IMPUTED = f"({MEDIAN_IMPUTED_ENTRIES_SQL})"
_NO_NULL_SQL = " AND ".join(f"{c} IS NOT NULL" for c in CATEGORICAL_COLUMNS)
_BUCKET_SQL = "('0x' || substr(md5('{salt}' || CAST(resultId AS VARCHAR)), 1, 8))::BIGINT"
_SPLIT_SQL = f"CASE WHEN {_BUCKET_SQL.format(salt='1:')} % 100 < 70 THEN 'train' ELSE 'test' END"
_FOLD_SQL = f"CAST({_BUCKET_SQL.format(salt='fold:1:')} % 5 AS INTEGER)"
_CATEGORY_INDEX_CTE = f"""
p AS (SELECT * FROM {_IMPUTED}),
u AS (SELECT * FROM p WHERE {_NO_NULL_SQL}),
s AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS category FROM u" for c in CATEGORICAL_COLUMNS)}),
ci AS (SELECT column_name, category, count(*) AS count,
              CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category ASC) - 1 AS INTEGER) AS index
       FROM s GROUP BY column_name, category),
k AS (SELECT column_name, count(*) AS k FROM ci GROUP BY column_name)
"""


def _one_hot_sql(col: str, alias: str) -> str:
    return (
        f"list_transform(range((SELECT k FROM k WHERE column_name = '{col}') - 1), "
        f"lambda i: CASE WHEN i = {alias}.index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)"
    )


_ONE_HOT_FROM = (
    "u " + " ".join(
        f"JOIN ci {a} ON {a}.column_name = '{c}' AND {a}.category = u.{c}"
        for c, a in zip(CATEGORICAL_COLUMNS, ("i1", "i2", "i3"))
    )
)

# ---------------------------------------------------------------------------
# Jobs.


def feature_role_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the modelling table with their feature role, leaving out the target and the row id."""
    schema = parsed_entries(merged_entries(spark, source_dir)).schema
    roles = feature_roles(schema, exclude=(TARGET_COLUMN, ID_COLUMN))
    return spark.createDataFrame(roles, "column_name string, role string, data_type string")


def robust_scaled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each numeric feature divided by its exact interquartile range over all entries, not centred."""
    rows = modelling_rows(spark, source_dir)
    ranges = interquartile_ranges(rows, list(NUMERIC_COLUMNS), relative_error=0.0)
    return rows.select(
        ID_COLUMN, *[robust_scale_column(c, ranges[c]).alias(f"{c}_scaled") for c in NUMERIC_COLUMNS]
    )


def _scaled_sql(col: str, table: str = "p") -> str:
    q1, q3 = sql_lower_quantile(table, col, 0.25), sql_lower_quantile(table, col, 0.75)
    return f"CASE WHEN {q3} = {q1} THEN CASE WHEN {col} IS NULL THEN NULL ELSE 0.0::DOUBLE END ELSE {col} / ({q3} - {q1}) END"


ROBUST_SCALED_FEATURES_SQL = f"""
WITH p AS (SELECT * FROM {_IMPUTED})
SELECT resultId, {', '.join(f"CAST({_scaled_sql(c)} AS DOUBLE) AS {c}_scaled" for c in NUMERIC_COLUMNS)} FROM p
"""


def category_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each categorical column's vocabulary: index by frequency, count, and rows skipped for a NULL category."""
    rows = modelling_rows(spark, source_dir)
    skipped = rows.agg(F.count_if(~no_null(CATEGORICAL_COLUMNS)).alias("n")).first()["n"]
    counts = category_counts(rows, CATEGORICAL_COLUMNS)
    return counts.select("column_name", "category", "index", "count", F.lit(skipped).cast("bigint").alias("skipped_rows"))


CATEGORY_INDEX_SQL = f"""
WITH {_CATEGORY_INDEX_CTE}
SELECT column_name, category, index, count,
       (SELECT count(*) FROM p WHERE NOT ({_NO_NULL_SQL})) AS skipped_rows
FROM ci
"""


def one_hot_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop-last one-hot arrays of the three categorical columns for each usable entry."""
    model = fitted_featurizer(spark, source_dir)
    encoded = model.encoded(modelling_rows(spark, source_dir))
    return encoded.select(ID_COLUMN, *[feature_array(f"{c}_vec").alias(f"{c}_vec") for c in CATEGORICAL_COLUMNS])


ONE_HOT_SLOTS_SQL = f"""
WITH {_CATEGORY_INDEX_CTE}
SELECT u.resultId, {', '.join(f"{_one_hot_sql(c, a)} AS {c}_vec" for c, a in zip(CATEGORICAL_COLUMNS, ("i1", "i2", "i3")))}
FROM {_ONE_HOT_FROM}
"""


def label_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numeric label of each entry: 1.0 for a podium ('yes'), 0.0 otherwise."""
    rows = modelling_rows(spark, source_dir)
    return rows.select(ID_COLUMN, TARGET_COLUMN, label_column(TARGET_COLUMN, "yes").alias("label"))


LABEL_INDEX_SQL = f"""
SELECT resultId, top_3, CASE WHEN top_3 = 'yes' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label FROM {_IMPUTED}
"""


def model_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per usable entry: the feature array (one-hot blocks, then scaled numerics), label and slot names."""
    model = fitted_featurizer(spark, source_dir)
    names = F.array(*[F.lit(n) for n in model.slot_names()])
    return feature_rows(spark, source_dir).select(
        ID_COLUMN, feature_array("features").alias("features"), "label", names.alias("slot_names")
    )


MODEL_FEATURE_TABLE_SQL = f"""
WITH {_CATEGORY_INDEX_CTE},
names AS (
  SELECT list(ci.column_name || '=' || ci.category ORDER BY
              CASE ci.column_name {' '.join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(CATEGORICAL_COLUMNS))} END,
              ci.index) AS n
  FROM ci JOIN k ON k.column_name = ci.column_name WHERE ci.index < k.k - 1
)
SELECT u.resultId,
       list_concat({', '.join(_one_hot_sql(c, a) for c, a in zip(CATEGORICAL_COLUMNS, ("i1", "i2", "i3")))},
                   [{', '.join(f"CAST({_scaled_sql(c, 'u')} AS DOUBLE)" for c in NUMERIC_COLUMNS)}]) AS features,
       CASE WHEN u.top_3 = 'yes' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label,
       list_concat(coalesce((SELECT n FROM names), []), {list(NUMERIC_COLUMNS)}) AS slot_names
FROM {_ONE_HOT_FROM}
"""


def keyed_train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """About 70/30 train/test split of the feature rows by an MD5 bucket of ``resultId``."""
    return feature_rows(spark, source_dir).select(ID_COLUMN, "label", "split")


_FEATURE_KEYS_SQL = f"""
WITH {_CATEGORY_INDEX_CTE}
SELECT u.resultId, CASE WHEN u.top_3 = 'yes' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label FROM {_ONE_HOT_FROM}
"""

KEYED_TRAIN_TEST_SPLIT_SQL = f"SELECT resultId, label, {_SPLIT_SQL} AS split FROM ({_FEATURE_KEYS_SQL})"


def cross_validation_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold 0-4 of each training row from a differently salted MD5 bucket of ``resultId``."""
    return feature_rows(spark, source_dir).where(F.col("split") == "train").select(ID_COLUMN, "fold")


CROSS_VALIDATION_FOLDS_SQL = f"""
SELECT resultId, {_FOLD_SQL} AS fold FROM ({_FEATURE_KEYS_SQL}) WHERE {_SPLIT_SQL} = 'train'
"""


def split_class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, positives and positive share of the test rows and of each training fold."""
    rows = feature_rows(spark, source_dir)
    grouped = rows.groupBy("split", "fold").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1.0).alias("positives")
    )
    return grouped.withColumn("positive_share", F.col("positives") / F.col("rows"))


SPLIT_CLASS_BALANCE_SQL = f"""
SELECT split, CASE WHEN split = 'train' THEN fold END AS fold, count(*) AS rows,
       count(*) FILTER (WHERE label = 1.0) AS positives,
       CAST(count(*) FILTER (WHERE label = 1.0) AS DOUBLE) / count(*) AS positive_share
FROM (SELECT label, {_SPLIT_SQL} AS split, {_FOLD_SQL} AS fold FROM ({_FEATURE_KEYS_SQL}))
GROUP BY 1, 2
"""


def majority_class_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of always predicting the commoner class on the test rows."""
    from paddock.operators.evaluation import majority_baseline

    test = feature_rows(spark, source_dir).where(F.col("split") == "test")
    return majority_baseline(test)


MAJORITY_CLASS_BASELINE_SQL = f"""
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS pos
           FROM ({KEYED_TRAIN_TEST_SPLIT_SQL}) WHERE split = 'test')
SELECT n AS test_rows, pos AS positives,
       CASE WHEN pos > n - pos THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS majority_label,
       CASE WHEN n = 0 THEN NULL ELSE CAST(greatest(pos, n - pos) AS DOUBLE) / n END AS majority_accuracy
FROM t
"""


def unseen_test_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories of held-out rows that no training row shows, with their number of test rows."""
    rows = with_split(modelling_rows(spark, source_dir).where(no_null(CATEGORICAL_COLUMNS)))
    stacked = stacked_categories(rows, CATEGORICAL_COLUMNS, keep=("split",))
    per = stacked.groupBy("column_name", "category").agg(
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if(F.col("split") == "train").alias("__train_rows"),
    )
    return per.where((F.col("__train_rows") == 0) & (F.col("test_rows") > 0)).select(
        "column_name", "category", "test_rows"
    )


UNSEEN_TEST_CATEGORIES_SQL = f"""
WITH u AS (SELECT *, {_SPLIT_SQL} AS split FROM {_IMPUTED} WHERE {_NO_NULL_SQL}),
s AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS category, split FROM u" for c in CATEGORICAL_COLUMNS)})
SELECT column_name, category, count(*) FILTER (WHERE split = 'test') AS test_rows
FROM s GROUP BY column_name, category
HAVING count(*) FILTER (WHERE split = 'train') = 0 AND count(*) FILTER (WHERE split = 'test') > 0
"""


def category_cardinality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per categorical column: NULL rows, distinct values over usable rows, and one-hot width."""
    rows = modelling_rows(spark, source_dir)
    nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CATEGORICAL_COLUMNS])
    null_rows = nulls.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in CATEGORICAL_COLUMNS]))
    )
    distinct = (
        stacked_categories(rows.where(no_null(CATEGORICAL_COLUMNS)), CATEGORICAL_COLUMNS)
        .groupBy("column_name")
        .agg(F.countDistinct("category").alias("distinct_values"))
    )
    out = null_rows.join(distinct, "column_name", "left").select(
        "column_name",
        "null_rows",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )
    return out.withColumn("slots", F.greatest(F.col("distinct_values") - 1, F.lit(0)).cast("bigint"))


CATEGORY_CARDINALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count(*) FROM {_IMPUTED} WHERE {c} IS NULL) AS null_rows,
        (SELECT count(DISTINCT {c}) FROM {_IMPUTED} WHERE {_NO_NULL_SQL}) AS distinct_values,
        greatest((SELECT count(DISTINCT {c}) FROM {_IMPUTED} WHERE {_NO_NULL_SQL}) - 1, 0) AS slots"""
    for c in CATEGORICAL_COLUMNS
)
