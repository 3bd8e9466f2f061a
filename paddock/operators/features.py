"""Feature preparation: roles, vocabularies, one-hot blocks, robust scaling, label, split.

:class:`EntryFeaturizer` is a ``pyspark.ml`` Estimator, so it can sit in a
``Pipeline`` in front of a classifier and be refitted inside every
cross-validation fold.  Fitting it computes, in a few distributed passes:

* fill values for the numeric columns in ``fillCols`` (lower medians, exact by default);
* each categorical column's vocabulary over the rows with no NULL category,
  ordered by descending frequency, ties by code point;
* each numeric column's interquartile range after filling (exact by default).

Only model-sized state (fill values, vocabularies, ranges) reaches the driver.  The
fitted model applies stock MLlib stages: a ``StringIndexerModel`` built from the
vocabularies (rows with a NULL or unseen category are skipped), a drop-last
``OneHotEncoder`` and a ``VectorAssembler``; one-hot blocks stay sparse.  A row
whose numeric feature is still NULL after filling (an invalid race date) raises an
error that names the column.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.hashing import keyed_fold, keyed_split
from paddock.operators.cleaning import impute, median_fill_values
from paddock.operators.profiling import global_row_number
from paddock.operators.quantiles import approx_quantiles

# Default rank error of the scaler's quartiles; 0 selects exact quartiles.
SCALE_RELATIVE_ERROR = 0.001


def feature_roles(schema: T.StructType, exclude: Sequence[str]) -> list[tuple[str, str, str]]:
    """``(column, role, type)`` for each column not in ``exclude``.

    Numeric and boolean columns are ``numeric``, text is ``categorical``; any other
    type (a date, an array) raises instead of becoming a silent feature.
    """
    out = []
    for f in schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, (T.NumericType, T.BooleanType)):
            role = "numeric"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            raise TypeError(f"column {f.name!r} has type {f.dataType.simpleString()}, which is neither numeric nor text")
        out.append((f.name, role, f.dataType.simpleString()))
    return out


def no_null(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def stacked_categories(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, categorical column): ``column_name`` and ``category``, plus ``keep`` columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in cols])
    return df.select(*keep, F.inline(pairs))


def category_counts(df: DataFrame, cols: Sequence[str], with_index: bool = True) -> DataFrame:
    """``(column_name, category, count, index)`` over rows with no NULL in ``cols``.

    ``index`` numbers a column's categories from 0 by count descending, ties by code point.  They
    are numbered in ranges, so no task holds all categories of a column.
    """
    counts = (
        stacked_categories(df.where(no_null(cols)), cols)
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    if not with_index:
        return counts
    order = [F.col("column_name").asc(), F.col("count").desc(), F.col("category").asc()]
    numbered = global_row_number(counts, order, "number")
    first = numbered.groupBy("column_name").agg(F.min("number").alias("first"))  # one row per column
    return numbered.join(F.broadcast(first), "column_name").select(
        *counts.columns, (F.col("number") - F.col("first")).cast("int").alias("index")
    )


def fit_vocabularies(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Each column's categories in index order; they are part of the model and so reach the driver."""
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    rows = category_counts(df, cols, with_index=False).collect()
    for r in sorted(rows, key=lambda r: (-r["count"], r["category"])):  # strings compare by code point
        vocab[r["column_name"]].append(r["category"])
    return vocab


def interquartile_ranges(df: DataFrame, cols: Sequence[str], relative_error: float = 0.0) -> dict[str, float]:
    """``Q3 - Q1`` per column: the ceil(0.75n)-th minus the ceil(0.25n)-th smallest value (exact at error 0)."""
    found = approx_quantiles(df, list(cols), [0.25, 0.75], relative_error)
    out = {}
    for c in cols:
        _, (q1, q3) = found[c]
        out[c] = 0.0 if q1 is None or q3 is None else float(q3) - float(q1)
    return out


def robust_scale_column(col: str, iqr: float) -> Column:
    """``x / iqr`` without centring; every value is 0.0 when the range is 0."""
    x = F.col(col).cast("double")
    return x / F.lit(iqr) if iqr != 0 else F.when(x.isNotNull(), F.lit(0.0))


def robust_scale(df: DataFrame, cols: Sequence[str], relative_error: float = SCALE_RELATIVE_ERROR) -> DataFrame:
    """Adds ``<col>_scaled = x / (Q3 - Q1)`` for each column, without centring (0.0 for a zero range)."""
    ranges = interquartile_ranges(df, cols, relative_error)
    return df.select("*", *[robust_scale_column(c, ranges[c]).alias(f"{c}_scaled") for c in cols])


def slot_names(vocab: dict[str, list[str]], categorical: Sequence[str], numeric: Sequence[str]) -> list[str]:
    """One name per feature slot: ``column=category`` for one-hot slots, the column name otherwise."""
    names = [f"{c}={cat}" for c in categorical for cat in vocab[c][:-1]]
    return names + list(numeric)


class _FeaturizerParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric feature columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical feature columns", TypeConverters.toListString)
    targetCol = Param(Params._dummy(), "targetCol", "text target column", TypeConverters.toString)
    positiveLabel = Param(Params._dummy(), "positiveLabel", "target value that is class 1.0", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "numeric label output column", TypeConverters.toString)
    featuresCol = Param(Params._dummy(), "featuresCol", "feature vector output column", TypeConverters.toString)
    fillCols = Param(Params._dummy(), "fillCols", "numeric columns whose NULLs take the median", TypeConverters.toListString)
    fillRelativeError = Param(Params._dummy(), "fillRelativeError", "rank error of fill medians", TypeConverters.toFloat)
    scaleRelativeError = Param(Params._dummy(), "scaleRelativeError", "rank error of quartiles", TypeConverters.toFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            numericCols=["alt", "q1_millsec", "race_month"],
            categoricalCols=["driver_nationality", "constructor_nationality", "country"],
            targetCol="top_3",
            positiveLabel="yes",
            labelCol="label",
            featuresCol="features",
            fillCols=["alt", "q1_millsec"],
            fillRelativeError=0.0,
            scaleRelativeError=0.0,
        )


class EntryFeaturizer(Estimator, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator turning cleaned entries into ``label`` and a ``features`` vector."""

    @keyword_only
    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, **kwargs) -> EntryFeaturizer:
        return self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> EntryFeaturizerModel:
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        fills: dict[str, float] = {}
        fill_cols = self.getOrDefault(self.fillCols)
        if fill_cols:
            found = median_fill_values(dataset, fill_cols, self.getOrDefault(self.fillRelativeError))
            fills = {c: v for c, (_, v) in found.items()}
        used = impute(dataset.where(no_null(categorical)), fills)
        vocab = fit_vocabularies(used, categorical)
        ranges = interquartile_ranges(used, numeric, self.getOrDefault(self.scaleRelativeError))
        model = EntryFeaturizerModel(
            fillValues=json.dumps(fills), vocabularies=json.dumps(vocab), ranges=json.dumps(ranges)
        )
        return self._copyValues(model)


class EntryFeaturizerModel(Model, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted fill values, vocabularies and ranges; adds ``label`` and ``features``."""

    fillValues = Param(Params._dummy(), "fillValues", "JSON fill value per numeric column", TypeConverters.toString)
    vocabularies = Param(Params._dummy(), "vocabularies", "JSON category list per column", TypeConverters.toString)
    ranges = Param(Params._dummy(), "ranges", "JSON interquartile range per numeric column", TypeConverters.toString)

    @keyword_only
    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._setDefault(fillValues="{}", vocabularies="{}", ranges="{}")
        self._set(**self._input_kwargs)

    def fill_values(self) -> dict[str, float]:
        return json.loads(self.getOrDefault(self.fillValues))

    def vocab(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.vocabularies))

    def iqr(self) -> dict[str, float]:
        return json.loads(self.getOrDefault(self.ranges))

    def slot_names(self) -> list[str]:
        return slot_names(self.vocab(), self.getOrDefault(self.categoricalCols), self.getOrDefault(self.numericCols))

    def encoded(self, dataset: DataFrame) -> DataFrame:
        """Rows with known, non-NULL categories, numerics filled and scaled, one-hot vectors in ``<col>_vec``."""
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        vocab = self.vocab()
        df = impute(dataset.where(no_null(categorical)), self.fill_values())
        # The last category has no slot, so a column with one category has none to encode.
        wide = [c for c in categorical if len(vocab[c]) > 1]
        indexed = df
        for c in categorical:
            indexer = StringIndexerModel.from_labels(vocab[c], inputCol=c, outputCol=f"__{c}_index", handleInvalid="skip")
            indexed = indexer.transform(indexed)
        out = indexed
        if wide:
            encoder = OneHotEncoder(
                inputCols=[f"__{c}_index" for c in wide], outputCols=[f"{c}_vec" for c in wide], dropLast=True
            ).fit(indexed)
            out = encoder.transform(indexed)
        for c in set(categorical) - set(wide):
            out = out.withColumn(f"{c}_vec", array_to_vector(F.array().cast("array<double>")))
        out = out.drop(*[f"__{c}_index" for c in categorical])
        ranges = self.iqr()
        for c in numeric:
            out = out.withColumn(f"{c}_scaled", robust_scale_column(c, ranges[c]))
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        out = self.encoded(dataset)
        target = F.col(self.getOrDefault(self.targetCol))
        out = out.withColumn(
            self.getOrDefault(self.labelCol),
            F.when(target == F.lit(self.getOrDefault(self.positiveLabel)), 1.0).otherwise(0.0),
        )
        for c in numeric:
            missing = F.raise_error(F.lit(f"column {c!r} has a missing value and no fill value")).cast("double")
            out = out.withColumn(f"{c}_scaled", F.coalesce(F.col(f"{c}_scaled"), missing))
        vocab = self.vocab()
        assembler = VectorAssembler(
            inputCols=[f"{c}_vec" for c in categorical if len(vocab[c]) > 1] + [f"{c}_scaled" for c in numeric],
            outputCol=self.getOrDefault(self.featuresCol),
            handleInvalid="error",
        )
        assembled = assembler.transform(out)
        return assembled.drop(*[f"{c}_vec" for c in categorical], *[f"{c}_scaled" for c in numeric])


def label_column(target: str = "top_3", positive: str = "yes") -> Column:
    """1.0 for the positive class, 0.0 otherwise; the positive class is fixed, not chosen by frequency."""
    return F.when(F.col(target) == F.lit(positive), 1.0).otherwise(0.0)


def feature_array(col: str = "features") -> Column:
    """A feature vector as ``array<double>``, the portable form for tables and SQL."""
    return vector_to_array(F.col(col), "float64")


def with_split(df: DataFrame, key: str = "resultId", train_percent: int = 70, salt: str = "1:") -> DataFrame:
    """Adds ``split`` ('train'/'test') from the key's MD5 bucket; rows sharing a key share a split."""
    return df.withColumn("split", keyed_split(key, train_percent, salt))


def with_fold(df: DataFrame, key: str = "resultId", folds: int = 5, salt: str = "fold:1:") -> DataFrame:
    """Adds ``fold`` 0..folds-1 from a differently salted MD5 bucket of the key."""
    return df.withColumn("fold", keyed_fold(key, folds, salt))
