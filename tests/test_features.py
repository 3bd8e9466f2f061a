"""Vocabularies, one-hot blocks, robust scaling, roles and the featurizer's persistence."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.features import (
    EntryFeaturizer,
    EntryFeaturizerModel,
    category_counts,
    feature_roles,
    interquartile_ranges,
    robust_scale_column,
)


def test_vocabulary_order_and_null_rows(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "k string")
    rows = {r["category"]: (r["index"], r["count"]) for r in category_counts(df, ["k"]).collect()}
    assert rows == {"c": (0, 2), "a": (1, 1), "b": (2, 1)}


def test_robust_scale_examples(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 100]], "x double")
    iqr = interquartile_ranges(df, ["x"])["x"]
    assert iqr == 4.0
    assert df.select(robust_scale_column("x", iqr)).collect()[-1][0] == 25.0
    zeros = spark.createDataFrame([(0.0,)] * 7 + [(9.0,)], "x double")
    assert interquartile_ranges(zeros, ["x"])["x"] == 0.0
    assert {r[0] for r in zeros.select(robust_scale_column("x", 0.0)).collect()} == {0.0}


def test_roles_refuse_other_types():
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.StringType()),
                           T.StructField("y", T.StringType())])
    assert feature_roles(schema, ["y"]) == [("a", "numeric", "double"), ("b", "categorical", "string")]
    with pytest.raises(TypeError):
        feature_roles(T.StructType([T.StructField("d", T.DateType())]), [])


def _rows(spark):
    # Made-up entries: two categorical columns, one numeric with a gap, a yes/no target.
    data = [
        (1, "c", "x", 1.0, "yes"), (2, "a", "x", 2.0, "no"), (3, "b", "y", None, "no"),
        (4, "c", "y", 4.0, "yes"), (5, None, "x", 5.0, "no"), (6, "c", "x", 100.0, "no"),
    ]
    return spark.createDataFrame(data, "id bigint, k string, j string, v double, t string")


def test_featurizer_slots_and_values(spark, tmp_path):
    featurizer = EntryFeaturizer(numericCols=["v"], categoricalCols=["k", "j"], fillCols=["v"], targetCol="t")
    model = featurizer.fit(_rows(spark))
    assert model.vocab() == {"k": ["c", "a", "b"], "j": ["x", "y"]}
    assert model.slot_names() == ["k=c", "k=a", "j=x", "v"]
    assert model.fill_values() == {"v": 4.0}
    out = {r["id"]: (list(r["f"]), r["label"]) for r in model.transform(_rows(spark)).select(
        "id", vector_to_array("features").alias("f"), "label").collect()}
    assert 5 not in out  # the row with a NULL category is skipped
    iqr = model.iqr()["v"]
    assert out[1] == ([1.0, 0.0, 1.0, 1.0 / iqr], 1.0)
    assert out[3] == ([0.0, 0.0, 0.0, 4.0 / iqr], 0.0)  # last categories are all zeros; the gap takes the median
    path = str(tmp_path / "featurizer")
    model.write().save(path)
    loaded = EntryFeaturizerModel.load(path)
    assert loaded.vocab() == model.vocab() and loaded.iqr() == model.iqr()


def test_featurizer_encodes_a_vocabulary_of_any_width(spark):
    df = spark.range(1500).select(F.col("id").cast("string").alias("k"), F.lit(1.0).alias("v"), F.lit("no").alias("t"))
    model = EntryFeaturizer(numericCols=["v"], categoricalCols=["k"], fillCols=[], targetCol="t").fit(df)
    assert len(model.slot_names()) == 1500
    assert model.transform(df).count() == 1500


def test_a_column_with_one_category_has_no_slot(spark):
    df = spark.createDataFrame([("a", "x", 1.0, "no"), ("a", "y", 3.0, "yes")], "k string, j string, v double, t string")
    model = EntryFeaturizer(numericCols=["v"], categoricalCols=["k", "j"], fillCols=[], targetCol="t").fit(df)
    assert model.slot_names() == ["j=x", "v"]
    assert [len(r["features"]) for r in model.transform(df).collect()] == [2, 2]
    assert {len(r["a"]) for r in model.encoded(df).select(vector_to_array("k_vec").alias("a")).collect()} == {0}


def test_a_missing_number_without_fill_value_names_its_column(spark):
    df = spark.createDataFrame([("a", 1.0, "no"), ("b", None, "yes")], "k string, v double, t string")
    model = EntryFeaturizer(numericCols=["v"], categoricalCols=["k"], fillCols=[], targetCol="t").fit(df)
    with pytest.raises(Exception, match="column 'v'"):
        model.transform(df).collect()


def test_fill_requires_an_observed_value(spark):
    df = spark.createDataFrame([("a", None, "no")], "k string, v double, t string")
    with pytest.raises(ValueError, match="'v'"):
        EntryFeaturizer(numericCols=["v"], categoricalCols=["k"], fillCols=["v"], targetCol="t").fit(df)


def test_robust_scale_and_impute_median_helpers(spark):
    from paddock.operators.cleaning import impute_median
    from paddock.operators.features import robust_scale

    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 100]] + [(None,)], "x double")
    filled = impute_median(df, ["x"], relative_error=0.0)
    assert filled.where("x IS NULL").count() == 0 and filled.where("x = 4.0").count() == 2
    scaled = robust_scale(df, ["x"], relative_error=0.0)
    assert scaled.where("x = 100.0").first()["x_scaled"] == 25.0
