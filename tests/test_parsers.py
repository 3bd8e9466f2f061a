"""Column parsers and labels on hand-made values, including malformed ones.

All cell texts here are made up for the tests; the malformed ones are malformed on purpose.
"""

from __future__ import annotations


from paddock.functions.hashing import md5_bucket
from paddock.functions.parse import date_month, lap_time_millis, lenient_int, range_label


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")


def test_lenient_int(spark):
    values = ["12", " 12 ", "\\N", "", "12.7", "-7", "+3", "1e3", "1 2", "abc", None, "99999999999"]
    got = [r[0] for r in _one_column(spark, values).orderBy("i").select(lenient_int("x")).collect()]
    assert got == [12, 12, None, None, None, -7, 3, None, None, None, None, None]


def test_lap_time_millis(spark):
    values = ["1:26.572", "0:59.001", "1:26.5", " 1:26.572 ", "1:26", "26.572", "1:02:03.456", "1:75.000",
              "\\N", "DNF", "", None, "10:00.1"]
    got = [r[0] for r in _one_column(spark, values).orderBy("i").select(lap_time_millis("x")).collect()]
    assert got == [86572, 59001, 86500, 86572, None, None, None, None, None, None, None, None, 600100]


def test_date_month(spark):
    values = ["2021-02-03", " 2021-12-31 ", "2021-02-30", "\\N", "", "2021-2-3", "03/02/2021", None]
    got = [r[0] for r in _one_column(spark, values).orderBy("i").select(date_month("x")).collect()]
    assert got == [2, 12, None, None, None, None, None, None]


def test_range_label_null_is_no(spark):
    got = [r[0] for r in _one_column(spark, [0, 1, 3, 4, None, -1], "int").orderBy("i").select(range_label("x")).collect()]
    assert got == ["no", "yes", "yes", "no", "no", "no"]


def test_md5_bucket_matches_python(spark):
    import hashlib

    df = spark.createDataFrame([(k,) for k in (1, 5, 123456789)], "k bigint")
    got = [r[0] for r in df.orderBy("k").select(md5_bucket("k", "1:")).collect()]
    want = [int(hashlib.md5(f"1:{k}".encode()).hexdigest()[:8], 16) for k in (1, 5, 123456789)]
    assert got == want
