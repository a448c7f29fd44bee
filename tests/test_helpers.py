"""Column builders and file helpers on small made-up rows."""

import json
import os

from pyspark.sql import functions as F

from carepipe.functions.structs import collapse_whitespace, flatten_struct, normalise_text, scalarise_for_load
from carepipe.sources import files


def test_flatten_struct_names_leaves(spark):
    df = spark.createDataFrame([(1, (2, (3, "x")), [1, 2])], "id int, a struct<b:int, c:struct<d:int, e:string>>, l array<int>")
    out = flatten_struct(df)
    assert out.columns == ["id", "a_b", "a_c_d", "a_c_e", "l"]
    assert tuple(out.first()) == (1, 2, 3, "x", [1, 2])


def test_scalarise_for_load(spark):
    df = spark.createDataFrame([(["a", "b"], [], True, None, 3)], "xs array<string>, ys array<string>, f boolean, g boolean, n int")
    r = scalarise_for_load(df).first()
    assert json.loads(r["xs"]) == ["a", "b"] and r["ys"] is None
    assert (r["f"], r["g"], r["n"]) == (1, None, 3)


def test_text_cleaning(spark):
    # made-up strings with control characters and punctuation
    df = spark.createDataFrame([("  Fall in\tthe \x07 lounge!!  Resident OK. ",)], "t string")
    r = df.select(collapse_whitespace("t").alias("a"), normalise_text("t").alias("b")).first()
    assert r["a"] == "Fall in the lounge!! Resident OK."
    assert r["b"] == "fall in the lounge resident ok"


def test_json_arrays_to_lines_and_batches(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    # made-up documents for the test
    with open(os.path.join(src, "a.json"), "w") as fh:
        json.dump([{"locationId": "1-1"}, {"locationId": "1-2"}], fh)
    with open(os.path.join(src, "b.json"), "w") as fh:
        json.dump({"locationId": "1-3"}, fh)
    counts = {os.path.basename(r["file"]): r["records"]
              for r in files.json_array_to_lines(spark, src, os.path.join(scratch_dir, "out")).collect()}
    assert counts == {"a.json": 2, "b.json": 1}
    lines = spark.read.json(os.path.join(scratch_dir, "out"))
    assert sorted(r["locationId"] for r in lines.collect()) == ["1-1", "1-2", "1-3"]
    files.write_json_batches(lines, os.path.join(scratch_dir, "batches"), records_per_file=1)
    parts = [f for f in os.listdir(os.path.join(scratch_dir, "batches")) if f.endswith(".json")]
    assert len(parts) == 3


def test_evolving_schema_union(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    spark.createDataFrame([(1,)], "a int").write.parquet(os.path.join(path, "part=1"))
    spark.createDataFrame([(2, "x")], "a int, b string").write.parquet(os.path.join(path, "part=2"))
    df = files.read_evolving(spark, path)
    assert set(df.columns) == {"a", "b", "part"} and df.count() == 2
    u = files.union_sources([spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([("y",)], "b string")])
    assert sorted(map(tuple, u.collect()), key=str) == sorted([(1, None), (None, "y")], key=str)


def test_distinct_rows_see_microseconds_and_nulls(spark):
    import datetime as dt

    from carepipe.plans.monitoring import distinct_row_count
    t = dt.datetime(2026, 1, 1, 0, 0, 0, 1)
    # made-up rows: an exact copy, a microsecond difference, null versus empty string
    rows = [("a", t, None), ("a", t, None), ("a", t + dt.timedelta(microseconds=1), None), ("a", t, ""),
            ("a", t, "x")]
    df = spark.createDataFrame(rows, "id string, ts timestamp, v string")
    assert distinct_row_count(df).first()["distinct_rows"] == 4


def test_csv_dataset_and_table_fallback(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    os.makedirs(path)
    # made-up training rows for the test, split over two files
    for i, body in enumerate(["a,b\n1,x\n2,y\n", "a,b\n3,z\n"]):
        with open(os.path.join(path, f"part{i}.csv"), "w") as fh:
            fh.write(body)
    typed = files.read_csv_dataset(spark, path, "a INT, b STRING")
    assert sorted(tuple(r) for r in typed.collect()) == [(1, "x"), (2, "y"), (3, "z")]
    inferred = files.read_csv_dataset(spark, path)
    assert dict(inferred.dtypes)["a"] == "int"
    typed.createOrReplaceTempView("basic_rows")
    assert files.read_table_or_fallback(spark, "no_such_table", "basic_rows").count() == 3


def test_overwrite_evolving_replaces_and_widens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "features")
    files.overwrite_evolving(spark.createDataFrame([(1,)], "a int"), path)
    files.overwrite_evolving(spark.createDataFrame([(2, "new")], "a int, b string"), path)
    df = files.read_evolving(spark, path)
    assert df.columns == ["a", "b"] and [tuple(r) for r in df.collect()] == [(2, "new")]
