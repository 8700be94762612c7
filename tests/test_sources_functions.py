import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import recode, round_by_digits, split_reps_load
from tidewater.plans import activity
from tidewater.sources.files import read_csv_typed, read_pages_json, union_pages


def test_csv_with_bom_null_literal_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "staff.csv")
    # made-up staff rows: a quoted name with a comma and a NULL manager
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write('staff_id,name,manager_id\n1,"Doe, Jane",NULL\n2,Smith,1\n')
    schema = T.StructType([T.StructField("staff_id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("manager_id", T.IntegerType())])
    rows = read_csv_typed(spark, path, schema).orderBy("staff_id").collect()
    assert [tuple(r) for r in rows] == [(1, "Doe, Jane", None), (2, "Smith", 1)]


def test_json_pages_union_align_and_flatten(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # made-up landed pages: the second batch lacks watts and adds a field
    a = [{"activity_id": 1, "name": "Ride", "type": "Ride", "start_date": "2024-03-01T06:30:00Z",
          "distance": 1000, "moving_time": 60, "elapsed_time": 70, "average_watts": 150.5,
          "athlete": {"id": 7, "resource_state": 1}, "fetched_at": "2024-03-02T00:00:00"}]
    b = [{"activity_id": 2, "name": "Run", "type": "Run", "start_date": "2024-03-03T18:00:00Z",
          "distance": 5000.5, "moving_time": 1500, "elapsed_time": 1600, "extra": "x",
          "athlete": {"id": 8, "resource_state": 1}, "fetched_at": "2024-03-04T00:00:00"}]
    for name, rows in (("a.json", a), ("b.json", b)):
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(json.dumps(r) for r in rows))
    pages = union_pages([read_pages_json(spark, os.path.join(folder, "a.json")),
                         read_pages_json(spark, os.path.join(folder, "b.json"))])
    flat = activity.align_to_schema(activity.flatten_pages(
        pages.withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))))
    assert flat.columns == activity.INGEST_COLUMNS
    got = {r["activity_id"]: r for r in flat.collect()}
    assert got[1]["athlete_id"] == 7 and got[1]["average_watts"] == 150.5
    assert got[2]["average_watts"] is None and got[2]["distance"] == 5000.5


def test_recode_round_and_split(spark):
    df = spark.createDataFrame([("a", 1.2345, 2, "8/60"), ("b", 2.5, 0, "10 / 42,5 kg"), ("z", 3.14159, 3, "x")],
                               "code string, v double, d int, cell string")
    reps, load = split_reps_load("cell")
    out = df.select(recode("code", {"a": "Alpha", "b": "Beta"}, "other").alias("label"),
                    round_by_digits("v", "d", [0, 2, 3]).alias("r"), reps.alias("reps"), load.alias("load")).collect()
    assert [r["label"] for r in out] == ["Alpha", "Beta", "other"]
    assert [r["r"] for r in out] == [pytest.approx(1.23), 2.0, pytest.approx(3.142)]
    assert [(r["reps"], r["load"]) for r in out] == [(8, 60.0), (10, 42.5), (None, None)]
