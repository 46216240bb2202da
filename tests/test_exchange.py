"""Tables survive the way through CSV files; the mixed preprocessing against plain sums."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from conftest import assert_same, duck
from tocoflow.operators import preprocessing as pp
from tocoflow.plans import exchange, fitted
from tocoflow.sources.exchange import BAD_RECORD, read_csv, write_csv


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_exam_table_survives(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(exchange.exchange_segments_csv(spark, data), duck(data, exchange.EXCHANGE_SEGMENTS_CSV_SQL), ["segment_id"], tol=0)


def test_odd_texts_and_bad_records(spark, tmp_path):
    texts = [None, "", " ", " a,b ", 'say "x"', '"', "back\\slash\\", "two\nlines", "cr\r\nlf\r", "null", "NA", "ü 🙂", "\t", "#x", "\\\""]
    when = datetime.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = spark.createDataFrame([(i, t, 1 / 3 * 10 ** (i - 7), when if i % 2 else None) for i, t in enumerate(texts)],
                                 "id long, t string, v double, at timestamp")
    path = str(tmp_path / "csv")
    write_csv(rows, path, ["b", "B", "v", "at"])
    back = read_csv(spark, path, rows.schema)
    assert back.where(f"{BAD_RECORD} is null").drop(BAD_RECORD).orderBy("id").collect() == rows.orderBy("id").collect()
    with open(os.path.join(path, "part-extra.csv"), "w") as f:
        f.write('b,B,v,at\n90,"fine",1.5,\nx,"no number",1.5,\n91,"short"\n')
    found = read_csv(spark, path, rows.schema).cache()
    assert sorted(r[BAD_RECORD] for r in found.where(f"{BAD_RECORD} is not null").collect()) == ['91,"short"', 'x,"no number",1.5,']
    assert found.count() == len(texts) + 3


def test_mixed_preprocessor(spark, tmp_path):
    rows = spark.createDataFrame([(1.0, None, 10.0, "p"), (3.0, None, 9.0, "q"), (None, None, 10.0, "p"), (8.0, None, None, "q")],
                                 "a double, empty double, c double, y string")
    model = pp.mixed_preprocessor(["a", "empty"], ["c"], "y").fit(rows)
    model.write().save(str(tmp_path / "m"))
    model = PipelineModel.load(str(tmp_path / "m"))
    assert model.stages[-1].bundle() == {"inputs": ["a", "empty", "c"], "outputs": ["a", "empty", "c=9", "c=10"], "target": "y",
                                         "classes": ["p", "q"]}
    a = np.array([1, 3, 3, 8.0])
    expected = np.column_stack([(a - a.mean()) / a.std(), np.zeros(4), [0, 1, 0, 0], [1, 0, 1, 1]])
    assert np.allclose([r["features"] for r in model.transform(rows).collect()], expected)
    unseen = spark.createDataFrame([(3.0, 5.0, 7.0)], "a double, empty double, c double")
    assert model.transform(unseen).first()["features"][1:] == [0, 0, 0]
    with pytest.raises(ValueError, match="column a is missing"):
        model.transform(rows.drop("a"))
    with pytest.raises(ValueError, match="column c is not numeric"):
        model.transform(rows.withColumn("c", rows["c"].cast("string")))


def test_mixed_preprocessor_on_exams(spark, small_dir):
    found = fitted.fit_mixed_preprocessor(spark, small_dir).toPandas()
    train = np.stack(found[found["split"] == "train"]["features"].to_numpy())
    assert np.allclose(train[:, :16].mean(axis=0), 0, atol=1e-9) and train.shape[1] == 19
    assert set(found["nsp"]) == {"Normal", "Suspect", "Pathologic"}
