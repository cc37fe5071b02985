from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from canopy.operators import encoding


def test_index_by_frequency_then_code_point_and_unseen(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("c", 3.0), ("c", 4.0)], "brand string, v double")
    model = encoding.fit_encoders(df, ["v", "brand_index"], category="brand",
                                  index_col="brand_index", max_categories=2)
    assert encoding.category_labels(model) == ["c", "a", "b"]
    new = spark.createDataFrame([("zz", 1.0)], "brand string, v double")
    got = model.stages[0].transform(new).first()["brand_index"]
    assert got == 3.0


def test_vector_recoding_zero_first_then_ascending(spark):
    df = spark.createDataFrame([(-1.0, 1.0, "a"), (0.0, 2.0, "a"), (5.0, 3.0, "a"), (5.0, 4.0, "a")],
                               "s0 double, s1 double, brand string")
    model = encoding.fit_encoders(df, ["s0", "s1", "brand_index"], category="brand",
                                  index_col="brand_index", max_categories=3)
    maps = encoding.category_maps(model)
    assert maps[0] == {-1.0: 1, 0.0: 0, 5.0: 2}
    assert 1 not in maps
    out = model.transform(df).select(vector_to_array(F.col(encoding.INDEXED)).alias("x"))
    assert [r.x[0] for r in out.collect()] == [1.0, 0.0, 2.0, 2.0]
    assert [r.x[1] for r in out.collect()] == [1.0, 2.0, 3.0, 4.0]
