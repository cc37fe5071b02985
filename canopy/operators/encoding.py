"""Feature encoding with Spark ML stages: index the category, assemble, recode.

The three stages run as one :class:`pyspark.ml.Pipeline`:

* ``StringIndexer`` numbers category values by descending frequency (ties in
  code-point order); a value unseen in fitting gets the next index.
* ``VectorAssembler`` packs the feature columns into one vector whose slot
  order is the feature list order.
* ``VectorIndexer`` recodes every slot with at most ``max_categories``
  distinct values to category indices (0.0 first, then ascending); an unseen
  value gets the next index.

Fitting needs two aggregation passes; the dictionaries it returns to the
driver are bounded by the category caps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSEMBLED = "features"
INDEXED = "indexedFeatures"


def encoder_pipeline(features: Sequence[str], *, category: str, index_col: str,
                     max_categories: int) -> Pipeline:
    """The unfitted encoder pipeline for the given slot order."""
    return Pipeline(stages=[
        StringIndexer(inputCol=category, outputCol=index_col,
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=list(features), outputCol=ASSEMBLED,
                        handleInvalid="error"),
        VectorIndexer(inputCol=ASSEMBLED, outputCol=INDEXED,
                      maxCategories=max_categories, handleInvalid="keep"),
    ])


def fit_encoders(rows: DataFrame, features: Sequence[str], *, category: str,
                 index_col: str, max_categories: int) -> PipelineModel:
    return encoder_pipeline(features, category=category, index_col=index_col,
                            max_categories=max_categories).fit(rows)


def category_labels(model: PipelineModel) -> list[str]:
    """Fitted category values in index order."""
    return list(model.stages[0].labelsArray[0])


def category_maps(model: PipelineModel) -> dict[int, dict[float, int]]:
    """Fitted slot recoding: ``{slot: {value: category_index}}``."""
    return {int(k): {float(v): int(i) for v, i in m.items()}
            for k, m in model.stages[2].categoryMaps.items()}


def category_index_table(spark: SparkSession, rows: DataFrame, model: PipelineModel,
                         category: str, index_col: str) -> DataFrame:
    """``(category, n_rows, index)`` for every fitted category value."""
    labels = category_labels(model)
    index = spark.createDataFrame(
        [(v, float(i)) for i, v in enumerate(labels)],
        T.StructType([T.StructField(category, T.StringType()),
                      T.StructField(index_col, T.DoubleType())]))
    counts = rows.groupBy(category).agg(F.count(F.lit(1)).alias("n_rows"))
    # the index side has one row per fitted value, bounded by the category cap
    return counts.join(F.broadcast(index), category).select(category, "n_rows", index_col)


def slot_category_table(spark: SparkSession, model: PipelineModel,
                        features: Sequence[str]) -> DataFrame:
    """``(slot, feature, value, category_index)`` for every categorical slot."""
    rows = [(slot, features[slot], value, idx)
            for slot, mapping in sorted(category_maps(model).items())
            for value, idx in sorted(mapping.items())]
    schema = T.StructType([T.StructField("slot", T.IntegerType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("value", T.DoubleType()),
                           T.StructField("category_index", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def encoded_arrays(model: PipelineModel, rows: DataFrame, *, out: str = "x",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Apply the encoders; the recoded vector becomes a dense ``array<double>``."""
    enc = model.transform(rows)
    return enc.select(*[F.col(c) for c in keep],
                      vector_to_array(F.col(INDEXED)).alias(out))


def assembled_arrays(model: PipelineModel, rows: DataFrame, *, out: str = "x",
                     keep: Sequence[str] = ()) -> DataFrame:
    """Apply the index and assembly stages only (no slot recoding)."""
    partial = PipelineModel(stages=model.stages[:2]).transform(rows)
    return partial.select(*[F.col(c) for c in keep],
                          vector_to_array(F.col(ASSEMBLED)).alias(out))


def slots_long(df: DataFrame, array_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per (row, slot): the kept columns, ``slot`` and ``value``."""
    return df.select(*[F.col(c) for c in keep],
                     F.posexplode(F.col(array_col)).alias("slot", "value"))
