"""The severity model: training frame, category indexes, features and forest.

Training rows are complete silver rows in the top cities. City and State are
indexed by falling frequency (ties by value), with one extra index shared by
unseen and null values; the seven features are assembled unscaled in a fixed
order; a multiclass random forest predicts the severity class. The fitted
stages are one MLlib ``PipelineModel``, so scoring, saving and loading keep the
indexes' category metadata and the trees treat City and State as categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.buckets import holdout_side
from roadlake.operators.marts import restrict_to_keys
from roadlake.schemas import CATEGORICAL_COLUMNS, FEATURE_COLUMNS, LABEL, MODEL_INPUT_COLUMNS

# Classes the forest predicts: 0 to 4, so the severity classes 1 to 4 and 0.
NUM_CLASSES = 5

# Forest settings: 50 trees of depth 5, Gini impurity, up to 15000 bins, seed 42.
NUM_TREES = 50
MAX_BINS = 15000
MAX_DEPTH = 5
SEED = 42

# Memory (MB) each task gives to per-node split statistics in one pass over the
# rows. Less memory means fewer nodes per pass and more passes; the trees are
# the same. With up to 15000 bins per coordinate a node's statistics take about
# 1 MB, so this keeps every concurrent task well inside a 1 GB executor heap.
NODE_STATS_MB = 16

LABEL_COLUMN = "label"


def drop_incomplete(df: DataFrame, cols: Sequence[str] = MODEL_INPUT_COLUMNS) -> DataFrame:
    """Rows where none of ``cols`` is null or NaN; empty text and infinities stay."""
    return df.dropna(how="any", subset=list(cols))


def training_frame(silver: DataFrame, top: DataFrame) -> DataFrame:
    """Complete silver rows in the top cities: ID, seven features' inputs and the label.

    ``top`` is the gold ranking, which has as many rows as the cities it ranks.
    """
    rows = restrict_to_keys(silver, top, on="City", few=True)
    return drop_incomplete(rows.select("ID", *MODEL_INPUT_COLUMNS))


def with_side(frame: DataFrame) -> DataFrame:
    """Add ``side``, 'train' or 'test', decided by the report ID alone."""
    return frame.withColumn("side", holdout_side("ID"))


def side(frame: DataFrame, which: str) -> DataFrame:
    """The rows of one side, 'train' or 'test'."""
    return with_side(frame).where(F.col("side") == F.lit(which)).drop("side")


def category_indexes(frame: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Per column and value: its index by falling count, ties by value.

    One more row per column, with a null value, holds the index shared by
    unseen and null values: the column's number of distinct values. The
    ranking window is partitioned by column and sees one row per distinct
    value, the same set the indexer keeps.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    )
    counts = (
        frame.select(pairs.alias("pair"))
        .select("pair.column", "pair.value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    rank = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    known = counts.select(
        "column", "value", (F.row_number().over(rank) - 1).cast("double").alias("index")
    )
    unseen = counts.groupBy("column").agg(
        F.lit(None).cast("string").alias("value"), F.count(F.lit(1)).cast("double").alias("index")
    )
    return known.unionByName(unseen)


def indexer(cols: Sequence[str] = CATEGORICAL_COLUMNS) -> StringIndexer:
    """Category indexes by falling frequency; unseen and null values share the last index."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[f"{c}_index" for c in cols],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def assembler(features: Sequence[str] = FEATURE_COLUMNS) -> VectorAssembler:
    """The unscaled feature vector in the model's fixed order."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def forest(num_trees: int = NUM_TREES, max_bins: int = MAX_BINS, max_depth: int = MAX_DEPTH,
           seed: int = SEED) -> RandomForestClassifier:
    """The multiclass forest on the nominal label, with bounded per-pass node memory."""
    return RandomForestClassifier(
        labelCol=LABEL_COLUMN,
        featuresCol="features",
        numTrees=num_trees,
        maxBins=max_bins,
        maxDepth=max_depth,
        impurity="gini",
        featureSubsetStrategy="auto",
        maxMemoryInMB=NODE_STATS_MB,
        seed=seed,
    )


def learnable(label: str = LABEL) -> Column:
    """Whether a row's severity is a class that the forest can learn."""
    return (F.col(label) >= 0) & (F.col(label) < NUM_CLASSES)


def labeled_for_training(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Training rows whose class the forest can learn, with a nominal ``label``.

    The label carries metadata for exactly NUM_CLASSES classes, so the model
    always predicts over classes 0 to 4 however the training rows are spread.
    Rows whose severity lies outside 0 to 4 cannot be a class and are not fitted.
    """
    meta = {"ml_attr": {"type": "nominal", "num_vals": NUM_CLASSES, "name": LABEL_COLUMN}}
    return train.where(learnable(label)).withColumn(
        LABEL_COLUMN, F.col(label).cast("double").alias(LABEL_COLUMN, metadata=meta)
    )


# Training rows that one partition holds at least, when there are so many, and at most.
FEWEST_ROWS, MOST_ROWS = 20_000, 500_000

# Copies of one row handed to a task at a time when laying rows out.
COPIES_PER_CHUNK = 10_000


def layout_partitions(rows: int) -> int:
    """How many partitions so many training rows are laid out over, whatever the cluster's size.

    For every tree node, each partition sends split statistics of up to 15000 bins per
    coordinate, however few rows it holds. So partitions grow in number and in size alike.
    """
    return 1 + max(isqrt(rows // FEWEST_ROWS), rows // MOST_ROWS)


def stable_layout(rows: DataFrame, partitions: int, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """The same rows, spread over ``partitions`` in an order fixed by their content.

    Identical rows are counted (partial aggregation, so a group of copies
    holding a large share of all rows costs one row per task); each group's
    copies are cut into chunks of at most ``chunk`` copies, chunks are placed
    by a hash of (content, chunk number), expanded, and sorted within their
    partition. Any input layout of the same multiset of rows gives the same
    partitions in the same order, and no task expands more than the chunks it
    is given.
    """
    cols = rows.columns
    copies = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = copies.select(
        *cols,
        "_copies",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / F.lit(chunk)))).alias("_chunk"),
    )
    content = F.xxhash64(*cols)
    placed = chunks.repartition(partitions, content, F.col("_chunk"))
    in_chunk = F.least(F.lit(chunk), F.col("_copies") - F.col("_chunk") * F.lit(chunk))
    expanded = placed.select(*cols, "_chunk", F.explode(F.sequence(F.lit(1), in_chunk)).alias("_copy"))
    return expanded.sortWithinPartitions(content, *cols, "_chunk", "_copy").drop("_chunk", "_copy")


def fit_forests(train: DataFrame, sizes: Sequence[tuple[int, int]], max_bins: int = MAX_BINS, seed: int = SEED,
                partitions: int | None = None) -> list[PipelineModel]:
    """Fit one pipeline for each (trees, depth) in ``sizes``, on the same training rows and indexes.

    Categories are counted over all training rows; the forests learn from those
    whose class lies in 0 to 4. The rows are laid out by ``stable_layout`` over
    ``partitions`` (default: ``layout_partitions``), so the same training rows
    give the same forest on every run and every cluster. They are persisted (memory, spilling to disk) while
    the indexers and the tree levels pass over them, then released; a lost
    executor recomputes its part from the scan. The forests grow at the same time.
    """
    slots = partitions or layout_partitions(train.count())
    rows = stable_layout(train, slots).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features = Pipeline(stages=[indexer(), assembler()]).fit(rows)
        labeled = features.transform(labeled_for_training(rows))

        @inheritable_thread_target(train.sparkSession)
        def grow(size: tuple[int, int]) -> PipelineModel:
            trees, depth = size
            return PipelineModel(stages=[*features.stages, forest(trees, max_bins, depth, seed).fit(labeled)])

        with ThreadPool(len(sizes)) as pool:
            return pool.map(grow, sizes)
    finally:
        rows.unpersist()


def fit_pipeline(train: DataFrame, num_trees: int = NUM_TREES, max_bins: int = MAX_BINS, seed: int = SEED,
                 partitions: int | None = None, max_depth: int = MAX_DEPTH) -> PipelineModel:
    """Fit indexers, assembler and one forest on training rows only, as ``fit_forests`` does."""
    return fit_forests(train, [(num_trees, max_depth)], max_bins, seed, partitions)[0]


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the indexes, ``features``, ``rawPrediction``, ``probability`` and ``prediction``."""
    return model.transform(df)


def features_of(frame: DataFrame) -> DataFrame:
    """ID and the 7 features as an array, indexes fitted on the whole frame."""
    stages = Pipeline(stages=[indexer(), assembler()]).fit(frame)
    return stages.transform(frame).select("ID", vector_to_array("features").alias("features"))


def save_model(model: PipelineModel, path: str) -> None:
    """Store the fitted pipeline, replacing an earlier one."""
    model.write().overwrite().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Restore a stored pipeline for scoring, in ``spark`` or else the active session."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Importance of each feature in the fitted forest, in feature order."""
    trees = model.stages[-1]
    return list(zip(FEATURE_COLUMNS, (float(v) for v in trees.featureImportances.toArray())))
