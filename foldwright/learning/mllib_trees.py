"""What boosting on binned rows takes from MLlib: thresholds, feature draws and the model class.

Python has no interface to the first two. Asking MLlib for its thresholds, and drawing features
with its seeds, keeps a seed's trees the same on both ways of fitting.
"""

import itertools
import json
import math
import time
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject, JVMView
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.param import Params
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from foldwright.learning.binned import Bins
from foldwright.runtime import new_scratch_path, create_small_df

Booster = GBTRegressor | GBTClassifier
BoostedModel = GBTRegressionModel | GBTClassificationModel

# Features are drawn for many nodes at once, because a deep tree would take thousands of JVM calls.
NODES_PER_SAMPLE_BATCH = 128
SAMPLE_CACHE_SIZE = 512


def split_thresholds(estimator: Booster, rows: DataFrame) -> list[list[float]]:
    """Where the estimator would try to split each numeric feature. Invalid rows are rejected."""
    jvm = rows.sparkSession._jvm
    estimator._transfer_params_to_java()
    datasets = _get_scala_object(jvm, "org.apache.spark.ml.util.DatasetUtils")
    instances = datasets.extractInstances(
        estimator._java_obj, rows._jdf, jvm.scala.Option.empty()
    )
    strategy = estimator._java_obj.getOldBoostingStrategy(
        jvm.PythonUtils.toScalaMap({}),
        jvm.org.apache.spark.mllib.tree.configuration.Algo.Regression(),
    )
    describe = jvm.org.apache.spark.ml.tree.impl.DecisionTreeMetadata.buildMetadata
    shape = describe(instances, strategy.treeStrategy())
    forest = _get_scala_object(jvm, "org.apache.spark.ml.tree.impl.RandomForest")
    splits = forest.findSplits(instances, shape, estimator.getSeed())
    return [[split.threshold() for split in own] for own in splits]


def sample_feature_subsets(
    spark: SparkSession, count: int, share: str, seed: int
) -> Iterator[np.ndarray]:
    """For node after node of one tree, the features that it may split on."""
    wanted = count if share == "all" else math.ceil(float(share) * count)
    if wanted == count:
        return itertools.repeat(np.arange(count))
    batch = partial(_draws_from, spark, count, wanted, seed)
    return itertools.chain.from_iterable(
        map(batch, itertools.count(0, NODES_PER_SAMPLE_BATCH))
    )


@lru_cache(maxsize=SAMPLE_CACHE_SIZE)
def _draws_from(
    spark: SparkSession, count: int, wanted: int, seed: int, first: int
) -> np.ndarray:
    """Reservoir samples for a batch of nodes. All folds and classes ask for the same ones."""
    util = spark._jvm.java.util
    seeds = util.Arrays.toString(
        util.Random(seed).longs(first + NODES_PER_SAMPLE_BATCH).toArray()
    )
    chances = ", ".join(f"rand({own}L)" for own in json.loads(seeds)[first:])
    later = ", ".join(f"({feature})" for feature in range(wanted, count))
    drawn = np.tile(
        np.arange(wanted, dtype=np.min_scalar_type(count)), (NODES_PER_SAMPLE_BATCH, 1)
    )
    offers = spark.sql(f"SELECT *, array({chances}) AS chances FROM VALUES {later}")
    for feature, own in offers.collect():
        places = (np.array(own) * (feature + 1)).astype(int)
        nodes = np.flatnonzero(places < wanted)
        drawn[nodes, places[nodes]] = feature
    return drawn


def _get_scala_object(jvm: JVMView, name: str) -> JavaObject:
    return getattr(getattr(jvm, f"{name}$"), "MODULE$")


def build_boosted_model(
    spark: SparkSession, estimator: Booster, bins: Bins, trees: Sequence[np.ndarray]
) -> BoostedModel:
    """MLlib's model of trees that are given as tables of nodes, by way of its saved form."""
    kind = (
        GBTClassificationModel
        if isinstance(estimator, GBTClassifier)
        else GBTRegressionModel
    )
    path = new_scratch_path(spark, "trees")
    nodes = np.concatenate(trees)

    def metadata(name: str, **sizes: int) -> str:
        origin = {"timestamp": int(time.time() * 1_000), "sparkVersion": spark.version}
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        identity = {"class": f"org.apache.spark.ml.{name}", "uid": estimator.uid}
        return json.dumps(identity | origin | params | sizes)

    columns = {
        "treeID": np.repeat(
            np.arange(len(trees), dtype=np.int32), [len(tree) for tree in trees]
        ),
        "id": np.concatenate([np.arange(len(tree), dtype=np.int32) for tree in trees]),
        "feature": bins.cut_features[nodes["cut"]].astype(np.int32),
        "threshold": bins.thresholds[nodes["cut"]],
        **{name: np.ascontiguousarray(nodes[name]) for name in nodes.dtype.names},
    }
    node = """struct(
        id, total / size AS prediction, (squares - total * total / size) / size AS impurity,
        array(size, total, squares) AS impurityStats, bigint(size) AS rawCount, gain,
        child AS leftChild, if(cut < 0, -1, child + 1) AS rightChild,
        struct(
            if(cut < 0, -1, feature) AS featureIndex,
            if(cut < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData"""
    table = spark.createDataFrame(pa.table(columns))
    table.selectExpr("treeID", node).write.parquet(f"{path}/data")
    of_tree = metadata("regression.DecisionTreeRegressionModel")
    rate = estimator.getStepSize()
    weights = [
        (number, of_tree, rate if number else 1.0) for number in range(len(trees))
    ]
    listing = create_small_df(
        spark, weights, "treeID int, metadata string, weights double"
    )
    listing.coalesce(1).write.parquet(f"{path}/treesMetadata")
    name = f"{kind.__module__.rpartition('.')[2]}.{kind.__name__}"
    of_model = metadata(name, numFeatures=len(bins.cut_counts), numTrees=len(trees))
    create_small_df(spark, [(of_model,)], "value string").write.text(f"{path}/metadata")
    loaded = getattr(spark._jvm, f"org.apache.spark.ml.{name}").load(path)
    return wrap_java_model(kind, loaded, estimator)


def wrap_java_model(
    kind: type[BoostedModel], trained: JavaObject, like: Params
) -> BoostedModel:
    """The Python model of one in the JVM, with the parameters of ``like``."""
    model = kind.__new__(kind)
    # Listing a model's parameters also evaluates its cached ``trees``, at many JVM calls per tree.
    vars(model)["trees"] = []
    model.__init__(trained)
    like._copyValues(model)._transfer_params_to_java()
    del vars(model)["trees"]
    return model
