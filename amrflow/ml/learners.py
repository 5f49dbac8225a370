"""Classifier families, select-scale-classify pipelines and out-of-fold scoring.

Parameters follow the usual scikit-learn names (``C``, ``penalty``,
``n_estimators``, ``max_depth``, ...) and are translated to MLlib:

* logistic regression: the penalised objective ``C * sum(w_i * loss_i) +
  penalty`` equals, divided by ``C * sum(w)``, MLlib's weighted mean loss plus
  ``regParam * penalty`` with ``regParam = 1 / (C * sum(w))``; features are
  scaled beforehand, so ``standardization`` is off.  ``elasticNetParam`` is
  0 for l2, 1 for l1 and ``l1_ratio`` for elastic net.
* random forest / boosted trees: ``max_depth`` None maps to 30 (MLlib's
  limit); forests cache each row's node ids instead of shipping the growing
  forest to the tasks at every level (same trees, much less work for deep
  forests), checkpointed every 10 levels when a checkpoint folder is set; ``class_weight`` balanced and balanced_subsample both map to the
  balanced ``weightCol`` (MLlib has no per-tree reweighting); there is no
  minimum split size, only ``min_samples_leaf``.
* kernel SVM: an RBF kernel is approximated by random Fourier features
  (``gamma = 1 / (d * Var X)``) feeding ``LinearSVC``; probabilities come
  from a one-feature logistic calibration of the margin.  This is an
  approximation, and reported as such.

Scaling centres each selected feature and divides by its population
standard deviation (MLlib's scaler uses the sample one; a constant factor
``sqrt(n / (n - 1))`` restores the population convention).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

SEED = 42
MAX_TREE_DEPTH = 30


@dataclass
class ModelSpec:
    """A classifier family and its parameters (scikit-learn names)."""

    family: str
    params: dict = field(default_factory=dict)

    def label(self) -> str:
        return self.family + "(" + ", ".join(f"{k}={v}" for k, v in sorted(self.params.items())) + ")"


def _depth(v) -> int:
    if v is None or str(v).lower() == "none":
        return MAX_TREE_DEPTH
    return min(int(float(v)), MAX_TREE_DEPTH)


def _subset(v) -> str:
    s = str(v).lower()
    if s in ("sqrt", "log2", "auto", "all", "onethird"):
        return s
    if s == "none":
        return "all"
    return str(float(s))


def _flag(v) -> bool:
    return str(v).lower() in ("true", "1", "yes")


def uses_weights(spec: ModelSpec) -> bool:
    """Classes are balanced unless the spec says otherwise; boosted trees take rows as they are."""
    default = "none" if spec.family == "gbt" else "balanced"
    return str(spec.params.get("class_weight", default)).lower() != "none"


def classifier(spec: ModelSpec, sum_weights: float, features: str = "scaled"):
    """The MLlib estimator for a spec (label ``label``, weights ``weight``)."""
    p = spec.params
    common = {"featuresCol": features, "labelCol": "label"}
    if uses_weights(spec):
        common["weightCol"] = "weight"
    if spec.family == "lr":
        c = float(p.get("C", 1.0))
        penalty = str(p.get("penalty", "l2")).lower()
        alpha = {"l2": 0.0, "l1": 1.0}.get(penalty, float(p.get("l1_ratio", 0.5)))
        return LogisticRegression(regParam=1.0 / (c * sum_weights), elasticNetParam=alpha,
                                  standardization=False, maxIter=int(p.get("max_iter", 200)), tol=1e-6, **common)
    if spec.family == "rf":
        return RandomForestClassifier(
            numTrees=int(float(p.get("n_estimators", 100))), maxDepth=_depth(p.get("max_depth")),
            minInstancesPerNode=int(float(p.get("min_samples_leaf", 1))),
            featureSubsetStrategy=_subset(p.get("max_features", "sqrt")),
            bootstrap=_flag(p.get("bootstrap", True)), seed=SEED, cacheNodeIds=True, **common)
    if spec.family == "gbt":
        return GBTClassifier(
            maxIter=int(float(p.get("n_estimators", 100))), maxDepth=_depth(p.get("max_depth", 3)),
            stepSize=float(p.get("learning_rate", 0.1)), minInstancesPerNode=int(float(p.get("min_samples_leaf", 1))),
            featureSubsetStrategy=_subset(p.get("max_features", "all")),
            subsamplingRate=float(p.get("subsample", 1.0)), seed=SEED, **common)
    if spec.family == "svm":
        return LinearSVC(regParam=1.0 / (float(p.get("C", 1.0)) * sum_weights), maxIter=200,
                         standardization=False, **common)
    raise ValueError(f"unknown model family {spec.family}")


def needs_scaling(spec: ModelSpec) -> bool:
    return spec.family in ("lr", "svm")


def select_scale(indices: list[int], n_rows: int, scale: bool) -> list:
    """Stages that slice the selected features and (optionally) scale them."""
    stages = [VectorSlicer(inputCol="features", outputCol="selected", indices=sorted(indices))]
    if scale:
        factor = math.sqrt(n_rows / (n_rows - 1)) if n_rows > 1 else 1.0
        stages += [
            StandardScaler(inputCol="selected", outputCol="standard", withMean=True, withStd=True),
            ElementwiseProduct(inputCol="standard", outputCol="scaled",
                               scalingVec=Vectors.dense([factor] * len(indices))),
        ]
    return stages


class JvmPipelineModel:
    """A fitted pipeline kept as a JVM object; it only transforms rows.

    Wrapping a fitted tree ensemble in its Python class creates a Python
    object for every tree (parameter by parameter over py4j), which for a
    forest of hundreds of trees costs seconds of GIL-bound driver time and
    serialises concurrently submitted fits.  Search and scoring fits only
    need ``transform``, so they keep the fitted pipeline on the JVM.
    """

    def __init__(self, java_model, spark):
        self._java_model, self._spark = java_model, spark

    def transform(self, df: DataFrame) -> DataFrame:
        return DataFrame(self._java_model.transform(df._jdf), self._spark)


def fit_pipeline(spec: ModelSpec, train: DataFrame, indices: list[int], n_rows: int, sum_weights: float,
                 python_model: bool = True):
    """Fit select -> scale -> classify on ``train``.

    With ``python_model`` the result is a ``PipelineModel`` whose stages can
    be inspected (coefficients, trees); otherwise a ``JvmPipelineModel``
    that only transforms, and is much cheaper to create for large forests.
    """
    scale = needs_scaling(spec)
    features = "scaled" if scale else "selected"
    if spec.family == "svm":
        return fit_svm(spec, train, indices, n_rows, sum_weights)
    stages = select_scale(indices, n_rows, scale) + [classifier(spec, sum_weights, features)]
    if python_model:
        return Pipeline(stages=stages).fit(train)
    return JvmPipelineModel(Pipeline(stages=stages)._to_java().fit(train._jdf), train.sparkSession)


def class_one_score(pred: DataFrame) -> DataFrame:
    """Adds ``score``: P(class 1), or the margin for margin-only models."""
    if "probability" in pred.columns:
        return pred.withColumn("score", vector_to_array("probability")[1])
    return pred.withColumn("score", vector_to_array("rawPrediction")[1])


def predict(model, rows: DataFrame) -> DataFrame:
    """``sample_id, label, score, pred`` for ``rows``."""
    out = class_one_score(model.transform(rows))
    return out.select("sample_id", F.col("label").cast("int").alias("y"), "score",
                      F.col("prediction").cast("int").alias("pred"))


# ---- random Fourier features for the kernel SVM -------------------------------------------


class FourierSVMModel:
    """Select/scale stages, a random Fourier map, a linear SVM and a Platt calibration."""

    def __init__(self, prep: PipelineModel, weights: np.ndarray, offsets: np.ndarray, svm, platt):
        self.prep, self.weights, self.offsets, self.svm, self.platt = prep, weights, offsets, svm, platt

    def _fourier(self, df: DataFrame) -> DataFrame:
        w, b = self.weights, self.offsets
        scale = math.sqrt(2.0 / len(b))

        @F.pandas_udf(ArrayType(DoubleType()))
        def project(col: pd.Series) -> pd.Series:
            x = np.vstack(col.to_numpy()) if len(col) else np.zeros((0, w.shape[1]))
            z = scale * np.cos(x @ w.T + b)
            return pd.Series(list(z))

        scaled = self.prep.transform(df)
        return scaled.withColumn("rff", array_to_vector(project(vector_to_array("scaled"))))

    def transform(self, df: DataFrame) -> DataFrame:
        margins = self.svm.transform(self._fourier(df)).withColumn(
            "margin", vector_to_array("rawPrediction")[1]
        )
        calibrated = self.platt.transform(
            margins.drop("probability", "prediction", "rawPrediction").withColumn("m", array_to_vector(F.array("margin")))
        )
        return calibrated


def fit_svm(spec: ModelSpec, train: DataFrame, indices: list[int], n_rows: int, sum_weights: float,
            n_components: int = 300) -> FourierSVMModel:
    prep = Pipeline(stages=select_scale(indices, n_rows, True)).fit(train)
    scaled = prep.transform(train)
    # gamma = 1 / (d * Var X) over all entries of the scaled training matrix
    stats = scaled.select(F.explode(vector_to_array("scaled")).alias("v")).agg(F.var_pop("v")).collect()[0][0] or 1.0
    gamma = float(spec.params.get("gamma", 1.0 / (max(len(indices), 1) * stats)))
    rng = np.random.default_rng(SEED)
    weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_components, len(indices)))
    offsets = rng.uniform(0.0, 2.0 * math.pi, size=n_components)
    model = FourierSVMModel(prep, weights, offsets, None, None)
    features = model._fourier(train)
    svm = classifier(spec, sum_weights, "rff").fit(features)
    model.svm = svm
    margins = svm.transform(features).withColumn("m", array_to_vector(F.array(vector_to_array("rawPrediction")[1])))
    platt_kw = {"weightCol": "weight"} if uses_weights(spec) else {}
    model.platt = LogisticRegression(featuresCol="m", labelCol="label", regParam=0.0, **platt_kw).fit(
        margins.drop("probability", "prediction", "rawPrediction")
    )
    return model
