"""Bound model queries: learners, selection, search, studies, attributions and jobs.

Training rows of a drug are the cross-validation rows of the linear model in
the prediction table that have a usable hit file (label ``y``); test rows are
its test rows.  Jobs that start from raw assays build their own labelled
dataset and hold-out split instead.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrflow.ml import many as M
from amrflow.ml import search as S
from amrflow.ml import selection as SEL
from amrflow.ml import treeshap as TS
from amrflow.ml.data import DrugData, drug_frames, feature_genes
from amrflow.ml.learners import ModelSpec, fit_pipeline, predict
from amrflow.operators import attribution as A
from amrflow.operators import cohort as C
from amrflow.operators import splits as SP
from amrflow.operators.features import training_rows
from amrflow.operators.metrics import (
    all_metrics, confusion, rank_scoreboard, roc_auc, truncated_average_rank,
)
from amrflow.operators.splits import drugs_with_min_rows, stratified_holdout
from amrflow.plans.modeling import drug_dataset, gene_inputs, usable_samples
from amrflow.session import fresh_dir
from amrflow.sources.tables import read_table

# Default learner settings of the single-model queries.
LR_PENALTIES = [
    ("l2", {"C": 1.0, "penalty": "l2"}),
    ("l1", {"C": 1.0, "penalty": "l1"}),
    ("elasticnet", {"C": 1.0, "penalty": "elasticnet", "l1_ratio": 0.5}),
]
RF_DEFAULT = {"n_estimators": 500, "max_depth": "none", "min_samples_leaf": 1, "max_features": "sqrt",
              "bootstrap": "true", "class_weight": "balanced"}
# Boosted trees: the default setting and five reduced-complexity variants.
GBT_VARIANTS = [
    ("default", {"n_estimators": 200, "max_depth": 3, "learning_rate": 0.1}),
    ("fewer_trees", {"n_estimators": 50, "max_depth": 3, "learning_rate": 0.1}),
    ("shallow_trees", {"n_estimators": 100, "max_depth": 2, "learning_rate": 0.1}),
    ("strong_regularisation", {"n_estimators": 100, "max_depth": 2, "learning_rate": 0.1,
                               "min_samples_leaf": 5, "max_features": 0.5}),
    ("high_shrinkage", {"n_estimators": 200, "max_depth": 2, "learning_rate": 0.01}),
    ("conservative", {"n_estimators": 50, "max_depth": 2, "learning_rate": 0.05,
                      "min_samples_leaf": 5, "max_features": 0.5, "subsample": 0.8}),
]
SVM_DEFAULT = {"C": 1.0, "class_weight": "balanced"}
MAX_GATHERED_FOREST = 500_000  # training rows times trees of a forest that is brought together in one place
SELECTION_FOREST = {"n_estimators": 500, "class_weight": "balanced"}


def model_frames(spark: SparkSession, root: str) -> list[DrugData]:
    preds = read_table(spark, root, "predictions")
    usable = usable_samples(spark, root)
    pres, sets, _ = gene_inputs(spark, root)
    genes = feature_genes(pres)
    train_rows = training_rows(preds, usable, "cv", "lr")
    test_rows = training_rows(preds, usable, "test", "lr")
    return drug_frames(spark, train_rows, test_rows, sets, genes)


def _fit_stats(df: DataFrame) -> tuple[int, float]:
    r = df.agg(F.count(F.lit(1)), F.sum("weight")).collect()[0]
    return int(r[0]), float(r[1] or 0.0)


def _scored_test_rows(spark: SparkSession, data: DrugData, spec: ModelSpec, indices: list[int], n: int,
                      sw: float) -> DataFrame:
    """``sample_id, y, score, pred`` of the test rows by a model of the training rows.

    A fully grown forest gets as large as its training rows times its trees, so
    the trees of a large one stay in the tasks that grow them, if these can hold the rows.
    """
    large = spec.family == "rf" and n * int(float(spec.params.get("n_estimators", 100))) > MAX_GATHERED_FOREST
    table = (M.matrices([data], M.FOREST_CELLS) or {}).get(data.drug) if large else None
    if table is None or len(np.unique(table.y[table.fold != M.TEST])) < 2:
        return predict(fit_pipeline(spec, data.train, indices, n, sw, python_model=False), data.test)
    table = replace(table, x=table.x[:, sorted(indices)])
    return M.held_out_predictions(spark, {data.drug: table}, [M.Fit(data.drug, "rf", M.TEST, spec)])


def _test_predictions(spark: SparkSession, root: str, variants: list[tuple[str, ModelSpec]],
                      parallelism: int = 8) -> DataFrame:
    """Fit each variant on each drug's training rows (concurrent jobs) and score its test rows."""
    jobs = []
    for data in model_frames(spark, root):
        n, sw = _fit_stats(data.train)
        jobs += [(data, name, spec, n, sw) for name, spec in variants]

    def fit(job):
        data, name, spec, n, sw = job
        return _scored_test_rows(spark, data, spec, list(range(len(data.genes))), n, sw).select(
            F.lit(data.drug).alias("drug"), F.lit(name).alias("model"), "sample_id", "y", "score", "pred")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return _union(list(pool.map(fit, jobs)))


def _concurrently(fn, items: list, parallelism: int = 8) -> list:
    """``[fn(x) for x in items]`` with the (independent Spark) fits submitted concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items) or 1))) as pool:
        return list(pool.map(fn, items))


def logistic_regression_model(spark: SparkSession, root: str) -> DataFrame:
    """Balanced logistic regression (C=1; L2, L1, elastic net) per drug: coefficients per gene."""
    jobs = []
    for data in model_frames(spark, root):
        n, sw = _fit_stats(data.train)
        jobs += [(data, name, params, n, sw) for name, params in LR_PENALTIES]

    def fit(job):
        data, name, params, n, sw = job
        lr = fit_pipeline(ModelSpec("lr", params), data.train, list(range(len(data.genes))), n, sw).stages[-1]
        return [(data.drug, name, "(intercept)", float(lr.intercept))] + [
            (data.drug, name, g, float(c)) for g, c in zip(data.genes, lr.coefficients.toArray())]

    rows = [r for part in _concurrently(fit, jobs) for r in part]
    return spark.createDataFrame(rows, "drug string, penalty string, term string, coef double")


def random_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """Balanced random forest per drug: held-out test predictions (P(class 1))."""
    return _test_predictions(spark, root, [("rf", ModelSpec("rf", RF_DEFAULT))])


def gradient_boosting_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees (200 trees, depth 3, step 0.1) and five lighter variants: test predictions."""
    return _test_predictions(spark, root, [(n, ModelSpec("gbt", p)) for n, p in GBT_VARIANTS])


def rbf_svm_model(spark: SparkSession, root: str) -> DataFrame:
    """Balanced kernel SVM (random Fourier approximation, Platt probabilities): test predictions."""
    return _test_predictions(spark, root, [("svm_rbf_approx", ModelSpec("svm", SVM_DEFAULT))])


def embedded_selection(spark: SparkSession, root: str) -> DataFrame:
    """Genes whose balanced-forest importance reaches the mean or the median importance."""
    frames = model_frames(spark, root)
    large = [replace(data, test=None) for data in frames
             if data.train.count() * SELECTION_FOREST["n_estimators"] > MAX_GATHERED_FOREST]
    tables = M.matrices(large, M.FOREST_CELLS) or {}
    found = {} if not tables else {
        (r.drug, r.feature): r.importance for r in M.forest_importances(spark, tables, SELECTION_FOREST).collect()}

    def select(data):
        if data.drug not in tables:
            imp = SEL.importance_threshold(data.train, "mean")[1]
        else:
            imp = np.array([found[data.drug, i] for i in range(len(data.genes))])
        out = []
        for rule, threshold in (("mean", float(np.mean(imp))), ("median", float(np.median(imp)))):
            out += [(data.drug, rule, data.genes[i], float(imp[i]), threshold)
                    for i in range(len(imp)) if imp[i] >= threshold]
        return out

    rows = [r for part in _concurrently(select, frames) for r in part]
    return spark.createDataFrame(rows, "drug string, rule string, gene string, importance double, threshold double")


def recursive_feature_elimination(spark: SparkSession, root: str) -> DataFrame:
    """Genes kept by recursive elimination to 50 and to 100 features per drug."""
    jobs = []
    for data in model_frames(spark, root):
        n, sw = _fit_stats(data.train)
        jobs += [(data, k, n, sw) for k in (50, 100)]

    def eliminate(job):
        data, k, n, sw = job
        kept, _ = SEL.recursive_elimination(data.train, k, n, sw)
        return [(data.drug, k, data.genes[i]) for i in kept]

    rows = [r for part in _concurrently(eliminate, jobs) for r in part]
    return spark.createDataFrame(rows, "drug string, k int, gene string")


# ---- search ---------------------------------------------------------------------------------

# Feature selection inside the search, per drug: chi-square top 100 for imipenem,
# recursive elimination to 50 for meropenem; other drugs use chi-square top 100.
SEARCH_SELECTION = {"imipenem": ("chi2", 100), "meropenem": ("rfe", 50)}
DEFAULT_SELECTION = ("chi2", 100)


def selector_for(drug: str, genes: list[str]):
    return selector(SEARCH_SELECTION.get(drug, DEFAULT_SELECTION), genes)


def selector(selection: tuple, genes: list[str]):
    """The distributed learner of a selection: chi-square or elimination to a size, or forest importance."""
    method, size = selection
    k = min(size, len(genes))
    return {
        "all": lambda train, n, sw: list(range(len(genes))),
        "chi2": lambda train, n, sw: SEL.chi2_top_k(train, k, genes),
        "rfe": lambda train, n, sw: SEL.recursive_elimination(train, k, n, sw)[0],
    }.get(method, lambda train, n, sw: SEL.importance_threshold(train, method, size)[0])


def search_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Seeded candidates drawn from the search space: 100 forests, 80 linear models."""
    return S.draw_candidates(read_table(spark, root, "param_space"))


def run_search(spark: SparkSession, frames: list[DrugData], candidates: DataFrame,
               parallelism: int = 8) -> DataFrame:
    """All candidates of every family, 5-fold CV per drug: the full results table.

    Small data train in shared passes, larger ones by one distributed fit after another.
    """
    specs = S.candidate_specs(candidates)
    tables = M.matrices(frames)
    if tables is None:
        parts = []
        for data in frames:
            plans = S.fold_plans(data, selector_for(data.drug, data.genes))
            for family in sorted(specs):
                results = S.cross_validate(specs[family], plans, parallelism)
                parts.append(S.summarize(spark, results, {"drug": data.drug, "model": family}))
        table = _union(parts)
    else:
        fits = [M.Fit(drug, f"{family} {i}", int(fold), spec, SEARCH_SELECTION.get(drug, DEFAULT_SELECTION))
                for drug, m in tables.items() for fold in set(m.fold) - {M.TEST}
                for family in specs for i, spec in enumerate(specs[family])]
        name = F.split("setting", " ")
        aucs = roc_auc(M.held_out_predictions(spark, tables, fits), ["drug", "setting", "fold"])
        table = aucs.groupBy("drug", name[0].alias("model"), name[1].cast("int").alias("candidate")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("fold", "auc"))), lambda r: r["auc"]).alias("fold_auc"),
            F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))
    params = candidates.groupBy("model", "candidate").agg(
        F.map_from_entries(F.collect_list(F.struct("param", "value"))).alias("params")
    )
    order = Window.partitionBy("drug", "model").orderBy(F.col("mean_auc").desc_nulls_last())
    return table.join(params, ["model", "candidate"]).select(
        "drug", "model", "candidate", "params", "fold_auc", "mean_auc", "std_auc",
        F.rank().over(order).cast("bigint").alias("rank"),
    )


_SEARCH_CACHE: dict[tuple[str, str], str] = {}


def _search_table(spark: SparkSession, root: str) -> DataFrame:
    """The search over the recorded training rows, written once per session and folder."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _SEARCH_CACHE:
        path = fresh_dir(spark, "search_results")
        run_search(spark, model_frames(spark, root), search_candidates(spark, root)).write.parquet(path)
        _SEARCH_CACHE[key] = path
    return spark.read.parquet(_SEARCH_CACHE[key])


def search_results_table(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate with parameters, per-fold AUC, mean, population std and rank."""
    return _search_table(spark, root)


def best_candidates(results: DataFrame) -> DataFrame:
    order = Window.partitionBy("drug", "model").orderBy(F.col("mean_auc").desc_nulls_last(), "candidate")
    return results.withColumn("_r", F.row_number().over(order)).filter("_r = 1").drop("_r")


def random_search(spark: SparkSession, root: str) -> DataFrame:
    """The best candidate per drug and model family by mean 5-fold AUC."""
    return best_candidates(_search_table(spark, root)).select(
        "drug", "model", "candidate", "params", "mean_auc", "std_auc")


# ---- studies --------------------------------------------------------------------------------

BASELINE_MODELS = [
    ("logistic_regression", ModelSpec("lr", {"C": 1.0, "penalty": "l2"})),
    ("random_forest", ModelSpec("rf", {"n_estimators": 500, "class_weight": "balanced"})),
    ("gradient_boosting", ModelSpec("gbt", {"n_estimators": 200, "max_depth": 3, "learning_rate": 0.1,
                                            "class_weight": "none"})),
    ("svm_rbf", ModelSpec("svm", SVM_DEFAULT)),
]
LOO_MODELS = [*BASELINE_MODELS[:3], ("svm", ModelSpec("svm", SVM_DEFAULT))]
METRIC_NAMES = ["auc", "f1", "recall", "precision", "accuracy", "mcc"]


def _study(spark: SparkSession, frames: list[DrugData], settings: list[tuple[str, ModelSpec, tuple]],
           parallelism: int = 8) -> DataFrame:
    """CV metrics (mean, population std) of each (name, model, selection) per drug, ranked by mean AUC."""
    tables = M.matrices(frames)
    if tables is None:
        df = _distributed_study(spark, frames, settings, parallelism)
    else:
        fits = [M.Fit(drug, name, int(fold), spec, selection) for drug, m in tables.items()
                for fold in set(m.fold) - {M.TEST} for name, spec, selection in settings]
        df = all_metrics(M.held_out_predictions(spark, tables, fits), ["drug", "setting", "fold"])
    out = df.groupBy("drug", "setting").agg(
        *[F.avg(m).alias(f"{m}_mean") for m in METRIC_NAMES],
        *[F.stddev_pop(m).alias(f"{m}_std") for m in METRIC_NAMES])
    return out.withColumn("rank", truncated_average_rank(F.col("auc_mean"), ["drug"]))


def _distributed_study(spark: SparkSession, frames: list[DrugData], settings: list[tuple[str, ModelSpec, tuple]],
                       parallelism: int) -> DataFrame:
    """Metrics of every setting and fold from distributed fits.

    A drug's folds are cut once and shared by its settings.  All fold
    selectors are fitted concurrently; then every (drug, setting, fold) fit
    goes through one shared pool of concurrent jobs.
    """
    folds = {data.drug: S.fold_plans(data, selector(M.ALL_GENES, data.genes)) for data in frames}

    def select(job: tuple) -> tuple:
        data, name, spec, selection, plan = job
        indices = selector(selection, data.genes)(plan.train, plan.n_rows, plan.sum_weights)
        return (data.drug, name), spec, replace(plan, indices=indices)

    jobs = _concurrently(select, [(data, *setting, plan) for data in frames for setting in settings
                                  for plan in folds[data.drug]], parallelism)
    rows = [(*r["candidate"], r["fold"], *(r[m] for m in METRIC_NAMES)) for r in S.run_fits(jobs, parallelism)]
    for plans in folds.values():
        for plan in plans:
            plan.train.unpersist()
    return spark.createDataFrame(
        rows, f"drug string, setting string, fold int, {', '.join(f'{m} double' for m in METRIC_NAMES)}")


def baseline_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Four classifier families per drug by 5-fold CV metrics, ranked by mean AUC."""
    return _study(spark, model_frames(spark, root), [(n, s, M.ALL_GENES) for n, s in BASELINE_MODELS])


# Selections compared by the study; a forest of 500 trees gives the importances.
STUDIED_SELECTIONS = {
    "none": M.ALL_GENES, "chi2_50": ("chi2", 50), "chi2_100": ("chi2", 100), "chi2_150": ("chi2", 150),
    "embedded_mean": ("mean", 500), "embedded_median": ("median", 500), "rfe_50": ("rfe", 50), "rfe_100": ("rfe", 100),
}


def feature_selection_study(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees per drug under eight selection settings, ranked by mean CV AUC."""
    boosted = ModelSpec("gbt", dict(GBT_VARIANTS[0][1], class_weight="none"))
    return _study(spark, model_frames(spark, root), [(n, boosted, rule) for n, rule in STUDIED_SELECTIONS.items()])


def complexity_study(spark: SparkSession, root: str) -> DataFrame:
    """Six boosted-tree complexity settings on the drug with the fewest training rows."""
    frames = model_frames(spark, root)
    sizes = {d.drug: d.train.count() for d in frames}
    smallest = [d for d in frames if d.drug == min(sizes, key=lambda k: (sizes[k], k))]
    settings = [(n, ModelSpec("gbt", dict(p, class_weight="none")), M.ALL_GENES) for n, p in GBT_VARIANTS]
    return _study(spark, smallest, settings)


def loo_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Leave-one-out check of four classifier families per drug.

    Every training row is scored by a model fitted on all the others; the
    pooled predictions give one row of counts and metrics per drug and model.
    Drugs with fewer than two rows of either label give none.
    """
    tables = M.matrices(model_frames(spark, root))
    if tables is None:
        raise ValueError("too many rows to leave out one at a time; use folds")
    alone = {d: replace(m, fold=np.where(m.fold == M.TEST, M.TEST, np.arange(len(m.fold)))) for d, m in tables.items()}
    fits = [M.Fit(drug, name, int(row), spec) for drug, m in alone.items()
            if min(np.bincount(m.y[m.fold != M.TEST], minlength=2)) > 1
            for row in m.fold[m.fold != M.TEST] for name, spec in LOO_MODELS]
    keys = ["drug", "model"]
    preds = M.held_out_predictions(spark, alone, fits).withColumnRenamed("setting", "model")
    counts = confusion(preds, keys).withColumn("n_pos", F.col("fn") + F.col("tp"))
    return counts.join(all_metrics(preds, keys), keys).select(
        *keys, "n_rows", "n_pos", "tn", "fp", "fn", "tp", "auc", "f1", "recall", "precision", "accuracy", "mcc")


# ---- tree attributions ----------------------------------------------------------------------

# The forest explained by the tree attribution query: balanced, fully grown, 100 trees.
ATTRIBUTION_FOREST = {"n_estimators": 100, "max_depth": "none", "min_samples_leaf": 1, "max_features": "sqrt",
                      "bootstrap": "true", "class_weight": "balanced"}
EXPLAIN_KEYS = ["drug", "sample_id"]


def _selected_genes(data: DrugData, indices: list[int]) -> list[str]:
    return [data.genes[i] for i in sorted(indices)]


def forest_attributions(spark: SparkSession, data: DrugData, spec: ModelSpec,
                        indices: list[int] | None = None) -> tuple[DataFrame, float]:
    """Fit ``spec`` (a forest) on the drug's training rows and explain its test rows.

    Returns the long attributions ``drug, sample_id, gene, value, phi`` of the
    class-1 probability and the forest's expected value (the base value).
    """
    n, sw = _fit_stats(data.train)
    idx = sorted(indices) if indices is not None else list(range(len(data.genes)))
    model = fit_pipeline(spec, data.train, idx, n, sw)
    trees = TS.collect_trees(TS.forest_nodes(spark, model.stages[-1]))
    selected = model.stages[0].transform(data.test).select(
        F.lit(data.drug).alias("drug"), "sample_id", F.col("selected").alias("features"))
    attr = TS.attributions(selected, trees, _selected_genes(data, idx), EXPLAIN_KEYS)
    return attr, TS.forest_expected_value(trees)


def linear_model_attributions(spark: SparkSession, data: DrugData, spec: ModelSpec,
                              indices: list[int] | None = None) -> tuple[DataFrame, float]:
    """Fit a select-scale-logistic pipeline and give interventional linear attributions.

    Features are centred on the training mean, so against the training rows
    as background the attribution of gene j is ``w_j * z_ij`` (``z`` the
    scaled feature) and the base value is the intercept.
    """
    n, sw = _fit_stats(data.train)
    idx = sorted(indices) if indices is not None else list(range(len(data.genes)))
    model = fit_pipeline(spec, data.train, idx, n, sw)
    lr = model.stages[-1]
    genes = _selected_genes(data, idx)
    terms = spark.createDataFrame(
        [(j, g, float(w)) for j, (g, w) in enumerate(zip(genes, lr.coefficients.toArray()))],
        "pos int, gene string, w double")
    scaled = model.transform(data.test).select(
        "sample_id",
        F.arrays_zip(vector_to_array("selected").alias("value"), vector_to_array("scaled").alias("z")).alias("xz"),
    )
    cells = scaled.select("sample_id", F.posexplode("xz").alias("pos", "c"))
    attr = cells.join(F.broadcast(terms), "pos").select(
        F.lit(data.drug).alias("drug"), "sample_id", "gene", F.col("c.value").alias("value"),
        (F.col("w") * F.col("c.z")).alias("phi"))
    return attr, float(lr.intercept)


def tree_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Path-dependent Tree SHAP of a balanced 100-tree forest's class-1 probability, per test row and gene."""
    frames = model_frames(spark, root)
    parts = _concurrently(lambda d: forest_attributions(spark, d, ModelSpec("rf", ATTRIBUTION_FOREST))[0], frames)
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- jobs that start from the raw assays ---------------------------------------------------


def holdout_frames(spark: SparkSession, root: str, test_fraction: float = 0.2) -> list[DrugData]:
    """Per drug: curated dataset, stratified 20 % hold-out, vectorised train and test rows."""
    pres, sets, _ = gene_inputs(spark, root)
    genes = feature_genes(pres)
    rows = drug_dataset(spark, root).select("drug", "sample_id", "label")
    split = stratified_holdout(rows, test_fraction)
    eligible = drugs_with_min_rows(rows, MIN_DRUG_ROWS).select("drug")
    split = split.join(F.broadcast(eligible), "drug", "left_semi")
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    return drug_frames(spark, train, test, sets, genes)


# Drugs need this many labelled samples to be modelled.
MIN_DRUG_ROWS = 50
# Families tuned by the job, and the selection each drug uses (see SEARCH_SELECTION).
TUNED_FAMILIES = ["rf", "lr"]


def spec_of(row) -> ModelSpec:
    return ModelSpec(row.model, dict(row.params))


def tune_and_test(spark: SparkSession, frames: list[DrugData], candidates: DataFrame, out_dir: str,
                  parallelism: int = 8) -> dict[str, str]:
    """Search, refit the best candidate of each family on all training rows, score the test rows.

    Outputs: ``search_results`` (every candidate, per-fold AUC, mean, std,
    rank), ``best`` (chosen candidate per drug and family), ``test_predictions``
    and ``scoreboard`` (mean CV AUC, test metrics, winner).
    """
    paths = {"search_results": f"{out_dir}/search_results"}
    run_search(spark, frames, candidates.filter(F.col("model").isin(TUNED_FAMILIES)), parallelism) \
        .write.mode("errorifexists").parquet(paths["search_results"])
    best = best_candidates(spark.read.parquet(paths["search_results"]))
    paths["best"] = f"{out_dir}/best"
    best.write.mode("errorifexists").parquet(paths["best"])
    chosen = {(r.drug, r.model): r for r in spark.read.parquet(paths["best"]).collect()}
    tables = M.matrices(frames)
    if tables is None:
        preds = _distributed_test_predictions(frames, chosen)
    else:
        preds = M.held_out_predictions(spark, tables, [
            M.Fit(drug, family, M.TEST, spec_of(row), SEARCH_SELECTION.get(drug, DEFAULT_SELECTION))
            for (drug, family), row in chosen.items()]).select(
            "drug", F.col("setting").alias("model"), F.lit("test").alias("split"), "sample_id", "y", "score", "pred")
    paths["test_predictions"] = f"{out_dir}/test_predictions"
    preds.write.mode("errorifexists").parquet(paths["test_predictions"])
    cv_auc = spark.read.parquet(paths["best"]).select("drug", "model", F.col("mean_auc").alias("cv_auc"))
    board = rank_scoreboard(cv_auc, spark.read.parquet(paths["test_predictions"]))
    paths["scoreboard"] = f"{out_dir}/scoreboard"
    board.write.mode("errorifexists").parquet(paths["scoreboard"])
    return paths


def _distributed_test_predictions(frames: list[DrugData], chosen: dict) -> DataFrame:
    parts = []
    for data in frames:
        n, sw = _fit_stats(data.train)
        indices = selector_for(data.drug, data.genes)(data.train, n, sw)
        for family in TUNED_FAMILIES:
            row = chosen.get((data.drug, family))
            if row is None:
                continue
            parts.append(_scored_test_rows(data.train.sparkSession, data, spec_of(row), indices, n, sw).select(
                F.lit(data.drug).alias("drug"), F.lit(family).alias("model"), F.lit("test").alias("split"),
                "sample_id", "y", "score", "pred"))
    return _union(parts)


def tune_and_test_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per drug: dataset, hold-out split, selection, random search of RF and LR, refit, test scoreboard."""
    out = out_dir or fresh_dir(spark, "tune_and_test")
    candidates = S.draw_candidates(read_table(spark, root, "param_space"))
    paths = tune_and_test(spark, holdout_frames(spark, root), candidates, out)
    return spark.read.parquet(paths["scoreboard"])


# Model explained per drug: the linear model for imipenem, the forest for meropenem;
# other drugs use the linear model.  Selection follows SEARCH_SELECTION.
EXPLAIN_CHOICE = {"imipenem": ModelSpec("lr", {"C": 1.0, "penalty": "l2"}),
                  "meropenem": ModelSpec("rf", ATTRIBUTION_FOREST)}
DEFAULT_EXPLAIN = ModelSpec("lr", {"C": 1.0, "penalty": "l2"})
PLOT_TOP = 20
WATERFALL_TOP = 14


def explain(spark: SparkSession, frames: list[DrugData], out_dir: str,
            choice: dict[str, ModelSpec] | None = None) -> dict[str, str]:
    """Refit each drug's chosen model, attribute its test rows and write plot-ready tables.

    Outputs: ``attributions`` (long, per test row and gene), ``base_values``,
    ``importance`` (mean |phi|, mean, std, rank), ``top_features``,
    ``beeswarm`` and ``waterfall`` (one example per class).
    """
    choice = choice or EXPLAIN_CHOICE
    parts, bases = [], []
    for data in frames:
        spec = choice.get(data.drug, DEFAULT_EXPLAIN)
        n, sw = _fit_stats(data.train)
        indices = selector_for(data.drug, data.genes)(data.train, n, sw)
        if spec.family == "rf":
            attr, base = forest_attributions(spark, data, spec, indices)
        else:
            attr, base = linear_model_attributions(spark, data, spec, indices)
        parts.append(attr)
        bases.append((data.drug, spec.family, base))
    paths = {k: f"{out_dir}/{k}" for k in
             ["attributions", "base_values", "importance", "top_features", "beeswarm", "waterfall"]}
    _union(parts).write.mode("errorifexists").parquet(paths["attributions"])
    spark.createDataFrame(bases, "drug string, model string, base double") \
        .write.mode("errorifexists").parquet(paths["base_values"])
    attr = spark.read.parquet(paths["attributions"])
    base_df = spark.read.parquet(paths["base_values"])
    A.importance(attr).write.mode("errorifexists").parquet(paths["importance"])
    A.top_genes(attr, PLOT_TOP).write.mode("errorifexists").parquet(paths["top_features"])
    A.beeswarm(attr, PLOT_TOP).write.mode("errorifexists").parquet(paths["beeswarm"])
    labels = _union([d.test.select(F.lit(d.drug).alias("drug"), "sample_id", F.col("label").cast("int").alias("y"))
                     for d in frames])
    examples = labels.groupBy("drug", "y").agg(F.min("sample_id").alias("sample_id"))
    A.waterfall(attr, examples, base_df, WATERFALL_TOP).write.mode("errorifexists").parquet(paths["waterfall"])
    return paths


def tuned_choice(spark: SparkSession, tuned_dir: str) -> dict[str, ModelSpec]:
    """Each drug's winning family with its searched parameters, read from a tune-and-test output.

    The winner comes from ``scoreboard`` and its parameters from ``best``,
    so the explained model is exactly the tuned one (no copied values).
    """
    board = spark.read.parquet(f"{tuned_dir}/scoreboard").filter(F.col("winner")).select("drug", "model")
    best = spark.read.parquet(f"{tuned_dir}/best").join(board, ["drug", "model"], "left_semi")
    return {r.drug: spec_of(r) for r in best.select("drug", "model", "params").collect()}


def attribution_explain_job(spark: SparkSession, root: str, out_dir: str | None = None,
                            tuned_dir: str | None = None) -> DataFrame:
    """Refit the chosen model per drug, attribute test rows, rank genes, write plot-ready tables.

    With ``tuned_dir`` (the output folder of ``tune_and_test_job``) each
    drug's tuned winner is explained; otherwise ``EXPLAIN_CHOICE``.
    """
    out = out_dir or fresh_dir(spark, "attribution_explain")
    choice = tuned_choice(spark, tuned_dir) if tuned_dir else None
    paths = explain(spark, holdout_frames(spark, root), out, choice)
    return spark.read.parquet(paths["importance"])


# ---- external check on the geographic hold-out ---------------------------------------------


def holdout_dataset(spark: SparkSession, root: str) -> DataFrame:
    """``drug, sample_id, label, genes`` of the hold-out genomes.

    The same curation as the modelling rows (carbapenem cohort assays, known
    phenotypes, first-wins label per sample and drug, usable hit file), but
    over the genomes the curation set apart.
    """
    genomes, assays = read_table(spark, root, "genome_records"), read_table(spark, root, "assay_records")
    labels = C.first_wins_labels(C.labelled_rows(C.holdout_assays(genomes, assays))).select("sample_id", "drug", "label")
    _, sets, _ = gene_inputs(spark, root)
    return SP.dataset(labels, usable_samples(spark, root), sets)


def holdout_validation(spark: SparkSession, root: str) -> DataFrame:
    """Score the hold-out genomes with each drug's chosen model refitted on the whole modelling set.

    One row per drug (with at least ``MIN_DRUG_ROWS`` modelling rows and at
    least one hold-out row) and model: hold-out rows, AUC and the five
    threshold metrics.  Selection and scaling are fitted on the modelling
    rows only.
    """
    pres, sets, _ = gene_inputs(spark, root)
    genes = feature_genes(pres)
    rows = drug_dataset(spark, root).select("drug", "sample_id", "label")
    eligible = drugs_with_min_rows(rows, MIN_DRUG_ROWS).select("drug")
    train = rows.join(F.broadcast(eligible), "drug", "left_semi")
    test = holdout_dataset(spark, root).select("drug", "sample_id", "label").join(F.broadcast(eligible), "drug", "left_semi")
    frames = drug_frames(spark, train, test, sets, genes)

    def score(data: DrugData) -> DataFrame:
        spec = EXPLAIN_CHOICE.get(data.drug, DEFAULT_EXPLAIN)
        n, sw = _fit_stats(data.train)
        indices = selector_for(data.drug, data.genes)(data.train, n, sw)
        return _scored_test_rows(spark, data, spec, indices, n, sw).select(
            F.lit(data.drug).alias("drug"), F.lit(spec.family).alias("model"), "sample_id", "y", "score", "pred")

    preds = _union(_concurrently(score, frames))
    return all_metrics(preds, ["drug", "model"]).select(
        "drug", "model", "n_rows", "auc", "f1", "recall", "precision", "accuracy", "mcc")
