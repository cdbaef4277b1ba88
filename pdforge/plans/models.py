"""Scorecard modelling jobs: WOE transform and screens, collinearity, logit
fits with classical and loan-clustered errors, selection, penalised
cross-validated fits and deployed-scorecard scoring."""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdforge.functions.columns import sigmoid
from pdforge.operators import collinearity as VIF
from pdforge.operators import selection as SEL
from pdforge.operators import woe as W
from pdforge.operators.binning import as_card, supervised_bins
from pdforge.operators.discrimination import auc_of_score_counts
from pdforge.operators.features import DIFF_SOURCES, LAG_COLUMNS, ROLL_COLUMNS
from pdforge.operators.folds import group_kfold
from pdforge.operators.logit import (
    CONST, Fit, Spec, binomial_table, classical_covariance, cluster_meat, cluster_robust_covariance, coefficient_rows,
    fit_many, has_unique_maximum, linear_predictor,
)
from pdforge.operators.order_stats import with_average_ranks
from pdforge.operators.profile import pearson_matrix
from pdforge.operators.stability import binned_stability
from pdforge.plans.backtest import benchmark
from pdforge.plans.features import feature_matrix, labelled, validation_sample
from pdforge.sources.panel import VALUE_COLUMNS, load_current_panel, read_table
from pdforge.sources.sinks import write_table

SCORECARD = "retail_pd_v1"
KEYS = ["id", "time", "split", "TARGET"]
# Record ids are id * PERIODS + time: unlike a hash, they never clash.
PERIODS = 100_000
# (C, l1_ratio) pairs that cross-validation chooses from.
LASSO_GRID = [(c, 1.0) for c in SEL.log_grid(1e-4, 1e4, 20)]
ELASTIC_NET_GRID = [(c, r) for c in SEL.log_grid(1e-4, 1e4, 10) for r in (0.1, 0.5, 0.7, 0.9)]


class ScorecardInputs:
    """The labelled rows binned with a scorecard, and the screens built on
    them; each piece is computed once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, scorecard: str = SCORECARD):
        self.spark, self.data_dir, self.scorecard = spark, data_dir, scorecard
        bins = read_table(spark, data_dir, "scorecard_bins")
        self.card = W.load_bins(bins, scorecard)
        self.variables = W.variables_in_order(bins, scorecard)
        self.woe_cols = [f"woe_{v}" for v in self.variables]

    @cached_property
    def rows(self) -> DataFrame:
        return labelled(self.spark, self.data_dir)

    @cached_property
    def woe(self) -> DataFrame:
        return W.woe_transform(self.rows, self.card, self.variables, KEYS).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def train(self) -> DataFrame:
        return self.woe.filter(F.col("split") == "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.woe.filter(F.col("split") == "test")

    @cached_property
    def zero_variance(self) -> list[tuple[str, float | None, bool]]:
        if not self.woe_cols:
            return []
        row = self.train.agg(*[F.stddev_samp(c).alias(c) for c in self.woe_cols]).first()
        return [(c, row[c], bool(row[c] is not None and row[c] > 0)) for c in self.woe_cols]

    @cached_property
    def screened(self) -> list[str]:
        return [c for c, _, keep in self.zero_variance if keep]

    @cached_property
    def gram(self):
        return VIF.gram(self.train, self.screened)

    @cached_property
    def vif_rounds(self):
        return VIF.eliminate(self.gram, self.screened)

    @cached_property
    def kept(self) -> list[str]:
        return [r[0] for r in self.vif_rounds if r[1] is None]

    @cached_property
    def id_table(self) -> DataFrame:
        return binomial_table(self.train, self.kept, "TARGET", ["id"]).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def patterns(self) -> DataFrame:
        return self.id_table.groupBy(*self.kept).agg(F.sum("_n").alias("_n"), F.sum("_y").alias("_y")).persist()

    @cached_property
    def folds(self) -> DataFrame:
        return group_kfold(self.rows.filter(F.col("split") == "train"), "id", 10)

    @cached_property
    def fold_table(self) -> DataFrame:
        fid = self.id_table.join(self.folds.select("id", "fold"), "id")
        return fid.groupBy("fold", *self.kept).agg(F.sum("_n").alias("_n"), F.sum("_y").alias("_y")).persist()

    def full_fit(self):
        (fit,) = fit_many(self.patterns, self.kept, [Spec("full", list(self.kept))])
        return fit


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


COEF_SCHEMA = "term string, estimate double, std_error double, z double, p_value double"
ROBUST_SCHEMA = COEF_SCHEMA + ", conf_low double, conf_high double"


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """WOE matrices of the labelled train and test rows, written as two tables
    that keep id and time."""
    s = ScorecardInputs(spark, data_dir)
    cols = KEYS + s.woe_cols
    train = write_table(s.train.select(*cols), "woe_train", sort_within=["id", "time"])
    test = write_table(s.test.select(*cols), "woe_test", sort_within=["id", "time"])
    return train.unionByName(test)


def woe_iv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, WOE and IV per bin of the deployed scorecard on train rows."""
    s = ScorecardInputs(spark, data_dir)
    return W.woe_iv_table(s.rows.filter(F.col("split") == "train"), s.card, s.variables)


def iv_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value per scorecard variable and the 0.02 gate."""
    s = ScorecardInputs(spark, data_dir)
    return W.iv_gate(W.woe_iv_table(s.rows.filter(F.col("split") == "train"), s.card, s.variables))


def characteristic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability of each scorecard variable's bin mix, train versus test."""
    s = ScorecardInputs(spark, data_dir)
    long = W.binned_long(s.rows, s.card, s.variables, ["split"])
    return binned_stability(
        long.filter(F.col("split") == "train"), long.filter(F.col("split") == "test"), ["variable"], "bin_no"
    ).select("variable", "csi", "n_expected", "n_actual")


def zero_variance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample std of each WOE column on train rows and whether it is kept."""
    s = ScorecardInputs(spark, data_dir)
    return _frame(spark, s.zero_variance, "variable string, std double, keep boolean")


def vif_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred VIF of every non-constant WOE column on the others."""
    s = ScorecardInputs(spark, data_dir)
    v = VIF.vif_from_gram(s.gram)
    return _frame(spark, [(c, float(x)) for c, x in zip(s.screened, v)], "variable string, vif double")


def vif_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst-VIF elimination until every VIF is at most 10."""
    s = ScorecardInputs(spark, data_dir)
    return _frame(spark, s.vif_rounds, "variable string, dropped_round int, vif_at_drop double, final_vif double")


def logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logit on the screened WOE columns, classical errors."""
    s = ScorecardInputs(spark, data_dir)
    fit = s.full_fit()
    return _frame(spark, coefficient_rows(fit, classical_covariance(fit) if fit.converged else None), COEF_SCHEMA)


def _robust_rows(s: ScorecardInputs, fit):
    meat, g = cluster_meat(s.id_table, s.kept, [fit])
    cov = cluster_robust_covariance(fit, meat[0], g) if fit.converged else None
    return coefficient_rows(fit, cov, interval=True)


def _score_rows(rows: DataFrame, features: list[str], fit) -> DataFrame:
    eta = linear_predictor(features, fit.beta)
    return rows.select("id", "time", "TARGET", (F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))).alias("pd"))


def logit_cluster_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full logit with loan-clustered robust errors; writes the test-vintage
    scores (id, time, TARGET, pd) as a table."""
    s = ScorecardInputs(spark, data_dir)
    fit = s.full_fit()
    write_table(_score_rows(s.test, s.kept, fit), "logit_full_test_scores")
    return _frame(spark, _robust_rows(s, fit), ROBUST_SCHEMA)


def test_vintage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """PDs of the full model for every labelled test row, written as a table in
    the back-test layout (obs_id, model_name, id, time, pd, outcome)."""
    s = ScorecardInputs(spark, data_dir)
    fit = s.full_fit()
    scores = _score_rows(s.test, s.kept, fit)
    layout = scores.select(
        (F.col("id") * PERIODS + F.col("time")).alias("obs_id"), F.lit("logit_full").alias("model_name"), "id", "time", "pd",
        F.col("TARGET").alias("outcome"),
    )
    write_table(layout, "test_vintage_scores")
    return scores


def _selection_output(spark, s, steps, terms, name):
    (fit,) = fit_many(s.patterns, s.kept, [Spec(name, terms)])
    write_table(_score_rows(s.test, s.kept, fit), f"{name}_test_scores")
    return _frame(spark, steps, "step int, variable string, p_value double")


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward selection by loan-clustered robust p-values (enter below 0.05);
    refits the final model and writes its test-row scores."""
    s = ScorecardInputs(spark, data_dir)
    steps, terms = SEL.forward_selection(s.patterns, s.id_table, s.kept)
    return _selection_output(spark, s, steps, terms, "logit_forward")


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward elimination by loan-clustered robust p-values (remove above 0.05)."""
    s = ScorecardInputs(spark, data_dir)
    steps, terms = SEL.backward_elimination(s.patterns, s.id_table, s.kept)
    return _selection_output(spark, s, steps, terms, "logit_backward")


def stepwise_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bidirectional stepwise selection (enter below 0.05, remove above 0.10)."""
    s = ScorecardInputs(spark, data_dir)
    steps, terms = SEL.stepwise_selection(s.patterns, s.id_table, s.kept)
    (fit,) = fit_many(s.patterns, s.kept, [Spec("logit_stepwise", terms)])
    write_table(_score_rows(s.test, s.kept, fit), "logit_stepwise_test_scores")
    return _frame(spark, steps, "step int, action string, variable string, p_value double")


def group_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten row-balanced folds of training loans, no loan in two folds."""
    rows = labelled(spark, data_dir).filter(F.col("split") == "train")
    return group_kfold(rows, "id", 10)


def _cv_job(spark, data_dir, grid, name, with_ratio):
    s = ScorecardInputs(spark, data_dir)
    (c, r), cv_auc, _, fit = SEL.penalised_cv(s.fold_table, s.kept, grid, 10)
    write_table(_score_rows(s.test, s.kept, fit), f"{name}_test_scores")
    rows = []
    for t in fit.terms:
        term = "intercept" if t == CONST else t
        rows.append((term, fit.beta[t], c, r, cv_auc) if with_ratio else (term, fit.beta[t], c, cv_auc))
    schema = "term string, estimate double, c_value double, " + ("l1_ratio double, " if with_ratio else "") + "cv_auc double"
    return _frame(spark, rows, schema)


def lasso_logit_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 logit, C from 20 log-spaced values by 10-fold grouped CV AUC."""
    return _cv_job(spark, data_dir, LASSO_GRID, "logit_lasso", False)


def ridge_logit_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logit, C from 20 log-spaced values by 10-fold grouped CV AUC."""
    grid = [(c, 0.0) for c in SEL.log_grid(1e-4, 1e4, 20)]
    return _cv_job(spark, data_dir, grid, "logit_ridge", False)


def elastic_net_logit_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net logit over 10 C values x l1 ratios {0.1, 0.5, 0.7, 0.9}."""
    return _cv_job(spark, data_dir, ELASTIC_NET_GRID, "logit_enet", True)


def scorecard_apply(spark: SparkSession, data_dir: str, scorecard: str = SCORECARD) -> DataFrame:
    """Score every current panel row with a deployed scorecard and write the
    scored panel as a table."""
    bins = read_table(spark, data_dir, "scorecard_bins")
    coefs = read_table(spark, data_dir, "scorecard_coefs")
    card, est = W.load_bins(bins, scorecard), W.load_coefs(coefs, scorecard)
    panel = load_current_panel(spark, data_dir)
    scored = W.apply_scorecard(panel, card, est, scorecard, ["id", "time"])
    return write_table(scored, "scored_panel", sort_within=["id", "time"])


def validation_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit of TARGET on LTV_time and FICO_orig_time over the validation
    sample, classical errors and in-sample Gini."""
    feats = ["LTV_time", "FICO_orig_time"]
    rows = validation_sample(spark, data_dir)
    table = binomial_table(rows, feats, "TARGET").persist()
    (fit,) = fit_many(table, feats, [Spec("validation", feats)])
    coef = coefficient_rows(fit, classical_covariance(fit) if fit.converged else None)
    eta = linear_predictor(feats, fit.beta)
    sc = table.groupBy(eta.alias("_eta")).agg(F.sum("_y").alias("pos"), F.sum(F.col("_n") - F.col("_y")).alias("neg"))
    a = auc_of_score_counts(sc.withColumn("_g", F.lit(0)), ["_g"], "_eta").first()
    gini = a["gini"] if fit.converged else None
    return _frame(spark, [r + (gini,) for r in coef], COEF_SCHEMA + ", gini double")


def validation_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman (average-rank) correlations of LTV, credit score
    and rate on the validation sample."""
    cols = ["LTV_time", "FICO_orig_time", "interest_rate_time"]
    rows = write_table(validation_sample(spark, data_dir).select("id", "time", *cols), "validation_sample")
    pearson, spearman = (
        pearson_matrix(values, cols).withColumn("method", F.lit(name))
        for name, values in (("pearson", rows), ("spearman", with_average_ranks(rows, cols)))
    )
    return pearson.unionByName(spearman).select("method", "x", "y", "r")


NOT_PREDICTORS = {"id", "time", "TARGET", "default_time", "payoff_time", "status_time", "sample", "end_time",
                  "final_status", "split"}


def candidate_predictors(rows: DataFrame) -> list[str]:
    """Every numeric column of the feature matrix except keys, label and outcome columns."""
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [c for c, t in rows.dtypes if c not in NOT_PREDICTORS and t in numeric]


class SupervisedInputs(ScorecardInputs):
    """The same screens on bins fitted to the feature matrix by this job, for the
    given predictors or all."""

    def __init__(self, spark: SparkSession, data_dir: str, predictors: list[str] | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.candidates = [c for c in candidate_predictors(self.rows) if predictors is None or c in predictors]
        train = self.rows.filter(F.col("split") == "train")
        self.bins = write_table(supervised_bins(train, self.candidates), "supervised_bins")
        self.card = as_card(self.bins.filter("selected"), missing_woe=0.0)
        self.variables = [c for c in self.candidates if c in self.card]
        self.woe_cols = [f"woe_{v}" for v in self.variables]

    @cached_property
    def rows(self) -> DataFrame:
        return write_table(feature_matrix(self.spark, self.data_dir), "feature_matrix")


def supervised_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone supervised bins of every candidate predictor on train rows,
    with WOE, IV and the 0.02 IV gate.

    Writes the fitted bins as a table and the test rows with the WOE of every
    predictor; returns the written bins."""
    s = SupervisedInputs(spark, data_dir)
    test = s.rows.filter(F.col("split") == "test")
    write_table(W.woe_transform(test, as_card(s.bins), s.candidates, ["id", "time", "TARGET"]), "supervised_bins_test_woe")
    return s.bins


def predictor_set_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """What origination attributes, later developments and the loan's cluster each
    predict alone: one logit per set on its selected, non-collinear bins, judged on the
    test vintage.  Measures are null where a set has no unique finite fit."""
    s = SupervisedInputs(spark, data_dir)
    at_origination = [c for c in VALUE_COLUMNS if "_orig_" in c]
    later = [c for c in VALUE_COLUMNS if c not in at_origination] + LAG_COLUMNS + list(DIFF_SOURCES) + ROLL_COLUMNS
    specs = []
    for name, members in (("origination", at_origination), ("dynamic", later), ("cluster", ["cluster_id"])):
        at = [k for k, c in enumerate(s.screened) if c.removeprefix("woe_") in members]
        screens = VIF.eliminate(s.gram[np.ix_(at, at)], [s.screened[k] for k in at])
        specs.append(Spec(name, [r[0] for r in screens if r[1] is None]))
    terms = [c for spec in specs for c in spec.terms]
    fits = fit_many(binomial_table(s.train, terms, "TARGET").persist(), terms, specs)
    return _judged(s, [f for f in fits if has_unique_maximum(f)], {f.name: len(f.terms) for f in specs}, "predictor_set_scores")


def _judged(s: ScorecardInputs, fits: list[Fit], n_terms: dict[str, int], table: str) -> DataFrame:
    """Scores the test vintage with every fit, writes the scores and returns one row per
    model of ``n_terms`` with its benchmark measures, null for a model without a fit."""
    models = _frame(s.spark, list(n_terms.items()), "model_name string, n_terms int")
    scored = s.test.select("id", F.col("TARGET").alias("outcome"), F.inline(F.array(*[
        F.struct(F.lit(f.spec.name).alias("model_name"), sigmoid(linear_predictor(f.spec.terms, f.beta)).alias("pd")) for f in fits
    ]))) if fits else _frame(s.spark, [], "id bigint, outcome int, model_name string, pd double")
    return models.join(benchmark(write_table(scored, table)), "model_name", "left")


def scorecard_build(spark: SparkSession, data_dir: str, predictors: list[str] | None = None) -> DataFrame:
    """The whole model build: features, segments, own bins and screens, then four logits
    judged on the test vintage.

    The models use all kept predictors, those of forward selection, and all of them under
    a lasso and an elastic net penalty chosen by cross-validation over loans.  ``n_terms``
    counts the predictors with a coefficient, and ``train_pseudo_r2`` shows beside the
    test vintage's pseudo R2 how far a model is fitted to its own rows.  Measures are null where a model has no
    unique finite fit, or no variation to judge.  ``predictors`` limits the candidates."""
    s = SupervisedInputs(spark, data_dir, predictors)
    _, chosen = SEL.forward_selection(s.patterns, s.id_table, s.kept)
    plain = fit_many(s.patterns, s.kept, [Spec("logit_full", list(s.kept)), Spec("logit_forward", chosen)])
    fits = [f for f in plain if has_unique_maximum(f)]
    for name, grid in (("logit_lasso", LASSO_GRID), ("logit_enet", ELASTIC_NET_GRID)):
        fit = SEL.penalised_cv(s.fold_table, s.kept, grid, 10)[-1]
        fit.spec.name = name
        fits.append(fit)
    n_terms = {f.spec.name: len(f.spec.terms) for f in plain}
    n_terms |= {f.spec.name: sum(f.beta[t] != 0 for t in f.spec.terms) for f in fits}
    n, events = s.patterns.agg(F.sum("_n"), F.sum("_y")).first()
    null_loss = -sum(k * np.log(k / n) for k in (events, n - events) if k)
    fitted = [(f.spec.name, float(1 - f.loss / null_loss) if null_loss else None) for f in fits]
    judged = _judged(s, fits, n_terms, "scorecard_build_scores")
    return judged.join(_frame(spark, fitted, "model_name string, train_pseudo_r2 double"), "model_name", "left")


def supervised_logit_fit(spark: SparkSession, data_dir: str, predictors: list[str] | None = None) -> DataFrame:
    """A scorecard on the job's own bins: one row per term and bin with its counts,
    fitted events and WOE, and the term's coefficient with loan-clustered errors.

    Writes the WOE matrices of train and test rows and the scores of the test rows.
    Missing values weigh 0; without a unique finite fit the fitted columns are null.
    ``predictors`` limits the candidates."""
    s = SupervisedInputs(spark, data_dir, predictors)
    for split, rows in (("train", s.train), ("test", s.test)):
        write_table(rows, f"supervised_woe_{split}", sort_within=["id", "time"])
    fit = s.full_fit()
    fit.converged = has_unique_maximum(fit)
    terms = _frame(spark, [(t.removeprefix("woe_"), *r) for t, *r in (row[:5] for row in _robust_rows(s, fit))], COEF_SCHEMA)
    pd = sigmoid(linear_predictor(s.kept, fit.beta)) if fit.converged else F.lit(None).cast("double")
    if fit.converged:
        write_table(_score_rows(s.test, s.kept, fit), "supervised_test_scores")
    kept = [c.removeprefix("woe_") for c in s.kept]
    train = s.rows.filter(F.col("split") == "train")
    scored = W.woe_transform(train, s.card, kept, ["TARGET", *kept]).withColumn("_pd", pd)
    const = scored.agg(F.count("*").alias("n_rows"), F.sum("TARGET").alias("n_events"), F.sum("_pd").alias("expected_events")).select(
        F.lit(CONST).alias("variable"), F.lit(0).alias("bin_no"), F.lit(None).cast("double").alias("lower_bound"),
        F.lit(None).cast("double").alias("upper_bound"), "n_rows", "n_events", "expected_events", F.lit(1.0).alias("woe"),
    )
    woe = F.when(F.col("bin_no") == 0, 0.0).otherwise(F.col("woe")).alias("woe")
    card = const
    if kept:
        expected = W.binned_long(scored, s.card, kept, ["_pd"]).groupBy("variable", "bin_no").agg(F.sum("_pd").alias("expected_events"))
        card = s.bins.join(expected, ["variable", "bin_no"]).select(*const.columns[:-1], woe).unionByName(const)
    return card.withColumnRenamed("variable", "term").join(terms, "term").select(
        "term", "bin_no", "lower_bound", "upper_bound", "n_rows", "n_events", "expected_events", "woe",
        "estimate", "std_error", "z", "p_value",
    )
