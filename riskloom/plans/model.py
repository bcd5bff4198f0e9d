"""Model jobs: vocabularies, the stratified holdout, training with early stopping,
evaluation, importance, the model round trip and batch scoring."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.ml import prepare
from riskloom.ml.boosting import FEATURES, train_with_early_stopping
from riskloom.ml.reload import score_in_new_process
from riskloom.ml.scoring import ModelBundle, bundle_complete
from riskloom.operators import metrics
from riskloom.operators.drift import stability_index
from riskloom.operators.profile import string_columns, top_k
from riskloom.plans.common import raw_table, warehouse
from riskloom.plans.features import feature_table
from riskloom.session import run_dir
from riskloom.sources import fs, sinks

log = logging.getLogger(__name__)


def labelled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.labelled_rows(feature_table(spark, source_dir))


def unlabelled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.unlabelled_rows(feature_table(spark, source_dir))


def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled feature rows with ``is_valid`` (exact stratified 20% holdout, seed 42)."""
    return prepare.stratified_split(labelled_features(spark, source_dir))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return holdout_split(spark, source_dir).select(P.CLIENT_ID, P.LABEL, "is_valid")


def _string_features(df: DataFrame) -> list[str]:
    return string_columns(df, [P.CLIENT_ID, P.LABEL])


def encode_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    labelled = labelled_features(spark, source_dir)
    return prepare.category_vocabulary(labelled, _string_features(labelled))


def apply_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    labelled = labelled_features(spark, source_dir)
    vocab = prepare.category_vocabulary(labelled, _string_features(labelled))
    scoring = unlabelled_features(spark, source_dir)
    return prepare.encode_with_vocabulary(scoring, vocab, _string_features(scoring))


def model_dir(spark: SparkSession, source_dir: str) -> str:
    return f"{warehouse(spark, source_dir).root}/models/default_model"


def _latest_bundle(spark: SparkSession, root: str) -> str | None:
    done = [n for n in fs.list_names(spark, root) if bundle_complete(spark, f"{root}/{n}")]
    return f"{root}/{done[-1]}" if done else None


def train_model(spark: SparkSession, source_dir: str) -> ModelBundle:
    """Trains the default model on the labelled feature rows and stores it with its
    reports (classification report on the holdout and feature importances). A run that
    stopped part-way is continued."""
    root = model_dir(spark, source_dir)
    stopped = [n for n in fs.list_names(spark, root) if not bundle_complete(spark, f"{root}/{n}")]
    bundle_dir = f"{root}/{stopped[-1] if stopped else f'v{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:6]}'}"
    split = holdout_split(spark, source_dir)
    result = train_with_early_stopping(spark, split, bundle_dir)
    log.info("kept round %d of %d, holdout AUC %.5f", result.best_round, result.last_round, result.valid_auc)
    bundle = ModelBundle(spark, bundle_dir)
    holdout = _holdout_predictions(split, bundle)
    sinks.small_csv(
        metrics.classification_report(holdout, P.LABEL, "probability"), f"{bundle_dir}/reports/classification_report"
    )
    sinks.small_csv(bundle.feature_importance(), f"{bundle_dir}/reports/feature_importance")
    return bundle


def default_model(spark: SparkSession, source_dir: str) -> ModelBundle:
    """The stored default model of ``source_dir``, trained first when none is stored."""
    found = _latest_bundle(spark, model_dir(spark, source_dir))
    return ModelBundle(spark, found) if found else train_model(spark, source_dir)


def _holdout_predictions(split: DataFrame, bundle: ModelBundle) -> DataFrame:
    holdout = split.where(F.col("is_valid")).drop("is_valid")
    return bundle.predict(holdout, [P.CLIENT_ID, P.LABEL])


def train_default_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: fit rows, holdout rows, kept round (1-based) and holdout ROC AUC."""
    bundle = default_model(spark, source_dir)
    m = bundle.meta
    return spark.createDataFrame(
        [(m["fit_rows"], m["valid_rows"], m["kept_round"], m["valid_auc"])],
        "fit_rows bigint, valid_rows bigint, best_round int, valid_auc double",
    )


def early_stopping_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return default_model(spark, source_dir).curve()


def predict_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    return _holdout_predictions(holdout_split(spark, source_dir), default_model(spark, source_dir))


def risk_band_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default rate and captured defaults of the holdout in ten bands of predicted risk."""
    return metrics.risk_bands(predict_probability(spark, source_dir), P.LABEL, "probability")


def application_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population stability index of every feature, from training to test applications."""
    old, new = labelled_features(spark, source_dir), unlabelled_features(spark, source_dir)
    return stability_index(old, new, prepare.feature_columns(old))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return default_model(spark, source_dir).feature_importance()


def top_importance(spark: SparkSession, source_dir: str, k: int = 30) -> DataFrame:
    return top_k(feature_importance(spark, source_dir), "importance", "feature", k)


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled and unlabelled feature rows in the training layout (one array per row)."""
    bundle = default_model(spark, source_dir)
    return bundle.assemble(feature_table(spark, source_dir)).select(
        P.CLIENT_ID, P.LABEL, vector_to_array(FEATURES).alias("features")
    )


def model_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores the unlabelled rows with the model in memory and again in a new process that
    knows only the model's folder; both columns must agree on every row."""
    bundle, folder = default_model(spark, source_dir), run_dir(spark, "model-round-trip")
    rows = unlabelled_features(spark, source_dir).withColumn("_row", F.monotonically_increasing_id())
    rows.write.parquet(f"{folder}/rows")
    before = bundle.predict(spark.read.parquet(f"{folder}/rows"), [P.CLIENT_ID, "_row"], "before")
    score_in_new_process(spark, bundle.dir, f"{folder}/rows", f"{folder}/scores", ["_row"])
    after = spark.read.parquet(f"{folder}/scores").withColumnRenamed("probability", "after")
    return before.join(after, "_row").select(P.CLIENT_ID, "before", "after")


def score_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each feature pushed every scored application's log-odds of default up or down."""
    bundle = default_model(spark, source_dir)
    return bundle.explain(unlabelled_features(spark, source_dir), [P.CLIENT_ID])


def score_applications(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scores the unlabelled feature rows with the saved model, writes (id, probability)
    as CSV with a header and returns them; the probability is in ``TARGET``."""
    bundle = ModelBundle(spark, default_model(spark, source_dir).dir)
    scored = bundle.predict(unlabelled_features(spark, source_dir), [P.CLIENT_ID], P.LABEL)
    output_dir = output_dir or run_dir(spark, "score_applications")
    sinks.prediction_csv(scored, output_dir)
    return spark.read.schema("SK_ID_CURR bigint, TARGET double").csv(output_dir, header=True)


def _ext_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training applications with a usable external score (neither null nor NaN)."""
    t = raw_table(spark, source_dir, P.APPLICATION_TRAIN)
    return t.where(F.col("EXT_SOURCE_2").isNotNull() & ~F.isnan("EXT_SOURCE_2"))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC of the score -EXT_SOURCE_2 against the default label."""
    rows = _ext_source_rows(spark, source_dir).select(P.LABEL, (-F.col("EXT_SOURCE_2")).alias("score"))
    return metrics.roc_auc(rows, P.LABEL, "score")


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = _ext_source_rows(spark, source_dir).select(P.LABEL, (1 - F.col("EXT_SOURCE_2")).alias("score"))
    return metrics.classification_report(rows, P.LABEL, "score")


def confusion_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = _ext_source_rows(spark, source_dir).select(P.LABEL, (1 - F.col("EXT_SOURCE_2")).alias("score"))
    return metrics.confusion_counts(rows, P.LABEL, "score")
