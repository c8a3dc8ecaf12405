"""Classifier jobs: training on ``labelled_weblogs``, scoring ``weblogs`` and
``dated_weblogs``, and the dashboard feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import classifier as ops
from visitlens.operators.stages import DomainBagger, DomainClassifier, visit_rows
from visitlens.operators.weblogs import domain_bags
from visitlens.session import fresh_path
from visitlens.sources import read_table
from visitlens.sources.stores import elasticsearch_options, write_elasticsearch


def training_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.training_bags(read_table(spark, data_dir, "labelled_weblogs"))


def fit_and_save(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """Train on all labelled bags, save to ``model_path`` (replacing) and reload."""
    path = model_path or fresh_path(spark, "gender_age_model")
    ops.save_model(ops.train(training_bags(spark, data_dir)), path)
    return ops.load_model(path)


def train_gender_age_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train, save and reload the model; each training bag with its prediction."""
    model = fit_and_save(spark, data_dir, model_path)
    bags = training_bags(spark, data_dir)
    return model.transform(bags).select("uid", ops.LABEL, F.col(ops.PREDICTED).alias("prediction"))


def classifier_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training domain with its total and per-bag counts."""
    return ops.vocabulary_counts(training_bags(spark, data_dir))


def label_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels by number of training bags, with the classifier's label index."""
    return ops.label_frequencies(training_bags(spark, data_dir))


def classifier_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: held-out bags and how many are predicted correctly."""
    return ops.holdout_accuracy(training_bags(spark, data_dir))


def _model(spark: SparkSession, data_dir: str, model_path: str | None) -> PipelineModel:
    return ops.load_model(model_path) if model_path else fit_and_save(spark, data_dir)


def choose_audience_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None, candidates: Mapping[str, Estimator] | None = None
) -> DataFrame:
    """Compare classifiers on users they haven't seen and save the best one.

    ``<output>/unfitted`` holds a pipeline from raw visit rows to a label, to be loaded and fitted again
    later; ``<output>/model`` the classifier fitted on all bags, as the scoring jobs load it.
    """
    out = output or fresh_path(spark, "chosen_classifier")
    candidates = candidates or ops.candidate_classifiers()
    bags = training_bags(spark, data_dir)
    compared = ops.compare_classifiers(bags, candidates)
    best = candidates[compared.where("chosen").first()["candidate"]]
    staged_pipeline(best).write().overwrite().save(f"{out}/unfitted")
    ops.save_model(ops.train(bags, best), f"{out}/model")
    return compared


def complete_client_profiles(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Clients' missing gender or age band, filled with what the saved model predicts from their visits."""
    clients = read_table(spark, data_dir, "client_profiles")
    return ops.complete_profiles(clients, read_table(spark, data_dir, "weblogs"), _model(spark, data_dir, model_path))


def dashboard_daily_predictions(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    es_nodes: str | None = None,
    es_index: str | None = None,
    es_user: str | None = None,
    es_password: str | None = None,
) -> DataFrame:
    """Predict each user's label per day of dated web logs; send them to a search index.

    The model is loaded from ``model_path`` or, without one, trained and saved first.
    Documents ``{uid, gender_age, date}`` are written when an index is given.
    """
    model = _model(spark, data_dir, model_path)
    bags = domain_bags(read_table(spark, data_dir, "dated_weblogs"), ["uid", "date"])
    predictions = ops.predict(model, bags, ["uid", "date"]).select("uid", ops.LABEL, "date")
    if es_nodes and es_index:
        write_elasticsearch(
            predictions, es_index, elasticsearch_options(es_nodes, es_user, es_password)
        )
    return predictions


def dashboard_label_daily_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Distinct users per predicted label and day."""
    predictions = dashboard_daily_predictions(spark, data_dir, model_path)
    return predictions.groupBy("date", ops.LABEL).agg(F.count_distinct("uid").alias("users"))


def staged_pipeline(classifier=None) -> Pipeline:
    """Visit rows -> bags -> label, as one persistable pipeline."""
    return Pipeline(stages=[DomainBagger(), DomainClassifier(classifier)])


def fit_staged_and_save(
    spark: SparkSession, data_dir: str, model_path: str | None = None, classifier=None
) -> PipelineModel:
    path = model_path or fresh_path(spark, "staged_model")
    rows = visit_rows(read_table(spark, data_dir, "labelled_weblogs"))
    staged_pipeline(classifier).fit(rows).write().overwrite().save(path)
    return PipelineModel.load(path)


def train_custom_stage_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None, classifier=None
) -> DataFrame:
    """Train the staged model on raw visit rows, save and reload it; predict each bag.

    Bags whose label is null are not trained on but are scored like the others.
    """
    model = fit_staged_and_save(spark, data_dir, model_path, classifier)
    rows = visit_rows(read_table(spark, data_dir, "labelled_weblogs"))
    return model.transform(rows).select("uid", ops.LABEL, "prediction")


def score_with_custom_stages(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score the unlabelled ``weblogs`` with the saved staged model, one row per uid."""
    model = (
        PipelineModel.load(model_path) if model_path else fit_staged_and_save(spark, data_dir)
    )
    rows = visit_rows(read_table(spark, data_dir, "weblogs"), keys=("uid",))
    return model.transform(rows).select("uid", F.col("prediction").alias(ops.LABEL))


# --- DuckDB statements of the same results -------------------------------------------

_TRAINING_BAGS_SQL = r"""
WITH el AS (
  SELECT uid, gender_age,
    regexp_replace(regexp_extract(lower(v.url), '^https?://(?:[^/?#]*@)?([^/?#:@]*)', 1), '^www\.', '') AS d
  FROM (SELECT uid, gender_age, unnest(visits) AS v FROM labelled_weblogs WHERE gender_age IS NOT NULL)),
terms AS (SELECT uid, gender_age, d AS domain FROM el WHERE regexp_matches(d, '^[a-z0-9.-]+$')),
bags AS (SELECT DISTINCT uid, gender_age FROM terms)
"""

CLASSIFIER_VOCABULARY_SQL = _TRAINING_BAGS_SQL + """
SELECT domain, CAST(count(*) AS BIGINT) AS term_count,
  CAST(count(DISTINCT (uid, gender_age)) AS BIGINT) AS bag_count
FROM terms GROUP BY domain
"""

LABEL_FREQUENCIES_SQL = _TRAINING_BAGS_SQL + """
SELECT gender_age, bags, CAST(row_number() OVER (ORDER BY bags DESC, gender_age) - 1 AS INTEGER) AS label_index
FROM (SELECT gender_age, CAST(count(*) AS BIGINT) AS bags FROM bags GROUP BY gender_age)
"""
