"""The gender and age-band classifier: training bags, the MLlib pipeline and scoring.

A user's bag is every clean domain of their visits, repeats kept. The pipeline
counts domain terms (``CountVectorizer``; domains not seen in training are ignored),
indexes labels by bag count (most frequent first, ties alphabetical), fits a
multinomial logistic regression and decodes the predicted index back to a label.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions import age_band
from visitlens.operators.common import broadcast_if_small
from visitlens.operators.weblogs import domain_bags

LABEL = "gender_age"
BAGS = "domains"
PREDICTED = "predicted_label"

# Training budget of the logistic regression.
MAX_ITER = 10
REG_PARAM = 0.001


def training_bags(labelled_logs: DataFrame) -> DataFrame:
    """Bags of labelled users: one per (uid, label) with at least one domain."""
    return domain_bags(labelled_logs.where(F.col(LABEL).isNotNull()), ["uid", LABEL])


def default_classifier() -> LogisticRegression:
    """Multinomial logistic regression with L2 weight 0.001 and 10 iterations."""
    return LogisticRegression(maxIter=MAX_ITER, regParam=REG_PARAM, family="multinomial")


def candidate_classifiers() -> dict[str, Estimator]:
    """Classifiers to choose from, by name: logistic regressions of three L2 weights and naive Bayes."""
    weights = [0.001, 0.01, 0.1]
    logistic = {f"logistic_{w}": LogisticRegression(maxIter=MAX_ITER, regParam=w, family="multinomial") for w in weights}
    return logistic | {"naive_bayes": NaiveBayes(modelType="multinomial")}


def fit_label_indexer(bags: DataFrame, label_col: str = LABEL) -> StringIndexerModel:
    """Label index by number of bags, most frequent first, ties alphabetical."""
    return StringIndexer(
        inputCol=label_col, outputCol="label", stringOrderType="frequencyDesc"
    ).fit(bags)


def build_pipeline(labels: Sequence[str], classifier=None, bags_col: str = BAGS) -> Pipeline:
    """Term counts -> classifier -> label decoding, for bags with an indexed ``label``."""
    clf = (classifier or default_classifier()).copy()
    clf.setFeaturesCol("features").setLabelCol("label").setPredictionCol("prediction")
    return Pipeline(
        stages=[
            # Every training domain counts; the default would drop the rarest beyond 262,144.
            CountVectorizer(inputCol=bags_col, outputCol="features", vocabSize=2**31 - 1),
            clf,
            IndexToString(inputCol="prediction", outputCol=PREDICTED, labels=list(labels)),
        ]
    )


def train(bags: DataFrame, classifier=None, label_col: str = LABEL, bags_col: str = BAGS) -> PipelineModel:
    """Fit the classifier on all bags with a label.

    The label index is applied only to the training rows, so the fitted model needs
    no label column when it scores. The bags are kept for the few passes of one fit
    (label index, vocabulary, optimiser iterations) and released afterwards.
    """
    labelled = bags.where(F.col(label_col).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        indexer = fit_label_indexer(labelled, label_col)
        return build_pipeline(indexer.labels, classifier, bags_col).fit(indexer.transform(labelled))
    finally:
        labelled.unpersist()


def predict(model: PipelineModel, bags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of each bag with the predicted label as ``gender_age``.

    Works with or without a label column in ``bags``.
    """
    scored = model.transform(bags.drop(LABEL) if LABEL not in keys else bags)
    return scored.select(*keys, F.col(PREDICTED).alias(LABEL))


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, replacing an earlier one at the path."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def vocabulary_counts(bags: DataFrame) -> DataFrame:
    """Per domain of the training bags: occurrences and bags containing it."""
    per_bag = bags.select("uid", LABEL, F.explode(BAGS).alias("domain")).groupBy(
        "uid", LABEL, "domain"
    ).agg(F.count("*").alias("_n"))
    return per_bag.groupBy("domain").agg(
        F.sum("_n").cast("bigint").alias("term_count"), F.count("*").alias("bag_count")
    )


def label_frequencies(bags: DataFrame) -> DataFrame:
    """Labels by number of bags, most frequent first (ties alphabetical), with their index.

    The ranking runs over one row per label.
    """
    counts = bags.groupBy(LABEL).agg(F.count("*").alias("bags"))
    order = Window.orderBy(F.col("bags").desc(), F.col(LABEL).asc())
    return counts.select(LABEL, "bags", (F.row_number().over(order) - 1).cast("int").alias("label_index"))


def holdout_split(bags: DataFrame, test_digits: str = "012") -> tuple[DataFrame, DataFrame]:
    """Split bags by the last hex digit of the uid: ``test_digits`` are held out."""
    last = F.lower(F.substring(F.col("uid"), -1, 1))
    is_test = last.isin(list(test_digits))
    return bags.where(~is_test), bags.where(is_test)


def holdout_accuracy(bags: DataFrame, classifier=None, test_digits: str = "012") -> DataFrame:
    """Per true label of the held-out bags: their number and correct predictions."""
    train_bags, test_bags = holdout_split(bags, test_digits)
    model = train(train_bags, classifier)
    scored = model.transform(test_bags).select(LABEL, PREDICTED)
    return scored.groupBy(LABEL).agg(
        F.count("*").alias("test_bags"),
        F.count_if(F.col(PREDICTED) == F.col(LABEL)).alias("correct"),
    )


def compare_classifiers(bags: DataFrame, candidates: Mapping[str, Estimator], groups: int = 3) -> DataFrame:
    """Per candidate: the bags, those predicted correctly, and whether it is the best (``chosen``).

    Users are split into ``groups``, so all bags of a user lie in one; every candidate predicts a
    group from what it learned on the others. Ties go to the earlier candidate. Vocabulary and
    label order are learned once for each group and shared by the candidates.
    """
    stored = bags.select("uid", LABEL, BAGS).where(F.col(LABEL).isNotNull()).withColumn("_group", F.pmod(F.xxhash64("uid"), F.lit(groups)))
    stored = stored.checkpoint(eager=True)
    correct = dict.fromkeys(candidates, 0)
    for group in range(groups):
        learned, unseen = stored.where(F.col("_group") != group), stored.where(F.col("_group") == group)
        if learned.isEmpty():
            continue
        indexer = fit_label_indexer(learned)
        counter = CountVectorizer(inputCol=BAGS, outputCol="features", vocabSize=2**31 - 1).fit(learned)
        features = indexer.transform(counter.transform(learned)).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        predicted = counter.transform(unseen)
        for place, classifier in enumerate(candidates.values()):
            columns = {"featuresCol": "features", "labelCol": "label", "predictionCol": f"_guess{place}", "rawPredictionCol": "", "probabilityCol": ""}
            own = classifier.copy({classifier.getParam(k): v for k, v in columns.items()})
            predicted = own.fit(features).transform(predicted)
        labels = F.array(*[F.lit(x) for x in indexer.labels])
        hits = [F.count_if(F.get(labels, F.col(f"_guess{place}").cast("int")) == F.col(LABEL)) for place in range(len(candidates))]
        for name, n in zip(candidates, predicted.agg(*hits).first()):
            correct[name] += n
        features.unpersist()
    best = max(correct, key=correct.get)
    rows = [(name, stored.count(), n, name == best) for name, n in correct.items()]
    return bags.sparkSession.createDataFrame(rows, "candidate string, bags long, correct long, chosen boolean")


def complete_profiles(clients: DataFrame, logs: DataFrame, model: PipelineModel) -> DataFrame:
    """Clients with gender and age band; what is missing is predicted from the domains they visit.

    ``predicted`` marks clients that lack a value and have visited a domain. Known values stay.
    """
    lacking = F.col("gender").isNull() | F.col("age").isNull()
    asked = broadcast_if_small(clients.where(lacking).select("uid"))
    labels = score(model, logs.join(asked, "uid", "left_semi")).withColumnRenamed(LABEL, "_label")
    guess = F.split("_label", ":", 2)
    predicted = F.col("_label").isNotNull()
    return clients.join(labels, "uid", "left").select(
        "uid",
        F.coalesce("gender", guess[0]).alias("gender"),
        F.when(F.col("age").isNull() & predicted, guess[1]).otherwise(age_band("age")).alias("age_cat"),
        predicted.alias("predicted"),
    )


def score(model: PipelineModel, logs: DataFrame, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """Predict a label for every group of ``keys`` of nested web logs (batch)."""
    return predict(model, domain_bags(logs, list(keys)), list(keys))
