"""Persistable pipeline stages that go from raw visit rows to a gender-age label.

``DomainBagger`` turns one row per visit ``(uid[, gender_age], visit)`` into one bag
of clean domains per user (and label, when present). ``DomainClassifier`` learns the
label from the bags with any MLlib probabilistic classifier (by default the
multinomial logistic regression of :mod:`visitlens.operators.classifier`) and yields
a ``DomainClassifierModel``. A ``Pipeline`` of both is saved and loaded by path like
any MLlib pipeline; the label column is optional when scoring, and the same model
scores batches and streams.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import web_domain
from visitlens.operators import classifier as clf


class DomainBagger(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Visit rows -> one sorted bag of clean domains per key group.

    Keys missing from the input (such as the label when scoring) are skipped. Rows
    with a null uid and visits without a clean domain are dropped.
    """

    keyCols = Param(Params._dummy(), "keyCols", "grouping keys", TypeConverters.toListString)
    visitCol = Param(Params._dummy(), "visitCol", "visit struct column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "bag column", TypeConverters.toString)

    @keyword_only
    def __init__(self, keyCols=None, visitCol="visit", outputCol="domains"):
        super().__init__()
        self._setDefault(keyCols=["uid", clf.LABEL], visitCol="visit", outputCol="domains")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keys = [k for k in self.getOrDefault(self.keyCols) if k in dataset.columns]
        visit = F.col(self.getOrDefault(self.visitCol))
        out = self.getOrDefault(self.outputCol)
        domains = dataset.where(F.col("uid").isNotNull()).select(
            *keys, web_domain(visit["url"]).alias("_domain")
        ).where(F.col("_domain").isNotNull())
        if dataset.isStreaming:
            return domains.groupBy(*keys).agg(F.array_sort(F.collect_list("_domain")).alias(out))
        counted = domains.groupBy(*keys, "_domain").agg(F.count("*").alias("_n"))
        grouped = counted.groupBy(*keys).agg(
            F.array_sort(F.collect_list(F.struct("_domain", "_n"))).alias("_counts")
        )
        bag = F.flatten(F.transform("_counts", lambda x: F.array_repeat(x["_domain"], x["_n"].cast("int"))))
        return grouped.select(*keys, bag.alias(out))


class DomainClassifier(Estimator, MLReadable, MLWritable):
    """Learns the label of a bag of domains; the classifier is a parameter.

    It can be saved and loaded unfitted, alone or in a pipeline, with its classifier and columns.

    ``classifier`` is any MLlib classifier with features, label and prediction
    columns; by default a multinomial logistic regression (L2 0.001, 10 iterations).
    Bags without a label are ignored in training.
    """

    def __init__(self, classifier=None, bagsCol: str = "domains", labelCol: str = clf.LABEL):
        super().__init__()
        self.classifier = classifier
        self.bagsCol = bagsCol
        self.labelCol = labelCol

    def _fit(self, dataset: DataFrame) -> "DomainClassifierModel":
        fitted = clf.train(dataset, self.classifier, self.labelCol, self.bagsCol)
        return DomainClassifierModel(fitted)

    def write(self) -> MLWriter:
        return _EstimatorWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EstimatorReader()


class _EstimatorWriter(MLWriter):
    def __init__(self, instance: DomainClassifier):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        columns = {"bagsCol": self.instance.bagsCol, "labelCol": self.instance.labelCol}
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sc, extraMetadata=columns)
        classifier = self.instance.classifier or clf.default_classifier()
        classifier.write().overwrite().save(f"{path.rstrip('/')}/classifier")


class _EstimatorReader(MLReader):
    def load(self, path: str) -> DomainClassifier:
        metadata = DefaultParamsReader.loadMetadata(path, self.sc)
        classifier = DefaultParamsReader.loadParamsInstance(f"{path.rstrip('/')}/classifier", self.sc)
        estimator = DomainClassifier(classifier, metadata["bagsCol"], metadata["labelCol"])
        estimator._resetUid(metadata["uid"])
        return estimator


class DomainClassifierModel(Model, MLReadable, MLWritable):
    """A fitted ``DomainClassifier``: appends ``prediction`` (a label) to each bag."""

    def __init__(self, pipeline_model: PipelineModel | None = None):
        super().__init__()
        self.pipeline_model = pipeline_model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = self.pipeline_model.transform(dataset)
        return scored.select(*dataset.columns, F.col(clf.PREDICTED).alias("prediction"))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, instance: DomainClassifierModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sc)
        self.instance.pipeline_model.write().overwrite().save(f"{path.rstrip('/')}/pipeline")


class _ModelReader(MLReader):
    def load(self, path: str) -> DomainClassifierModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sc)
        model = DomainClassifierModel(PipelineModel.load(f"{path.rstrip('/')}/pipeline"))
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def visit_rows(logs: DataFrame, keys=("uid", clf.LABEL)) -> DataFrame:
    """One row per visit element of nested web logs: the present keys and ``visit``."""
    present = [k for k in keys if k in logs.columns]
    return logs.select(*present, F.explode("visits").alias("visit"))
