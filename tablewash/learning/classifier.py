"""Decision tree classifier that predicts a categorical column of a cleaned table from its other columns.

A decision tree needs no feature scaling, is robust to the spikes that median imputation adds to feature
distributions, and takes one pass over the data per tree level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.frames import col, cols, create_local_df, unpivot_as_string
from tablewash.operators.lookup import lookup_join, materialize_lookup_table
from tablewash.parallel import run_concurrently
from tablewash.plans.cleaning import Cleaning, CleaningModel
from tablewash.sources.commits import CommitLog
from tablewash.sources.scratch import materialize
from tablewash.sources.tables import read_parquet, write_table

# Maximum bins per feature, which limits the number of candidate split thresholds.
MAX_BINS = 128
SEED = 7

_CODES_SCHEMA = "_value long, _code double"


@dataclass(frozen=True)
class ClassificationTask:
    """Task definition: the ``label`` column, its valid ``classes`` and ``derived`` features as SQL expressions."""

    label: str
    classes: Sequence[str]
    derived: Sequence[str] = ()


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters that limit the size of a decision tree."""

    max_depth: int = 6
    min_leaf_rows: int = 1

    def __str__(self) -> str:
        return f"decision tree, depth {self.max_depth}, {self.min_leaf_rows} or more rows per leaf"


def build_labelled_examples(pipeline: Cleaning, task: ClassificationTask) -> DataFrame:
    """Return the cleaned rows with the label as ``actual``, set to null if it was imputed or is not a valid class."""
    label = col(task.label)
    row_id = col(pipeline.order_by)
    imputed_ids = pipeline.masked.filter(label.isNull()).select(
        row_id, F.lit(True).alias("_is_imputed")
    )
    df = pipeline.clean().join(imputed_ids, pipeline.order_by, "left")
    actual = F.when(F.col("_is_imputed").isNull() & label.isin(*task.classes), label)
    return materialize(
        df.withColumn("actual", actual).drop("_is_imputed", task.label), "examples"
    )


@dataclass(frozen=True)
class FittedClassifier:
    """A fitted classifier and the cleaning model for its input. ``tree`` is None if the training set was empty.

    ``codes`` is a materialized lookup table of size ``code_bytes`` that frequency-encodes the categorical
    values in the training set. Each code is the value's count plus a hash-based fraction that breaks ties
    between equally frequent values. Values not seen in training are encoded as 0.
    """

    cleaning: CleaningModel
    task: ClassificationTask
    codes: DataFrame
    code_bytes: int
    tree: DecisionTreeClassificationModel | None = None

    @property
    def predictors(self) -> list[str]:
        """The names of the model's input feature columns."""
        return [name for name in self.cleaning.spec.columns if name != self.task.label]

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        cleaning_model: CleaningModel,
        task: ClassificationTask,
        params: TreeParams = TreeParams(),
    ) -> FittedClassifier:
        """Fit the classifier on cleaned rows, which must have a non-null ``actual`` label."""
        encoder = cls._untrained(training, cleaning_model, task)
        tree = (
            None
            if training.isEmpty()
            else _fit_tree(encoder._encode(training), task, params)
        )
        return replace(encoder, tree=tree)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to cleaned rows. For raw rows, apply ``self.cleaning`` first."""
        if self.tree is None:
            return df.withColumn("predicted", F.lit(None).cast("string"))
        predictions = self.tree.transform(self._with_features(df))
        predicted_class = F.lit(list(self.task.classes))[
            F.col("_prediction").cast("int")
        ]
        return predictions.select(*cols(df.columns), predicted_class.alias("predicted"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the tree, encoding and fill values as a new version, visible to ``load`` only once fully written."""
        log = CommitLog(spark, folder)
        version = max(log.numbers(), default=0) + 1
        location = log.new_location(version)
        self.cleaning.save(spark, log.resolve(f"{location}/cleaning.json"))
        if self.tree is not None:
            self.tree.save(log.resolve(f"{location}/tree"))
        write_table(self.codes, log.resolve(f"{location}/codes"))
        metadata = {"task": asdict(self.task), "code_bytes": self.code_bytes}
        log.publish(
            version,
            metadata | {"location": location, "has_tree": self.tree is not None},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FittedClassifier:
        """Load the latest model version committed by ``save``."""
        log = CommitLog(spark, folder)
        commit = log.latest()
        path = log.resolve(commit["location"])
        tree = (
            DecisionTreeClassificationModel.load(f"{path}/tree")
            if commit["has_tree"]
            else None
        )
        cleaning_model = CleaningModel.load(spark, f"{path}/cleaning.json")
        codes = read_parquet(spark, _CODES_SCHEMA, f"{path}/codes")
        return cls(
            cleaning_model,
            ClassificationTask(**commit["task"]),
            codes,
            commit["code_bytes"],
            tree,
        )

    @classmethod
    def _untrained(
        cls,
        training: DataFrame,
        cleaning_model: CleaningModel,
        task: ClassificationTask,
    ) -> FittedClassifier:
        categorical_columns = [
            name for name in cleaning_model.spec.categories if name != task.label
        ]
        counts = (
            unpivot_as_string(training, categorical_columns)
            .groupBy(F.xxhash64("column_name", "value").alias("_value"))
            .count()
        )
        codes = counts.selectExpr(
            "_value", "count + pmod(_value, 1000003) / 1000003D AS _code"
        )
        return cls(
            cleaning_model, task, *materialize_lookup_table(codes, "category-codes")
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        features = {name: col(name) for name in self.predictors}
        for name in filter(features.__contains__, self.cleaning.spec.categories):
            with_join_key = df.withColumn("_value", F.xxhash64(F.lit(name), col(name)))
            df = lookup_join(
                with_join_key, self.codes, ["_value"], table_bytes=self.code_bytes
            )
            df, features[name] = df.withColumnRenamed("_code", f"_code_{name}"), col(
                f"_code_{name}"
            )
        numeric_features = (
            F.zeroifnull(feature.cast("double"))
            for feature in (*features.values(), *map(F.expr, self.task.derived))
        )
        return df.withColumn("_features", array_to_vector(F.array(*numeric_features)))

    def _encode(self, examples: DataFrame, *passthrough_columns: Column) -> DataFrame:
        label_index = (
            F.array_position(F.lit(list(self.task.classes)), F.col("actual")) - 1.0
        )
        return self._with_features(examples).select(
            "_features", label_index.alias("_label"), *passthrough_columns
        )


def _fit_tree(
    encoded: DataFrame, task: ClassificationTask, params: TreeParams
) -> DecisionTreeClassificationModel:
    estimator = DecisionTreeClassifier(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        probabilityCol="",
        rawPredictionCol="",
        impurity="entropy",
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_leaf_rows,
        maxBins=MAX_BINS,
        seed=SEED,
    )
    # Setting the number of classes in the label metadata saves MLlib a pass over the data.
    return estimator.fit(
        encoded.withMetadata(
            "_label", {"ml_attr": {"type": "nominal", "num_vals": len(task.classes)}}
        )
    )


def cross_validate(
    training: DataFrame,
    cleaning_model: CleaningModel,
    task: ClassificationTask,
    param_grid: Sequence[TreeParams],
    id_column: str,
    n_folds: int,
) -> tuple[DataFrame, TreeParams]:
    """Run k-fold cross-validation and return the per-fold scores and the parameters with the best mean accuracy.

    Folds are assigned by row ID modulo ``n_folds``, so they do not depend on partitioning. Rows are
    encoded once, and the trees are trained concurrently.
    """
    fold_column = F.pmod(col(id_column), F.lit(n_folds)).alias("fold")
    encoded = materialize(
        FittedClassifier._untrained(training, cleaning_model, task)._encode(
            training, fold_column
        ),
        "folds",
    )
    n_valid = dict.fromkeys(range(n_folds), 0) | dict(
        encoded.groupBy("fold").count().collect()
    )
    n_train = {fold: sum(n_valid.values()) - n for fold, n in n_valid.items()}

    def compute_accuracy(candidate: int, fold: int) -> float | None:
        if not n_train[fold] or not n_valid[fold]:
            return None
        tree = _fit_tree(
            encoded.filter(F.col("fold") != fold), task, param_grid[candidate]
        )
        predictions = tree.transform(encoded.filter(F.col("fold") == fold))
        return (
            predictions.filter(F.col("_prediction") == F.col("_label")).count()
            / n_valid[fold]
        )

    trials = list(product(range(len(param_grid)), range(n_folds)))
    scores = dict(
        zip(
            trials,
            run_concurrently(
                training.sparkSession,
                *(partial(compute_accuracy, *trial) for trial in trials),
            ),
        )
    )
    best_candidate = max(
        range(len(param_grid)),
        key=lambda candidate: fmean(scores[candidate, fold] or 0 for fold in n_valid),
    )
    rows = [
        (
            candidate + 1,
            fold,
            str(param_grid[candidate]),
            n_train[fold],
            n_valid[fold],
            score,
            candidate == best_candidate,
        )
        for (candidate, fold), score in scores.items()
    ]
    schema = "candidate long, fold long, setting string, n_train long, n_valid long, accuracy double, is_best boolean"
    return (
        create_local_df(training.sparkSession, rows, schema),
        param_grid[best_candidate],
    )
