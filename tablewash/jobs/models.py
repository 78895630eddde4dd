"""ML jobs on the cleaned survey: weight regression, weight class prediction and clustering by habits."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.jobs.inputs import (
    ROW_ID,
    SURVEY_SPEC,
    WEIGHT_CLASS,
    output_folder,
    materialize_clean_forms,
    build_survey_cleaning,
)
from tablewash.learning.classifier import (
    FittedClassifier,
    ClassificationTask,
    TreeParams,
    cross_validate,
    build_labelled_examples,
)
from tablewash.learning.importance import permutation_importance
from tablewash.learning.metrics import class_scores, confusion_counts
from tablewash.learning.regression import linear_effects
from tablewash.learning.segments import find_segments
from tablewash.sources.filesystem import write_json
from tablewash.sources.scratch import frees_scratch
from tablewash.sources.tables import write_table

# A decision tree splits on one feature at a time, so add BMI as a derived feature.
WEIGHT_CLASS_TASK = ClassificationTask(
    label=WEIGHT_CLASS,
    classes=[f"class_{letter}" for letter in "abcdefg"],
    derived=["weight / (height * height)"],
)
CANDIDATE_SETTINGS = (
    TreeParams(3),
    TreeParams(4),
    TreeParams(6),
    TreeParams(8, min_leaf_rows=20),
)
HOLDOUT_MODULUS = 5
NUM_FOLDS = 3

HABIT_COLUMNS = ("fcvc", "ncp", "ch2o", "faf", "tue")
NUM_SEGMENTS = 4


def _is_training() -> Column:
    return F.col("actual").isNotNull() & (F.col(ROW_ID) % HOLDOUT_MODULUS != 0)


def _train(spark: SparkSession, data_dir: str) -> tuple[FittedClassifier, DataFrame]:
    """Fit the classifier and return it with the holdout and unlabelled rows excluded from training."""
    pipeline = build_survey_cleaning(spark, data_dir)
    examples = build_labelled_examples(pipeline, WEIGHT_CLASS_TASK)
    model = FittedClassifier.fit(
        examples.filter(_is_training()), pipeline.model, WEIGHT_CLASS_TASK
    )
    return model, examples.filter(~_is_training())


@frees_scratch
def train_class_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the weight classifier, save it to ``model``, then reload it to score holdout and unlabelled rows."""
    model_path = f"{output_folder(spark, output_dir, 'train_class_model')}/model"
    model, unseen = _train(spark, data_dir)
    model.save(spark, model_path)
    return (
        FittedClassifier.load(spark, model_path)
        .predict(unseen)
        .select(ROW_ID, "actual", "predicted")
    )


@frees_scratch
def evaluate_class_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the weight classifier's per-class holdout metrics and write its confusion matrix to ``confusion``."""
    model, unseen = _train(spark, data_dir)
    confusion = confusion_counts(
        model.predict(unseen.filter(F.col("actual").isNotNull()))
    )
    saved_confusion = write_table(
        confusion,
        f"{output_folder(spark, output_dir, 'evaluate_class_model')}/confusion",
    )
    return class_scores(saved_confusion, WEIGHT_CLASS_TASK.classes)


@frees_scratch
def explain_class_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the ``model``, then rank its features by permutation importance on the holdout set."""
    model_path = f"{output_folder(spark, output_dir, 'explain_class_model')}/model"
    model, unseen = _train(spark, data_dir)
    model.save(spark, model_path)
    return permutation_importance(
        FittedClassifier.load(spark, model_path),
        unseen.filter(F.col("actual").isNotNull()),
        ROW_ID,
    )


@frees_scratch
def weight_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress body weight on all other answers except weight class, excluding rows with an imputed weight."""
    pipeline = build_survey_cleaning(spark, data_dir)
    observed_rows = pipeline.clean().join(
        pipeline.masked.filter("weight IS NULL").select(ROW_ID), ROW_ID, "left_anti"
    )
    feature_spec = SURVEY_SPEC.only(set(SURVEY_SPEC.columns) - {"weight", WEIGHT_CLASS})
    return linear_effects(
        observed_rows,
        "weight",
        [*feature_spec.measures, *feature_spec.flags],
        feature_spec.categories,
    )


@frees_scratch
def tune_class_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare settings of the weight class model by cross-validation, and write ``best_setting.json``."""
    pipeline = build_survey_cleaning(spark, data_dir)
    training = build_labelled_examples(pipeline, WEIGHT_CLASS_TASK).filter(
        _is_training()
    )
    scores, best_params = cross_validate(
        training,
        pipeline.model,
        WEIGHT_CLASS_TASK,
        CANDIDATE_SETTINGS,
        ROW_ID,
        NUM_FOLDS,
    )
    write_json(
        spark,
        f"{output_folder(spark, output_dir, 'tune_class_model')}/best_setting.json",
        asdict(best_params),
    )
    return scores


@frees_scratch
def habit_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster respondents by eating and activity habits and write each cluster's size and means to ``segments``."""
    assignments, summary = find_segments(
        materialize_clean_forms(spark, data_dir, ROW_ID, *HABIT_COLUMNS),
        HABIT_COLUMNS,
        ROW_ID,
        NUM_SEGMENTS,
    )
    write_table(
        summary, f"{output_folder(spark, output_dir, 'habit_segments')}/segments"
    )
    return assignments
