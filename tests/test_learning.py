"""Tests for model performance on holdout data and for model invariants."""

import json
from collections import Counter
from dataclasses import asdict
from statistics import fmean

import numpy as np
import pytest

from tablewash import CleaningModel, CleaningSpec
from tablewash.jobs import models
from tablewash.jobs.inputs import SURVEY_SPEC
from tablewash.learning.classifier import FittedClassifier, ClassificationTask
from tablewash.learning.metrics import class_scores
from tablewash.learning.regression import linear_effects
from tablewash.learning.segments import find_segments
from tests import plain
from tests.helpers import assert_rows_equal, make_df, read_records

CLASSES = models.WEIGHT_CLASS_TASK.classes


def get_train_and_holdout_labels(data_dir: str) -> tuple[dict, dict]:
    """Return the cleaned forms' training and holdout labels by row ID; unlabelled forms map to None in the holdout."""
    forms = read_records(data_dir, "survey_raw")
    masked_labels = {form["row_id"]: plain.masked(form)["nobeyesdad"] for form in forms}
    labels = {
        form["row_id"]: masked_labels[form["row_id"]] for form in plain.clean(forms)
    }
    labels = {
        row_id: label if label in CLASSES else None for row_id, label in labels.items()
    }
    train_labels = {
        row_id: label for row_id, label in labels.items() if label and row_id % 5
    }
    return train_labels, {
        row_id: label for row_id, label in labels.items() if row_id not in train_labels
    }


def test_saved_model_beats_majority_class_baseline_on_holdout(
    spark, small_data, tmp_path
):
    train_labels, holdout_labels = get_train_and_holdout_labels(small_data)
    rows = models.train_class_model(spark, small_data, str(tmp_path)).collect()
    assert_rows_equal([row[:2] for row in rows], holdout_labels.items())
    assert {row.predicted for row in rows} <= set(train_labels.values())

    [(majority_class, _)] = Counter(train_labels.values()).most_common(1)
    labelled_rows = [row for row in rows if row.actual]
    baseline_errors = sum(row.actual != majority_class for row in labelled_rows)
    assert (
        sum(row.actual != row.predicted for row in labelled_rows)
        <= 0.6 * baseline_errors
    )


def test_evaluation_counts_every_labelled_holdout_form(spark, small_data, tmp_path):
    class_counts = Counter(
        filter(None, get_train_and_holdout_labels(small_data)[1].values())
    )
    rows = models.evaluate_class_model(spark, small_data, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(name, class_counts[name]) for name in CLASSES]
    )
    assert sum(row.n_predicted for row in rows) == class_counts.total()
    assert class_counts.total() - sum(row.n_correct for row in rows) <= 0.6 * (
        class_counts.total() - max(class_counts.values())
    )
    assert (
        sum(row.n for row in spark.read.parquet(str(tmp_path / "confusion")).collect())
        == class_counts.total()
    )


def test_class_scores(spark):
    confusion_df = make_df(
        spark, "actual string, predicted string, n long", [("a", "a", 3), ("b", "a", 1)]
    )
    expected = [
        ("a", 3, 4, 3, 0.75, 1.0, 6 / 7),
        ("b", 1, 0, 0, None, 0.0, 0.0),
        ("c", 0, 0, 0, None, None, None),
    ]
    assert_rows_equal(class_scores(confusion_df, "abc"), expected)


def test_tuning_selects_candidate_with_best_mean_accuracy(spark, small_data, tmp_path):
    train_labels, _ = get_train_and_holdout_labels(small_data)
    fold_sizes = Counter(row_id % 3 for row_id in train_labels)
    rows = models.tune_class_model(spark, small_data, str(tmp_path)).collect()
    assert_rows_equal(
        [(row.candidate, row.fold, row.n_train, row.n_valid) for row in rows],
        [
            (candidate, fold, len(train_labels) - n, n)
            for candidate in (1, 2, 3, 4)
            for fold, n in fold_sizes.items()
        ],
    )
    assert len({row.setting for row in rows}) == 4

    mean_accuracies = {
        candidate: fmean(row.accuracy for row in rows if row.candidate == candidate)
        for candidate in (1, 2, 3, 4)
    }
    best = max(mean_accuracies, key=mean_accuracies.get)
    assert {row.candidate for row in rows if row.is_best} == {best}
    assert 1 - mean_accuracies[best] <= 0.6 * (
        1 - max(Counter(train_labels.values()).values()) / len(train_labels)
    )
    assert json.loads((tmp_path / "best_setting.json").read_text()) == asdict(
        models.CANDIDATE_SETTINGS[best - 1]
    )


@pytest.mark.parametrize("labels", [[], ["b"], ["b", "b", "b"]])
def test_model_save_and_load_with_empty_or_tiny_training_set(spark, tmp_path, labels):
    cleaning_model = CleaningModel(
        CleaningSpec(measures=["x"], categories=["c", "y"]),
        {"x": None, "c": None, "y": "b"},
    )
    train_df = make_df(
        spark,
        "x double, c string, actual string",
        [(None, None, label) for label in labels],
    )
    FittedClassifier.fit(
        train_df, cleaning_model, ClassificationTask("y", ["a", "b"])
    ).save(spark, str(tmp_path))
    loaded_model = FittedClassifier.load(spark, str(tmp_path))
    assert loaded_model.cleaning == cleaning_model
    predictions_df = loaded_model.predict(
        make_df(spark, "x double, c string", [(1.0, "new")])
    )
    assert_rows_equal(predictions_df, [(1.0, "new", "b" if labels else None)])


def test_rare_category_in_high_cardinality_feature_can_determine_prediction(spark):
    cleaning_model = CleaningModel(
        CleaningSpec(categories=["c", "y"]), {"c": "v0", "y": "a"}
    )
    counts = {f"v{n}": max(40 - n, 20) for n in range(30)}
    labels = {value: "b" if value in ("v16", "v25") else "a" for value in counts}
    train_df = make_df(
        spark,
        "c string, actual string",
        [(value, labels[value]) for value in Counter(counts).elements()],
    )
    model = FittedClassifier.fit(
        train_df, cleaning_model, ClassificationTask("y", ["a", "b"])
    )
    assert_rows_equal(
        model.predict(make_df(spark, "c string", zip(counts))), labels.items()
    )


def test_weight_and_height_have_highest_feature_importance(spark, small_data):
    rows = sorted(
        models.explain_class_model(spark, small_data).collect(),
        key=lambda row: row.rank,
    )
    assert [row.rank for row in rows] == list(range(1, 17))
    assert [row.column_name for row in rows[:2]] == ["weight", "height"]
    assert {row.n for row in rows} == {
        sum(map(bool, get_train_and_holdout_labels(small_data)[1].values()))
    }
    assert rows[0].importance > 0.2 > abs(rows[-1].importance)


def test_weight_effects_match_numpy_least_squares(spark, small_data):
    raw_forms = read_records(small_data, "survey_raw")
    ids_with_weight = {
        form["row_id"] for form in raw_forms if plain.masked(form)["weight"] is not None
    }
    forms = [
        form for form in plain.clean(raw_forms) if form["row_id"] in ids_with_weight
    ]
    terms = {
        (name, None): plain.values(forms, name)
        for name in (*SURVEY_SPEC.measures, *SURVEY_SPEC.flags)
    }
    weights, terms["intercept", None] = terms.pop(("weight", None)), [1] * len(forms)
    for name in ("gender", "caec", "calc", "mtrans"):
        (baseline, _), *other_levels = Counter(
            sorted(plain.values(forms, name))
        ).most_common()
        frequent_levels = [value for value, n in other_levels if 100 * n >= len(forms)]
        terms |= {
            (name, value): [form[name] == value for form in forms]
            for value in frequent_levels
        }
        if len(other_levels) > len(frequent_levels):
            terms[name, None] = [
                form[name] not in (baseline, *frequent_levels) for form in forms
            ]
    design_matrix = np.array(list(terms.values()), float).T
    coefficients, [rss], *_ = np.linalg.lstsq(design_matrix, weights, rcond=None)
    std_errors = np.sqrt(
        rss
        / (len(forms) - len(terms))
        * np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
    )
    expected = [
        (*term, len(forms), *pair)
        for term, pair in zip(terms, zip(coefficients.tolist(), std_errors.tolist()))
    ]
    assert_rows_equal(models.weight_effects(spark, small_data), expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1.0, None, "a", y) for y in (1.0, 3.0)], [("intercept", None, 2, 2.0, 1.0)]),
        ([(x / 7, 3 * x / 7 + 1, "a", x % 3) for x in map(float, range(9))], []),
        ([(1.0, 0.0, "a", 1.0), (2.0, 0.0, "b", 3.0), (4.0, 0.0, "b", 2.0)], []),
    ],
    ids=["constant terms", "dependent terms", "too few rows"],
)
def test_degenerate_fits(spark, rows, expected):
    assert_rows_equal(
        linear_effects(
            make_df(spark, "a double, b double, c string, y double", rows),
            "y",
            "ab",
            "c",
        ),
        expected,
    )


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across random restarts of a reference k-means implementation."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(30):
        centroids = rng.choice(unique_points, k, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == segment].mean(axis=0)
                    for segment in np.unique(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_habit_segments_have_near_optimal_kmeans_cost(spark, odd_data):
    forms = plain.clean(read_records(odd_data, "survey_raw"))
    habits = np.array([[form[name] for name in models.HABIT_COLUMNS] for form in forms])
    points = (habits - habits.mean(axis=0)) / habits.std(axis=0, ddof=1)
    ids, segments, actual_distances = map(
        np.array, zip(*sorted(models.habit_segments(spark, odd_data).collect()))
    )

    assert ids.tolist() == [form["row_id"] for form in forms]
    assert list(dict.fromkeys(segments)) == [1, 2, 3, 4]
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        actual_distances, distances[np.arange(len(points)), segments - 1], atol=1e-9
    )
    assert (distances.argmin(axis=1) == segments - 1).mean() >= 0.98
    assert actual_distances.sum() <= 1.15 * best_kmeans_cost(points, 4)


@pytest.mark.parametrize(
    ("values", "segments"),
    [
        ([0.1], [1]),
        ([0.1] * 3, [1] * 3),
        ([0.3, 0.1, 0.3, 0.7, 0.3], [1, 2, 1, 3, 1]),
        ([0.1] * 200 + [1, 2, 3], [1] * 200 + [2, 3, 4]),
    ],
)
def test_up_to_k_distinct_points_get_separate_segments(spark, values, segments):
    rows = [(row_id, float(value), None, 0.1) for row_id, value in enumerate(values)]
    df = make_df(spark, "id long, x double, blank double, constant double", rows)
    assignments_df, summary_df = find_segments(df, ["x", "blank", "constant"], "id", 4)
    assert_rows_equal(
        assignments_df,
        [(row_id, segment, 0.0) for row_id, segment in enumerate(segments)],
    )
    assert_rows_equal(summary_df.select("segment", "n_rows"), Counter(segments).items())
