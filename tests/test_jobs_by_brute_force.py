"""Test statistical jobs with no SQL equivalent against Python reference implementations or error bounds."""

import json
import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tablewash import CleaningSpec
from tablewash.functions.tokens import READER_NA_TOKENS
from tablewash.jobs import duplicates, imputation, profiles, quality
from tablewash.jobs.inputs import (
    ANSWER_COLUMNS,
    FORM_COLUMNS,
    QUESTIONNAIRE_SPEC,
    VALID_RANGES,
    SURVEY_SPEC,
)
from tests import plain
from tests.helpers import assert_rows_equal, read_records


def read_masked_forms(data_dir: str) -> list[dict]:
    return [plain.masked(form) for form in read_records(data_dir, "survey_raw")]


def loaded_values(forms: list[dict], name: str) -> list[str]:
    return [text for text in plain.values(forms, name) if text not in READER_NA_TOKENS]


def measure_matrix(forms: list[dict]) -> np.ndarray:
    return np.array(
        [[form[name] for name in SURVEY_SPEC.measures] for form in forms], dtype=float
    )


def test_near_duplicate_clusters(spark, odd_data):
    edges = [
        (a["row_id"], b["row_id"])
        for a, b in combinations(read_masked_forms(odd_data), 2)
        if a["site_id"] == b["site_id"]
        and sum(a[name] != b[name] for name in ANSWER_COLUMNS) <= 1
    ]
    expected = [
        (row_id, min(group), len(group))
        for group in plain.connected_components(edges)
        for row_id in group
    ]
    assert 40 in {size for *_, size in expected}
    assert_rows_equal(duplicates.near_duplicate_clusters(spark, odd_data), expected)


def test_impute_nearest_donor(spark, odd_data):
    def scale_features(form: dict) -> list[float] | None:
        features = form["age"], form["height"], form["weight"]
        return (
            None
            if None in features
            else [features[0] / 115, features[1] / 0.9, features[2] / 170]
        )

    def find_nearest_donor(form: dict) -> tuple:
        if not scale_features(form):
            return form["row_id"], None, None, None
        distances = [
            math.dist(scale_features(form), scale_features(donor)) for donor in donors
        ]
        nearest = [
            donor
            for donor, distance in zip(donors, distances)
            if distance <= min(distances) + 1e-9
        ]
        return (
            form["row_id"],
            min(distances),
            *min((donor["row_id"], donor["nobeyesdad"]) for donor in nearest),
        )

    forms = read_masked_forms(odd_data)
    donors = [
        form
        for form in forms
        if scale_features(form) and form["nobeyesdad"] is not None
    ]
    expected = [
        find_nearest_donor(form) for form in forms if form["nobeyesdad"] is None
    ]
    assert_rows_equal(
        imputation.impute_nearest_donor(spark, odd_data), expected, tolerance=1e-12
    )


def test_impute_chained(spark, odd_data):
    forms = read_masked_forms(odd_data)
    observed = measure_matrix(forms)
    is_missing = np.isnan(observed)
    imputed = np.where(is_missing, np.nanmedian(observed, axis=0), observed)
    for _ in range(5):
        previous = imputed.copy()
        for j, name in enumerate(SURVEY_SPEC.measures):
            design = np.column_stack(
                [np.ones(len(imputed)), np.delete(previous, j, axis=1)]
            )
            weights = np.linalg.lstsq(
                design[~is_missing[:, j]], previous[~is_missing[:, j], j]
            )[0]
            imputed[is_missing[:, j], j] = np.clip(
                design[is_missing[:, j]] @ weights, *VALID_RANGES[name]
            )
    expected = [
        (forms[i]["row_id"], SURVEY_SPEC.measures[j], float(imputed[i, j]))
        for i, j in np.argwhere(is_missing)
    ]
    assert_rows_equal(imputation.impute_chained(spark, odd_data), expected)


def test_multivariate_outliers(spark, odd_data):
    forms = [
        form
        for form in read_masked_forms(odd_data)
        if all(form[name] is not None for name in SURVEY_SPEC.measures)
    ]
    centred = measure_matrix(forms) - measure_matrix(forms).mean(axis=0)
    distances = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(np.cov(centred.T)), centred
    ).tolist()
    expected = [
        (form["row_id"], distance)
        for form, distance in zip(forms, distances)
        if distance > 26.12
    ]
    assert expected
    assert_rows_equal(quality.multivariate_outliers(spark, odd_data), expected)


def test_learn_valid_ranges(spark, odd_data):
    def compute_sigma_clipped_stats(name: str) -> tuple:
        numbers = (plain.parse_number(form[name]) for form in forms)
        values = finite = [
            number for number in numbers if number is not None and math.isfinite(number)
        ]
        for n_trims in range(len(finite)):
            mean, std = statistics.fmean(values), statistics.stdev(values)
            inliers = [number for number in values if abs(number - mean) <= 4 * std]
            if inliers == values:
                return (
                    name,
                    n_trims,
                    len(values),
                    len(finite) - len(values),
                    min(values),
                    max(values),
                    mean,
                    std,
                )
            values = inliers

    forms = read_records(odd_data, "survey_raw")
    assert_rows_equal(
        quality.learn_valid_ranges(spark, odd_data),
        map(compute_sigma_clipped_stats, SURVEY_SPEC.measures),
    )


def test_suggest_category_fixes(spark, odd_data):
    expected = []
    for name in SURVEY_SPEC.categories:
        counts = Counter(plain.values(read_masked_forms(odd_data), name))
        frequent = {value for value, n in counts.items() if 100 * n >= counts.total()}
        for value in counts.keys() - frequent:
            distance, _, suggestion = min(
                (plain.edit_distance(value, word), -counts[word], word)
                for word in frequent
            )
            if distance <= 2:
                expected.append((name, value, counts[value], suggestion, distance))
    assert expected
    assert_rows_equal(quality.suggest_category_fixes(spark, odd_data), expected)


def test_approx_quantiles(spark, medium_data):
    by_site = defaultdict(list)
    for form in read_masked_forms(medium_data):
        by_site[form["site_id"]].append(form)
    groups = {
        (site, name): plain.values(forms, name)
        for site, forms in by_site.items()
        for name in SURVEY_SPEC.measures
    }
    rows = profiles.approx_quantiles(spark, medium_data).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items() if values],
    )
    for site, name, n, *estimates in rows:
        values = np.array(groups[site, name])
        assert (
            values.min() <= estimates[0]
            and estimates == sorted(estimates)
            and estimates[-1] <= values.max()
        )
        for q, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True):
            assert (values < estimate).sum() <= (q + 0.005) * n + 1
            assert (values <= estimate).sum() >= (q - 0.005) * n - 1


def test_impute_approx_medians(spark, medium_data, tmp_path):
    forms = read_masked_forms(medium_data)
    actual = imputation.impute_approx_medians(spark, medium_data, str(tmp_path))
    fill_values = json.loads((tmp_path / "fill_values.json").read_text())
    for name in SURVEY_SPEC.measures:
        values = np.array(plain.values(forms, name))
        assert (
            max((values < fill_values[name]).sum(), (values > fill_values[name]).sum())
            <= 0.501 * len(values) + 1
        )
    expected = [
        (
            form["row_id"],
            *plain.get_answers(plain.filled(form, fill_values))[:8],
            plain.get_answers(form)[:8].count(None),
        )
        for form in forms
    ]
    assert_rows_equal(actual, expected, tolerance=0)


def test_approx_distinct_counts(spark, medium_data):
    by_period = defaultdict(list)
    for form in read_records(medium_data, "survey_raw"):
        by_period[f"{form['received_at']:%Y-%m}"].append(form)
        by_period["all"].append(form)
    rows = profiles.approx_distinct_counts(spark, medium_data).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(period, name) for period in by_period for name in FORM_COLUMNS],
    )
    for period, name, n, n_distinct in rows:
        values = loaded_values(by_period[period], name)
        assert n == len(values)
        assert abs(n_distinct - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_frequent_values(spark, medium_data):
    forms = read_records(medium_data, "survey_raw")
    rows = profiles.frequent_values(spark, medium_data).collect()
    for name in FORM_COLUMNS:
        counts = Counter(loaded_values(forms, name))
        n = counts.total()
        reported = {row.value: row for row in rows if row.column_name == name}
        assert reported.keys() >= {
            value for value, count in counts.items() if count >= 0.01 * n
        }
        for value, row in reported.items():
            assert row.n_column == n
            assert counts[value] >= 0.005 * n
            assert abs(row.n_estimate - counts[value]) <= 0.005 * n


def test_suggested_specs_match_handwritten_specs(spark, medium_data, tmp_path):
    rows = profiles.suggest_cleaning_spec(spark, medium_data, str(tmp_path)).collect()
    assert Counter(row.table_name for row in rows) == {
        "survey_raw": 18,
        "survey_wide": 120,
    }

    survey_spec = CleaningSpec(**json.loads((tmp_path / "survey_raw.json").read_text()))
    assert (survey_spec.roles, survey_spec.drop) == (
        SURVEY_SPEC.roles,
        SURVEY_SPEC.drop,
    )
    assert {*SURVEY_SPEC.sentinels, "unknown"} <= set(survey_spec.sentinels)
    assert not {"no", "yes", "sometimes", "car"} & set(survey_spec.sentinels)
    assert {
        "yes": 1,
        "no": 0,
        "y": 1,
        "n": 0,
        "true": 1,
        "1": 1,
        "0": 0,
    }.items() <= survey_spec.flag_values.items()
    forms = read_masked_forms(medium_data)
    for name, (low, high) in VALID_RANGES.items():
        suggested_low, suggested_high = survey_spec.ranges[name]
        values = np.array(plain.values(forms, name))
        assert ((values >= suggested_low) & (values <= suggested_high)).mean() > 0.995
        assert max(
            0, low - (high - low)
        ) <= suggested_low and suggested_high <= high + 2 * (high - low)

    wide_spec = CleaningSpec(**json.loads((tmp_path / "survey_wide.json").read_text()))
    assert wide_spec.drop == ("amount_60", "eats_30", "style_30")
    assert wide_spec.roles == {
        name: role
        for name, role in QUESTIONNAIRE_SPEC.roles.items()
        if name not in wide_spec.drop
    }
