"""Check that samples, sketches and confidence intervals stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from tastemill.operators import bootstrap
from tastemill.operators.bootstrap import bootstrap_means
from tastemill.operators.sampling import (
    fingerprint,
    sample_exactly,
    sample_pairs,
    split_pairs,
)
from tastemill.plans import list_quality, model_quality, preparation, profiling
from tastemill.runtime import create_local_dataframe
from tests import brute_force, datasets
from tests.support import assert_same_rows, create_plays_df, collect_rows


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_row_sample_is_deterministic_ten_percent(spark, data_dir):
    source_rows = Counter(datasets.read(data_dir, "plays_train"))

    sampled_rows = Counter(collect_rows(preparation.sample_train_rows(spark, data_dir)))

    assert sampled_rows <= source_rows
    assert (
        abs(sampled_rows.total() - source_rows.total() / 10)
        <= 1.8 * math.sqrt(source_rows.total()) + 1
    )
    assert sampled_rows == Counter(
        collect_rows(preparation.sample_train_rows(spark, data_dir))
    )


def test_pair_sample_ignores_partitioning_and_grows_with_fraction(spark, odd_dir):
    plays_df = create_plays_df(spark, brute_force.plays(odd_dir, "train"))

    sample = Counter(collect_rows(sample_pairs(plays_df, 0.2)))

    assert sample == Counter(collect_rows(sample_pairs(plays_df.repartition(5), 0.2)))
    assert (
        Counter()
        < sample
        < Counter(collect_rows(sample_pairs(plays_df, 0.6)))
        < Counter(collect_rows(sample_pairs(plays_df, 1.0)))
    )


def test_split_preserves_rows_without_pair_leakage(spark, odd_dir):
    rows = brute_force.plays(odd_dir, "train")

    labelled_rows = collect_rows(split_pairs(create_plays_df(spark, rows), 0.2, 0.3))

    assert Counter(row[1:] for row in labelled_rows) == Counter(rows)
    assert len({row[:3] for row in labelled_rows}) == len({row[:2] for row in rows})
    assert {row[0] for row in labelled_rows} == {"train", "validation", "test"}
    with pytest.raises(ValueError):
        split_pairs(create_plays_df(spark, rows), 0.6, 0.6)


@pytest.mark.parametrize("size", [0, 1, 400, 30_000])
def test_fixed_size_sample_has_expected_size_and_is_unbiased(spark, size):
    sampled_ids = [
        row_id
        for (row_id,) in collect_rows(
            sample_exactly(spark.range(20_000), "id", size, 20_000)
        )
    ]

    assert len(set(sampled_ids)) == len(sampled_ids) == min(size, 20_000)
    assert abs(
        sum(row_id < 10_000 for row_id in sampled_ids) - len(sampled_ids) / 2
    ) <= 2 * math.sqrt(len(sampled_ids))


def test_fingerprint_depends_only_on_content(spark):
    rows = [("u", "t", 1), ("u", "t", 1), ("v", "t", 2)]
    original = fingerprint(create_plays_df(spark, rows))

    assert fingerprint(create_plays_df(spark, rows[::-1]).repartition(2)) == original
    assert (
        fingerprint(
            create_plays_df(spark, [("u", "t", 3), ("u", "t", 3), ("v", "t", 2)])
        )
        != original
    )


def test_approx_matrix_size_is_close_to_exact_counts(spark, data_dir):
    splits = {
        split: brute_force.plays(data_dir, split)
        for split in ("train", "validation", "test")
    }
    splits["all"] = [row for rows in splits.values() for row in rows]

    estimates = {
        split: counts
        for split, *counts in collect_rows(
            profiling.approx_matrix_size(spark, data_dir)
        )
    }

    assert estimates.keys() == splits.keys()
    for split, rows in splits.items():
        exact_counts = [
            len({row[key_index] for row in rows}) for key_index in (0, 1, slice(2))
        ]
        assert estimates[split][0] == len(rows)
        assert estimates[split][1:] == pytest.approx(exact_counts, rel=0.04)


def test_duplicate_rows_do_not_change_cardinality_estimates(
    spark, medium_dir, tmp_path
):
    tables = ("plays_train", "plays_validation", "plays_test")
    doubled_dir = datasets.write(
        tmp_path,
        {table: datasets.read(medium_dir, table)[::-1] * 2 for table in tables},
    )

    original_df, doubled_df = (
        profiling.approx_matrix_size(spark, path).drop("n_rows")
        for path in (medium_dir, doubled_dir)
    )

    assert_same_rows(collect_rows(doubled_df), collect_rows(original_df))


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    rows = brute_force.plays(data_dir, "train")
    measures = {
        "count": sorted(count for _, _, count in rows),
        "user_rows": sorted(Counter(user for user, _, _ in rows).values()),
        "track_rows": sorted(Counter(track for _, track, _ in rows).values()),
    }

    result = collect_rows(profiling.approx_play_quantiles(spark, data_dir))

    assert len({row[:2] for row in result}) == len(result) == 15
    for measure, p, n, value in result:
        allowed_values = {
            x
            for rank, x in enumerate(measures[measure], 1)
            if abs(rank - p * n) <= 0.0005 * n + 1
        }
        assert n == len(measures[measure])
        assert value in (allowed_values or {None})


def assert_finds_heavy_ids(result_df, rows):
    exact_counts = Counter(
        key for user, track, _ in rows for key in (("user", user), ("track", track))
    )
    estimates = {
        (side, entity_id): (n_rows, total)
        for side, entity_id, n_rows, total in collect_rows(result_df)
    }
    assert {
        key for key, n_rows in exact_counts.items() if n_rows >= 0.001 * len(rows)
    } <= estimates.keys()
    for key, (n_rows, total) in estimates.items():
        assert total == len(rows)
        assert exact_counts[key] >= 0.0005 * total
        assert abs(n_rows - exact_counts[key]) <= 0.0005 * total


def test_detects_heavy_hitters(spark, data_dir):
    assert_finds_heavy_ids(
        profiling.approx_heavy_ids(spark, data_dir),
        brute_force.plays(data_dir, "train"),
    )


@pytest.mark.parametrize("sample_size", [60, 2000])
def test_approx_ranking_metrics_are_within_sampling_error(
    spark, medium_dir, sample_size
):
    users, tracks = (
        brute_force.load_vectors(medium_dir, side) for side in ("user", "track")
    )
    exact_metrics = brute_force.user_metrics(
        brute_force.top_k_lists(users, tracks), brute_force.plays(medium_dir, "test")
    )

    result_df = model_quality.approx_ranking_metrics(
        spark, medium_dir, sample_size=sample_size
    )

    [(n_users, n_sampled, *estimates)] = collect_rows(result_df)
    tolerance = (
        4 * exact_metrics.std(axis=0) / math.sqrt(sample_size)
        if sample_size < len(exact_metrics)
        else 1e-12
    )
    assert (n_users, n_sampled) == (
        len(exact_metrics),
        min(sample_size, len(exact_metrics)),
    )
    assert (np.abs(estimates - exact_metrics.mean(axis=0)) <= tolerance).all()


def test_confidence_intervals_match_reference_bootstrap_across_group_sizes(
    spark, monkeypatch
):
    monkeypatch.setattr(bootstrap, "BUCKET_ROWS", 50)
    rng = np.random.default_rng(2)
    groups = {
        f"of {size}": rng.exponential(size=size) ** 3
        for size in (1, 2, 3, 4, 5, 30, 400)
    }
    rows = [
        (group, unit, value)
        for group, values in groups.items()
        for unit, value in enumerate(values)
    ]
    df = create_local_dataframe(spark, rows, "group string, unit int, value double")

    result = sorted(collect_rows(bootstrap_means(df, "group", "unit", "value")))

    assert result == sorted(
        collect_rows(bootstrap_means(df.repartition(3), "group", "unit", "value"))
    )
    assert len(result) == len(groups)
    for group, n, mean, low, high in result:
        values = groups[group]
        bounds = np.quantile(
            rng.choice(values, (40_000, n)).mean(axis=1), [0.005, 0.06, 0.94, 0.995]
        )
        assert (n, mean) == (len(values), pytest.approx(values.mean()))
        assert bounds[0] - 1e-12 <= low <= bounds[1] + 1e-12
        assert bounds[2] - 1e-12 <= high <= bounds[3] + 1e-12


def test_confidence_intervals_contain_mean_average_precision(spark, data_dir):
    exact_df = list_quality.recommender_ranking_metrics(spark, data_dir).filter(
        "n_users > 0"
    )

    intervals = collect_rows(list_quality.map_confidence_intervals(spark, data_dir))

    assert_same_rows(
        [row[:3] for row in intervals],
        collect_rows(exact_df.select("recommender", "n_users", "mean_ap")),
    )
    assert all(low < mean < high for _, _, mean, low, high in intervals)
