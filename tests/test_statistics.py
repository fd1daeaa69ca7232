"""Test descriptive models, sampling and sketches against brute force on edge-case and sample data."""

import math
import statistics
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from slotflow.models import baselines, levels, neighbours, profiles
from slotflow.operators import congestion, correlation, days, sampling
from slotflow.operators.cleaning import filter_valid_dates
from slotflow.queries import dashboards, models
from slotflow.queries.health import LANE_PAIR_CORRELATION_SQL
from slotflow.queries.inputs import read_valid_readings
from slotflow.schema import LANE, REGION_LANE_DAY, SLOT_COLUMNS
from slotflow.sources.datasets import COUNTS
from tests import brute_force, odd_data
from tests.builders import MONDAY, day, add_days, make_df, make_readings_df, tuples
from tests.comparison import assert_matches_sql, connect

PROFILE_SCHEMA = "nb_scats_site bigint, nb_detector int, profile array<double>"


@pytest.fixture(scope="module", params=["odd", "small"])
def folder(request, folders):
    return folders[request.param]


@pytest.fixture(scope="module")
def lanes(folder):
    return brute_force.load_readings(folder)


def index_by_key(rows, key_length):
    rows_by_key = {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_close(actual, expected):
    assert actual.keys() == expected.keys() and actual
    assert all(
        actual[key] == pytest.approx(expected[key], rel=1e-9) for key in expected
    )


def test_clipped_baselines_match_brute_force(spark, folder, lanes):
    expected = {}
    for lane, history in lanes.items():
        for hour in range(24):
            if values := brute_force.get_volumes_for_hour(history, hour):
                passes, inliers = brute_force.clip(values)
                summary = (
                    len(inliers),
                    statistics.mean(inliers),
                    statistics.pstdev(inliers),
                )
                expected[*lane, hour] = (len(values), passes, *summary)
    assert_close(
        index_by_key(models.clipped_hour_baseline(spark, folder).collect(), 3), expected
    )


@pytest.mark.parametrize(
    ("values", "passes", "kept"),
    [
        ([0] * 9 + [7], 0, 10),
        ([0] * 10 + [7], 1, 10),
        ([0] * 12 + [5**n for n in range(13)], 10, 15),
    ],
    ids=["exactly three deviations", "just beyond", "out of passes"],
)
def test_sigma_clipping_stopping_conditions(spark, values, passes, kept):
    rows = [day({0: value}, add_days(MONDAY, n)) for n, value in enumerate(values)]
    baselines_df = baselines.compute_clipped_baselines(make_readings_df(spark, rows))
    assert tuples(baselines_df, "rounds", "kept_count") == [(passes, kept)]


def test_adjusted_means_match_brute_force(spark, folder, lanes):
    actual = index_by_key(models.adjusted_daily_traffic(spark, folder).collect(), 2)
    assert_close(actual, brute_force.compute_adjusted_means(lanes))


def test_level_shifts_match_brute_force(spark):
    rng = np.random.default_rng(3)
    series = [
        [10] * 7 + [13] * 7,
        [10] * 7 + [14] * 7,
        [10] * 7 + [30] * 7 + [10] * 7,
        [0] * 9 + [odd_data.MAX_COUNT] * 9,
        *(
            rng.poisson(np.repeat(rng.integers(20, 60, 4), 11)).tolist()
            for _ in range(12)
        ),
    ]
    rows = odd_data.DATASETS[COUNTS] + [
        day(count, add_days(MONDAY, n), site=1000 + site)
        for site, counts in enumerate(series)
        for n, count in enumerate(counts)
    ]
    expected = {}
    for lane, history in brute_force.group_readings_by_lane(rows).items():
        totals = {
            d: t
            for d, t in brute_force.get_complete_day_totals(history).items()
            if d.weekday() < 5
        }
        dates = list(totals)
        for segment in brute_force.split_into_segments(list(totals.values())):
            segment_dates = dates[: len(segment)]
            dates = dates[len(segment) :]
            expected[*lane, segment_dates[0], segment_dates[-1]] = (
                len(segment),
                statistics.mean(segment),
            )
    assert_close(
        index_by_key(
            levels.detect_level_segments(make_readings_df(spark, rows)).collect(), 4
        ),
        expected,
    )
    assert [Counter(key[0] for key in expected)[1000 + site] for site in range(3)] == [
        1,
        2,
        3,
    ]


def test_pca_matches_svd_of_complete_days(spark, folders):
    lanes = brute_force.load_readings(folders["small"])
    vectors = np.array(
        [d for history in lanes.values() for d in history.values() if None not in d]
    )
    _, singular_values, components = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    actual = np.array(tuples(models.daily_profile_components(spark, folders["small"])))
    for i, rows in enumerate(actual.reshape(3, 96, 5)):
        loadings = components[i] * np.sign(max(components[i], key=abs))
        np.testing.assert_allclose(rows[:, 2], vectors.mean(axis=0))
        np.testing.assert_allclose(rows[:, 3], loadings, atol=1e-9)
        np.testing.assert_allclose(
            rows[:, 4], singular_values[i] ** 2 / (singular_values**2).sum()
        )


def test_pca_requires_two_distinct_days_even_with_large_counts(spark):
    zero_variance_rows = [day(odd_data.MAX_COUNT, site=site) for site in range(3)] + [
        day({0: 1}, site=9)
    ]
    assert profiles.principal_components(
        make_readings_df(spark, zero_variance_rows)
    ).isEmpty()
    distinct_row = day(odd_data.MAX_COUNT, v07=odd_data.MAX_COUNT - 1)
    pc1_df = profiles.principal_components(
        make_readings_df(spark, [*zero_variance_rows, distinct_row])
    ).where("component = 1")
    assert tuples(
        pc1_df.where("loading != 0"), "hour", "loading", "explained_share"
    ) == [(7, 1, 1)]


def test_profiles_match_brute_force(spark, folder, lanes):
    rows = profiles.build_hourly_profiles(read_valid_readings(spark, folder)).collect()
    assert_close(
        {tuple(row[:2]): row.profile for row in rows},
        brute_force.compute_profiles(lanes),
    )


@pytest.mark.parametrize("data", ["odd", "small", "medium"])
def test_five_clusters_meet_explained_variance_threshold(spark, folders, data):
    lane_profiles = brute_force.compute_profiles(
        brute_force.load_readings(folders[data])
    )
    actual = index_by_key(
        models.detector_profile_clusters(spark, folders[data]).collect(), 2
    )
    points = np.array(list(lane_profiles.values()))
    peak_hours, cluster_ids, distances = np.array(
        [actual.pop(lane) for lane in lane_profiles]
    ).T
    assert not actual and set(cluster_ids) == set(range(5))
    assert (peak_hours == points.argmax(axis=1)).all()
    assert (distances**2).sum() <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark):
    rows = [(site, 1, np.eye(24)[min(site, 3)].tolist()) for site in range(200)]
    profiles_df = spark.createDataFrame(rows, PROFILE_SCHEMA)
    assignments = profiles.assign_clusters(
        profiles_df, profiles.fit_centroids(profiles_df)
    ).toPandas()
    assert sorted(assignments.cluster_id.value_counts()) == [1, 1, 1, 197]
    assert assignments.distance.max() < 1e-9


def assert_near(rows, lane_profiles, slack):
    actual = index_by_key(rows, 3)
    for lane, profile in lane_profiles.items():
        candidates = (
            lane_profiles[other] for other in lane_profiles if other[0] != lane[0]
        )
        exact_distances = sorted(
            math.dist(profile, candidate) for candidate in candidates
        )[:5]
        matches = [
            actual.pop((*lane, rank + 1)) for rank in range(len(exact_distances))
        ]
        neighbour_keys, distances = [match[:2] for match in matches], [
            match[2] for match in matches
        ]
        assert len(set(neighbour_keys)) == len(exact_distances) and lane[0] not in dict(
            neighbour_keys
        )
        assert distances == pytest.approx(
            [math.dist(profile, lane_profiles[key]) for key in neighbour_keys]
        )
        assert distances == sorted(distances)
        assert all(
            distance <= exact_distances[-1] * slack + 1e-12 for distance in distances
        )
    assert not actual


def test_approximate_nearest_neighbours_are_within_tolerance(spark, folder, lanes):
    rows = models.similar_detector_profiles(spark, folder).collect()
    assert_near(rows, brute_force.compute_profiles(lanes), slack=1.1)


def test_exact_search_handles_site_skew_and_duplicate_profiles(spark):
    points = np.random.default_rng(4).dirichlet(np.full(24, 0.2), 300).tolist()
    lane_profiles = {(0, n): points[n] for n in range(100)}
    lane_profiles |= {(n // 10, n): points[0] for n in range(100, 200)}
    lane_profiles |= {(n, 1): points[n] for n in range(200, 300)}
    profiles_df = spark.createDataFrame(
        [(*lane, profile) for lane, profile in lane_profiles.items()], PROFILE_SCHEMA
    )
    assert_near(
        neighbours.find_similar_lanes(profiles_df, block_rows=40).collect(),
        lane_profiles,
        slack=1,
    )
    approx_df = neighbours.find_similar_lanes(profiles_df, good_share=0, cell_rows=2)
    assert (
        approx_df.select(*LANE, "neighbour_site", "neighbour_detector")
        .distinct()
        .count()
        == 5 * 300
    )


@pytest.mark.parametrize("count", [2_000, 60_000])
@pytest.mark.parametrize("clustered", [True, False])
def test_neighbour_search_is_accurate_with_bounded_comparisons_per_lane(
    spark, monkeypatch, count, clustered
):
    rng = np.random.default_rng(7)
    points = rng.dirichlet(np.full(24, 2), count)
    if clustered:
        points = rng.dirichlet(np.full(4, 0.5), count) @ points[:4]
        points += rng.normal(0, 0.002, points.shape)
    comparison_counts = []
    original_in_cells = neighbours._in_cells

    def spy_in_cells(*args):
        cells_df = original_in_cells(*args)
        comparison_counts.append(
            cells_df.groupBy("cell").count().selectExpr("sum(count * count)").first()[0]
        )
        return cells_df

    monkeypatch.setattr(neighbours, "_in_cells", spy_in_cells)
    profiles_table = pa.table(
        [np.arange(count), np.ones(count), list(points)], names=[*LANE, "profile"]
    )
    neighbours_df = neighbours.find_similar_lanes(
        spark.createDataFrame(profiles_table, PROFILE_SCHEMA)
    )
    distances = (
        neighbours_df.toArrow()
        .sort_by("nb_scats_site")["distance"]
        .to_numpy()
        .reshape(-1, 5)
    )

    sampled_lanes = rng.choice(len(points), 300)
    kth_distances = [
        np.sort(np.linalg.norm(points - points[lane], axis=1))[5]
        for lane in sampled_lanes
    ]
    assert len(distances) == len(points) and sum(comparison_counts) <= 6_000 * count
    assert (
        distances[sampled_lanes] <= 1.1 * np.array(kth_distances)[:, None]
    ).mean() >= 0.97


def test_neighbour_search_is_empty_for_single_site(spark):
    profiles_df = spark.createDataFrame(
        [(1, n, np.eye(24)[n].tolist()) for n in range(3)], PROFILE_SCHEMA
    )
    assert neighbours.find_similar_lanes(profiles_df).isEmpty()


def test_correlations_are_independent_of_tile_size(spark, folders):
    readings_df = read_valid_readings(spark, folders["odd"])
    tiled_df = correlation.compute_lane_correlations(
        readings_df, lanes_per_band=2, days_per_span=3
    )
    assert_matches_sql(tiled_df, LANE_PAIR_CORRELATION_SQL, folders["odd"])


def test_correlations_are_numerically_stable_for_large_counts(spark):
    counts_a = [odd_data.MAX_COUNT - slot % 7 for slot in range(96)]
    counts_b = [odd_data.MAX_COUNT - slot % 14 for slot in range(96)]
    x, y = (
        [count - Fraction(sum(counts), 96) for count in counts]
        for counts in (counts_a, counts_b)
    )
    expected = np.dot(x, y) / math.sqrt(np.dot(x, x) * np.dot(y, y))
    pairs_df = correlation.compute_lane_correlations(
        make_readings_df(spark, [day(counts_a), day(counts_b, detector=2)])
    )
    assert pairs_df.first().correlation == pytest.approx(expected, rel=1e-14)


def make_regional_lanes_df(spark, sizes):
    """Build one day of data with `sizes[region]` lanes per region and volumes of site ID modulo 100."""
    return filter_valid_dates(
        spark.createDataFrame(sizes.items(), "nm_region string, size int")
        .selectExpr(
            "nm_region",
            "explode(sequence(1L, size)) AS nb_scats_site",
            "1 AS nb_detector",
        )
        .selectExpr(
            "*",
            "'6/1/2025' AS qt_interval_count",
            *(f"int(nb_scats_site % 100) AS {name}" for name in SLOT_COLUMNS),
        )
    )


def test_stratified_sample_meets_quotas_and_estimates_population_mean(spark):
    df = make_regional_lanes_df(spark, {"large": 20_001, "middle": 200, None: 7})
    sample_df = sampling.sample_detector_days(df)
    assert tuples(sample_df.groupBy("nm_region", "weight").count()) == [
        (None, 1.0, 7),
        ("large", 20_001 / 201, 201),
        ("middle", 200 / 30, 30),
    ]
    sample_volumes = [
        volume
        for (volume,) in tuples(sample_df.where("nm_region = 'large'"), "day_volume")
    ]
    population_volumes = [96 * (site % 100) for site in range(1, 20_002)]
    standard_error = statistics.stdev(population_volumes) / math.sqrt(
        len(sample_volumes)
    )
    assert (
        abs(statistics.mean(sample_volumes) - statistics.mean(population_volumes))
        < 5 * standard_error
    )


def test_sample_depends_only_on_keys_and_seed(spark):
    def get_sampled_keys(rows, seed):
        sample_df = sampling.sample_detector_days(
            filter_valid_dates(make_df(spark, rows)), seed
        )
        return tuples(sample_df, *REGION_LANE_DAY)

    rows = odd_data.DATASETS[COUNTS]
    sampled_keys = get_sampled_keys(rows, seed=1)
    assert len(sampled_keys) == len(set(sampled_keys))
    assert (
        sampled_keys
        == get_sampled_keys(rows[::-1] * 2, seed=1)
        != get_sampled_keys(rows, seed=2)
    )


def test_sketches_approximate_congested_lane_counts(spark, folder):
    expected = index_by_key(
        connect(folder).sql(dashboards.EXACT_CONGESTED_LANES_SQL).fetchall(), 2
    )
    actual = index_by_key(
        dashboards.approx_congested_detectors(spark, folder).collect(), 2
    )
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(expected[key], rel=0.05, abs=1) for key in expected
    )


def test_sketches_are_accurate_at_high_cardinality(spark):
    cells_df = days.aggregate_cells(make_regional_lanes_df(spark, {"large": 40_000}))
    counts_df = congestion.estimate_congested_lane_counts(
        congestion.build_daily_lane_sketches(cells_df)
    )
    exact_count = cells_df.where("volumes[0] > 50").select(*LANE).count()
    assert [row.congested_lanes for row in counts_df.collect()] == pytest.approx(
        [exact_count] * 3, rel=0.05
    )
