"""Test the statistics against reference calculations on the full data, or against their guaranteed error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ninefold.plans import counties
from ninefold.sources.tables import read_source
from ninefold.stats.breaks import approx_national_classes, approx_tertile_breaks
from ninefold.stats.certainty import poisson_confidence_interval, compute_tile_intervals
from ninefold.stats.correlation import (
    bootstrap_correlation,
    bootstrap_correlation_interval,
)
from ninefold.stats.forecast import forecast_county_rates, forecast_rates
from ninefold.stats.natural_breaks import natural_break_classes, compute_natural_breaks
from ninefold.stats.poisson import fit_poisson, poisson_rate_model
from ninefold.stats.regression import (
    fit_change_regressions,
    fit_fixed_effects,
    two_way_fixed_effects,
)
from ninefold.stats.resampling import UNITS_PER_BLOCK, count_block_draws
from ninefold.stats.small_counts import (
    estimate_censored_rates,
    estimate_suppressed_counts,
)
from ninefold.stats.trajectories import (
    cluster_county_trajectories,
    cluster_trajectories,
)
from ninefold.study import Study
from tests.plain_csv import whole
from tests.support import (
    assert_same_rows,
    group_rows,
    read_rows,
    sql_equivalent_rows,
    run_sql_equivalent,
)

X, Y = "unemployment_percent", "suicide_percent"


def load_rates_pdf(data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(sql_equivalent_rows("county_suicide_rates", data_dir))


def is_near_quantile(values: np.ndarray, estimate: float, quantile: float) -> bool:
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = 0.005 * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_approx_breaks_are_close_to_exact_tertiles(spark, data_dir):
    rates_pdf = load_rates_pdf(data_dir)
    breaks = approx_tertile_breaks(spark, data_dir).collect()
    assert len(breaks) == 10
    for year, measure, count, lower, upper in breaks:
        values = rates_pdf[rates_pdf.year == year][measure].dropna().to_numpy()
        assert count == len(values)
        assert is_near_quantile(values, lower, 1 / 3) and is_near_quantile(
            values, upper, 2 / 3
        )


def test_approx_classes_are_split_by_two_breaks_per_year(spark, data_dir):
    classes_df = approx_national_classes(spark, data_dir)
    base_columns = classes_df.columns[:6]
    assert_same_rows(
        classes_df.select(base_columns),
        run_sql_equivalent("county_suicide_rates", data_dir).select(base_columns),
    )
    assert classes_df.where(
        "NOT bimode <=> concat(unemployment_tile, '.', suicide_tile)"
    ).isEmpty()
    for _, year_pdf in classes_df.toPandas().groupby("year"):
        for measure, tile_col in ((X, "unemployment_tile"), (Y, "suicide_tile")):
            assert (year_pdf[measure].isna() == year_pdf[tile_col].isna()).all()
            ranges, values = (
                year_pdf.groupby(tile_col)[measure].agg(["min", "max"]),
                year_pdf[measure].dropna().to_numpy(),
            )
            assert (
                ranges["max"][1] < ranges["min"][2]
                and ranges["max"][2] < ranges["min"][3]
            )
            assert all(
                is_near_quantile(values, ranges["max"][tertile], tertile / 3)
                for tertile in (1, 2)
            )


def test_natural_breaks_match_twenty_kmeans_iterations(spark, data_dir, either_plan):
    expected = []
    for year, year_pdf in load_rates_pdf(data_dir).groupby("year"):
        values = np.sort(year_pdf[Y].dropna())
        centroids = values[
            [math.ceil(len(values) * sixths / 6) - 1 for sixths in (1, 3, 5)]
        ]
        for _ in range(20):
            labels = np.abs(values[:, None] - centroids).argmin(1)
            clusters = [values[labels == tile].tolist() for tile in range(3)]
            centroids = np.array(
                [
                    np.mean(members) if members else centroid
                    for members, centroid in zip(clusters, centroids)
                ]
            )
        for tile, (members, centroid) in enumerate(
            zip(clusters, centroids.tolist()), 1
        ):
            expected.append(
                (
                    year,
                    tile,
                    centroid,
                    len(members),
                    min(members, default=None),
                    max(members, default=None),
                )
            )
    assert_same_rows(natural_break_classes(spark, data_dir), expected)


def test_natural_breaks_assign_constant_values_to_first_class(spark):
    rates_df = spark.createDataFrame(
        [(2007, 0.1)] * 3 + [(2008, None), (2009, 2.0)], "year int, rate double"
    )
    expected = [
        (year, *tile)
        for year, value, count in ((2007, 0.1, 3), (2009, 2.0, 1))
        for tile in [
            (1, value, count, value, value),
            (2, value, 0, None, None),
            (3, value, 0, None, None),
        ]
    ]
    assert_same_rows(compute_natural_breaks(rates_df, "rate"), expected, tolerance=0)


def solve_censored_rate(rows: list[tuple[int | None, int]]) -> tuple:
    """Solve the censored Poisson likelihood equation by bisection."""
    observed = sum(deaths or 0 for deaths, _ in rows)
    exposure = sum(population for _, population in rows)
    censored_pops = np.array(
        [population for deaths, population in rows if deaths is None], float
    )
    counts = np.arange(1, 5)
    low = len(censored_pops)
    high = 4 * len(censored_pops)
    for _ in range(100):
        imputed = (low + high) / 2
        weights = (
            (observed + imputed) / exposure * censored_pops[:, None]
        ) ** counts / [1, 2, 6, 24]
        low, high = (
            (imputed, high)
            if (weights @ counts / weights.sum(1)).sum() > imputed
            else (low, imputed)
        )
    return (
        len(rows) - len(censored_pops),
        len(censored_pops),
        100 * (observed + imputed) / exposure,
        imputed,
    )


def test_suppressed_counts_match_maximum_likelihood_estimate(
    spark, data_dir, either_plan
):
    expected = []
    suicides = [
        row
        for row in read_rows(data_dir, "county_deaths")
        if row["injury_intent"] == "Suicide"
    ]
    for (state, year), rows in group_rows(suicides, "state", "data_year").items():
        parsed = [
            (
                row["deaths"],
                whole(row["deaths"] or ""),
                whole(row["population"] or "") or 0,
            )
            for row in rows
        ]
        valid_rows = [
            (n, p)
            for text, n, p in parsed
            if p > 0 and (text == "Suppressed" or (n is not None and n >= 0))
        ]
        if valid_rows and year in range(2007, 2012):
            expected.append((state, year, *solve_censored_rate(valid_rows)))
    assert_same_rows(estimate_suppressed_counts(spark, data_dir), expected)


def test_suppressed_counts_in_extreme_groups(spark):
    groups = {
        "only withheld": [(None, 1000)],
        "many withheld": [(None, 10**power) for power in range(1, 9)] * 5,
        "no deaths": [(0, 1000)],
        "zeros and withheld": [(0, 10**12), (None, 3)],
        "dwarfed": [(10**13, 10**15), (None, 150)],
        "withheld giant": [(900, 10), (None, 10**9)],
    }
    rows = [(state, 2007, *row) for state, members in groups.items() for row in members]
    result_df = estimate_censored_rates(
        spark.createDataFrame(
            rows, "state string, year int, deaths bigint, population bigint"
        )
    )
    assert_same_rows(
        result_df,
        [
            (state, 2007, *solve_censored_rate(members))
            for state, members in groups.items()
        ],
        1e-12,
    )


def test_poisson_interval_leaves_about_2_5_percent_in_each_tail(spark):
    def poisson_cdf(count: int, mean: float) -> float:
        return sum(
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(count + 1)
        )

    (_, zero_count_lower, _), *intervals = (
        spark.range(0, 500, 5)
        .select("id", *poisson_confidence_interval("id"))
        .collect()
    )
    assert zero_count_lower == 0
    for count, lower, upper in intervals:
        tails = [1 - poisson_cdf(count - 1, lower), poisson_cdf(count, upper)]
        assert tails == pytest.approx([0.025, 0.025], abs=0.001)


def test_only_counties_whose_interval_spans_multiple_tiles_are_doubtful(spark):
    counts = {
        "apart": [10_000, 50_000, 90_000],
        "alone": [3],
        "close": [10_000, 10_050, 90_000],
    }
    rows = [
        (state, f"{n}", 1, 2007, n, 10**8, 5.0, n / 10**6)
        for state, deaths in counts.items()
        for n in deaths
    ]
    rates_df = spark.createDataFrame(
        rows, ["state", "county", "geoid20", "year", "suicides", "population", X, Y]
    )
    classes_df = counties.classify_years(rates_df)
    result_df = compute_tile_intervals(classes_df).select(
        "state", "lowest_tile", "highest_tile", "is_doubtful"
    )
    certain_rows = [
        ("apart", 1, 1),
        ("apart", 2, 2),
        ("apart", 3, 3),
        ("alone", 1, 1),
        ("close", 3, 3),
    ]
    assert_same_rows(
        result_df, [(*row, False) for row in certain_rows] + [("close", 1, 2, True)] * 2
    )


def test_bootstrap_interval_is_close_to_numpy_reference(spark, medium_data):
    intervals = bootstrap_correlation_interval(spark, medium_data).collect()
    rates_pdf = load_rates_pdf(medium_data).dropna(subset=[X, Y])
    rng = np.random.default_rng(0)
    assert len(intervals) == 5
    for year, state_count, pearson, *bounds in intervals:
        states = [
            state_pdf[[X, Y]].to_numpy()
            for _, state_pdf in rates_pdf[rates_pdf.year == year].groupby("state")
        ]
        draws = rng.integers(len(states), size=(5000, len(states)))
        resampled = [
            np.corrcoef(np.vstack([states[state] for state in draw]).T)[0, 1]
            for draw in draws
        ]
        expected_bounds = np.percentile(resampled, [2.5, 97.5])
        assert (state_count, pearson) == (
            len(states),
            pytest.approx(np.corrcoef(np.vstack(states).T)[0, 1]),
        )
        assert bounds == pytest.approx(
            expected_bounds, abs=0.12 * np.ptp(expected_bounds)
        )
    assert_same_rows(
        bootstrap_correlation_interval(spark, medium_data), intervals, tolerance=0
    )


def test_bootstrap_interval_is_null_for_too_few_states_or_constant_measure(spark):
    rows = [(2007, f"s{n}", float(n), float(n * n)) for n in range(9)]
    rows += [(2008, f"s{n}", 0.1, n / 7) for n in range(20)]
    result_df = bootstrap_correlation(
        spark.createDataFrame(rows, "year int, state string, x double, y double"),
        "x",
        "y",
    )
    pearson = float(np.corrcoef(np.arange(9), np.arange(9) ** 2)[0, 1])
    assert_same_rows(
        result_df, [(2007, 9, pearson, None, None), (2008, 20, None, None, None)]
    )


def test_block_draws_sum_to_total_and_are_proportional_to_block_size():
    num_units = 6 * UNITS_PER_BLOCK + 100
    draws = np.array(
        [count_block_draws(index, num_units, 400, [3]) for index in range(7)]
    )
    assert (draws.sum(0) == num_units).all()
    assert draws.mean(1) == pytest.approx([UNITS_PER_BLOCK] * 6 + [100], rel=0.02)


def test_change_regression_fits_billions_of_pairs_without_materializing_them(spark):
    rates_df = spark.range(200_000).selectExpr(
        "'Elm' AS state",
        "'Ash' AS county",
        "int(2007 + id % 2) AS year",
        "double(id % 7) AS x",
    )
    result_df = fit_change_regressions(
        rates_df.selectExpr("*", "2 * x + 0.5 * year AS y"), "x", "y"
    )
    assert_same_rows(result_df, [("Elm", 100_000**2, 2.0, 0.5, 1.0)])


def test_fixed_effects_match_dummy_variable_regression(spark, data_dir):
    rates_pdf = load_rates_pdf(data_dir).dropna(subset=[X, Y])
    unit_dummies = pd.get_dummies(rates_pdf.groupby(["state", "county"]).ngroup())
    design = np.column_stack(
        [rates_pdf[X], unit_dummies, pd.get_dummies(rates_pdf.year)]
    ).astype(float)
    coefs = np.linalg.lstsq(design, rates_pdf[Y])[0]
    expected = (
        len(rates_pdf),
        unit_dummies.shape[1],
        float(coefs[0]),
        float(((rates_pdf[Y] - design @ coefs) ** 2).sum()),
    )
    assert_same_rows(two_way_fixed_effects(spark, data_dir), [expected], tolerance=1e-8)


@pytest.mark.parametrize("year_effect", [0.0, 0.7])
def test_slope_is_null_when_regressor_is_collinear_with_fixed_effects(
    spark, year_effect
):
    cells = [(unit, year) for unit in range(3) for year in range(3)]
    rows = [
        (unit, year, 0.1 * unit + year_effect * year, float(unit == year))
        for unit, year in cells
    ]
    panel_df = spark.createDataFrame(rows, "unit int, year int, x double, y double")
    assert_same_rows(
        fit_fixed_effects(panel_df, "x", "y", ["unit"], range(5)), [(9, 3, None, 2.0)]
    )


def test_poisson_model_satisfies_score_equations(spark, data_dir):
    coefs = poisson_rate_model(spark, data_dir).collect()
    estimates = {row.term: row.estimate for row in coefs}
    rates_pdf = (
        load_rates_pdf(data_dir)
        .dropna(subset=[X])
        .query("suicides >= 0 and population > 0")
    )
    intercepts = rates_pdf.year.map(lambda year: estimates[f"year_{year}"])
    design = np.column_stack([rates_pdf[X], pd.get_dummies(rates_pdf.year)]).astype(
        float
    )
    expected_deaths = rates_pdf.population * np.exp(
        intercepts + estimates[X] * rates_pdf[X]
    )
    assert expected_deaths @ design == pytest.approx(rates_pdf.suicides @ design, 1e-10)
    assert len(coefs) == 6 and all(
        row.exp_estimate == pytest.approx(math.exp(row.estimate)) for row in coefs
    )


@pytest.mark.parametrize(
    ("cells", "slope", "level"),
    [
        ([(1.0, 5), (3.0, 20)], math.log(2), math.log(0.025)),
        ([(0.0, 10**9), (1000.0, 1)], -math.log(1e9) / 1000, math.log(1e7)),
        ([(1.0, 0), (2.0, 6), (3.0, 0)], 0.0, math.log(0.02)),
        ([(0.0, 5), (1e200, 20)], math.log(4) / 1e200, math.log(0.05)),
        ([(1.0, 20), (3.0, 5), (1e200, 0)], -math.log(2), math.log(0.4)),
        ([(4.0, 5), (4.0, 7)], None, None),
        ([(1.0, 0), (2.0, 3)], None, None),
        ([(1.0, 3), (2.0, 0)], None, None),
    ],
)
def test_poisson_model_matches_known_solutions(spark, cells, slope, level):
    rows = [(2007, x, deaths, 100) for x, deaths in cells] + [
        (2008, 9.0, 0, 100),
        (2009, None, 4, 100),
    ]
    rates_df = spark.createDataFrame(
        rows, f"year int, {X} double, suicides bigint, population bigint"
    )
    assert_same_rows(
        fit_poisson(rates_df).drop("exp_estimate"), [(X, slope), ("year_2007", level)]
    )


def assert_good_clusters(rates_pdf: pd.DataFrame, clusters_pdf: pd.DataFrame) -> None:
    trajectories = rates_pdf.pivot_table([X, Y], ["state", "county"], "year").dropna()
    points = ((trajectories - trajectories.mean()) / trajectories.std(ddof=0)).where(
        trajectories.nunique().gt(1) & trajectories.notna(), 0
    )
    clusters_pdf = clusters_pdf.set_index(["state", "county"]).sort_index()
    assert clusters_pdf.index.equals(points.index)
    centroids = points.groupby(clusters_pdf.cluster_id).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), clusters_pdf.cluster_id - 1]
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-8
    )
    assert np.mean(assigned_distances <= distances.min(1)) >= 0.95
    baseline_labels = points.sum(axis=1).rank(method="first").sub(1) * 5 // len(points)
    assert (assigned_distances**2).sum() < (
        (points - points.groupby(baseline_labels).transform("mean")) ** 2
    ).to_numpy().sum()


def test_clustering_isolates_outlier_and_raises_on_non_convergence(spark, monkeypatch):
    rates_df = spark.range(40).selectExpr(
        "'Elm' AS state",
        "string(id) AS county",
        "2007 AS year",
        f"if(id = 0, 1e200, id) AS {X}",
        f"sin(id) AS {Y}",
    )
    clusters_pdf = (
        cluster_trajectories(rates_df, Study(2007, 2007), clusters=5)
        .toPandas()
        .set_index("county")
    )
    assert (
        len(clusters_pdf) == 40
        and clusters_pdf.distance.notna().all()
        and (clusters_pdf.cluster_id == clusters_pdf.cluster_id["0"]).sum() == 1
    )
    monkeypatch.setattr("ninefold.operators.kmeans._MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        cluster_trajectories(rates_df, Study(2007, 2007), clusters=5)


def test_trajectory_clusters_converge_and_are_deterministic(spark, data_dir):
    clusters_df = cluster_county_trajectories(spark, data_dir)
    assert_good_clusters(load_rates_pdf(data_dir), clusters_df.toPandas())
    assert_same_rows(
        cluster_county_trajectories(spark, data_dir), clusters_df, tolerance=0
    )


def test_no_empty_clusters_when_most_counties_are_identical(spark):
    unemployment_rates = [1.0] * 900 + list(np.random.default_rng(1).uniform(2, 9, 100))
    rates_pdf = pd.DataFrame(
        {
            "state": "s",
            "county": map(str, range(1000)),
            "year": 2007,
            X: unemployment_rates,
            Y: 0.1,
        }
    )
    assert_good_clusters(
        rates_pdf,
        cluster_trajectories(
            spark.createDataFrame(rates_pdf), Study(2007, 2007), 5
        ).toPandas(),
    )


def test_forecast_beats_naive_baseline_and_stores_error_metrics(
    spark, medium_data, store
):
    forecast_pdf = (
        forecast_county_rates(spark, medium_data, output=store.root).toPandas().dropna()
    )
    errors = (
        forecast_pdf[["predicted_percent", "last_percent"]]
        .sub(forecast_pdf.actual_percent, axis=0)
        .abs()
        .mean()
        .tolist()
    )
    assert errors[0] < 0.9 * errors[1]
    assert_same_rows(
        store.table("forecast_errors").read(), [(len(forecast_pdf), *errors)]
    )


def test_forecast_covers_every_county_with_prior_year_rate(
    spark, data_dir, either_plan
):
    yearly_pdf = (
        load_rates_pdf(data_dir)
        .pivot_table(Y, ["state", "county"], "year")
        .dropna(subset=2010)
    )
    last_two_years = yearly_pdf[[2010, 2011]].itertuples()
    expected = [
        (*key, last, None if math.isnan(actual) else actual)
        for key, last, actual in last_two_years
    ]
    forecast_df = forecast_county_rates(spark, data_dir)
    assert_same_rows(forecast_df.drop("predicted_percent"), expected)
    assert all(0 <= row.predicted_percent < math.inf for row in forecast_df.collect())


def test_forecast_has_no_target_leakage(spark, small_data):
    rates_df = counties.county_suicide_rates(spark, small_data)
    unemployment_df = counties.clean_unemployment(
        read_source(spark, small_data, "county_unemployment"), Study()
    )
    with_target_df, without_target_df = (
        forecast_rates(df, unemployment_df, 2011).drop("actual_percent")
        for df in (rates_df, rates_df.where(F.col("year") < 2011))
    )
    assert_same_rows(with_target_df, without_target_df, tolerance=0)
