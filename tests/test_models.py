"""Test approximation error bounds, fits against reference implementations, and models against baselines."""

import numpy as np
import pandas as pd
import pytest

from lotledger.analytics import estimates
from lotledger.models import categories, forecast, indexes, segments, valuation
from lotledger.statements import build_statement
from tests.helpers import (
    write_input_files,
    assert_same_rows,
    figures,
    make_df,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    sales,
    read_input_rows,
)


def read_dated_sales(input_dir):
    return run_sql(input_dir, build_statement("dated_sales")).to_pandas()


@pytest.fixture(scope="module")
def published(data_dir):
    return read_dated_sales(data_dir)


@pytest.fixture(scope="module")
def other_future(spark, data_dir, published, tmp_path_factory):
    """Write a reordered copy of the sales across three files, with different prices and fewer sales in 2022."""
    ids_2022 = set(published.row_id[published.sale_year == 2022])
    rows = [
        {**row, "sale_price": "9000000"} if row["row_id"] in ids_2022 else row
        for row in reversed(read_input_rows(data_dir, "sales_raw"))
        if row["row_id"] not in ids_2022 or row["row_id"] % 2
    ]
    input_dir = write_input_files(
        tmp_path_factory.mktemp("future"),
        address_patches=read_input_rows(data_dir, "address_patches"),
    )
    for part in range(3):
        write_input_files(input_dir, sales_raw=rows[part::3])
    return input_dir


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dir):
    published = read_dated_sales(any_dir)
    prices_by_period = (
        pd.concat([published, published.assign(year="all")])
        .groupby(["borough", "year"])
        .sale_price
    )
    rows = estimates.approx_price_quantiles(spark, any_dir).collect()
    assert len(rows) == prices_by_period.ngroups
    for row in rows:
        prices = (
            prices_by_period.get_group((row.borough, row.period))
            .sort_values()
            .to_numpy()
        )
        assert row.sale_count == len(prices)
        for name, quantile in estimates.PERCENTILES.items():
            assert (
                abs(
                    np.flatnonzero(prices == row[name]) + 1 - quantile * len(prices)
                ).min()
                <= 0.005 * len(prices) + 1
            )


def test_approx_distinct_lots_are_within_five_percent(spark, any_dir):
    published = read_dated_sales(any_dir)
    lot_sales = published.dropna(subset=["borough", "block", "lot"])
    rows = estimates.approx_distinct_lots(spark, any_dir).collect()
    assert sum(row.sale_count for row in rows) == len(lot_sales)
    for row in rows:
        cumulative_sales = lot_sales[
            (lot_sales.borough == row.borough) & (lot_sales.sale_year <= row.sale_year)
        ]
        year_sales = cumulative_sales[cumulative_sales.sale_year == row.sale_year]
        assert row.lots_sold == pytest.approx(
            year_sales.groupby(["block", "lot"]).ngroups, rel=0.05, abs=3
        )
        assert row.lots_sold_so_far == pytest.approx(
            cumulative_sales.groupby(["block", "lot"]).ngroups, rel=0.05, abs=3
        )


def test_high_cardinality_lot_estimates_ignore_order_and_duplicates(spark):
    lots_df = spark.range(60_000, numPartitions=1).selectExpr(
        "1 AS borough",
        "2003 + id % 2 AS sale_year",
        "id DIV 100 AS block",
        "id % 100 AS lot",
    )
    baseline = collect_sorted_rows(
        estimates.estimate_distinct_lots(lots_df),
        "sale_year",
        "lots_sold",
        "lots_sold_so_far",
    )
    assert (
        collect_sorted_rows(
            estimates.estimate_distinct_lots(
                lots_df.union(lots_df).repartition(5)
            ).drop("borough", "sale_count")
        )
        == baseline
    )
    assert baseline[1] == pytest.approx((2004, 30_000, 60_000), rel=0.05)


def test_stratified_sample_is_uniform_and_deterministic(
    spark, data_dir, published, other_future
):
    def sample_row_ids(input_dir, **options):
        return {
            row.row_id
            for row in estimates.sample_for_charts(
                spark, input_dir, **options
            ).collect()
        }

    sampled_ids = sample_row_ids(data_dir)
    strata = published.groupby(["borough", "sale_year"])
    is_sampled = published.row_id.isin(sampled_ids)
    assert (
        published[is_sampled]
        .groupby(["borough", "sale_year"])
        .size()
        .equals(strata.size().clip(upper=50))
    )
    in_lower_half = (strata.row_id.rank(pct=True) <= 0.5)[
        is_sampled & (strata.row_id.transform("size") > 50)
    ]
    assert abs(in_lower_half.mean() - 0.5) <= 0.01 + 2 / len(in_lower_half) ** 0.5
    pre_2022_ids = set(published.row_id[published.sale_year < 2022])
    assert sample_row_ids(other_future) & pre_2022_ids == sampled_ids & pre_2022_ids
    assert sample_row_ids(data_dir, seed=2) != sampled_ids


def test_median_polish_matches_pandas(spark, any_dir):
    published = read_dated_sales(any_dir)
    valid_sales = published.dropna(subset=["borough", "neighborhood"])
    levels = {
        "neighborhood": valid_sales.borough.astype(int).astype(str)
        + "/"
        + valid_sales.neighborhood,
        "category": valid_sales.building_class_category,
        "year": valid_sales.year,
    }
    effects = pd.DataFrame(0.0, valid_sales.index, list(levels))
    for factor in list(levels) * 5:
        residuals = np.log(valid_sales.sale_price) - effects.drop(columns=factor).sum(
            axis=1
        )
        effects[factor] = residuals.groupby(levels[factor]).transform("median")
    expected = [
        (factor, level, len(group), float(np.exp(group.iloc[0])))
        for factor in levels
        for level, group in effects[factor].groupby(levels[factor])
    ]
    assert_same_rows(
        collect_sorted_rows(indexes.mix_adjusted_price_levels(spark, any_dir)),
        sort_rows(expected),
    )


def test_repeat_sales_index_matches_least_squares_solution(spark, any_dir):
    expected = []
    for borough, pairs in (
        run_sql(any_dir, build_statement("repeat_sale_pairs"))
        .to_pandas()
        .groupby("borough")
    ):
        purchase_dummies, resale_dummies = (
            pd.get_dummies(pd.to_datetime(pairs[date_col]).dt.year, dtype=float)
            for date_col in pairs.columns[3:5]
        )
        design = resale_dummies.sub(purchase_dummies, fill_value=0)
        log_levels = np.linalg.lstsq(design.iloc[:, 1:], np.log(pairs.price_ratio))[0]
        expected += zip(
            [borough] * design.shape[1],
            design,
            map(int, design.abs().sum()),
            100 * np.exp([0, *log_levels]),
        )
    assert_same_rows(
        collect_sorted_rows(indexes.repeat_sales_index(spark, any_dir)),
        sort_rows(expected),
    )


def test_repeat_sales_index_omits_years_disconnected_from_base_year(spark, tmp_path):
    transactions = [
        (1, 2005, 2),
        (1, 2009, 4),
        (2, 2007, 8),
        (2, 2009, 4),
        (3, 2006, 2),
        (3, 2008, 9),
    ]
    rows = [
        {"lot": str(lot), "sale_date": f"{year}-01-01", "sale_price": f"{price}e5"}
        for lot, year, price in transactions
    ]
    result = indexes.repeat_sales_index(
        spark, write_input_files(tmp_path, sales_raw=sales(*rows), address_patches=[])
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [(1, 2005, 1, 100.0), (1, 2007, 1, 400.0), (1, 2009, 2, 200.0)],
    )


def test_hedonic_regression_matches_numpy(spark, data_dir, published):
    has_features = (
        published[["gross_square_feet", "land_square_feet", "year_built"]] > 0
    ).all(axis=1)
    expected = []
    for borough, houses in published[published.is_house & has_features].groupby(
        "borough"
    ):
        terms = {
            "intercept": 1.0,
            "log_gross": np.log(houses.gross_square_feet),
            "log_land": np.log(houses.land_square_feet),
            "age": houses.sale_year - houses.year_built,
            "years_since_2003": houses.sale_year - 2003,
        }
        log_prices = np.log(houses.sale_price)
        coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
            pd.DataFrame(terms), log_prices
        )
        r_squared = 1 - residual_sum_squares / (
            log_prices.var(ddof=0) * len(log_prices)
        )
        expected += [
            (int(borough), *term, len(log_prices), r_squared)
            for term in zip(terms, coefficients)
        ]
    assert_same_rows(
        collect_sorted_rows(indexes.fit_price_drivers(spark, data_dir)),
        sort_rows(expected),
    )


def test_hedonic_regression_requires_unique_solution_but_allows_constant_price(
    spark, tmp_path
):
    def make_house_sale(borough, i, **overrides):
        areas = {
            "gross_square_feet": str(1000 + i * i),
            "land_square_feet": str(2000 + i % 7 * 100),
        }
        years = {
            "year_built": str(1900 + i % 11),
            "sale_date": f"{2003 + i % 13}-01-01",
        }
        return {"borough": str(borough), **areas, **years, **overrides}

    rows = [make_house_sale(1, i) for i in range(30)] + [
        make_house_sale(2, i) for i in range(29)
    ]
    rows += [make_house_sale(3, i, year_built="1950") for i in range(40)]
    rows += [make_house_sale(4, i, land_square_feet="2001") for i in range(40)]
    result = indexes.fit_price_drivers(
        spark, write_input_files(tmp_path, sales_raw=sales(*rows), address_patches=[])
    )
    assert collect_sorted_rows(result, "borough", "r_squared") == [(1, None)] * 5


def test_valuation_beats_baseline_without_data_leakage(
    spark, data_dir, published, other_future, tmp_path
):
    result = (
        valuation.predict_sale_prices(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("row_id")
    )
    assert sorted(result.index) == sorted(published.row_id[published.sale_year > 2020])
    error = (
        np.log(result.predicted_price / result.sale_price).abs().median(skipna=False)
    )
    baseline_error = (
        np.log(
            published.sale_price[published.sale_year == 2020].median()
            / result.sale_price
        )
        .abs()
        .median()
    )
    assert error <= 0.5 * baseline_error
    metrics = figures(tmp_path, "predict_sale_prices")
    assert metrics == pytest.approx(
        {"median_error": error, "baseline_median_error": baseline_error}
    )

    perturbed_result = (
        valuation.predict_sale_prices(spark, other_future)
        .toPandas()
        .set_index("row_id")
    )
    assert perturbed_result.predicted_price.equals(
        result.predicted_price[perturbed_result.index]
    )


def test_category_classifier_is_accurate_and_deterministic(
    spark, data_dir, published, other_future, tmp_path
):
    result = (
        categories.classify_categories(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("row_id")
    )
    is_training = (
        published.sale_year <= 2020
    ) & published.building_class_category.str.match("[0-9]{2}")
    assert sorted(result.index) == sorted(published.row_id[~is_training])
    assert set(result.predicted_code) <= set(
        published.building_class_category[is_training].str[:2]
    )
    holdout = result.dropna(subset="known_code")
    assert (holdout.predicted_code == holdout.known_code).mean() >= 0.85
    report = spark.read.parquet(
        f"{tmp_path}/reports/classify_categories/accuracy_by_category"
    ).toPandas()
    assert report.sales @ report.accuracy == pytest.approx(
        (holdout.predicted_code == holdout.known_code).sum()
    )

    perturbed_result = (
        categories.classify_categories(spark, other_future)
        .toPandas()
        .set_index("row_id")
    )
    unchanged_ids = published.row_id[~is_training & (published.sale_year < 2022)]
    assert perturbed_result.predicted_code[unchanged_ids].equals(
        result.predicted_code[unchanged_ids]
    )


def test_models_predict_price_and_category_for_edge_case_sales(
    spark, odd_dir, as_if_large
):
    published = read_dated_sales(odd_dir)
    prices = dict(
        collect_sorted_rows(
            valuation.predict_sale_prices(spark, odd_dir), "row_id", "predicted_price"
        )
    )
    assert sorted(prices) == sorted(published.row_id[published.sale_year > 2020])
    assert all(0 < price < np.inf for price in prices.values())
    codes = dict(
        collect_sorted_rows(
            categories.classify_categories(spark, odd_dir), "row_id", "predicted_code"
        )
    )
    assert prices.keys() < codes.keys()
    assert set(codes.values()) <= set(
        published.building_class_category[published.sale_year <= 2020].str[:2]
    )


def test_clustering_converges_near_best_random_restart(spark, data_dir, published):
    result = (
        segments.cluster_neighborhoods(spark, data_dir)
        .toPandas()
        .sort_values(["borough", "neighborhood"])
    )
    groups = published.groupby(["borough", "neighborhood"])
    features = pd.concat(
        [
            np.log(groups.sale_price.median()),
            groups.is_house.mean(),
            groups.is_flat.mean(),
        ],
        axis=1,
    )
    points = result[list(segments.FEATURES)].to_numpy()
    assert points == pytest.approx(features[groups.size() >= 10].to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def run_k_means_step(labels):
        distances = (
            (points[:, None] - pd.DataFrame(points).groupby(labels).mean().to_numpy())
            ** 2
        ).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1).sum()

    labels, cost = run_k_means_step(result.segment.to_numpy())
    assert set(labels) == {0, 1, 2, 3}
    assert list(labels) == list(result.segment)
    for seed in range(30):
        restart_labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(20):
            restart_labels, restart_cost = run_k_means_step(restart_labels)
        assert cost <= 1.02 * restart_cost


@pytest.mark.parametrize(
    ("values", "used"),
    [([5.0] * 3, 1), ([0.0, 0.0, 1.0], 2), ([0.0, 1e-3, 2e-3, 1e3], 4)],
)
def test_k_means_assigns_one_cluster_per_distinct_point_up_to_k(spark, values, used):
    df = make_df(
        spark, [(value, 0.1) for value in values], "varying double, constant double"
    )
    assert {
        row.segment for row in segments.k_means(df, df.columns, 4).collect()
    } == set(range(used))


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, data_dir, published, other_future, tmp_path
):
    result = forecast.forecast_monthly_sales(spark, data_dir, tmp_path)
    counts = published.groupby(
        ["borough", "sale_year", published.sale_date.dt.month]
    ).size()
    rows = collect_sorted_rows(result)
    assert len(rows) == 12 * published.borough.nunique()
    assert all(
        actual == counts.get((borough, 2022, month.month), 0)
        for borough, month, actual, _ in rows
    )
    error = sum(abs(predicted - actual) for *_, actual, predicted in rows)
    baseline_error = sum(
        abs(counts.get((borough, 2021, month.month), 0) - actual)
        for borough, month, actual, _ in rows
    )
    assert error <= baseline_error
    metrics = figures(tmp_path, "forecast_monthly_sales")
    assert (
        metrics["absolute_error"],
        metrics["baseline_absolute_error"],
    ) == pytest.approx((error, baseline_error))

    perturbed_result = forecast.forecast_monthly_sales(spark, other_future)
    assert collect_sorted_rows(
        perturbed_result.drop("actual_sales")
    ) == collect_sorted_rows(result.drop("actual_sales"))


def test_forecast_is_robust_to_spike_of_duplicates(spark, tmp_path):
    monthly_rows = [
        {"sale_date": f"{year}-{month:02d}-01"}
        for year in range(2003, 2022)
        for month in range(1, 13)
    ]
    input_dir = write_input_files(
        tmp_path,
        sales_raw=sales(*monthly_rows * 2, *[monthly_rows[100]] * 2000),
        address_patches=[],
    )
    forecasts = [
        row.forecast_sales
        for row in forecast.forecast_monthly_sales(spark, input_dir).collect()
    ]
    assert forecasts == pytest.approx([2] * 12, rel=0.1)
