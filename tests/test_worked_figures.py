"""Test each market metric on small inputs against hand-computed results, focusing on boundary cases."""

from datetime import date

import pytest

from tests.helpers import assert_same_rows, sales

HOUSE = "01 ONE FAMILY HOMES"
FLAT = "13 CONDOS"
SHOP = "22 STORES"


def sold(*prices_in_thousands, on="2022-06-15", **overrides):
    """Build overrides of the default sale, one per price (in thousands), with date ``on`` and extra ``overrides``."""
    return [
        {"sale_price": str(1000 * price), "sale_date": on, **overrides}
        for price in prices_in_thousands
    ]


@pytest.fixture
def figure(worked):
    return lambda name, records, **tables: worked(
        name, sales_raw=sales(*records), **tables
    )


def test_cube_distinguishes_null_borough_from_rollup_total(figure):
    rows = figure("dashboard_cube", sold(200, 400) + sold(900, borough=None))
    by_borough = [(None, 1, 900_000, 900_000), (1, 2, 600_000, 300_000)]
    assert [
        (level, borough, *metrics)
        for level, _, borough, _, *metrics in rows
        if level >= 5
    ] == [
        *[(5, *group) for group in by_borough],
        (6, None, 3, 1_500_000, 400_000),
        (7, None, 3, 1_500_000, 400_000),
    ]
    assert (
        len(rows) == 12
        and rows[0][:4] == (0, 2022, None, HOUSE)
        and rows[-1][:4] == (7, None, None, None)
    )


def test_price_growth_is_null_when_base_year_is_missing(figure):
    records = (
        sold(200, on="2015-01-01")
        + sold(250, on="2016-12-31")
        + sold(400, 600, on="2020-01-01")
        + sold(750)
    )
    assert [row[2:] for row in figure("neighborhood_price_growth", records)] == [
        (2015, 1, 200_000, None, None),
        (2016, 1, 250_000, 1.25, None),
        (2020, 2, 500_000, None, 2.5),
        (2022, 1, 750_000, None, None),
    ]


def test_trailing_window_excludes_sales_after_twelve_months(figure):
    rows = figure(
        "trailing_year_trend",
        sold(200, 300, on="2010-01-31") + sold(900, on="2010-12-01"),
    )
    by_month = {(month.year, month.month): metrics for _, month, *metrics in rows}
    assert len(rows) == 240
    assert [
        by_month[month]
        for month in [(2009, 12), (2010, 1), (2010, 12), (2011, 1), (2011, 12)]
    ] == [
        [0, 0, None],
        [2, 2, 250_000],
        [1, 3, 300_000],
        [0, 1, 900_000],
        [0, 0, None],
    ]


def test_quartiles_interpolate_and_exclude_null_or_zero_areas(figure):
    missing_area = sold(500, gross_square_feet="0") + sold(500, gross_square_feet=None)
    rows = figure(
        "price_per_square_foot",
        sold(200, 300, 400, 800, gross_square_feet="1000") + missing_area,
    )
    assert rows == [(1, "ELMVALE", 2022, 4, 275, 350, 500)]


def test_price_band_lower_bound_is_inclusive(figure):
    assert [
        row[2:] for row in figure("price_bands", sold(124.5, 125, 249.5, 250, 90_000))
    ] == [
        (125_000, 2, 0.5, 0.5),
        (250_000, 1, 0.25, 0.75),
        (5_000_000, 1, 0.25, 1),
    ]


def test_home_type_without_sales_has_zero_count(figure):
    excluded = sold(900, building_class_category=SHOP) + sold(
        500, building_class_category=None
    )
    assert figure("home_type_mix", sold(200, 300, 700) + excluded) == [
        (1, "ELMVALE", 3, 0, 2, 300_000, None, 700_000)
    ]


def test_shortlist_uses_inclusive_thresholds_and_breaks_ties_by_price(figure):
    non_matching = (
        sold(901)
        + sold(500, gross_square_feet="1499")
        + sold(500, gross_square_feet=None)
    )
    excluded = sold(500, on="2019-12-31") + sold(500, building_class_category=FLAT)
    other_neighborhoods = sold(800, neighborhood="Z") + sold(
        850, 900, on="2020-01-01", neighborhood="Y"
    )
    other_neighborhoods += sold(950, neighborhood="X")
    assert figure(
        "shortlist_neighborhoods",
        sold(900, gross_square_feet="1500")
        + non_matching
        + excluded
        + other_neighborhoods,
    ) == [
        (1, "ELMVALE", 4, 1, 0.25, 900_000, 3),
        (1, "Y", 2, 2, 1, 875_000, 1),
        (1, "Z", 1, 1, 1, 800_000, 2),
    ]


def test_seasonal_pattern_normalizes_prices_within_each_year(figure):
    records = (
        sold(200, on="2010-01-09")
        + sold(600, on="2010-06-09")
        + sold(750, on="2022-01-09")
        + sold(1250)
    )
    assert figure("seasonal_pattern", records) == [
        (1, 1, 2, 0.5, 0.625),
        (1, 6, 2, 0.5, 1.375),
    ]


def test_drawdowns_break_peak_and_trough_ties_by_earliest_year(figure):
    medians = {2005: 400, 2006: 400, 2007: 300, 2008: 300, 2010: 399, 2011: 400}
    records = [
        sale
        for year, price in medians.items()
        for sale in sold(price, on=f"{year}-03-01") * 5
    ]
    below_min_count = sold(130, on="2009-03-01") * 4
    no_drawdown = sold(200, neighborhood="UP") * 5
    assert figure("price_drawdowns", records + below_min_count + no_drawdown) == [
        (1, "ELMVALE", 2005, 2007, 0.75, 2011)
    ]


def test_multi_lot_deal_requires_two_lots_with_same_block_date_and_price(figure):
    deal_sales = sold(900, 900) + sold(900, on="2022-06-15 23:59:59", lot="6")
    other_sales = (
        sold(300, 300)
        + sold(900, lot="7", block="11")
        + sold(900, on="2022-06-16", lot="8")
    )
    assert figure("multi_lot_deals", deal_sales + other_sales) == [
        (1, 10, date(2022, 6, 15), 900_000, 2, 3, 450_000, 1_800_000)
    ]


def test_comparable_sales_use_1_to_365_day_lookback(figure):
    records = (
        sold(200, on="2021-06-14")
        + sold(400, on="2021-06-15")
        + sold(600)
        + sold(800, on="2022-06-15 18:00:00")
    )
    assert figure(
        "comparable_sales", records + sold(500, building_class_category=FLAT)
    ) == [
        (1, 0, None, None),
        (2, 1, 200_000, 2),
        (3, 1, 400_000, 1.5),
        (4, 1, 400_000, 2),
        (5, 0, None, None),
    ]


def test_flags_outliers_beyond_five_median_absolute_deviations(figure):
    peers = sold(449, 490, 500, 500, 500, 510, 550, 551, 495)
    ineligible = sold(200, 201, 202, 9000, neighborhood="FEW") + sold(
        200, 200, 200, 200, 9000, neighborhood="EVEN"
    )
    assert figure("flag_price_outliers", peers + ineligible) == [
        (1, 449_000, 500_000, 10_000, "low"),
        (8, 551_000, 500_000, 10_000, "high"),
    ]


def test_class_changes_count_sales_and_distinct_lots(figure):
    def make_sale(final_class, lot):
        return {"building_class_as_of_final_roll": final_class, "lot": lot}

    records = [
        make_sale("A9", "1"),
        make_sale("C0", "2"),
        make_sale("C1", "2"),
        make_sale("C0", "3"),
        make_sale(None, "4"),
    ]
    assert figure("building_class_changes", records) == [
        (1, "A", "A", 1, 1, 0.25),
        (1, "A", "C", 3, 2, 0.75),
    ]


def test_enrichment_uses_lowest_lot_id_and_keeps_unmatched_sales(figure):
    tax_lots = [
        (8, 1, 10, 5, "C", 1, 9, 9, 9),
        (7, 1, 10, 5, "R", 2000, 2, -3, 4),
        (9, 1, 10, 6, None, 0, 1, None, 0),
    ]
    assert figure(
        "enrich_with_tax_lots",
        [{"lot": "5.0"}, {"lot": "6"}, {"lot": None}],
        tax_lots=tax_lots,
    ) == [
        (1, 500_000, 7, "R", 2000, 2, -3, 4, 250),
        (2, 500_000, 9, None, 0, 1, None, 0, None),
        (3, 500_000, *[None] * 7),
    ]


def test_turnover_counts_distinct_lots_sold(figure):
    tax_lots = [
        (lot, 1, 10, lot, zoning, 0, 1, 0, 0)
        for lot, zoning in [(5, "R"), (6, "R"), (7, None)]
    ]
    records = sold(200, 300, 300) + sold(100, lot="6") + sold(500, lot="99")
    assert figure("lot_turnover", records, tax_lots=tax_lots) == [
        (1, None, 1, 1, 0, 0),
        (1, "R", 2, 1, 3, 0.5),
    ]


def test_price_grid_floors_negative_coordinates(figure):
    tax_lots = [
        (lot, 1, 10, lot, "R", 0, 1, x, y)
        for lot, x, y in [(5, -1, 999), (6, -1001, 1000), (7, 0, None)]
    ]
    assert figure(
        "price_map_grid",
        sold(200) + sold(400, lot="6") + sold(900, lot="7"),
        tax_lots=tax_lots,
    ) == [
        (1000, -2, 1, 2022, 1, 400_000),
        (1000, -1, 0, 2022, 1, 200_000),
        (4000, -1, 0, 2022, 2, 300_000),
        (16000, -1, 0, 2022, 2, 300_000),
    ]


def test_affordability_uses_demographics_as_of_sale_year_even_if_null(figure):
    demographics = [(31001, 2010, 70, 60_000, 1000), (31001, 2012, None, 0, None)]
    records = [
        sale for year in (2009, 2011, 2012) for sale in sold(240, on=f"{year}-05-05")
    ]
    records += sold(900, zip_code="0") + sold(900, building_class_category=SHOP)
    assert [
        row[1:]
        for row in figure(
            "affordability_by_zip", records, zip_demographics=demographics
        )
    ] == [
        (2009, 1, 240_000, None, None, None, None),
        (2011, 1, 240_000, 2010, 70, 4, 20),
        (2012, 1, 240_000, 2012, None, None, None),
    ]


def test_frequent_addresses_ignore_apartment_numbers_and_padding_but_not_case(figure):
    records = [{}] * 3996 + [
        {"address": address}
        for address in ("9 ELM ST, 2", "9 ELM ST \t", "9 elm st", "7 ELM ST")
    ]
    assert figure("frequent_addresses", records) == [
        (1, "5 OAK WAY", 3996),
        (1, "9 ELM ST", 2),
    ]


def test_correlations_require_three_zip_codes_and_nonzero_variance(figure):
    prices_by_year = {2010: (200, 200, 200), 2015: (200, 400, 600)}
    records = [
        sale
        for year in prices_by_year
        for zip_code, price in enumerate(prices_by_year[year], 1)
        for sale in sold(price, on=f"{year}-01-01", zip_code=str(zip_code))
    ]
    demographics = [
        (1, 2010, 10, 10, 5),
        (2, 2010, 20, 10, 5),
        (3, 2010, 30, 10, 0),
        (1, 2014, 9, 9, 9),
    ]
    demographics += [(1, 2015, 20, 10, 3), (2, 2015, 40, 30, 2), (3, 2015, 60, 20, 1)]
    expected = [
        (2010, "median_income", 3, None, 0, None),
        (2010, "median_rent", 2, None, 0, None),
        (2010, "population", 3, None, 0, None),
        (2015, "median_income", 3, 0.5, 3, 0.5),
        (2015, "median_rent", 3, -1.0, 2, None),
        (2015, "population", 3, 1.0, 3, None),
    ]
    assert_same_rows(
        figure(
            "correlate_prices_with_demographics", records, zip_demographics=demographics
        ),
        expected,
    )
