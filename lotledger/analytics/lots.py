"""Spatial analytics: join sales to tax lots, aggregate them on a map grid, and group lots into sites."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.analytics.published import published_sales
from lotledger.functions.text import strip_trailing_whitespace, upper_ascii
from lotledger.operators.components import connected_components
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.neighbors import find_nearest_neighbors
from lotledger.operators.quantiles import median_prices
from lotledger.operators.ranking import top_n_per_group
from lotledger.operators.sizing import fits_broadcast
from lotledger.reports import Run, observe_metrics
from lotledger.rules import PUBLISHED_YEARS
from lotledger.schema import LOT
from lotledger.sources.tables import read_table
from lotledger.workspace import materialize, store

ZOOM_LEVELS = (1_000, 4_000, 16_000)


def join_lot_details(sales: DataFrame, tax_lots: DataFrame) -> DataFrame:
    """Left join each sale's id and price to ``tax_lots``. Lot details are null for unmatched sales."""
    detail_cols = ["lot_id", "zoning", "lot_area", "floors", "x_feet", "y_feet"]
    facts = sales.select("row_id", *LOT, "sale_price")
    lots = _deduplicate_lots(tax_lots)
    # Without a broadcast the join scans the fact table twice, so materialize it to avoid repeating costly cleaning.
    joined = skew_aware_join(
        facts if fits_broadcast(lots) else materialize(facts),
        lots,
        LOT,
        "left",
        ["row_id"],
    )
    price_per_sqft = F.when(
        F.col("lot_area") > 0, F.col("sale_price") / F.col("lot_area")
    ).alias("price_per_lot_foot")
    return joined.select("row_id", "sale_price", *detail_cols, price_per_sqft)


def compute_turnover(sales: DataFrame, tax_lots: DataFrame) -> DataFrame:
    """Count lots, unsold lots and sales per borough and zoning, and compute the share of lots sold."""
    sales_per_lot = materialize(sales.groupBy(*LOT).agg(F.count("*").alias("sales")))
    return (
        tax_lots.join(sales_per_lot, list(LOT), "left")
        .groupBy("borough", "zoning")
        .agg(
            F.count("*").alias("lot_count"),
            F.count_if(F.isnull("sales")).alias("unsold_lots"),
            F.zeroifnull(F.sum("sales")).alias("sale_count"),
            (F.count("sales") / F.count("*")).alias("sold_share"),
        )
    )


def aggregate_prices_by_grid(
    sales: DataFrame, tax_lots: DataFrame, cell_sizes: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Compute the yearly sale count and median price per square grid cell, for each of ``cell_sizes`` (in feet)."""
    counts = materialize(sales.groupBy(*LOT, "sale_year", "sale_price").count())
    coords = _deduplicate_lots(_filter_geocoded_lots(tax_lots)).select(
        *LOT, "x_feet", "y_feet"
    )
    cell_cols = {
        f"cell_{axis}": F.floor(F.col(f"{axis}_feet") / F.col("cell_feet")).cast("int")
        for axis in "xy"
    }
    geocoded_counts = skew_aware_join(counts, coords, LOT).withColumn(
        "cell_feet", F.explode(F.lit(list(cell_sizes)))
    )
    return median_prices(
        geocoded_counts.withColumns(cell_cols),
        ["cell_feet", *cell_cols, "sale_year"],
        weight="count",
    )


def find_nearest_sales(
    sales: DataFrame, tax_lots: DataFrame, k: int = 3, radius: int = 500
) -> DataFrame:
    """For each geocoded lot, find the ``k`` nearest other lots in ``sales`` within ``radius`` feet.

    Lots with the same coordinates, such as flats in one building, share a single search. It fetches ``k + 1`` neighbors
    because each lot is then excluded from its own results.
    """
    coord_cols = [F.col(f"{axis}_feet").cast("bigint").alias(axis) for axis in "xy"]
    lots = _filter_geocoded_lots(tax_lots).select("lot_id", *LOT, *coord_cols)
    latest_prices = sales.groupBy(*LOT).agg(
        F.max_by("sale_price", F.struct("sale_date", "row_id")).alias("sale_price")
    )
    sold_lots = lots.join(materialize(latest_prices), list(LOT)).select(
        "lot_id", "x", "y", "sale_price"
    )
    candidates = find_nearest_neighbors(
        lots,
        sold_lots.toDF("target_id", "target_x", "target_y", "sale_price"),
        k + 1,
        radius,
    )

    nearest = F.sort_array(
        F.collect_list(F.struct("squared_distance", "target_id", "sale_price"))
    ).alias("nearest")
    neighbors = F.slice(
        F.filter("nearest", lambda neighbor: neighbor["target_id"] != F.col("lot_id")),
        1,
        k,
    )
    return (
        skew_aware_join(
            lots,
            materialize(candidates.groupBy("x", "y").agg(nearest)),
            ["x", "y"],
            spread_by=["lot_id"],
        )
        .select("lot_id", F.posexplode(neighbors).alias("position", "neighbor"))
        .select(
            "lot_id",
            (F.col("position") + 1).alias("place"),
            F.col("neighbor.target_id").alias("neighbor_lot_id"),
            F.sqrt("neighbor.squared_distance").alias("distance_feet"),
            "neighbor.sale_price",
        )
    )


def group_lots_into_sites(sales: DataFrame) -> DataFrame:
    """Label each sold lot with its site's minimum lot key and size.

    A site is a connected component of lots linked by shared addresses. Each lot is linked to the minimum lot at its
    address, which gives the same components as linking all pairs but needs only one edge per lot and address.
    """
    address = upper_ascii(strip_trailing_whitespace(F.col("address")))
    raw_addresses = sales.select(
        *LOT, "zip_code", F.rtrim("address").alias("address")
    ).distinct()
    lot_addresses = materialize(
        raw_addresses.withColumns({"node": _encode_lot_key(), "address": address})
    )

    address_keys = ["zip_code", "address"]
    shared_addresses = (
        lot_addresses.filter((F.col("zip_code") > 0) & (F.col("address") != ""))
        .groupBy(*address_keys)
        .agg(F.min("node").alias("least"), F.max("node").alias("greatest"))
        .filter(F.col("least") < F.col("greatest"))
    )
    edges = (
        skew_aware_join(
            lot_addresses,
            materialize(shared_addresses),
            address_keys,
            spread_by=["node"],
        )
        .select("least", "node")
        .toDF("a", "b")
    )

    lots = (
        lot_addresses.select("node", *LOT)
        .distinct()
        .join(connected_components(edges), "node", "left")
    )
    members = materialize(
        lots.select(*LOT, F.coalesce("component", "node").alias("component"))
    )
    sites = members.groupBy("component").agg(
        F.min(F.struct(*LOT)).alias("site"), F.count("*").alias("site_size")
    )
    site_cols = [F.col(f"site.{name}").alias(f"site_{name}") for name in LOT]
    return skew_aware_join(members, materialize(sites), ["component"]).select(
        *LOT, *site_cols, "site_size"
    )


def enrich_with_tax_lots(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Enrich published sales with tax lot details and write the result.

    Returns one row per sale, with the lot details and the price per square foot of land. The run report records the
    number of unmatched sales.
    """
    run = Run(spark, "enrich_with_tax_lots", root)
    sales = published_sales(spark, data_dir, stored=published)
    enriched = join_lot_details(sales, read_table(spark, data_dir, "tax_lots"))
    observed, observation = observe_metrics(
        enriched, {"sales_without_lot": F.count_if(F.isnull("lot_id"))}
    )
    stored = store(observed, run.path("prod/enriched_sales"))
    run.report(**observation.get)
    return stored


def lot_turnover(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compute lot turnover by borough and zoning.

    Returns one row per borough and zoning in ``tax_lots``, with lot and sale counts and the share of lots ever sold.
    """
    return compute_turnover(
        published_sales(spark, data_dir, stored=published),
        read_table(spark, data_dir, "tax_lots"),
    )


def price_map_grid(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Bin sales into grid cells of 1,000, 4,000 and 16,000 feet.

    Returns one row per cell size, cell and year, with the sale count and median price.
    """
    sales = published_sales(spark, data_dir, *LOT, stored=published)
    return aggregate_prices_by_grid(sales, read_table(spark, data_dir, "tax_lots"))


def nearest_sold_lots(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    radius: int = 500,
    published: str | None = None,
) -> DataFrame:
    """Find recent sale prices near each geocoded lot.

    Returns up to ``count`` rows per lot: the nearest other lots within ``radius`` feet sold in the last published year.
    """
    sales = published_sales(
        spark, data_dir, years=PUBLISHED_YEARS[-1:], stored=published
    )
    return find_nearest_sales(
        sales, read_table(spark, data_dir, "tax_lots"), count, radius
    )


def link_lots_by_address(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Group lots that share an address, such as the flats of a condominium, into sites.

    Returns one row per sold lot, with its site's identifier (the minimum lot key) and lot count.
    """
    return group_lots_into_sites(
        published_sales(spark, data_dir, *LOT, stored=published)
    )


def _filter_geocoded_lots(tax_lots: DataFrame) -> DataFrame:
    return tax_lots.filter(F.isnotnull("x_feet") & F.isnotnull("y_feet"))


def _deduplicate_lots(tax_lots: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``lot_id`` for each lot so that joins don't duplicate sales."""
    return top_n_per_group(tax_lots, LOT, ["lot_id"], 1).drop("place")


def _encode_lot_key() -> Column:
    """Pack borough, block and lot into a unique integer key. Each field fits in 16 bits."""
    return (F.col("borough").cast("bigint") * 65_536 + F.col("block")) * 65_536 + F.col(
        "lot"
    )
