"""Jobs that audit the manually maintained cleaning rules against the data to find stale, wrong or missing rules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.text import (
    canonicalize_category,
    category_code,
    missing_to_null,
    collapse_whitespace,
    strip_whitespace,
    upper_ascii,
)
from lotledger.operators.cleaning import cast_columns, keep_rows, union_all
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.profiles import build_address_rules, clean_full, clean_market
from lotledger.operators.ranking import most_frequent_per_group
from lotledger.schema import BLOCK
from lotledger.sources.tables import read_table
from lotledger.workspace import materialize


def infer_neighborhood_names(raw: DataFrame) -> DataFrame:
    """Infer names for numeric neighborhood codes, returning one row per borough and ``code``.

    Each row has the sale count, the number of padded values, and each cleaning profile's mapped name and recoded count.
    ``nearest_name`` is chosen by nearest-neighbor vote: each sale votes for the most frequent name on the closest named
    block, by block number. It needs manual review. ``blocks_away`` is the maximum distance among its votes.
    """
    name = missing_to_null(strip_whitespace(F.col("neighborhood")))
    is_code = F.col("name").rlike(r"^[0-9]+\z")
    raw_counts = cast_columns(raw).groupBy(*BLOCK, "neighborhood").count()
    name_counts = materialize(
        raw_counts.groupBy(*BLOCK, name.alias("name")).agg(
            F.sum("count").alias("count")
        )
    )
    coded_sales = materialize(
        keep_rows(raw.withColumn("name", name), is_code).withColumnRenamed(
            "name", "code"
        )
    )

    stages = {
        "written": cast_columns(coded_sales),
        "full": clean_full(coded_sales),
        "market": clean_market(coded_sales),
    }
    recoded_name = F.when(
        strip_whitespace(F.col("neighborhood")) != F.col("code"), F.col("neighborhood")
    )
    name_exprs = {
        "written": F.col("neighborhood"),
        "full": recoded_name,
        "market": recoded_name,
    }
    sales = union_all(
        df.select("borough", "code", name_exprs[stage].alias(stage))
        for stage, df in stages.items()
    )
    metrics = sales.groupBy("borough", "code").agg(
        F.count("written").alias("sale_count"),
        F.count_if(F.col("written") != F.col("code")).alias("padded_count"),
        F.max("full").alias("full_name"),
        F.count("full").alias("full_recoded"),
        F.max("market").alias("market_name"),
        F.count("market").alias("market_recoded"),
    )
    block_counts = name_counts.dropna(subset=list(BLOCK))
    inferred = _vote_by_nearest_blocks(
        block_counts.filter(is_code),
        most_frequent_per_group(block_counts.filter(~is_code), BLOCK, "name"),
    )
    return metrics.join(inferred, ["borough", "code"], "left").fillna({"votes": 0})


def compute_patch_usage(raw: DataFrame, patches: DataFrame) -> DataFrame:
    """Count the matched sales, changed sales and ``near_misses`` for each address rule.

    A near miss differs from the rule's address only in case or whitespace, such as padding.
    """
    rules = build_address_rules(raw.sparkSession, patches)
    normalized_rules = materialize(
        rules.select(_normalize_address(F.col("address")), F.struct("*").alias("rule"))
    )
    sales = cast_columns(raw).select(
        "row_id",
        "address",
        "year_built",
        "zip_code",
        _normalize_address(F.col("address")),
    )

    is_exact = F.col("address") == F.col("rule.address")
    changes = [
        F.isnotnull(f"rule.{name}") & ~F.equal_null(f"rule.{name}", name)
        for name in ("year_built", "zip_code")
    ]
    conditions = {
        "matched_sales": is_exact,
        "changed_sales": is_exact & F.greatest(*changes),
        "near_misses": ~is_exact,
    }
    usage = (
        skew_aware_join(
            sales, normalized_rules, ["loose_address"], spread_by=["row_id"]
        )
        .groupBy("rule.address")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return rules.select("address").join(usage, "address", "left").fillna(0)


def find_category_merges(raw: DataFrame) -> DataFrame:
    """Find cleaned categories that share a two-digit code with a more frequent label, returned as ``merge_into``."""
    raw_counts = raw.groupBy("building_class_category").count()
    label_counts = materialize(
        raw_counts.groupBy(
            canonicalize_category(F.col("building_class_category")).alias("category")
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("code", category_code(F.ltrim("category")))
    ).filter(F.col("code").rlike("^[0-9]{2}"))
    merge_targets = most_frequent_per_group(label_counts, ["code"], "category").select(
        "code", F.col("category").alias("merge_into")
    )
    return (
        skew_aware_join(label_counts, materialize(merge_targets), ["code"])
        .filter(F.col("category") != F.col("merge_into"))
        .select("category", "merge_into", F.col("count").alias("sale_count"))
    )


def resolve_neighborhood_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric neighborhoods that each profile recodes and misses, and suggest names from nearby blocks."""
    return infer_neighborhood_names(read_table(spark, data_dir, "sales_raw"))


def audit_address_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which address patches still match and change sales, and how many they miss due to case or whitespace."""
    return compute_patch_usage(
        read_table(spark, data_dir, "sales_raw"),
        read_table(spark, data_dir, "address_patches"),
    )


def suggest_category_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category labels that share a code but remain distinct after cleaning."""
    return find_category_merges(read_table(spark, data_dir, "sales_raw"))


def _vote_by_nearest_blocks(
    coded_blocks: DataFrame, named_blocks: DataFrame
) -> DataFrame:
    """Choose a name for each code in ``coded_blocks`` by a sales-weighted vote of the nearest ``named_blocks``.

    Block numbers are 16-bit, which bounds the size of the window partitions.
    """
    blocks = (
        coded_blocks.select(*BLOCK)
        .distinct()
        .join(named_blocks.drop("count"), list(BLOCK), "full")
    )
    block_num = F.col("block").cast("int")
    named_block = F.when(
        F.isnotnull("name"), F.struct(block_num.alias("number"), "name")
    )
    neighbors = [
        F.last(named_block, True).over(Window.partitionBy("borough").orderBy(order))
        for order in (block_num, -block_num)
    ]
    candidates = [
        F.when(
            neighbor.isNotNull(),
            F.struct(F.abs(neighbor["number"] - block_num), neighbor["name"]),
        )
        for neighbor in neighbors
    ]
    nearest = blocks.select(
        *BLOCK,
        F.least(*candidates).cast("struct<away: int, name: string>").alias("nearest"),
    )

    matched = coded_blocks.join(nearest.filter(F.isnotnull("nearest")), list(BLOCK))
    vote_counts = matched.groupBy(
        "borough",
        F.col("name").alias("code"),
        F.col("nearest.name").alias("nearest_name"),
    ).agg(F.sum("count").alias("count"), F.max("nearest.away").alias("blocks_away"))
    return most_frequent_per_group(
        vote_counts, ["borough", "code"], "nearest_name"
    ).withColumnRenamed("count", "votes")


def _normalize_address(address: Column) -> Column:
    return upper_ascii(collapse_whitespace(missing_to_null(address))).alias(
        "loose_address"
    )
