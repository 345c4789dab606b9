"""Jobs that publish market sales as CSV partitioned by year, and refresh those partitions incrementally."""

import json
import math
import sys
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.functions.values import parse_sale_field
from lotledger.operators.cleaning import filter_years, keep_rows
from lotledger.operators.profiles import clean_market
from lotledger.operators.profiling import multiset_digest
from lotledger.operators.sizing import ensure_min_parallelism
from lotledger.operators.updates import (
    merge_updates_by_key,
    in_changed_key_ranges,
    select_rows_to_update,
    apply_updates,
)
from lotledger.reports import Run, observe_metrics
from lotledger.rules import PUBLISHED_YEARS
from lotledger.schema import MARKET_COLUMNS, MARKET_SCHEMA
from lotledger.sources.csv_files import read_csv, write_csv
from lotledger.sources.tables import read_table
from lotledger.workspace import (
    METRICS_FILE,
    empty_table,
    exists,
    glob,
    enable_concurrent_writers,
    materialize,
    read_text,
    write_text,
)

YEARLY_SALES_PATH = "prod/sales_by_year"

_REFRESH_SCHEMA = "year string, count_before bigint, count_after bigint, total_price double, rewritten boolean"

# The digest of corrections that change nothing.
_NO_CORRECTIONS_DIGEST = "0"


class Totals(NamedTuple):
    """A year's row count and total price. The price is ``None`` if there are no rows."""

    rows: int
    price: float | None

    def differ_from(self, other: "Totals") -> bool:
        """Return whether the totals differ, allowing for floating-point error caused by summation order."""
        tolerance = self.rows * sys.float_info.epsilon
        return self.rows != other.rows or not math.isclose(
            self.price or 0, other.price or 0, rel_tol=tolerance
        )


def write_by_year(
    run: Run, sales_df: DataFrame, years: Sequence[int] = PUBLISHED_YEARS
) -> DataFrame:
    """Overwrite all year partitions with the market sales dated in ``years``, and read them back.

    Uses one scan and no shuffle, so a large year is written in parallel by all the tasks that read it.
    """
    observed_df, input_observation = observe_metrics(sales_df)
    filtered_df, output_observation = observe_metrics(filter_years(observed_df, years))
    _write_years(run, filtered_df)

    written_years = {
        int(folder.rpartition("=")[2])
        for folder in glob(run.spark, _year_folder(run, "*"))
    }
    _write_empty_years(run, set(years) - written_years)
    exported_rows = output_observation.get["rows"]
    run.report(
        exported_rows=exported_rows,
        rows_left_out_for_date=input_observation.get["rows"] - exported_rows,
    )
    return read_by_year(run)


def read_by_year(run: Run, years: Iterable[int] | None = None) -> DataFrame:
    """Read the published partitions for ``years``, or all partitions by default."""
    folders = glob(
        run.spark,
        _year_folder(run, "*" if years is None else f"{{{','.join(map(str, years))}}}"),
    )
    if not folders:
        return empty_table(run.spark, MARKET_SCHEMA)
    return read_csv(run.spark, folders, StructType.fromDDL(MARKET_SCHEMA))


def refresh_years(
    run: Run,
    raw_df: DataFrame,
    patches_df: DataFrame,
    years: Sequence[int] = PUBLISHED_YEARS,
    stored_totals: Mapping[int, Totals] | None = None,
) -> DataFrame:
    """Sync the partitions for ``years`` with a fresh export of ``raw_df``, overwriting only those that differ.

    A year whose totals no longer match ``stored_totals`` has definitely changed. All other years are compared against
    the published files, so a refresh interrupted at any point can be completed by rerunning it. Returns one summary
    row per year.
    """
    observed_df, observation = _observe_yearly_totals(
        clean_market(keep_rows(raw_df, _is_sold_in_years(years)), patches_df), years
    )
    cleaned_df = materialize(observed_df)
    summary_rows = {
        year: (f"{year:04d}", stored_totals[year].rows, *totals, True)
        for year, totals in _get_yearly_totals(observation, years).items()
        if stored_totals
        and year in stored_totals
        and stored_totals[year].differ_from(totals)
    }
    if years_to_compare := [year for year in years if year not in summary_rows]:
        summary_rows |= {
            int(row.year): tuple(row)
            for row in _compare_years(run, cleaned_df, years_to_compare).collect()
        }

    new_counts = {
        year: count
        for year, _, count, _, rewritten in summary_rows.values()
        if rewritten
    }
    if non_empty_years := {year for year, count in new_counts.items() if count}:
        _write_years(
            run, cleaned_df.where(F.col("year").isin(non_empty_years)), keep_others=True
        )
    _write_empty_years(run, map(int, new_counts.keys() - non_empty_years))
    return _build_refresh_summary(run.spark, summary_rows.values())


def apply_corrections(
    run: Run,
    raw_df: DataFrame,
    updates_df: DataFrame,
    patches_df: DataFrame,
    verify: bool,
) -> DataFrame:
    """Run ``refresh_years`` on the years newly affected by ``updates_df``, and return a row per published year.

    Each partition's metrics are stored alongside it, including a digest of the corrections applied to it. The digest
    is computed from the corrected rows only. A year with an unchanged digest is neither read nor cleaned, unless
    ``verify`` is set. Overwriting a partition deletes its metrics, so it is checked again after an interrupted refresh.
    """
    updates_df = materialize(updates_df)
    key_range_filter = in_changed_key_ranges(updates_df)
    affected_df = materialize(
        select_rows_to_update(raw_df, updates_df, touched=key_range_filter)
    )
    digests = _compute_correction_digests(affected_df, updates_df, patches_df)
    stored_metrics = {} if verify else _read_yearly_metrics(run)
    summary_rows = {
        year: (
            str(year),
            metrics["rows"],
            metrics["rows"],
            metrics["total_price"],
            False,
        )
        for year, metrics in stored_metrics.items()
        if metrics["corrections"] == digests.get(str(year), _NO_CORRECTIONS_DIGEST)
    }
    if years_to_check := [year for year in PUBLISHED_YEARS if year not in summary_rows]:
        stored_totals = {
            year: Totals(metrics["rows"], metrics["total_price"])
            for year, metrics in stored_metrics.items()
        }
        # Sales from other years can only move into these through a correction, so exclude the rest from the join.
        candidates_df = raw_df.where(_is_sold_in_years(years_to_check)).unionByName(
            affected_df.where(~_is_sold_in_years(years_to_check))
        )
        corrected_df = apply_updates(
            candidates_df, updates_df, touched=key_range_filter
        )
        refreshed_rows = refresh_years(
            run, corrected_df, patches_df, years_to_check, stored_totals
        ).collect()
        _write_yearly_metrics(
            run,
            [(row.year, row.count_after, row.total_price) for row in refreshed_rows],
            digests,
        )
        summary_rows |= {int(row.year): tuple(row) for row in refreshed_rows}
    run.report(
        examined_years=years_to_check,
        rewritten_years=[year for year in years_to_check if summary_rows[year][-1]],
    )
    return _build_refresh_summary(run.spark, summary_rows.values())


def export_sales_by_year(
    spark: SparkSession, data_dir: str, root: str | None = None, lazy: bool = False
) -> DataFrame:
    """Export market sales as CSV, with one partition per published year.

    Rows are partitioned by sale date, regardless of source file. Returns one summary row per year, computed from the
    written files so the export can be validated. With ``lazy``, the files are read only when that result is evaluated.
    """
    raw_df = read_table(spark, data_dir, "sales_raw")
    patches_df = read_table(spark, data_dir, "address_patches")
    run = Run(spark, "export_sales_by_year", root)
    sales_df, observation = _observe_yearly_totals(
        clean_market(ensure_min_parallelism(raw_df), patches_df), PUBLISHED_YEARS
    )
    published_df = write_by_year(run, sales_df)
    _write_yearly_metrics(
        run,
        [
            (str(year), *totals)
            for year, totals in _get_yearly_totals(observation, PUBLISHED_YEARS).items()
        ],
        {},
    )
    yearly_stats_df = published_df.groupBy("year").agg(
        F.count("*").alias("sale_count"),
        F.sum("sale_price").alias("total_price"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    summary_df = (
        _build_years_df(spark, PUBLISHED_YEARS)
        .join(yearly_stats_df, "year", "left")
        .fillna({"sale_count": 0})
    )
    return summary_df if lazy else materialize(summary_df)


def refresh_changed_years(
    spark: SparkSession, data_dir: str, root: str | None = None, verify: bool = False
) -> DataFrame:
    """Apply ``sale_updates`` to the yearly CSVs, leaving unaffected partitions untouched.

    If nothing is published under ``root`` yet, the uncorrected sales are published first. Only years affected by new
    corrections are checked. Set ``verify`` to check all years, which is required after the raw sales or the patches
    change. Returns one row per year with its row counts before and after, and whether it was rewritten.
    """
    run = Run(spark, "refresh_changed_years", root)
    if not glob(spark, _year_folder(run, "*")):
        export_sales_by_year(spark, data_dir, run.root, lazy=True)
    raw_df = read_table(spark, data_dir, "sales_raw")
    patches_df = read_table(spark, data_dir, "address_patches")
    return apply_corrections(
        run,
        raw_df,
        merge_updates_by_key(read_table(spark, data_dir, "sale_updates")),
        patches_df,
        verify,
    )


def _write_years(run: Run, sales_df: DataFrame, keep_others: bool = False) -> None:
    """Write sales partitioned by a copy of ``year``, because Spark omits partition columns from the data files."""
    output_df = sales_df.select(*MARKET_COLUMNS, F.col("year").alias("sale_year"))
    enable_concurrent_writers(run.spark)
    write_csv(output_df, run.path(YEARLY_SALES_PATH), ["sale_year"], keep_others)


def _write_empty_years(run: Run, years: Iterable[int]) -> None:
    """Write a header-only CSV for each of ``years``, so years without sales are still published."""
    for year in years:
        write_csv(empty_table(run.spark, MARKET_SCHEMA), _year_folder(run, year))


def _year_folder(run: Run, year: int | str) -> str:
    return run.path(f"{YEARLY_SALES_PATH}/sale_year={year}")


def _build_years_df(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit([f"{year:04d}" for year in years])).alias("year")
    )


def _is_sold_in_years(years: Sequence[int]) -> Column:
    """Return a predicate for raw sales dated in one of ``years``. Never evaluates to null."""
    return F.coalesce(F.year(parse_sale_field("sale_date")).isin(*years), F.lit(False))


def _build_refresh_summary(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build the summary from an Arrow table, so collecting it does not trigger a Spark job."""
    schema = to_arrow_schema(StructType.fromDDL(_REFRESH_SCHEMA))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in sorted(rows)], schema
        )
    )


def _observe_yearly_totals(
    sales_df: DataFrame, years: Sequence[int]
) -> tuple[DataFrame, Observation]:
    """Attach an observation for ``_get_yearly_totals`` to read after the write. Assumes every sale has a price."""
    sale_year = F.year("sale_date")
    price = F.col("sale_price")
    aggregates = {}
    for year in years:
        price_in_year = F.when(sale_year == year, price)
        aggregates |= {
            f"rows_{year}": F.count(price_in_year),
            f"price_{year}": F.sum(price_in_year),
        }
    return observe_metrics(sales_df, aggregates)


def _get_yearly_totals(
    observation: Observation, years: Sequence[int]
) -> dict[int, Totals]:
    metrics = observation.get
    return {
        year: Totals(metrics[f"rows_{year}"], metrics[f"price_{year}"])
        for year in years
    }


def _compare_years(run: Run, cleaned_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one row for each of ``years``, indicating whether its published records differ from ``cleaned_df``."""
    expected_df = cleaned_df.where(
        F.col("year").isin([f"{year:04d}" for year in years])
    )
    is_unchanged = F.equal_null("before.rows", "after.rows") & F.equal_null(
        "before.digest", "after.digest"
    )
    return (
        _build_years_df(run.spark, years)
        .join(
            _compute_yearly_fingerprints(read_by_year(run, years), "before"),
            "year",
            "left",
        )
        .join(_compute_yearly_fingerprints(expected_df, "after"), "year", "left")
        .select(
            "year",
            F.zeroifnull("before.rows").alias("count_before"),
            F.zeroifnull("after.rows").alias("count_after"),
            F.col("after.total").alias("total_price"),
            (~is_unchanged).alias("rewritten"),
        )
    )


def _record_digest(sales_df: DataFrame, weight: Column | int = 1) -> Column:
    """Build a digest expression for comparing records without shuffling them.

    Empty strings and nulls hash to the same value, because CSV cannot distinguish them.
    """
    dtypes = sales_df.select(*MARKET_COLUMNS).dtypes
    values = [
        F.coalesce(name, F.lit("")) if data_type == "string" else F.col(name)
        for name, data_type in dtypes
    ]
    return multiset_digest(*values, weight=weight)


def _compute_yearly_fingerprints(sales_df: DataFrame, output_col: str) -> DataFrame:
    """Aggregate each year's row count, total price and digest into the struct column ``output_col``."""
    aggregates = (
        F.count("*").alias("rows"),
        F.sum("sale_price").alias("total"),
        _record_digest(sales_df).alias("digest"),
    )
    return sales_df.groupBy("year").agg(F.struct(*aggregates).alias(output_col))


def _compute_correction_digests(
    affected_df: DataFrame, updates_df: DataFrame, patches_df: DataFrame
) -> dict[str, str]:
    """Return, per year, the digest of the records the corrections add minus the digest of those they remove."""
    corrected_df = apply_updates(affected_df, updates_df, touched=F.lit(True))
    signed_df = corrected_df.withColumn("sign", F.lit(1)).unionByName(
        affected_df.withColumn("sign", F.lit(-1))
    )
    cleaned_df = filter_years(clean_market(signed_df, patches_df))
    return dict(
        cleaned_df.groupBy("year")
        .agg(_record_digest(cleaned_df, F.col("sign")))
        .collect()
    )


def _write_yearly_metrics(
    run: Run,
    totals: Iterable[tuple[str, int, float | None]],
    digests: Mapping[str, str],
) -> None:
    for year, row_count, total_price in totals:
        metrics = {
            "rows": row_count,
            "total_price": total_price,
            "corrections": digests.get(year, _NO_CORRECTIONS_DIGEST),
        }
        metrics["files"] = _count_part_files(run, year)
        write_text(
            run.spark, f"{_year_folder(run, year)}/{METRICS_FILE}", json.dumps(metrics)
        )


def _read_yearly_metrics(run: Run) -> dict[int, dict]:
    """Read each year's metrics, skipping those that are missing, truncated or inconsistent with the part file count."""
    stored_metrics = {}
    for year in PUBLISHED_YEARS:
        metrics_path = f"{_year_folder(run, year)}/{METRICS_FILE}"
        text = (
            read_text(run.spark, metrics_path)
            if exists(run.spark, metrics_path)
            else ""
        )
        if text.endswith("}") and json.loads(text)["files"] == _count_part_files(
            run, year
        ):
            stored_metrics[year] = json.loads(text)
    return stored_metrics


def _count_part_files(run: Run, year: int | str) -> int:
    return len(glob(run.spark, f"{_year_folder(run, year)}/part-*"))
