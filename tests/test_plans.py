"""Test that physical plans have the properties needed to scale on a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from lotledger.analytics.published import published_sales, store_published_sales
from lotledger.analytics.trends import sales_trend, top_sales
from lotledger.operators.cleaning import deduplicate_with_counts
from lotledger.operators.profiles import clean_full, clean_market
from lotledger.operators.sizing import ensure_min_parallelism
from lotledger.operators.updates import (
    in_changed_key_ranges,
    select_rows_to_update,
    apply_updates,
)
from lotledger.plans.publishing import write_by_year
from lotledger.plans.quality import (
    compute_file_quality_metrics,
    quarantine_invalid_rows,
)
from lotledger.plans.staging import stage_records
from lotledger.reports import Run
from lotledger.sources.tables import read_table
from lotledger.workspace import (
    materialize,
    scratch_space,
    get_scratch_root,
    store,
    write_partitioned_copy,
)
from tests.helpers import (
    finished_stages,
    make_df,
    get_last_executed_plan,
    max_aggregate_output_rows,
    get_physical_plan,
    collect_sorted_rows,
    sales,
    settings,
)

# The JVM does not JIT-compile methods above this bytecode size; interpreting them is about ten times slower.
MAX_JIT_METHOD_BYTES = 8000

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("clean", [clean_full, clean_market])
def test_cleaning_runs_in_single_jit_compilable_stage(spark, data_dir, capsys, clean):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cleaned_df = clean(
            read_table(spark, data_dir, "sales_raw"),
            read_table(spark, data_dir, "address_patches"),
        )
        assert not re.search(r"\bExchange|Python|Arrow", get_physical_plan(cleaned_df))
        cleaned_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_sales_trend_scans_three_columns_once_and_skips_patches(spark, data_dir):
    trend_df = sales_trend(spark, data_dir)
    trend_df.collect()
    schemas = re.findall("ReadSchema: (.*)", get_physical_plan(trend_df))
    assert schemas == ["struct<borough:string,sale_price:string,sale_date:string>"]


def test_stored_sales_scan_uses_partition_pruning_and_predicate_pushdown(
    spark, data_dir, tmp_path
):
    store_published_sales(spark, data_dir, tmp_path)
    filters = {"years": [2020, 2021], "where": "borough = 3"}
    stored_df = published_sales(
        spark, None, "lot", **filters, stored=f"{tmp_path}/prod/published_sales"
    )
    assert re.search(
        r"PartitionFilters: \[sale_year#\d+ IN \(2020,2021\)\]",
        get_physical_plan(stored_df),
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(borough,3\)", get_physical_plan(stored_df)
    )
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(
            published_sales(spark, data_dir, "lot", **filters), *stored_df.columns
        )
        != []
    )


def test_sales_trend_supports_empty_grouping_keys(spark, data_dir):
    count, *_ = sales_trend(spark, data_dir, by=[]).first()
    assert count == sum(
        row.sale_count for row in sales_trend(spark, data_dir).collect()
    )


def test_top_sales_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(top_sales(spark, data_dir)),
    )


def test_staging_decodes_once_without_shuffle(spark, data_root):
    plan = get_physical_plan(
        stage_records(read_table(spark, data_root / "sf0.001", "workbook_files"))
    )
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan


def test_large_input_is_not_repartitioned(spark):
    large_df = spark.range(10**10)
    assert ensure_min_parallelism(large_df) is large_df


def test_rows_outside_changed_key_ranges_skip_join(spark, as_if_large):
    target_df = spark.range(100_000).selectExpr("id AS row_id", "'old' AS address")
    updates_df = spark.range(20).selectExpr(
        "id % 2 * 90000 + id AS row_id", "'new' AS address"
    )
    result = apply_updates(target_df, updates_df)
    assert "Union" in get_physical_plan(result)
    assert collect_sorted_rows(result.groupBy("address").count()) == [
        ("new", 20),
        ("old", 99_980),
    ]


def test_update_with_outlier_key_scans_each_file_once(spark, as_if_large):
    target_df = materialize(
        spark.range(8000, numPartitions=8).selectExpr(
            "id AS row_id", "'old' AS address"
        )
    )
    updates_df = make_df(
        spark,
        [(key, "new") for key in (*range(1000, 2000), 10**12)],
        "row_id bigint, address string",
    )
    result = apply_updates(target_df, updates_df)
    with finished_stages(spark) as stages:
        assert collect_sorted_rows(result.groupBy("address").count()) == [
            ("new", 1000),
            ("old", 7000),
        ]
    assert sum(stage.inputRecords() for stage in stages) == 8000 + 1001


@pytest.mark.parametrize(
    "keys",
    [[], [None], [-5, 7, 8, 3000, None], range(7, 5000, 100), [2**62 + 1, -(2**62)]],
)
def test_update_matches_all_changed_rows_for_any_key_distribution(
    spark, as_if_large, keys
):
    schema = "row_id bigint, address string"
    ids = [None, *range(-10, 8), *range(7, 5000), 2**62, 2**62 + 1]
    target_df = materialize(make_df(spark, [(key, "old") for key in ids], schema))
    updates_df = materialize(make_df(spark, [(key, "new") for key in keys], schema))
    range_filter = in_changed_key_ranges(updates_df)
    changed_keys = set(keys) - {None}
    expected = [(key, "new" if key in changed_keys else "old") for key in ids]
    assert (
        collect_sorted_rows(apply_updates(target_df, updates_df, touched=range_filter))
        == expected
    )
    assert collect_sorted_rows(
        select_rows_to_update(target_df, updates_df, touched=range_filter)
    ) == [(key, "old") for key in ids if key in changed_keys]


def test_deduplication_uses_partial_sort_aggregate_before_shuffle(spark):
    plan = get_physical_plan(
        deduplicate_with_counts(make_df(spark, sales({}, {}), "sales_raw"))
    )
    assert re.search(r"Exchange.*\n.*SortAggregate\(key=\[borough#.*partial_min", plan)


def test_deduplication_does_not_aggregate_unique_rows(spark, as_if_large):
    overrides = [{"lot": str(lot)} for lot in (*range(2000), *[7] * 500, 8)]
    deduplicated_df = deduplicate_with_counts(
        make_df(spark, sales(*overrides), "sales_raw")
    )
    expected = [(lot + 1, {7: 501, 8: 2}.get(lot, 1)) for lot in range(2000)]
    assert (
        sorted((row.row_id, row.copies) for row in deduplicated_df.collect())
        == expected
    )
    assert (
        0
        < max_aggregate_output_rows(deduplicated_df)
        <= spark.sparkContext.defaultParallelism + 2
    )


def test_deduplication_is_exact_with_more_duplicates_than_hash_slots(
    spark, monkeypatch
):
    monkeypatch.setattr("lotledger.operators.cleaning._SLOT_BITS", 2)
    overrides = [{"lot": str(lot)} for lot in (*range(200), *range(20))]
    deduplicated_df = deduplicate_with_counts(
        make_df(spark, sales(*overrides), "sales_raw")
    )
    assert collect_sorted_rows(deduplicated_df, "row_id", "copies") == [
        (lot + 1, 2 if lot < 20 else 1) for lot in range(200)
    ]
    assert spark.read.parquet(*deduplicated_df.inputFiles()).count() == 4


def test_file_quality_metrics_do_not_create_groups_for_unique_rows(spark):
    overrides = [{"lot": str(lot)} for lot in (*range(2000), 7, 7, 8)]
    metrics_df = compute_file_quality_metrics(
        make_df(spark, sales(*overrides), "sales_raw")
    )
    assert metrics_df.collect() == [("a.csv", 2003, 0, 3, 0, 0, 0, 2022, 0)]
    assert (
        0
        < max_aggregate_output_rows(metrics_df)
        <= spark.sparkContext.defaultParallelism + 5
    )


def test_file_quality_metrics_use_salted_hash_join_for_large_skewed_input(
    spark, as_if_large
):
    overrides = [{"lot": str(lot)} for lot in (*range(100), *[7] * 200, 8)]
    metrics_df = compute_file_quality_metrics(
        make_df(spark, sales(*overrides), "sales_raw")
    )
    assert metrics_df.collect() == [("a.csv", 301, 0, 201, 0, 0, 0, 2022, 0)]
    assert re.search(r"ShuffledHashJoin.*_salt", get_physical_plan(metrics_df))


def test_invalid_rows_are_quarantined_without_sort(spark, run):
    raw_df = make_df(spark, sales(*[{}, {"sale_date": "soon"}] * 50), "sales_raw")
    valid_df, quarantined_df = quarantine_invalid_rows(run, raw_df)
    plan = get_last_executed_plan(spark)
    assert "WriteFiles" in plan
    assert not re.search(r"\bSort\b", plan)
    assert collect_sorted_rows(valid_df) == collect_sorted_rows(
        raw_df.filter("row_id % 2 = 1")
    )
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        raw_df.filter("row_id % 2 = 0")
    )


def test_year_partitions_are_written_without_sort(spark, tmp_path):
    session = spark.newSession()
    years = ["2011", "2010"] * 50
    raw_df = make_df(
        session, sales(*[{"sale_date": f"{year}-01-01"} for year in years]), "sales_raw"
    )
    published_df = write_by_year(
        Run(session, "job", tmp_path), materialize(clean_market(raw_df)), [2010, 2011]
    )
    plan = get_last_executed_plan(session)
    assert "sales_by_year" in plan
    assert not re.search(r"\bSort\b", plan)
    assert collect_sorted_rows(published_df, "year") == [
        (year,) for year in sorted(years)
    ]


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, tmp_path):
    df = spark.range(300, numPartitions=1).selectExpr(
        "id", "nullif(id % 60, 3) AS part"
    )
    assert collect_sorted_rows(store(df, str(tmp_path), "part")) == collect_sorted_rows(
        df
    )


def test_store_does_not_unset_or_override_max_concurrent_writers(spark, tmp_path):
    session = spark.newSession()
    df = session.range(4).selectExpr("id", "id % 2 AS part")
    store(df, str(tmp_path / "first"), "part")
    assert session.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) == "24"
    session.conf.set(MAX_CONCURRENT_WRITERS_KEY, "0")
    store(df, str(tmp_path / "second"), "part")
    assert session.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) == "0"


def test_partitioned_copy_uses_one_task_per_file_and_only_overwrites_tables(
    spark, tmp_path
):
    num_files = 3 * spark.sparkContext.defaultParallelism
    stored_df = materialize(
        spark.range(num_files, numPartitions=num_files).selectExpr("id", "0 AS part")
    )
    write_partitioned_copy(stored_df, str(tmp_path), "part")
    assert len(list(tmp_path.glob("part=0/*.parquet"))) == num_files
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        write_partitioned_copy(stored_df, str(tmp_path), "part")


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_tables(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(1))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_space(spark):
        stored_df = store(materialize(existing_df), str(tmp_path))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(existing_df) == [(0,)]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
