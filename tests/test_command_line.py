"""Test listing jobs and running them by name from the CLI."""

import pytest

from lotledger.__main__ import main
from tests.helpers import write_input_files, collect_sorted_rows, sales


def test_lists_jobs_when_called_without_arguments(capsys):
    main([])
    assert "run_annual_load" in capsys.readouterr().out


def test_runs_job_with_parameters(spark, tmp_path):
    rows = sales({}, {"sale_price": "700000"}, {"borough": "2"})
    input_dir = write_input_files(tmp_path / "data", sales_raw=rows, address_patches=[])
    output_dir = str(tmp_path / "result")
    parameters = ["--set", 'by=["neighborhood"]', "--set", "where=borough = 1"]
    main(["sales_trend", "--data", input_dir, "--output", output_dir, *parameters])
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        ("ELMVALE", 2, 1_200_000, 600_000)
    ]


def test_reads_stored_sales_only_when_path_is_specified(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path / "data", sales_raw=sales({}, {"sale_price": "0"}), address_patches=[]
    )
    main(["store_published_sales", "--data", input_dir, "--root", input_dir])
    write_input_files(input_dir, sales_raw=sales({}, {}, first_id=3))
    main(
        [
            "sales_trend",
            "--set",
            f"published={input_dir}/prod/published_sales",
            "--output",
            f"{tmp_path}/stored",
        ]
    )
    main(["sales_trend", "--data", input_dir, "--output", f"{tmp_path}/fresh"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/stored")) == [
        (2022, 1, 1, 500_000, 500_000)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/fresh")) == [
        (2022, 1, 3, 1_500_000, 500_000)
    ]


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["top_sales", "--data", "anywhere", "--set", "colour=red"])
    assert "top_sales takes no colour" in capsys.readouterr().err
