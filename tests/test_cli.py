"""Tests for running queries, SQL, jobs and streams from the CLI."""

from __future__ import annotations

import shlex

import pytest

from shelfspark.cli import main
from shelfspark.sources.schema import LINES
from tests.shop import OrderLine, day, rows


@pytest.fixture
def run(spark, new_dir):
    def run_and_read_result(command: str):
        result_path = f"{new_dir()}/result"
        main([*shlex.split(command), "--save", result_path], spark)
        return spark.read.parquet(result_path)

    return run_and_read_result


@pytest.fixture
def data_dir(shop, new_dir) -> str:
    return shop.demand([1, 2, 3]).send(LINES, "o0", 2, *OrderLine()).write(new_dir())


def test_query_prints_result(spark, data_dir, capsys):
    main(["query", "cohort_sizes", "--data-dir", data_dir], spark)
    assert "2025-12-01" in capsys.readouterr().out


def test_sql_accepts_json_parameters(run, data_dir):
    sql = "SELECT metric_date FROM mart_demand_daily WHERE net_units = ?"
    assert rows(run(f"sql '{sql}' --parameters [2] --warehouse-dir {data_dir}")) == [
        (day(1),)
    ]


def test_backfill_accepts_date_range_and_writes_readable_table(run, data_dir, new_dir):
    output_dir = new_dir()
    dir_args = f"--warehouse-dir {data_dir} --output-dir {output_dir}"
    run(f"backfill-demand {dir_args} --start {day(1)} --end {day(5)}")
    assert rows(run(f"read demand_daily --location {output_dir}"), "net_units") == [
        (2,),
        (3,),
    ]


def test_export_prints_output_paths(spark, run, data_dir, new_dir, capsys):
    dir_args = f"--warehouse-dir {data_dir} --output-dir {new_dir()}"
    run(f"""export-evaluation {dir_args} --provenance '{{"seed": 7}}'""")
    output_paths = dict(
        line.split(": ") for line in capsys.readouterr().out.splitlines()
    )
    assert rows(spark.read.json(output_paths["provenance"]), "seed") == [(7,)]


def test_stream_stops_after_processing_available_data(run, data_dir, new_dir):
    routed = run(
        f"stream order-line-ingest --feed-dir {data_dir} --output-dir {new_dir()}"
    )
    assert rows(routed, "destination") == [("accepted",)]


def test_failed_build_reports_constraint_violations(run, shop, new_dir, capsys):
    input_dir = shop.product("p").write(new_dir())
    with pytest.raises(SystemExit) as exc_info:
        run(f"build --input-dir {input_dir} --warehouse-dir {new_dir()}")
    assert exc_info.value.code == 1
    assert "dim_product primary_key (1)" in capsys.readouterr().err
