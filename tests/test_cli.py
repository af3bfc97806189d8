"""End-to-end CLI tests, from argument parsing to warehouse tables."""

import shlex
from pathlib import Path

import pytest

from marginlens import cli
from marginlens.plans.sql import CORRECTED_ORDERS
from marginlens.sales.sql import OVERALL
from marginlens.sources.schemas import CSV_HEADER
from tests.builders import make_csv_line
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        args = cli.parse_arguments(shlex.split(command))
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


def test_listed_query_can_be_shown_or_written(spark, run, small_dir, tmp_path):
    assert "overall_summary" in run("list-queries")
    assert "cleaned_orders" in run(f"query overall_summary --data {small_dir}")
    run(f"query overall_summary --data {small_dir} --output {tmp_path}/result")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/result"), OVERALL, small_dir)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert [name for name in cli.QUERIES if f"| `{name}` |" not in query_docs] == []


def test_csv_pipeline_from_ingestion_to_export(run, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "shop.csv").write_text(
        "\n".join([CSV_HEADER, make_csv_line(1, sales="12.34"), "broken"])
    )
    warehouse_arg = f"--warehouse {warehouse.root}"
    run(f"load-csv --csv {tmp_path}/in {warehouse_arg}")
    run(f"compact raw_orders {warehouse_arg}")
    assert "(unused)" in run(f"tables {warehouse_arg}")
    assert "12.34" in run(f"rebuild-loaded {warehouse_arg}")
    assert "Ann Lee" in run(
        f"sql 'SELECT customer_name FROM customer_segments' {warehouse_arg}"
    )
    assert (
        len(run(f"export {warehouse_arg} --target {tmp_path}/out").splitlines()) == 15
    )
    assert "12.34" in run(
        f"csv-report discounts --csv {tmp_path}/in --warehouse {tmp_path}/report"
    )


def test_merge_and_correct_commands(run, warehouse, small_dir):
    run(f"merge order_records --data {small_dir} --warehouse {warehouse.root}")
    run(f"correct --data {small_dir} --warehouse {warehouse.root}")
    assert_matches_sql(
        warehouse.read("current_orders").drop("untrimmed"), CORRECTED_ORDERS, small_dir
    )


@pytest.mark.parametrize("stream", cli.STREAMS)
def test_each_stream_populates_its_tables(run, warehouse, small_dir, stream):
    run(f"stream {stream} --data {small_dir} --warehouse {warehouse.root}")
    assert min(warehouse.read(name).count() for name in warehouse.names()) > 0
