"""Test the CLI end to end, from source files to printed and exported results."""

from datetime import datetime

import pytest

from tests.builders import make_delivery, product, sale, write_source_tables
from tillroll import queries
from tillroll.cli import main


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    update_metadata = {
        "update_id": 1,
        "changed_at": datetime(2025, 1, 2),
        "is_deleted": False,
    }
    return write_source_tables(
        tmp_path_factory.mktemp("data"),
        retail_data1=[sale(1, transaction_date="5.3.2024"), sale(2, city="delhi")],
        product_details=[product(104, "pen", "stationery", 2.5)],
        feed_deliveries=[make_delivery(1, 1, 3, price=None)],
        product_updates=[product(104, "pen", "stationery", 4.0) | update_metadata],
    )


def run(command: str) -> int:
    return main(command.split())


def test_refresh_then_validate_rebuild_and_export(spark, data, tmp_path, capsys):
    output_args = f"--output {tmp_path}/out"
    source_args = f"--feed web={data}/retail_data1.parquet --catalog {data}/product_details.parquet"
    assert run(f"refresh {source_args} --date-format d.M.yyyy {output_args}") == 0
    assert run(f"validate {output_args}") == 0
    assert "passed: True" in capsys.readouterr().out
    assert run(f"reports {output_args}") == 0
    assert (
        run(
            f"show Revenue_by_City {output_args} --save {tmp_path}/cities --save-format csv"
        )
        == 0
    )
    [csv_path] = tmp_path.glob("cities/*.csv")
    assert csv_path.read_text() == "city,revenue,orders,units_sold\nPune,10.0,1,1.0\n"

    capsys.readouterr()
    assert (
        run(f"folders Revenue_by_City {output_args}")
        == run(f"folders Revenue_by_City {output_args} --unused")
        == 0
    )
    current_dir, unused_dir = capsys.readouterr().out.split()
    assert current_dir != unused_dir
    assert spark.read.parquet(current_dir).collect() == [("Pune", 10.0, 1, 1.0)]

    assert run(f"handover {tmp_path}/dashboard {output_args} --save-format csv") == 0
    assert len({path.parent for path in tmp_path.glob("dashboard/*/*.csv")}) == 10


def test_refresh_over_invalid_row_limit_is_rejected_and_published_versions_can_be_compared(
    data, tmp_path, capsys
):
    source_args = f"--feed web={data}/retail_data1.parquet --catalog {data}/product_details.parquet"
    refresh_command = f"refresh {source_args} --output {tmp_path}"
    assert run(f"{refresh_command} --max-faulty-pct 50") == 0
    assert run(f"{refresh_command} --max-faulty-pct 49 --date-format d.M.yyyy") == 1
    assert "'invalid_date': 1" in capsys.readouterr().err
    assert run(f"compare --output {tmp_path}") == 1

    assert (
        run(
            f"{refresh_command} --max-faulty-pct 0 --date-format d.M.yyyy --date-format d/M/yyyy"
        )
        == 0
    )
    assert (
        run(f"compare --output {tmp_path}")
        == run(f"compare --sales --version 1 --output {tmp_path}")
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|2024-03|1|10.0|10.0|0.0|0.0|0.0|" in stdout and "|1|added|" in stdout


def test_load_and_catalog_change_update_summaries(data, tmp_path, capsys):
    common_args = f"--catalog {data}/product_details.parquet --output {tmp_path}"
    assert (
        run(
            f"load {data}/feed_deliveries.parquet --feed web={data}/retail_data1.parquet {common_args}"
        )
        == 0
    )
    assert (
        run(f"catalog {data}/product_updates.parquet --load-id monday {common_args}")
        == 0
    )
    assert "restated sales: 1" in capsys.readouterr().out

    assert run(f"validate sales_ledger --output {tmp_path}") == 0
    assert "total_revenue: 14.0" in capsys.readouterr().out
    assert (
        run(f"show daily_revenue --output {tmp_path}")
        == run(f"show product_catalog --output {tmp_path}")
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|2024-03-01|online|14.0|2|2.0|" in stdout
        and "|104|Pen|Stationery|4.0|" in stdout
    )

    region_args = f"--regions {data}/city_regions.parquet"
    assert run(f"republish {common_args}") == 0
    assert (
        run(f"pages {region_args} --output {tmp_path}")
        == run(f"star {region_args} {common_args}")
        == 0
    )
    capsys.readouterr()
    for command in (
        "show KPI_Summary --output",
        "show kpi_summary --output",
        "query kpi_summary --data",
    ):
        assert run(f"{command} {tmp_path}") == 0
        assert "|TotalRevenue|14.0|" in capsys.readouterr().out.replace(" ", "")
    assert run(f"show dim_date --output {tmp_path}/star") == 0


def test_monitor_processes_available_data_and_exits(data, tmp_path, capsys):
    assert run(f"monitor {data}/feed_deliveries.parquet --output {tmp_path}") == 0
    assert run(f"show delivery_quality --output {tmp_path}") == 0
    assert "|shop|2025-01-01|1|0|0|0|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_stream_processes_available_data_and_exits(data, tmp_path, capsys):
    catalog_args = f"--catalog {data}/product_details.parquet"
    assert (
        run(f"stream {data}/feed_deliveries.parquet {catalog_args} --output {tmp_path}")
        == 0
    )
    assert run(f"show daily_revenue --output {tmp_path}") == 0
    assert "|2024-03-01|online|2.5|1|1.0|" in capsys.readouterr().out.replace(" ", "")


def test_exports_prints_file_report(data, tmp_path, capsys):
    (tmp_path / "shop.csv").write_text(
        "Transaction Id,customer_id,product_id,transaction_date\n1,2,104,1/3/2024\n1\n"
    )
    assert (
        run(
            f"exports {tmp_path} --catalog {data}/product_details.parquet --output {tmp_path}/out"
        )
        == 0
    )
    assert "|shop.csv|2|0|1|0|1|" in capsys.readouterr().out.replace(" ", "")


def test_queries_are_listed_and_run_by_name(data, capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(queries.get_queries())
    assert run(f"query revenue_by_city --data {data}") == 0
    assert "Delhi" in capsys.readouterr().out


def test_array_columns_are_exported_to_csv_as_json(data, tmp_path):
    assert (
        run(
            f"query validate_published_fact --data {data} --save {tmp_path}/report --save-format csv"
        )
        == 0
    )
    [csv_path] = tmp_path.glob("report/*.csv")
    assert ',"[""Delhi""]",' in csv_path.read_text()


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("validate", "No table has been published"),
        ("refresh --catalog c --feed web=a --feed web=b", "a name of its own"),
        (
            "refresh --catalog {data}/product_details.parquet --feed web={data}/city_regions.parquet",
            "lacks",
        ),
    ],
)
def test_failed_job_prints_error_message(data, tmp_path, capsys, command, message):
    assert run(f"{command.format(data=data)} --output {tmp_path}") == 1
    assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "query nothing --data d",
        "query top_products --data d --output o",
        "refresh --feed web --catalog c --output o",
    ],
)
def test_invalid_arguments_raise_system_exit(command):
    with pytest.raises(SystemExit):
        run(command)
