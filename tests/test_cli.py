from pathlib import Path

import pytest

from shelfline.cli import main
from shelfline.registry import QUERIES
from tests.helpers import (
    HEADER,
    csv_line,
    listing,
    collect_sorted_tuples,
    write_files,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")

CSV_LINES = [
    HEADER,
    csv_line("I1", item_mrp=50.0),
    csv_line("I2", item_fat_content="reg", item_mrp=15_000.0),
]


def test_pipeline_runs_end_to_end_from_csv_to_dashboard(tmp_path, capsys):
    def run_cli(*args):
        exit_code = main([*args, "--warehouse", str(tmp_path / "warehouse")])
        return exit_code, capsys.readouterr().out

    assert (
        run_cli("load", "--input", write_files(tmp_path / "in", {"a.csv": CSV_LINES}))[
            0
        ]
        == 0
    )
    assert (
        run_cli("clean")[0]
        == run_cli("build", "--as-of-year", "2077")[0]
        == run_cli("check")[0]
        == 0
    )
    assert "Premium items hold the most potential, $1,500" in run_cli("dashboard")[1]
    join_sql = "SELECT item_category || ':' || outlet_age_years FROM top_ten_categories NATURAL JOIN stg_sales"
    assert "Tea:77" in run_cli("sql", join_sql)[1]

    kiosk_folder = write_files(
        tmp_path / "kiosk",
        {"b.csv": [HEADER, csv_line(outlet="O2", outlet_type="Kiosk")]},
    )
    assert "added" in run_cli("load", "--mode", "outlets", "--input", kiosk_folder)[1]
    assert (run_cli("clean")[0], run_cli("check")[0]) == (0, 1)
    assert run_cli("compact", "clean")[1].count("/clean_sales/") == 1


@pytest.mark.parametrize(
    ("command", "status"),
    [(["refresh"], 1), (["load", "--mode", "chunked"], 1), (["watch"], 0)],
)
def test_exit_code_reflects_whether_dirty_delivery_was_accepted(
    tmp_path, command, status
):
    # The unknown label and the malformed line are synthetic test data.
    folder = write_files(
        tmp_path / "in",
        {"a.csv": [*CSV_LINES, csv_line(item_fat_content="Lite"), "broken"]},
    )
    assert (
        main([*command, "--input", folder, "--warehouse", str(tmp_path / "warehouse")])
        == status
    )


@pytest.mark.parametrize("name", ["clean_quality_gate", "model_tests"])
def test_quality_check_query_exits_nonzero_on_invalid_data(tmp_path, name):
    assert (
        main(
            [
                "query",
                name,
                "--data",
                write_tables(tmp_path, raw_sales=[listing(item_fat_content="Lite")]),
            ]
        )
        == 1
    )


def test_study_and_diff_report_changes_before_load(tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    main(
        [
            "load",
            "--input",
            write_files(tmp_path / "old", {"a.csv": CSV_LINES}),
            *warehouse_args,
        ]
    )
    folder = write_files(
        tmp_path / "new", {"a.csv": [HEADER.replace("item_mrp", "price"), CSV_LINES[1]]}
    )
    assert (
        main(
            [
                "study",
                "--input",
                folder,
                "--report",
                str(tmp_path / "report"),
                "--table",
                "header_check",
            ]
        )
        == 0
    )
    assert main(["diff", "--input", folder, *warehouse_args]) == 0
    stdout = capsys.readouterr().out
    assert "[item_mrp]" in stdout and "removed" in stdout


def test_query_command_writes_result_to_parquet(spark, tmp_path):
    folder = write_tables(tmp_path / "data", raw_sales=[listing()])
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "dim_outlet",
                "--data",
                folder,
                "--as-of-year",
                "2010",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "outlet_id", "outlet_age_years"
    ) == [("O1", 10)]


def test_help_and_readme_list_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or name not in help_text
    ] == []
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
