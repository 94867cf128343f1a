"""Tests for the CSV source and sink, and for the job that publishes all reports."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from tests import worked_example
from tests.comparing import assert_same_rows
from tests.made_up import HEADER, NAMES, create_input_df, make_rows, write_tables
from tests.observing import SMALL_PARTITIONS_CONF
from tillsight import cli
from tillsight.jobs import report_catalog as catalog
from tillsight.jobs.reporting import publish_report, publish_reports, run_report_suite
from tillsight.plans import folders
from tillsight.plans.reports import reports_in_order
from tillsight.settings import settings
from tillsight.sources import scratch
from tillsight.sources.csv_files import ReportLayout, read_report, write_report
from tillsight.sources.filesystem import TemporaryFolder
from tillsight.sources.readers import read_merchants_csv, read_purchases
from tillsight.sources.schemas import MERCHANTS, MissingColumnsError

LAYOUT = ReportLayout(
    "totals", headers={"name": "The Name", "total": "% Total"}, order={"total": desc}
)


def read_report_lines(report_dir: Path) -> list[str]:
    (file,) = report_dir.glob("*.csv")
    return file.read_text().splitlines()


@pytest.fixture
def working_folders(monkeypatch) -> list[TemporaryFolder]:
    """Track every scratch directory that jobs create during the test."""
    created_dirs = []

    def create_tracked_dir(spark, parent, prefix):
        created_dirs.append(TemporaryFolder(spark, parent, prefix))
        return created_dirs[-1]

    scratch._get_application_dir.cache_clear()
    monkeypatch.setattr(scratch, "TemporaryFolder", create_tracked_dir)
    return created_dirs


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    data_dir = write_tables(tmp_path, {"purchases": worked_example.PURCHASES})
    with open(tmp_path / "merchants.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, sorted(MERCHANTS.names))
        writer.writeheader()
        writer.writerows(worked_example.MERCHANTS)
    return folders.table_path(data_dir, "purchases"), str(tmp_path / "merchants.csv")


def test_suite_writes_sorted_files_with_headers_and_replaces_stale_files(
    spark, inputs, tmp_path, working_folders
):
    output_dir = tmp_path / "reports"
    (output_dir / "question_1").mkdir(parents=True)
    (output_dir / "question_1" / "part-from-a-stopped-run.csv").write_text("stale\n")

    manifest = {
        row.report: row
        for row in run_report_suite(spark, *inputs, str(output_dir)).collect()
    }

    assert sorted(manifest) == sorted(
        report_dir.name for report_dir in output_dir.iterdir()
    )
    assert len(manifest) == 12
    assert all(
        row.row_count == len(read_report_lines(output_dir / name)) - 1
        for name, row in manifest.items()
    )
    assert [manifest[report.name].transactions for report in catalog.ALL_REPORTS] == [
        *(9, None, None, 9, 9, 9),
        *(9, 8, 9, 9, 7, 7),
    ]
    assert {
        name: read_report_lines(output_dir / name) for name in manifest
    } == worked_example.REPORT_FILES
    assert working_folders and not any(
        scratch_dir.names() for scratch_dir in working_folders
    )


def test_shared_aggregates_preserve_nulls_empty_strings_and_duplicates(spark, tmp_path):
    # The purchases, merchants and unparseable date are synthetic test data.
    purchases = make_rows(
        "merchant_id purchase_date purchase_amount category city_id state_id",
        *[("m1", "2023-01-05", 10.0, "A", 1, 1)] * 2,
        ("m1", "2023-01-06", 4.0, None, 1, None),
        ("m1", "soon", None, "A", None, 1),
        ("m2", "2023-01-07", 1.0, "", 1, 1),
        ("", "2023-01-07", 2.0, "A", 1, 2),
        (None,) * 6,
    )
    merchants = make_rows(
        "merchant_id merchant_name city_id",
        ("m1", "Shop", 7),
        ("m1", "Stall", 8),
        ("m2", "Shop", 7),
        (None, "Lost", 9),
    )
    expected = {
        "question_1": [
            ("Jan 2023", 1, "Shop", 25.0, 4),
            ("Jan 2023", 1, "", 2.0, 1),
            (None, None, "Shop", None, 1),
            (None, None, None, None, 1),
        ],
        "question_2": [
            ("Shop", 1, 7.0),
            ("Shop", None, 4.0),
            ("", 2, 2.0),
            (None, None, None),
        ],
        "question_4_popular": [("Shop", 7, 5), ("", None, 1), (None, None, 1)],
        "question_4_correlation": [
            (7, "A", 3, 60.0),
            (7, "", 1, 20.0),
            (7, "Unknown category", 1, 20.0),
            (None, "A", 1, None),
            (None, "Unknown category", 1, None),
        ],
    }
    purchases_df = create_input_df(spark, "purchases", purchases)
    merchants_df = create_input_df(spark, "merchants", merchants)
    published = publish_reports(
        catalog.MARKET_REPORTS, purchases_df, merchants_df, str(tmp_path)
    )
    for name, rows in expected.items():
        assert_same_rows(published[name], rows)


def test_shared_aggregates_are_cleaned_up_when_report_fails(
    spark, odd_data, tmp_path, working_folders
):
    def fail(sales):
        raise RuntimeError("no report today")

    purchases = folders.purchases(spark, odd_data)
    merchants = folders.merchants(spark, odd_data)
    with pytest.raises(RuntimeError, match="no report today"):
        publish_reports(
            [catalog.Report(fail, ("hour",), LAYOUT)],
            purchases,
            merchants,
            str(tmp_path),
        )
    assert working_folders and not any(
        scratch_dir.names() for scratch_dir in working_folders
    )


def test_names_and_amounts_round_trip_through_csv(spark, tmp_path):
    rows = [
        (name, 1e11 + i / 4) for i, name in enumerate([*NAMES, "0800", "a\rb", '"'])
    ] + [(None, None)]
    report_df = spark.createDataFrame(rows, "name string, total double")
    write_report(report_df, LAYOUT, str(tmp_path))
    assert_same_rows(read_report(spark, LAYOUT, str(tmp_path), report_df.schema), rows)
    assert ",100000000000.00" in read_report_lines(tmp_path / "totals")


def test_empty_report_includes_header(spark, tmp_path):
    write_report(
        spark.createDataFrame([], "name string, total double"), LAYOUT, str(tmp_path)
    )
    assert read_report_lines(tmp_path / "totals") == ["The Name,% Total"]


@pytest.mark.parametrize("single_file", [True, False])
def test_multi_partition_report_is_sorted_and_respects_single_file_option(
    spark, tmp_path, single_file
):
    report_df = spark.range(100_000).selectExpr(
        "md5(string(id)) AS name", "double(id) AS total"
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        write_report(
            report_df,
            replace(LAYOUT, lists_merchants=True),
            str(tmp_path),
            single_file=single_file,
        )
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted((tmp_path / "totals").glob("[!._]*"))
    ]
    assert len(files) == (1 if single_file else 32)
    assert all(rows[0] == ["The Name", "% Total"] for rows in files)
    assert [float(total) for rows in files for _, total in rows[1:]] == list(
        range(99_999, -1, -1)
    )


def test_averages_are_sorted_before_rounding_with_ties_broken_by_name(spark, tmp_path):
    amounts = {
        "a": [1.0],
        "b": [1.0, 1.0, 1.01],
        "c": [0.1, 0.1, 0.1],
        "d": [0.1],
        "e": [None],
    }
    rows = make_rows(
        "merchant_id purchase_amount",
        *((name, amount) for name in amounts for amount in amounts[name]),
    )
    publish_report(
        catalog.AVERAGE_SALES,
        create_input_df(spark, "purchases", rows),
        create_input_df(spark, "merchants", []),
        str(tmp_path),
    )
    assert read_report_lines(tmp_path / "question_2")[1:] == [
        "b,,1.00",
        "a,,1.00",
        "c,,0.10",
        "d,,0.10",
        "e,,",
    ]


def test_all_reports_are_returned_and_printed_in_file_order(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        {"purchases": worked_example.PURCHASES, "merchants": worked_example.MERCHANTS},
    )
    key_counts = {
        "question_1": 3,
        "question_2": 2,
        "question_3": 2,
        "question_4_popular": 2,
        "question_4_correlation": 2,
    }
    expected = []
    for name, lines in sorted(worked_example.REPORT_FILES.items()):
        for position, line in enumerate(lines[1:], 1):
            values, n_keys = [
                value or None for value in line.split(",")
            ], key_counts.get(name, 1)
            expected.append(
                (
                    name,
                    position,
                    values[:n_keys],
                    [value and float(value) for value in values[n_keys:]],
                )
            )
    assert reports_in_order(spark, data_dir).collect() == expected
    assert (
        "|Merchant City|Total Merchants|Total Transactions|" in capsys.readouterr().out
    )


def test_merchant_column_types_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "merchants.csv"
    path.write_text(f"staff,{HEADER}\n" + '12,007,"A, ""B""",many' + "," * 17 + "\n")
    merchants = read_merchants_csv(spark, str(path))
    assert merchants.drop("staff").schema == MERCHANTS
    assert tuple(merchants.first())[:4] == ("12", "007", 'A, "B"', None)
    assert tuple(read_merchants_csv(spark, str(path), infer_extra_types=True).first())[
        :2
    ] == (12, "007")


def test_missing_columns_error_lists_column_names(spark, inputs, tmp_path):
    (tmp_path / "short.csv").write_text("merchant_id,merchant_name\nm1,Alpha\n")
    with pytest.raises(MissingColumnsError, match="most_recent_sales_range"):
        run_report_suite(
            spark, inputs[0], str(tmp_path / "short.csv"), str(tmp_path / "reports")
        )
    spark.read.parquet(inputs[0]).drop("installments").write.parquet(
        str(tmp_path / "short")
    )
    with pytest.raises(MissingColumnsError, match="installments"):
        read_purchases(spark, str(tmp_path / "short"))
    assert not (tmp_path / "reports").exists()


def test_cli_publishes_suite_with_custom_credit_terms(spark, inputs, tmp_path, capsys):
    path_args = [
        "--purchases",
        inputs[0],
        "--merchants",
        inputs[1],
        "--output",
        str(tmp_path / "reports"),
    ]
    cli.main(["reports", *path_args, "--default-rate", "0", "--gross-margin", "0.5"])
    assert "question_5_hours" in capsys.readouterr().out
    assert "3,1,80.00,0.00,40.00,50.00" in read_report_lines(
        tmp_path / "reports" / "question_5_installments_detail"
    )


def test_cli_lists_and_runs_queries(spark, inputs, tmp_path, capsys):
    cli.main(["list"])
    assert "merchant_city_summary" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "recommended_categories",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        read_report_lines(tmp_path / "out" / "question_5_categories")[1]
        == "A,4,180.00,60.00"
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "out" / "results" / "recommended_categories")
        ).count()
        == 3
    )


def test_cli_prints_report_in_file_order(spark, inputs, tmp_path, capsys):
    cli.main(
        [
            "query",
            "popular_merchants",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
            "--rows",
            "4",
        ]
    )
    first_column = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    assert first_column == ["merchant", "m1", "m2", "NULL", "m3"]
