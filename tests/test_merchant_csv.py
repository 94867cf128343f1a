"""Tests that every line of a malformed merchant CSV is accounted for. The records and errors are synthetic."""

import pytest

from tests import worked_example
from tests.comparing import assert_same_rows
from tests.made_up import HEADER, create_input_df, write_tables
from tillsight import cli
from tillsight.jobs.merchant_export import reconcile_with_master
from tillsight.jobs.reporting import run_report_suite
from tillsight.plans.folders import table_path
from tillsight.settings import settings
from tillsight.sources.csv_lines import MalformedCsvError, read_numbered_lines
from tillsight.sources.readers import QUARANTINE_TABLE, read_merchants_csv

TRAILING_EMPTY_FIELDS = "," * 17
LINES = [
    HEADER,
    "m1,Alpha Prime,20,,,,,A" + "," * 12,
    'm2,"Unclosed,10' + TRAILING_EMPTY_FIELDS,
    "m4,Gamma,ten" + TRAILING_EMPTY_FIELDS,
    '"m3",Cut off',
    "",
    'm6,"Quoted, ""too""",6' + TRAILING_EMPTY_FIELDS,
    "m7,Surplus,7,," + TRAILING_EMPTY_FIELDS,
    "m6,,6" + TRAILING_EMPTY_FIELDS,
]
MALFORMED = [(line_no, LINES[line_no - 1]) for line_no in (3, 5, 8)]


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "merchants.csv").write_text("\n".join(LINES))
    return table_path(
        write_tables(tmp_path, {"purchases": worked_example.PURCHASES}), "purchases"
    ), str(tmp_path / "merchants.csv")


def run_command(command, input_paths, output_dir):
    cli.main(
        [
            command,
            "--purchases",
            input_paths[0],
            "--merchants",
            input_paths[1],
            "--output",
            str(output_dir),
        ]
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_malformed_lines_raise_or_are_quarantined(spark, inputs, tmp_path, multi_line):
    with pytest.raises(
        MalformedCsvError, match=r"3 malformed lines, the first at .*merchants.csv:3"
    ):
        read_merchants_csv(spark, inputs[1], multi_line=multi_line)
    with pytest.warns(UserWarning, match="3 malformed lines"):
        merchants = read_merchants_csv(
            spark, inputs[1], multi_line=multi_line, quarantine_dir=str(tmp_path)
        )
    assert_same_rows(
        merchants.select("merchant_id", "merchant_name", "city_id"),
        [
            ("m1", "Alpha Prime", 20),
            ("m4", "Gamma", None),
            ("m6", 'Quoted, "too"', 6),
            ("m6", None, 6),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / QUARANTINE_TABLE)).drop("file_name"),
        MALFORMED,
    )


def test_report_suite_fails_on_malformed_lines_unless_quarantine_is_enabled(
    spark, inputs, tmp_path
):
    with pytest.raises(SystemExit):
        run_command("reports", inputs, tmp_path / "reports")
    assert not (tmp_path / "reports").exists()
    with pytest.warns(UserWarning, match="3 malformed lines"):
        run_report_suite(
            spark, *inputs, str(tmp_path / "reports"), quarantine_dir=str(tmp_path)
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / QUARANTINE_TABLE)).drop("file_name"),
        MALFORMED,
    )
    report_lines = (
        (tmp_path / "reports" / "question_4_popular" / "report.csv")
        .read_text()
        .splitlines()
    )
    assert report_lines[1:] == [
        "Alpha Prime,20,3",
        "m2,,2",
        ",,1",
        "Gamma,,1",
        "m3,,1",
        "m9,,1",
    ]


def test_multiline_records_are_read_across_file_splits(spark, tmp_path):
    names = [
        f"Two\r\nlines {i}" if i % 2 else f'Three\n\n""lines"" {i}' for i in range(200)
    ]
    text = "\r\n".join(
        [HEADER, *(f'm,"{name}",1{TRAILING_EMPTY_FIELDS}' for name in names), ""]
    )
    (path := tmp_path / "merchants.csv").write_bytes(text.encode("utf-8-sig"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        merchants = read_merchants_csv(spark, str(path), multi_line=True)
        assert_same_rows(
            merchants.select("merchant_name"),
            [(name.replace('""', '"'),) for name in names],
        )
        assert_same_rows(
            read_numbered_lines(spark, str(path)).drop("file_name"),
            enumerate(text.splitlines(), 1),
        )


def test_mismatched_header_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(LINES[:2]))
    (tmp_path / "b.csv").write_text(",".join(sorted(HEADER.split(","))))
    with pytest.raises(MalformedCsvError, match="header"):
        read_merchants_csv(spark, str(tmp_path))


def test_enrichment_adds_source_line_and_match_status(spark, inputs, tmp_path):
    run_command("enrich", inputs, tmp_path / "out")
    enriched_df = spark.read.parquet(str(tmp_path / "out" / "enriched_purchases"))
    assert_same_rows(
        enriched_df.groupBy("merchant_name", "line_no", "match_status").count(),
        [
            ("Alpha Prime", 2, "matched", 3),
            ("Gamma", 4, "matched", 1),
            ("m2", None, "quarantined", 2),
            ("m3", None, "quarantined", 1),
            ("m9", None, "unlisted", 1),
            (None, None, "no_id", 1),
        ],
    )


def test_profile_accounts_for_every_line(spark, inputs, tmp_path):
    run_command("profile", inputs, tmp_path / "out")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "files")).drop("file_name"),
        [(9, 4, 4, 1, 1, 3, 1, 1, None, 4), (9, 4, 4, 1, 1, 3, 1, 1, 4, 4)],
    )
    assert spark.read.parquet(str(tmp_path / "out" / "checklist")).first()[:4] == (
        9,
        4,
        3,
        1,
    )


def test_export_is_reconciled_with_master(spark, inputs, tmp_path):
    purchases = create_input_df(spark, "purchases", worked_example.PURCHASES)
    master = create_input_df(spark, "merchants", worked_example.MERCHANTS)
    diff_df, uncompared_df = reconcile_with_master(
        purchases, master, inputs[1], str(tmp_path / "out")
    )
    assert uncompared_df.collect() == [(4,)]
    assert_same_rows(
        diff_df,
        [
            ("m1", "same", "", 3, False),
            ("m2", "master_only", None, 2, False),
            ("m3", "master_only", None, 1, False),
            ("m4", "changed", "merchant_name,city_id", 1, True),
            ("m5", "master_only", None, 0, False),
            ("m6", "export_only", None, 0, False),
        ],
    )
