"""CSV dialect for inputs and reports, and the CSV report sink."""

import csv
import io
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col
from pyspark.sql.types import StructField, StructType

from tillsight.sources.filesystem import HadoopPath

# Files have a header and escape quotes by doubling. Whitespace is preserved, an empty field is null, and "" is an
# empty string; Spark only distinguishes the last two when nullValue is a sentinel that never occurs in the data.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {"header": True, "escape": '"', "nullValue": "\0null\0"}

REPORT_FILE = "report.csv"

# Spark part file names contain the task's partition id and a per-task file counter.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.csv")
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class ReportLayout:
    """Output directory, column headers and sort order of a published report.

    ``headers`` maps the output columns, in order, to their display names. ``order`` maps the
    sort columns, which need not be in the output, to ``F.asc`` or ``F.desc``.

    ``lists_merchants`` marks reports that grow with the merchant count and are sorted and formatted in
    parallel. Other reports have one row per city, category, month, hour or plan length and need only one task.
    """

    folder: str
    headers: Mapping[str, str]
    order: Mapping[str, Callable[[str], Column]]
    lists_merchants: bool = False

    def sort_keys(self) -> list[Column]:
        """Return the configured sort keys, plus the remaining columns as tiebreakers for deterministic output."""
        configured_keys = [direction(name) for name, direction in self.order.items()]
        return configured_keys + [
            asc(name) for name in self.headers if name not in self.order
        ]

    def in_order(self, report_df: DataFrame) -> DataFrame:
        """Sort the report and select its output columns."""
        df = report_df if self.lists_merchants else report_df.coalesce(1)
        return df.orderBy(self.sort_keys()).select(*self.headers)


def write_report(
    report_df: DataFrame,
    layout: ReportLayout,
    output_dir: str,
    *,
    single_file: bool = True,
) -> None:
    """Overwrite the report directory with a single sorted CSV file with a header, regardless of size.

    Tasks write range-partitioned part files, which are then concatenated under one header. The final file
    is published atomically. With ``single_file=False`` the part files are kept, each with its own header,
    which avoids a copy on file systems that cannot concatenate in place.
    """
    report_dir = HadoopPath(report_df.sparkSession, f"{output_dir}/{layout.folder}")
    dtypes = dict(report_df.dtypes)
    output_cols = [
        _format_column(name, dtypes[name]).alias(header)
        for name, header in layout.headers.items()
    ]
    options = {
        **WRITE_OPTIONS,
        "compression": "none",
        "header": not single_file,
        _SUCCESS_MARKER_CONF: not single_file,
    }
    layout.in_order(report_df).select(output_cols).write.options(**options).csv(
        report_dir.path, mode="overwrite"
    )
    if single_file:
        header = io.StringIO()
        csv.writer(header, lineterminator="\n").writerow(layout.headers.values())
        part_matches = filter(
            None, map(_PART_FILE_PATTERN.fullmatch, report_dir.names())
        )
        parts = sorted(part_matches, key=lambda part: (int(part[1]), int(part[2])))
        (report_dir / REPORT_FILE).create_from_parts(
            header.getvalue().encode(), [report_dir / part[0] for part in parts]
        )
        (report_dir / "_SUCCESS").create_bytes(b"")


def read_report(
    spark: SparkSession, layout: ReportLayout, output_dir: str, schema: StructType
) -> DataFrame:
    """Read a published report using the column names and types in ``schema``."""
    csv_schema = StructType(
        [
            StructField(header, schema[name].dataType)
            for name, header in layout.headers.items()
        ]
    )
    reader = spark.read.options(**READ_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.csv(f"{output_dir}/{layout.folder}", schema=csv_schema).toDF(
        *layout.headers
    )


def _format_column(name: str, data_type: str) -> Column:
    """Cast doubles (amounts and percentages) to two decimal places, avoiding scientific notation."""
    return col(name).try_cast("decimal(38,2)") if data_type == "double" else col(name)
