"""Line-based reader for CSV files with headers that detects malformed lines without losing adjacent records.

Spark's built-in reader pads short rows, and in multiline mode it reads past an unclosed quote.
Multiline mode also limits it to one task per file. This reader splits large files in both modes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    endswith,
    expr,
    from_csv,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tillsight.functions.csv_text import is_well_formed, record_pattern, split_fields
from tillsight.operators.relational.lookup import lookup_join
from tillsight.sources.csv_files import READ_OPTIONS
from tillsight.sources.scratch import materialize, working_table


class MalformedCsvError(ValueError):
    """Raised when a CSV input contains lines that cannot be parsed as records."""


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files as ``file_name``, ``line_no`` (1-based) and ``line_text``."""
    return (
        _with_line_numbers(_read_raw_lines(spark, path))
        .withColumn("line_text", _strip_carriage_return("raw"))
        .drop("raw")
    )


class CsvRecords:
    """Reader that separates valid records from malformed lines in CSV files with a common header.

    Empty lines and repeated headers are skipped. With ``multi_line``, consecutive lines that are
    invalid on their own may be reassembled into one record.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, multi_line: bool = False
    ) -> None:
        self.columns = spark.read.options(**READ_OPTIONS).csv(path).columns
        self._path, self._multi_line = path, multi_line
        self._lines = _read_raw_lines(spark, path)

    def read(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the records as string columns, and the numbered malformed lines (``None`` if there are none)."""
        line_text = _strip_carriage_return("raw")
        num_columns = len(self.columns)
        is_valid = is_well_formed(line_text, num_columns)
        valid_df = self._lines.filter(is_valid & ~self._is_header(line_text)).select(
            line_text.alias("line_text")
        )
        if not self._count_unsound(line_text, is_valid):
            return self._parsed(valid_df), None

        remaining_df = _with_line_numbers(self._lines).filter(~is_valid)
        remaining_df = (
            _reassemble_multiline_records(remaining_df, num_columns)
            if self._multi_line
            else remaining_df
        )
        remaining_df = remaining_df.filter(line_text != "").select(
            "file_name", "line_no", line_text.alias("line_text")
        )
        remaining_df = materialize(remaining_df, "unsound-lines")
        is_record = is_well_formed("line_text", num_columns)
        reassembled_df = remaining_df.filter(is_record).select("line_text")
        malformed_df = remaining_df.filter(~is_record)
        return self._parsed(valid_df.union(reassembled_df)), (
            None if malformed_df.isEmpty() else malformed_df
        )

    def _count_unsound(self, line_text: Column, is_valid: Column) -> int:
        """Count lines that are not valid records on their own, validating each file's header in the same pass."""
        position = struct("split", "place")
        lines_by_file = self._lines.filter(line_text != "").groupBy("file_name")
        stats_df = lines_by_file.agg(
            min_by(line_text, position).alias("header"),
            count_if(~is_valid).alias("unsound"),
        )
        header_matches = is_well_formed("header", len(self.columns)) & self._is_header(
            col("header")
        )
        mismatched_file, invalid_count = stats_df.agg(
            F.min(when(~header_matches, col("file_name"))), F.sum("unsound")
        ).first()
        if mismatched_file:
            raise MalformedCsvError(
                f"the header of {mismatched_file} differs from that of the other files in {self._path}"
            )
        return invalid_count or 0

    def _is_header(self, line_text: Column) -> Column:
        # Spark assigns positional names (_c0, _c1, ...) to columns with an empty header.
        names = transform(
            split_fields(line_text),
            lambda name, index: coalesce(name, concat(lit("_c"), index)),
        )
        return line_text.contains(max(self.columns, key=len)) & (
            names == lit(self.columns)
        )

    def _parsed(self, records_df: DataFrame) -> DataFrame:
        schema = ", ".join(f"_{index} string" for index in range(len(self.columns)))
        # Each value is one complete record, so nothing in it may be treated as a line separator.
        options = {
            "escape": READ_OPTIONS["escape"],
            "nullValue": READ_OPTIONS["nullValue"],
            "lineSep": "\uffff",
        }
        parsed_df = records_df.select(
            from_csv("line_text", schema, options).alias("record")
        )
        return parsed_df.select("record.*").toDF(*self.columns)


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``raw`` line with its file ``split`` offset and an id (``place``) that increments within the split."""
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("raw"),
    )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    # Separate scans might split the files differently, so both sides of the join read one materialized copy.
    with working_table(lines_df, "csv-lines") as stored_df:
        splits_df = stored_df.groupBy("file_name", "split").agg(
            count("*").alias("lines"), F.max("place").alias("last")
        )
        last_line_no = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("split")
        )
        offsets_df = splits_df.select(
            "file_name", "split", (last_line_no - col("last")).alias("shift")
        )
        joined_df = lookup_join(stored_df, offsets_df, ["file_name", "split"])
        return materialize(
            joined_df.select(
                "file_name", expr("place + shift").alias("line_no"), "raw"
            ),
            "csv-lines",
        )


def _reassemble_multiline_records(invalid_df: DataFrame, num_columns: int) -> DataFrame:
    """Reassemble runs of consecutive lines into records where possible, leaving the rest as single lines."""
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    run_text = array_join(
        sort_array(collect_list(struct("line_no", "raw")))["raw"], "\n"
    )
    lines_by_run = invalid_df.withColumn(
        "run", col("line_no") - row_number().over(file_window)
    ).groupBy("file_name", "run")
    runs_df = lines_by_run.agg(
        F.min("line_no").alias("first"), concat(run_text, lit("\n")).alias("text")
    )
    segments = regexp_extract_all(
        "text", lit(rf"({record_pattern(num_columns)}\r?|[^\n]*+)\n")
    )
    segments_df = runs_df.select(
        "file_name", "first", posexplode(segments).alias("turn", "raw")
    )
    line_count = regexp_count("raw", lit("\n")) + 1
    cumulative_lines = F.sum(line_count).over(
        Window.partitionBy("file_name", "first").orderBy("turn")
    )
    return segments_df.select(
        "file_name",
        (col("first") + cumulative_lines - line_count).alias("line_no"),
        "raw",
    )


def _strip_carriage_return(column: str) -> Column:
    return when(
        endswith(column, lit("\r")), left(column, length(column) - 1)
    ).otherwise(col(column))
