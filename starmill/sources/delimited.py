"""Read and write the source systems' CSV format: UTF-8, semicolon-delimited, with quotes escaped by doubling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

_CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    # If unset, this defaults to NUL, which would drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^;"]*+)'


def write_delimited(
    df: DataFrame, path: str, headers: Mapping[str, str], rows_per_file: int = 50_000
) -> None:
    """Write the columns in `headers` under their mapped header names. `path` must not already exist.

    Multiline CSV files are not splittable on read, so each file is capped at `rows_per_file` rows.
    """
    (
        df.select(*headers)
        .toDF(*headers.values())
        .write.options(
            **_CSV_OPTIONS, quoteAll=True, lineSep="\n", maxRecordsPerFile=rows_per_file
        )
        .csv(path)
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    line_sep: str = "\n",
    single_line: bool = False,
) -> DataFrame:
    """Read files into string columns named by the keys of `headers`. Empty fields become empty strings.

    A mismatched header or field count fails the read, since either would misalign the columns.
    Values may contain line breaks, so each file is read by one task. Set `single_line` if no record spans
    multiple lines: files can then be split across tasks, and a multiline record fails the read.
    """
    return (
        spark.read.schema(
            ", ".join(f"`{header}` string" for header in headers.values())
        )
        .options(
            **_CSV_OPTIONS,
            multiLine=not single_line,
            lineSep=line_sep,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(path)
        .toDF(*headers)
        .fillna("")
    )


def is_valid_record(line: Column, field_count: int) -> Column:
    """Return whether a line has exactly `field_count` fields, each either unquoted or fully quoted."""
    record_pattern = (
        rf"^{_FIELD_PATTERN}(?:;{_FIELD_PATTERN}){{{field_count - 1}}}\r?\z"
    )
    return coalesce(line.rlike(record_pattern), lit(False))


def split_record(line: Column) -> Column:
    """Split a line that passed `is_valid_record` into fields. Keeps quotes and strips a trailing carriage return."""
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return regexp_extract_all(
        concat(stripped_line, lit(";")), lit(f"({_FIELD_PATTERN});"), 1
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Unquoted fields are returned unchanged."""
    content = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
