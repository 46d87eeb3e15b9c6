"""Write, parse and profile the CSV export used for training."""

import csv
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlight.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    column_name,
    header_name,
)
from leadlight.runtime import create_small_dataframe
from leadlight.schema import FEATURE_TABLE, INT, LABELS, TEXT, SchemaError, struct
from leadlight.sources.files import replace_folder
from leadlight.sources.lines import read_numbered_lines
from leadlight.sources.tables import is_parquet, read_path

NULL_MARKER = "NA"
ROWS_PER_FILE = 1_000_000

# Embedded quotes are escaped by doubling; backslashes are literal.
QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
# A well-formed cell is either fully quoted or contains no quotes or commas.
CELL_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
LABEL_CELL_PATTERN = '(?:[01]|"[01]")'
NUMBER_CELL_PATTERN = (
    f'(?>[+-]?[0-9]++|{NULL_MARKER}|"(?:[+-]?[0-9]++|{NULL_MARKER})?"|)'
)
# Columns added during parsing and training. Inferred columns that collide with these get a suffix.
RESERVED_NAMES = frozenset(
    "file_name line_no line reason unreadable split_name predictor level value counted features "
    "effects coefficients positions node score predicted model_name".split()
)


def write_export(features: DataFrame, folder: str) -> None:
    """Write features as CSV with report headers to a plain folder, replacing any prior export."""
    writer = features.toDF(*map(header_name, features.columns)).write.options(
        maxRecordsPerFile=ROWS_PER_FILE,
        header=True,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **QUOTE_OPTIONS,
    )
    replace_folder(features.sparkSession, folder, writer.csv)


def read_export(
    spark: SparkSession, folder: str, schema: StructType = FEATURE_TABLE
) -> DataFrame:
    """Read the output of `write_export`, including multiline cells. Fail on malformed records.

    String predictors that are empty or exactly NA are read as null.
    """
    header_schema = struct(
        **{header_name(field.name): field.dataType for field in schema}
    )
    df = spark.read.options(**QUOTE_OPTIONS).csv(
        folder,
        header_schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
    )
    string_columns = [
        field.name
        for field in schema
        if field.dataType == TEXT and field.name != "lead_id"
    ]
    return normalize_columns(df).replace(NULL_MARKER, None, string_columns)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename report headers to column names."""
    return df.toDF(*map(column_name, df.columns))


def read_lines(spark: SparkSession, export_path: str) -> DataFrame:
    """Read `file_name`, `line_no` and `line` from a CSV folder or its .parquet archive."""
    if is_parquet(export_path):
        return read_path(spark, export_path, "training_csv", spread=True)
    return read_numbered_lines(spark, export_path).drop("written_at")


def parse_header_columns(lines: DataFrame) -> list[str] | None:
    """Return the column names from the header all files must share, or None if there are none."""
    headers = (
        lines.filter("line_no = 1")
        .groupBy("line")
        .agg(F.min("file_name").alias("file_name"))
    )
    expected_names = None
    for header in headers.toLocalIterator():
        names = [column_name(cell) for cell in next(csv.reader([header.line]))]
        if expected_names is not None and names != expected_names:
            raise SchemaError(
                f"the header of {header.file_name} differs from another file's"
            )
        expected_names = names
    return expected_names


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed feature row, setting `reason` if rejected.

    Raises SchemaError unless the headers match the feature table's columns in order.
    """
    names = FEATURE_TABLE.names
    header_columns = parse_header_columns(lines)
    if header_columns not in (None, names):
        raise SchemaError(f"the export's columns are {header_columns}, not {names}")

    # Validate lines with a regex first: the CSV parser tolerates stray quotes, accepts non-ASCII
    # digits and throws on lines with an excessive number of delimiters.
    cell_patterns = [
        (
            LABEL_CELL_PATTERN
            if field.name in LABELS
            else CELL_PATTERN if field.dataType == TEXT else NUMBER_CELL_PATTERN
        )
        for field in FEATURE_TABLE
    ]
    line = F.col("line")
    flagged_df = lines.withColumn(
        "is_clean", line.rlike(rf"^{','.join(cell_patterns)}\z")
    )
    parsed_df = _parse_cells(flagged_df, F.when(F.col("is_clean"), line), FEATURE_TABLE)
    is_parsed = F.col("is_clean") & F.isnull("unreadable")
    reason = (
        F.when(is_parsed, F.when(F.isnull("lead_id"), "no lead id"))
        .when(~_has_cell_count(len(names)), f"not {len(names)} well-formed cells")
        .when(
            ~line.rlike(f"^{CELL_PATTERN},{LABEL_CELL_PATTERN},{LABEL_CELL_PATTERN},"),
            "a label is not 0 or 1",
        )
        .otherwise("junk in a numeric cell")
    )
    validated_df = parsed_df.select(
        "file_name", "line_no", *names, line, reason.alias("reason")
    )
    return validated_df.withColumn("line", F.when(F.isnotnull("reason"), line))


def plain_name(column: str) -> str:
    """Sanitize an inferred column name for use in expressions."""
    return re.sub(r"\W", "_", column) + "_" * (column in RESERVED_NAMES or not column)


def parse_with_inferred_types(
    lines: DataFrame, types: Mapping[str, str], id_column: str, label: str
) -> DataFrame:
    """Parse each data line using the inferred column `types`, setting `reason` if rejected.

    Integer and decimal columns are cast to double. A well-formed line is only rejected for a
    missing id or an invalid label.
    """
    is_well_formed = F.col("_is_formed")
    flagged_df = lines.withColumn("_is_formed", _has_cell_count(len(types)))
    string_schema = struct(**dict.fromkeys(types, TEXT))
    parsed_df = _parse_cells(
        flagged_df, F.when(is_well_formed, F.col("line")), string_schema
    )
    reason = (
        F.when(~is_well_formed, f"not {len(types)} well-formed cells")
        .when(F.isnull(id_column), "no lead id")
        .when(F.isnull(label) | ~F.col(label).isin("0", "1"), "the label is not 0 or 1")
    )
    cast_types = {
        name: "double"
        for name, dtype in types.items()
        if dtype in ("integer", "decimal")
    }
    cast_types |= {id_column: "string", label: "int"}
    cast_columns = (
        F.col(name).try_cast(cast_types.get(name, "string")).alias(name)
        for name in types
    )
    line = F.when(reason.isNotNull(), F.col("line")).alias("line")
    return parsed_df.select(
        "file_name", "line_no", *cast_columns, line, reason.alias("reason")
    )


def filter_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid feature rows with their `file_name` and `line_no`."""
    return parsed_df.filter(F.isnull("reason")).drop("line", "reason")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine."""
    return parsed_df.filter(F.isnotnull("reason")).select(
        "file_name", "line_no", "reason", "line"
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Return each export column's name, narrowest type, null count and distinct value count."""
    names = parse_header_columns(lines) or FEATURE_TABLE.names
    ordinals = [str(ordinal) for ordinal in range(1, len(names) + 1)]
    well_formed_df = lines.filter(_has_cell_count(len(names)))
    value_counts = (
        _parse_cells(
            well_formed_df, F.col("line"), struct(**dict.fromkeys(ordinals, TEXT))
        )
        .unpivot([], ordinals, "column_no", "cell")
        .groupBy(F.col("column_no").cast("int"), "cell")
        .count()
    )
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum(F.when(F.isnull("cell"), F.col("count"))).alias("missing_cells"),
        F.count("cell").alias("distinct_values"),
        F.every(F.col("cell").rlike(INTEGER_PATTERN)).alias("integers"),
        F.every(F.col("cell").rlike(DECIMAL_PATTERN)).alias("decimals"),
    )
    inferred_type = (
        F.when(F.col("distinct_values") == 0, "empty")
        .when(F.col("integers"), "integer")
        .when(F.col("decimals"), "decimal")
        .otherwise("text")
        .alias("inferred_type")
    )
    header = create_small_dataframe(
        lines.sparkSession, enumerate(names, 1), struct(column_no=INT, column_name=TEXT)
    )
    count_columns = ["missing_cells", "distinct_values"]
    profile = header.join(column_stats, "column_no", "left").fillna(0, count_columns)
    return profile.select("column_no", "column_name", inferred_type, *count_columns)


def _parse_cells(lines: DataFrame, csv_col: Column, schema: StructType) -> DataFrame:
    """Parse `csv_col` into columns, skipping headers. `unreadable` is set for corrupt records."""
    options = {
        **QUOTE_OPTIONS,
        "nullValue": NULL_MARKER,
        "emptyValue": NULL_MARKER,
        "columnNameOfCorruptRecord": "unreadable",
    }
    cells = F.from_csv(csv_col, f"{schema.toDDL()}, unreadable STRING", options)
    # The generator blocks predicate pushdown, which would parse each line again.
    return lines.filter("line_no > 1").select("*", F.inline(F.array(cells)))


def _has_cell_count(count: int) -> Column:
    return F.col("line").rlike(rf"^{CELL_PATTERN}(?:,{CELL_PATTERN}){{{count - 1}}}+\z")
