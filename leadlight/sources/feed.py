"""Read and parse the lead scoring feed from the reporting tool (one JSON object per record)."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.functions.expressions import isolate_codegen
from leadlight.functions.parsing import KEY_PREFIX, parse_integer_sql, parse_json_object
from leadlight.operators.skew import last_per_key, with_window_measures, position
from leadlight.runtime import materialize
from leadlight.schema import FEATURE_TABLE, PREDICTORS, TEXT, struct
from leadlight.sources.lines import read_numbered_lines
from leadlight.sources.tables import is_parquet, read_path

RECORD_FIELDS = ("lead_id", *PREDICTORS)
# Columns of a parsed record that are only written to the quarantine table.
QUARANTINE_COLUMNS = ("origin", "reason", "payload")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed from a .parquet table or a folder of the reporting tool's JSON files.

    Each line of a JSON file contains one record or an array of records. `fetched_at` is the file's
    modification time, and `feed_id` is assigned in that order so new files don't change existing
    ids. `origin` identifies the source file, line and item.
    """
    if is_parquet(path):
        return read_path(spark, path, "scoring_feed", spread=True)
    payloads = F.coalesce(F.from_json("line", "array<string>"), F.array("line"))
    lines = read_numbered_lines(spark, path).filter("trim(line) != ''")
    records = lines.select("*", F.posexplode(payloads).alias("item", "payload")).drop(
        "line"
    )
    order_columns = ["written_at", "file_name", "line_no", "item"]
    numbered_df = with_window_measures(
        materialize(records), [], order_columns, feed_id=position()
    )
    origin = "concat_ws(':', file_name, line_no, item + 1) AS origin"
    return numbered_df.selectExpr(
        "feed_id", "written_at AS fetched_at", "payload", origin
    )


def parse_feed(feed: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Parse the feed with `parse_records`. `origin` is null for records read from a table."""
    origin = F.col("origin") if "origin" in feed.columns else F.lit(None).cast(TEXT)
    records = feed.select("feed_id", "fetched_at", origin.alias("origin"), "payload")
    return parse_records(records, prefix)


def quote_decimal_literals(json_col: Column, prefix: str = KEY_PREFIX) -> Column:
    """Quote decimal literals in string fields so the JSON parser doesn't normalize 1.50 to 1.5."""
    names_pattern = "|".join(
        name for name in RECORD_FIELDS if FEATURE_TABLE[name].dataType == TEXT
    )
    decimal_pattern = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+|-0"
    pattern = rf'("(?:{re.escape(prefix)})?(?:{names_pattern})"\s*:\s*)({decimal_pattern})(?=\s*[,}}])'
    quoted = F.regexp_replace(json_col, pattern, '$1"$2"')
    return F.when(json_col.rlike(r":\s*+(?:-|\d++[.eE])"), quoted).otherwise(json_col)


def parse_records(records: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Parse each `payload` into a lead id and 35 typed predictors, setting `reason` if rejected.

    Keys match with or without `prefix`. All values are read as strings first, so a malformed
    number becomes null without invalidating the rest of the record.
    """
    keys = [key_prefix + name for name in RECORD_FIELDS for key_prefix in (prefix, "")]
    json_col = quote_decimal_literals(F.col("payload"), prefix)
    record = parse_json_object(json_col, struct(**dict.fromkeys(keys, TEXT)))
    # The generator blocks predicate pushdown, which would parse each payload again.
    parsed_df = records.withColumn("record", F.explode(F.array(record)))

    def build_field_sql(name: str) -> str:
        raw_sql = f"coalesce(record.`{prefix}{name}`, record.{name})"
        data_type = FEATURE_TABLE[name].dataType
        return raw_sql if data_type == TEXT else parse_integer_sql(raw_sql, data_type)

    lead_id = isolate_codegen(F.expr(build_field_sql("lead_id"))).alias("lead_id")
    leads = parsed_df.select(
        "*", lead_id, *(F.expr(f"{build_field_sql(p)} AS {p}") for p in PREDICTORS)
    )
    reason = (
        F.when(F.isnull("payload"), "no payload")
        .when(F.isnull("record"), "not a complete JSON object")
        .when(F.isnull("lead_id") | (F.col("lead_id") == ""), "no lead id")
    )
    payload = F.when(reason.isNotNull(), F.col("payload"))
    passthrough_columns = records.drop("payload").columns
    return leads.select(
        *passthrough_columns,
        *RECORD_FIELDS,
        reason.alias("reason"),
        payload.alias("payload"),
    )


def filter_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed records, without deduplicating them."""
    return parsed_df.filter(F.isnull("reason")).drop(*QUARANTINE_COLUMNS)


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct rejected records to quarantine."""
    rejected_df = parsed_df.filter(F.isnotnull("reason"))
    return rejected_df.select("feed_id", "fetched_at", *QUARANTINE_COLUMNS).distinct()


def get_latest_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid record with the highest `feed_id` for each lead."""
    return last_per_key(filter_accepted_records(parsed_df), ["lead_id"], ["feed_id"])
