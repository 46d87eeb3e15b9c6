"""Parse lead reports from the reporting tool (one multiline JSON array per file)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.functions.parsing import parse_json_array
from leadlight.runtime import create_small_dataframe
from leadlight.schema import TEXT, struct
from leadlight.sources.feed import quote_decimal_literals, parse_records


def parse_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per report item or malformed report, setting `reason` if rejected.

    `report_name` is the file name without its extension, and `item_no` is 1-based. A file that
    isn't exactly one array is rejected entirely; an invalid item doesn't affect the others. JSON
    documents aren't splittable, so one task explodes each file and the items are repartitioned.
    """
    raw_df = spark.read.text(folder, wholetext=True)
    reports = raw_df.select(
        _report_name(F.col("_metadata.file_path")),
        F.explode(
            F.array(parse_json_array(quote_decimal_literals(F.col("value"))))
        ).alias("items"),
    )
    # Spark's readers skip zero-byte files, which must also be rejected as malformed reports.
    all_files = create_small_dataframe(
        spark, zip(raw_df.inputFiles()), struct(path=TEXT)
    )
    non_empty_files = (
        spark.read.format("binaryFile").load(folder).select("_metadata.file_path")
    )
    empty_reports = all_files.select(_report_name(F.col("path"))).subtract(
        non_empty_files.select(_report_name(F.col("file_path")))
    )
    items = (
        reports.unionByName(empty_reports, allowMissingColumns=True)
        .filter(F.isnull("items") | (F.size("items") > 0))
        .select("report_name", F.posexplode_outer("items").alias("index", "payload"))
        .selectExpr("report_name", "index + 1L AS item_no", "payload")
        .repartition("report_name", "item_no")
    )
    reason = F.when(F.isnull("item_no"), "not one complete JSON array").otherwise(
        F.col("reason")
    )
    return parse_records(items).withColumn("reason", reason)


def filter_rejected_items(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed reports and invalid items to quarantine."""
    return parsed_df.filter(F.isnotnull("reason")).select(
        "report_name", "item_no", "reason", "payload"
    )


def _report_name(file_uri: Column) -> Column:
    name = F.regexp_extract(file_uri, r"([^/]+?)(?:\.[^./]*)?$", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("report_name")
