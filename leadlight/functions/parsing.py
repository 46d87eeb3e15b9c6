"""Strict parsers for JSON documents, integers and report column names."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from leadlight.functions.expressions import evaluate_once

# Prefixes that the reporting tool adds to column names in CSV headers and JSON keys.
HEADER_PREFIX = "Lead Report "
KEY_PREFIX = "lead_report."

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def column_name(header: str, prefix: str = HEADER_PREFIX) -> str:
    """The column behind a CSV header cell: "Lead Report Lead ID" is lead_id."""
    return header.replace(prefix, "").replace(" ", "_").lower()


def header_name(column: str, prefix: str = HEADER_PREFIX) -> str:
    """Convert a column name to a CSV header. `column_name` is the inverse."""
    return prefix + column.replace("_", " ").title()


def parse_json_object(text: Column, schema: StructType) -> Column:
    """The text as a struct if it is exactly one complete JSON object, else null.

    On its own, `from_json` ignores whatever follows the first value and gives a struct of nulls
    for broken text. Reading the text as the first of two list items exposes both. The second
    holds the text's hash, which no text can supply itself.
    """
    sentinel_field = StructField("_end_of_text", StringType())

    def parse(raw_json: Column, sentinel: Column) -> Column:
        wrapped = F.concat(
            F.lit("["),
            raw_json,
            F.lit(f',{{"{sentinel_field.name}":"'),
            sentinel,
            F.lit('"}]'),
        )
        return F.from_json(
            wrapped,
            ArrayType(StructType([*schema, sentinel_field])),
            STRICT_JSON_OPTIONS,
        )

    record = _parse_with_sentinel(text, parse, lambda item: item[sentinel_field.name])
    return evaluate_once(record, lambda x: x.dropFields(sentinel_field.name))


def parse_json_array(text: Column) -> Column:
    """Return each element's JSON text, or null unless the input is exactly one complete array."""

    def parse(raw_json: Column, sentinel: Column) -> Column:
        wrapped = F.concat(F.lit("["), raw_json, F.lit(',["'), sentinel, F.lit('"]]'))
        return F.from_json(wrapped, "array<array<string>>", STRICT_JSON_OPTIONS)

    def quote_if_string(item: Column, variant: Column) -> Column:
        return F.when(
            F.schema_of_variant(variant) == "STRING", F.to_json(variant)
        ).otherwise(item)

    def restore_quotes(items: Column) -> Column:
        # Parsing unquotes string elements, so one containing JSON could be mistaken for an object.
        variants = F.when(text.rlike(r'"\s*\{'), F.from_json(text, "array<variant>"))
        return F.coalesce(F.zip_with(items, variants, quote_if_string), items)

    return evaluate_once(
        _parse_with_sentinel(text, parse, lambda item: F.get(item, 0)), restore_quotes
    )


def parse_integer_sql(column: str, data_type: DataType) -> str:
    """Return SQL that strictly parses `column` as an integer.

    The result is null unless the value is optionally signed digits that fit `data_type`. A cast
    alone would also accept surrounding whitespace and control characters.
    """
    only_digits = f"btrim({column}, '+-0123456789') = ''"
    return f"CASE WHEN {only_digits} THEN try_cast({column} AS {data_type.simpleString()}) END"


def _parse_with_sentinel(
    text: Column,
    parse: Callable[[Column, Column], Column],
    get_sentinel: Callable[[Column], Column],
) -> Column:
    def parse_and_validate(text_and_hash: Column) -> Column:
        def extract_if_valid(parsed: Column) -> Column:
            return F.when(
                get_sentinel(F.get(parsed, 1)) == text_and_hash[1], F.get(parsed, 0)
            )

        return evaluate_once(
            parse(text_and_hash[0], text_and_hash[1]), extract_if_valid
        )

    return evaluate_once(
        evaluate_once(text, lambda x: F.array(x, F.md5(x))), parse_and_validate
    )
