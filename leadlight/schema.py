"""Input table schemas and the label and predictor columns used by the models."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CRM_LEADS = struct(
    id=TEXT,
    created_date=TIME,
    is_deleted=BOOLEAN,
    intro_meeting=BOOLEAN,
    converted_opportunity_id=TEXT,
    company=TEXT,
    company_type=TEXT,
    number_of_employees=TEXT,
    title=TEXT,
    department=TEXT,
    country=TEXT,
    inferred_country=TEXT,
    tracked_country=TEXT,
    state=TEXT,
    inferred_state=TEXT,
    tracked_state=TEXT,
    postal_code=TEXT,
    inferred_postal_code=TEXT,
    lead_group=TEXT,
    form_fillout=BOOLEAN,
    referrer_url=TEXT,
    search_text=TEXT,
    source_type=TEXT,
    content_download=BOOLEAN,
)

FEATURE_TABLE = struct(
    lead_id=TEXT,
    meeting=INT,
    opportunity=INT,
    founder=INT,
    president=INT,
    cto=INT,
    ceo=INT,
    cfo=INT,
    coo=INT,
    cio=INT,
    cmo=INT,
    vp=INT,
    director=INT,
    data_scientict=INT,
    analyst=INT,
    engineer_developer=INT,
    consultant=INT,
    product=INT,
    architect=INT,
    manager=INT,
    technology=INT,
    business_intelligence=INT,
    department=TEXT,
    inbound=INT,
    inbound_form=INT,
    original_referrer=TEXT,
    search_phrase=INT,
    source_type=TEXT,
    content_downloaded=INT,
    campaign_touches=LONG,
    first_campaign=TEXT,
    last_campaign=TEXT,
    nth_contact=LONG,
    postal_code=TEXT,
    state=TEXT,
    country=TEXT,
    company_type=TEXT,
    number_of_employees=TEXT,
)

TABLES = {
    "crm_leads": CRM_LEADS,
    "campaign_members": struct(
        id=TEXT, lead_id=TEXT, campaign_id=TEXT, created_date=TIME
    ),
    "campaigns": struct(id=TEXT, name=TEXT),
    "training_leads": FEATURE_TABLE,
    "training_csv": struct(file_name=TEXT, line_no=LONG, line=TEXT),
    "scoring_feed": struct(feed_id=LONG, fetched_at=TIME, payload=TEXT),
    "scoring_replies": struct(
        reply_id=LONG, batch_no=LONG, received_at=TIME, http_status=INT, body=TEXT
    ),
    "score_log": struct(
        id=LONG, lead_id=TEXT, score=DOUBLE, created_at=TIME, batch_no=LONG
    ),
    "trial_predictions": struct(
        lead_id=TEXT, model_name=TEXT, link=TEXT, raw_score=DOUBLE
    ),
}

LABELS = ("meeting", "opportunity")
PREDICTORS = tuple(
    name for name in FEATURE_TABLE.names if name not in ("lead_id", *LABELS)
)

# The predictors of the deployed naive Bayes model.
DEPLOYED_PREDICTORS = (
    "founder",
    "ceo",
    "cto",
    "vp",
    "director",
    "manager",
    "engineer_developer",
    "analyst",
    "product",
    "department",
    "inbound",
    "original_referrer",
    "campaign_touches",
    "first_campaign",
    "nth_contact",
    "company_type",
    "number_of_employees",
    "state",
    "country",
)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise SchemaError if `df` is missing any of the required columns."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(f"missing columns: {', '.join(missing_columns)}")


def require_schema(
    actual_schema: StructType, expected_schema: StructType, table_name: str
) -> None:
    """Raise SchemaError listing every expected column that is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        # Time zone-aware timestamps are read as UTC, which is what the timestamp_ntz columns hold.
        is_compatible = actual_type == expected_type or (
            actual_type,
            expected_type,
        ) == ("timestamp", "timestamp_ntz")
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif not is_compatible:
            errors.append(f"column {field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def split_predictors_by_type(
    df: DataFrame, predictors: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Split predictors into numeric and string columns, preserving their order."""
    predictors = list(predictors)
    require_columns(df, predictors)
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return [p for p in predictors if p not in string_columns], [
        p for p in predictors if p in string_columns
    ]
