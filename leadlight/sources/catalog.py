"""Access to the CRM and score log tables in the Spark catalog by qualified name."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from leadlight.schema import TABLES, SchemaError, require_schema
from leadlight.sources.tables import CRM_TABLES, CrmTables


class CatalogTables(NamedTuple):
    """The qualified names of the three CRM tables and of the score log."""

    crm_leads: str
    campaign_members: str
    campaigns: str
    score_log: str

    @classmethod
    def in_database(cls, database: str) -> "CatalogTables":
        """Create an instance with the default table names in `database`."""
        return cls(*(f"{database}.{name}" for name in cls._fields))

    def read_crm(self, spark: SparkSession) -> CrmTables:
        """Read the CRM tables, raising SchemaError if one is missing or fails schema validation."""
        return CrmTables(*(self._read(spark, name) for name in CRM_TABLES))

    def read_log(self, spark: SparkSession) -> DataFrame:
        """Read the score log, creating an empty table if it does not exist."""
        create_sql = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:log) ({TABLES['score_log'].toDDL()})"
        spark.sql(create_sql, {"log": self.score_log})
        spark.catalog.refreshTable(self.score_log)
        return self._read(spark, "score_log")

    def append_to_log(self, scores_df: DataFrame, first_id: int) -> None:
        """Append scores with unique IDs from `first_id` up, leaving existing rows unchanged."""
        output_df = scores_df.withColumn(
            "id", first_id + F.monotonically_increasing_id()
        )
        schema = scores_df.sparkSession.table(self.score_log).schema
        if schema["created_at"].dataType == TimestampType():
            local_created_at = F.convert_timezone(
                F.lit("UTC"), F.current_timezone(), "created_at"
            )
            output_df = output_df.withColumn("created_at", local_created_at)
        output_df.to(schema).write.insertInto(self.score_log)

    def _read(self, spark: SparkSession, table_name: str) -> DataFrame:
        qualified_name = getattr(self, table_name)
        expected_schema = TABLES[table_name]
        if not spark.catalog.tableExists(qualified_name):
            raise SchemaError(f"the catalog has no table {qualified_name}")
        df = spark.table(qualified_name)
        require_schema(df.schema, expected_schema, qualified_name)
        tz_aware_columns = (
            name
            for name in expected_schema.names
            if df.schema[name].dataType == TimestampType()
        )
        utc_columns = {
            name: F.convert_timezone(None, F.lit("UTC"), name)
            for name in tz_aware_columns
        }
        return df.select(expected_schema.names).withColumns(utc_columns)
