"""Lead scoring on Apache Spark: from raw CRM tables to stored meeting probabilities."""

__version__ = "0.1.0"
