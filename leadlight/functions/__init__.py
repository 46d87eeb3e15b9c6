"""Row-level cleaning and parsing functions, built from native Spark column expressions."""
