"""Coalesce and normalize a lead's country, state and postal code from multiple source columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps LIKE patterns for lowercase country names to country codes. The first match wins.
COUNTRY_CODES = {
    "%united states%": "us",
    "%usa%": "us",
    "%united kingdom%": "uk",
    "%canada%": "ca",
    "%can": "ca",
    "%india%": "in",
    "%israel%": "il",
    "%france%": "fr",
    "%brazil%": "br",
}

# State and postal code regexes. The end anchor is \z because $ would allow a trailing newline.
STATE_CODE_PATTERN = r"^[a-zA-Z]{2}\z"
ZIP_PATTERN = r"^[0-9]{5}\z"
EXTENDED_ZIP_PATTERN = "[0-9]{5}-[0-9]{3}"
FOUR_DIGIT_ZIP_PATTERN = r"^[0-9]{4}\z"
TWO_PART_POSTCODE_PATTERN = r"^[0-9a-zA-Z]{2,4}\s[0-9a-zA-Z]{3}\z"


def _first_matching_value(pattern: str, *sources: Column) -> Column:
    return F.coalesce(*(F.when(source.rlike(pattern), source) for source in sources))


def clean_country(*sources: Column, codes: Mapping[str, str] = COUNTRY_CODES) -> Column:
    """Map the first non-null source to a country code, falling back to its lowercase value."""
    name = F.lower(F.coalesce(*sources))
    return F.coalesce(
        *(F.when(name.like(pattern), code) for pattern, code in codes.items()), name
    )


def clean_state(*sources: Column) -> Column:
    """Return the first source that is exactly two letters, lowercased. Full names are skipped."""
    return F.lower(_first_matching_value(STATE_CODE_PATTERN, *sources))


def clean_postal_code(own: Column, inferred: Column, country: Column) -> Column:
    """Return the first five-digit code, or else normalize the first non-null source.

    Normalization strips the ZIP extension, restores the leading zero when the cleaned
    `country` is "us", or uppercases a two-part postcode. Any other format returns null.
    """
    code = F.coalesce(own, inferred)
    normalized = (
        F.when(code.rlike(EXTENDED_ZIP_PATTERN), F.substring(code, 1, 5))
        .when(
            code.rlike(FOUR_DIGIT_ZIP_PATTERN) & (country == "us"), F.lpad(code, 5, "0")
        )
        .when(code.rlike(TWO_PART_POSTCODE_PATTERN), F.upper(code))
    )
    return F.coalesce(_first_matching_value(ZIP_PATTERN, own, inferred), normalized)
