"""Company name normalization and a join key that matches spelling variants."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal entity suffixes stripped from the end of a name.
LEGAL_SUFFIXES = ("inc", "ltd", "llc", "llp", "incorporated")


def clean_company_name(
    company: Column, suffixes: Sequence[str] = LEGAL_SUFFIXES
) -> Column:
    """Lowercase, strip the legal suffix, trim and remove ASCII punctuation, in that order."""
    # Matching the longest suffixes first allows possessive quantifiers, which avoid a regex
    # stack overflow on long names.
    suffix_pattern = "|".join(sorted(suffixes, key=len, reverse=True))
    stem = F.regexp_replace(
        F.lower(company), rf"[.,\s](?:{suffix_pattern})++[^a-zA-Z]*+\z", ""
    )
    return F.regexp_replace(F.trim(stem), r"\p{Punct}", "")


def company_key(company: Column) -> Column:
    """Return the MD5 hash of the cleaned name, or null if the company is null."""
    return F.md5(clean_company_name(company))
