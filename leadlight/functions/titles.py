"""Extract seniority and job function flags from free-text job titles.

Flags are independent substring searches, so "Director" also sets `cto`. A null title produces
null flags. Trained models depend on these rules, including their false positives.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The phrase that sets each seniority flag. The first letter of each word is case-insensitive.
SENIORITY_PHRASES = {
    "founder": "founder",
    "president": "president",
    "cto": "technical officer",
    "ceo": "executive officer",
    "cfo": "financial officer",
    "coo": "operational officer",
    "cio": "information officer",
    "cmo": "marketing officer",
    "vp": "vice pres",
}
# These flags also match the acronym itself, in all uppercase or all lowercase.
ACRONYMS = ("cto", "ceo", "cfo", "coo", "cio", "cmo", "vp")
# To exclude vice presidents, none of these characters may appear anywhere before "president".
VICE_PREFIX_PATTERN = "ice|VP"

# Case-insensitive keywords for each job function flag.
JOB_FUNCTION_KEYWORDS = {
    "director": ["director"],
    "data_scientict": ["scientist"],
    "analyst": ["analyst"],
    "engineer_developer": ["engineer", "developer"],
    "consultant": ["consultant"],
    "product": ["product"],
    "architect": ["architect"],
    "manager": ["manager"],
    "technology": ["technology"],
    "business_intelligence": ["intelligence"],
}


def title_seniority(
    title: Column, phrases: Mapping[str, str] = SENIORITY_PHRASES
) -> list[Column]:
    """Return a named 0/1 indicator column for each seniority level."""

    def matches_seniority(name: str) -> Column:
        word_variants = [(word, word.capitalize()) for word in phrases[name].split()]
        spellings = [" ".join(words) for words in product(*word_variants)]
        if name == "president":
            return title.rlike(f"^[^{VICE_PREFIX_PATTERN}]*(?:{'|'.join(spellings)})")
        if name in ACRONYMS:
            spellings += [name.upper(), name]
        return _contains_any(title, spellings)

    return [matches_seniority(name).cast("int").alias(name) for name in phrases]


def title_function(
    title: Column, keywords: Mapping[str, Sequence[str]] = JOB_FUNCTION_KEYWORDS
) -> list[Column]:
    """Return a named 0/1 indicator column for each job function."""
    lower_title = F.lower(title)
    return [
        _contains_any(lower_title, keywords[name]).cast("int").alias(name)
        for name in keywords
    ]


def _contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, substrings))
