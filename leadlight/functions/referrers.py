"""Map referrer URLs to marketing channels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (URL substring, channel) pairs, in order of precedence.
CHANNEL_RULES = (
    ("google", "Google"),
    ("ownsite", "Ownsite"),
    ("quora", "Quora"),
    ("aws", "AWS"),
    ("linkedin", "LinkedIn"),
    ("techcrunch", "Techcrunch"),
    ("snowplowanalytics", "Snowplow"),
    ("getapp", "Getapp"),
)


def referrer_bucket(
    url: Column, rules: Sequence[tuple[str, str]] = CHANNEL_RULES
) -> Column:
    """Return the channel of the first rule whose substring occurs in the URL (case-sensitive).

    Unmatched URLs map to "Other" and null URLs to "Unknown".
    """
    matches = [F.when(url.contains(substring), channel) for substring, channel in rules]
    return F.coalesce(*matches, F.when(url.isNull(), "Unknown").otherwise("Other"))
