"""Allow and block lists for URLs, applied by a sort-merge range join.

With the host's labels reversed, `www.example.org/en` has the key `org.example.www/en`, and the
keys that a rule matches form one interval. Rule intervals are nested or disjoint, so a sweep line
over the sorted endpoints and URL keys only needs a stack of the active rules. Neither side is
broadcast, the sorted rows are split into evenly sized ranges regardless of host skew, and no
Python runs on the executors.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlight.llm.staging import StagingArea
from leadlight.operators.skew import WindowMeasure, with_window_measures, running_sum
from leadlight.runtime import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each `url`'s `host` and `path`, its best matching `rule`, and the `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path
    is a prefix of the URL's. The longest rule takes precedence, then the one with the longer host,
    then "block" over "allow". If no rule matches, `rule` is null and the verdict is `default`.

    Hosts are ASCII-lowercased and keep any port. A URL that is null or lacks "://" has an empty
    host and path. Rules without a host or verdict are ignored, and a null rule path matches all
    paths. Duplicate rows are preserved, and the added columns replace any of the same names.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": _lowercase_host(host), "path": path}
    )
    with StagingArea(pages.sparkSession) as staging:
        endpoints = staging.table(_build_interval_endpoints(rules))
        max_depth, max_labels = endpoints.agg(F.max("depth"), F.max("labels")).first()
        probes = staging.table(
            _build_probe_keys(parsed.select("host", "path").distinct(), max_labels or 1)
        )
        best_matches = materialize(
            _match_innermost_rules(endpoints.drop("labels"), probes, max_depth or 1)
            .groupBy("host", "path")
            .agg(F.max("top").alias("winner"))
            .select("host", "path", "winner.rule", "winner.verdict")
        )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return parsed.join(best_matches, ["host", "path"], "left").select(
        parsed["*"], "rule", verdict
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _reversed_host_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _key(labels: Column) -> Column:
    """Build the canonical sort key. Hosts contain no slash, so the first slash ends the host."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), "path").cast("binary")


def _build_interval_endpoints(rules: DataFrame) -> DataFrame:
    """Return a start (push) and an end (pop) row per rule, with the stack `depth` after each."""
    path = F.coalesce("path", F.lit("")).alias("path")
    distinct_rules = (
        rules.filter((F.col("host") != "") & F.isnotnull("verdict"))
        .groupBy(_lowercase_host(F.col("host")).alias("host"), path)
        .agg(F.max("verdict").alias("verdict"))
    )
    rule_name = F.concat("host", "path")
    key = _key(_reversed_host_labels())
    ranked_rule = F.struct(
        F.length(rule_name).alias("length"),
        F.length("host").alias("host_length"),
        rule_name.alias("rule"),
        "verdict",
    )
    is_start = F.col("step") == 1
    endpoints = distinct_rules.withColumn("step", F.explode(F.lit([1, -1]))).select(
        F.when(is_start, key)
        .otherwise(F.concat(key, F.lit(_UPPER_BOUND_SENTINEL)))
        .alias("key"),
        F.when(is_start, ranked_rule).alias("pushed"),
        F.size(_reversed_host_labels()).alias("labels"),
        "step",
    )
    return with_window_measures(endpoints, [], ["key"], depth=running_sum("step")).drop(
        "step"
    )


def _build_probe_keys(host_paths: DataFrame, max_labels: int) -> DataFrame:
    """Build a key for each path under its host and parent domains, up to `max_labels` labels."""
    labels = _reversed_host_labels()
    num_labels = F.explode(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    )
    key = _key(F.slice(labels, 1, F.col("kept"))).alias("key")
    return host_paths.withColumn("kept", num_labels).select(key, "host", "path")


def _match_innermost_rules(
    endpoints: DataFrame, probes: DataFrame, max_depth: int
) -> DataFrame:
    """Return the probes that fall in an interval, with the innermost matching rule as `top`."""
    slots = {
        f"slot{depth}": F.when(F.col("depth") == depth, F.col("pushed"))
        for depth in range(1, max_depth + 1)
    }
    events = (
        endpoints.withColumns(slots)
        .drop("pushed")
        .unionByName(probes, allowMissingColumns=True)
    )
    # Rule rows have a null `host` here, so they sort before probes with the same key.
    forward_fills = {f"last_{name}": _last_non_null(name) for name in ("depth", *slots)}
    filled = with_window_measures(events, [], ["key", "host"], **forward_fills)
    stack = F.array(*(f"last_{name}" for name in slots))
    top = F.get(stack, F.col("last_depth").cast("int") - 1)
    return filled.select("host", "path", top.alias("top")).dropna()


def _last_non_null(column: str) -> WindowMeasure:
    """Build a forward-fill measure: the last non-null value up to and including the current row."""
    start = Window.unboundedPreceding
    return WindowMeasure(
        within=lambda window: F.last(column, True).over(window.rowsBetween(start, 0)),
        summary=lambda order: F.max_by(column, F.when(F.isnotnull(column), order)),
        across=lambda last, window: F.last(last, True).over(
            window.rowsBetween(start, -1)
        ),
        combine=F.coalesce,
    )
