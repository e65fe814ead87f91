"""Allow or block URLs using arbitrarily large lists of host and path rules.

Each URL is expanded into lookup keys, each combining a host suffix with a path prefix. The keys are
joined to the rules' four-byte hash prefixes, a table small enough to broadcast even for millions
of rules. Only the few remaining candidates are joined again on the full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tidepanel.llm.expressions import ascii_lower
from tidepanel.scaling.joins import attach
from tidepanel.scaling.workspace import pin

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Pages with the same host and path are salted across this many keys to limit skew.
_NUM_SALTS = 4096
_ADDRESS_KEY = ["host", "path", "salt"]


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if absent."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return page_id, host, path, rule and verdict for each row of `pages` (page_id, url).

    A row of `rules` (host, path, verdict) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest matching rule takes precedence; ties go to the longer
    host, then to `block`. If no rule matches, as for a null or malformed URL, `rule` is null and
    the verdict is `default`.

    A rule with a null path matches every path. Rules without a host, or with a verdict other than
    `allow` or `block`, are ignored. Duplicate pages are each evaluated, and extra columns are
    ignored. URLs are never truncated. Empty `pages` returns no rows, and empty `rules` gives every
    page the default. `prefix_bytes`, from 1 to 7, does not affect the result.
    """
    url = col("url")
    addresses = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        pmod(xxhash64("page_id"), lit(_NUM_SALTS)).alias("salt"),
    )
    prepared_rules = _prepare_rules(rules)
    hash_prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    rule_prefixes = pin(prepared_rules.select(hash_prefix.alias("prefix")).distinct())

    lookup_keys = _expand_lookup_keys(addresses, prepared_rules).withColumn(
        "prefix", hash_prefix
    )
    candidates = attach(lookup_keys, rule_prefixes, ["prefix"], spread_by=_ADDRESS_KEY)
    matches = attach(
        candidates, prepared_rules.drop("shape"), ["digest"], spread_by=_ADDRESS_KEY
    )
    best_matches = matches.groupBy(*_ADDRESS_KEY).agg(F.max("ruling").alias("ruling"))
    return addresses.join(best_matches, _ADDRESS_KEY, "left").select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", lit(default)).alias("verdict"),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules and return `digest`, `shape` and a `ruling` that sorts by precedence."""
    host, path = col("host"), col("path")
    rule = concat(host, path)
    shape = struct(
        _count_host_labels(host).alias("labels"), length(path).alias("characters")
    )
    precedence = struct(length(rule), length(host), "verdict", rule.alias("rule"))
    return pin(
        rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(ascii_lower(host).alias("host"), coalesce(path, lit("")).alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _digest(host, path).alias("digest"),
            shape.alias("shape"),
            precedence.alias("ruling"),
        )
    )


def _expand_lookup_keys(addresses: DataFrame, prepared_rules: DataFrame) -> DataFrame:
    """Return the `digest` of each (host suffix, path prefix) pair whose lengths match some rule.

    The number of length combinations is bounded by the longest rule, regardless of the rule count.
    """
    shapes = (
        prepared_rules.groupBy("shape.labels")
        .agg(collect_set("shape.characters"))
        .collect()
    )
    shapes_col = array(
        *(
            struct(lit(num_labels), lit(path_lengths))
            for num_labels, path_lengths in shapes
        )
    )
    host, path = col("host"), col("path")
    host_suffix = expr("substring_index(host, '.', -labels)")
    return (
        addresses.select(
            *_ADDRESS_KEY,
            inline(shapes_col.cast("array<struct<labels:int,lengths:array<int>>>")),
        )
        .filter(col("labels") <= _count_host_labels(host))
        .withColumn("characters", explode("lengths"))
        .filter(col("characters") <= length(path))
        .select(
            *_ADDRESS_KEY,
            _digest(host_suffix, left(path, "characters")).alias("digest"),
        )
    )


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _digest(host: Column, path: Column) -> Column:
    # `#` never appears in a URL's host or path, so it is an unambiguous separator.
    return unhex(sha2(concat(host, lit("#"), path), 256))
