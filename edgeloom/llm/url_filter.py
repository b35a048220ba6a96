"""Allow or block URLs by host and path, using rule lists of any size."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    flatten,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from edgeloom.errors import ConfigError
from edgeloom.llm.frames import (
    with_lookup_columns,
    materialize_lookup_table,
    text_or_empty,
)
from edgeloom.runtime.settings import validate_choice, require_columns

VERDICTS = ("allow", "block")

# Rule size limits. They bound the lists of label counts and path lengths embedded in the query plan.
MAX_LABELS = 127
MAX_PATH_LENGTH = 2048

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return F.size(split(host, r"\."))


def _hashes(expression: Column) -> list[Column]:
    """Return an expression's SHA-256 hash as a numeric `prefix` (the first four bytes) and the full `digest`."""
    hex_digest = sha2(expression, 256)
    return [
        conv(substring(hex_digest, 1, 8), 16, 10).cast("long").alias("prefix"),
        unhex(hex_digest).alias("digest"),
    ]


def _collect_rule_sizes(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Validate the rules and collect their distinct host label counts and path lengths."""
    label_count = _count_host_labels(col("host"))
    length = F.length("path")
    is_valid = (
        col("host").rlike(r"\A[^/?#]+\z")
        & col("path").rlike(r"\A(/|\z)")
        & col("verdict").isin(*VERDICTS)
    )
    is_valid &= (label_count <= MAX_LABELS) & (length <= MAX_PATH_LENGTH)
    size_aggs = (collect_set(when(is_valid, size)) for size in (label_count, length))
    label_counts, lengths, invalid_rule = rules.agg(
        *size_aggs, F.min(when(~is_valid, struct(*rules.columns)))
    ).first()
    if invalid_rule:
        raise ConfigError(
            f"{tuple(invalid_rule)} is no rule: it needs a host, a path from / or none, and allow or block"
        )
    return label_counts, lengths


def _build_lookup_keys(
    host: Column, path: Column, label_counts: list[int], lengths: list[int]
) -> Column:
    """Concatenate each host suffix with each path prefix, limited to the sizes that occur in the rules."""
    suffix_sizes = F.filter(
        lit(sorted(label_counts)).cast("array<int>"),
        lambda count: count <= _count_host_labels(host),
    )
    prefix_lengths = F.filter(
        lit(sorted(lengths)).cast("array<int>"), lambda length: length <= F.length(path)
    )

    def build_keys_for_suffix(label_count: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -label_count)
        return transform(
            prefix_lengths, lambda length: concat(suffix, left(path, length))
        )

    return flatten(transform(suffix_sizes, build_keys_for_suffix))


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` (host and path concatenated) and `verdict`.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence; ties prefer block rules,
    then the longer host. If no rule matches, `rule` is null and the verdict is `default`.

    Each URL is expanded into host suffixes and path prefixes. These are joined to the rules' 4-byte
    hash prefixes, which can still be broadcast when the full rules are far too large, and matches
    are verified against the full digests.

    A URL that is null or has no `://` gets an empty host and path. A null rule path is treated as empty;
    any other invalid rule raises `ConfigError`. All rows are preserved, including duplicates. Existing
    columns with the same names as the outputs are overwritten.
    """
    default = validate_choice("verdict", default, VERDICTS)
    require_columns("the rule table", rules, ["host", "path", "verdict"])
    rules = rules.select(
        _ascii_lower(text_or_empty("host")),
        text_or_empty("path"),
        text_or_empty("verdict"),
    )
    rules = rules.toDF("host", "path", "verdict")
    label_counts, lengths = _collect_rule_sizes(rules)
    rule = concat("host", "path")
    precedence = struct(F.length(rule), "verdict", F.length("host"), rule.alias("rule"))
    rule_lookup = materialize_lookup_table(
        rules.select(*_hashes(rule), precedence.alias("won")).distinct(),
        F.length("won.rule") + 64,
    )
    hash_prefixes = materialize_lookup_table(rule_lookup.select("prefix").distinct())

    host = _ascii_lower(regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, 1))
    path = regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, 2)
    distinct_urls = pages.select(host.alias("host"), path.alias("path")).distinct()
    lookup_keys = explode(
        _build_lookup_keys(col("host"), col("path"), label_counts, lengths)
    )
    probes = distinct_urls.select(
        concat("host", "path").alias("key"), lookup_keys.alias("expression")
    )
    prefix_matches = probes.select("key", *_hashes(col("expression"))).join(
        hash_prefixes, "prefix", "left_semi"
    )
    best_matches = (
        prefix_matches.join(rule_lookup, ["prefix", "digest"])
        .groupBy("key")
        .agg(F.max("won").alias("won"))
    )

    def build_columns(match: Column) -> dict[str, Column]:
        verdict = coalesce(match["won"]["verdict"], lit(default))
        return {
            "host": host,
            "path": path,
            "rule": match["won"]["rule"],
            "verdict": verdict,
        }

    return with_lookup_columns(
        pages,
        concat(host, path),
        materialize_lookup_table(best_matches, 2 * octet_length("key") + 64),
        build_columns,
    )
