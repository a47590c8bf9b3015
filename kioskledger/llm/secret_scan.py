"""Scan texts for credentials, using a trigram index to prefilter candidates for each rule."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from kioskledger.llm.columns import (
    let,
    merge_spans,
    replace_spans,
    running_totals,
    span,
    text_or_empty,
)
from kioskledger.llm.runtime import stored, with_lookup
from kioskledger.llm.trigram_index import (
    find_candidates,
    document_bit,
    document_block,
    build_trigram_index,
)
from kioskledger.llm.trigram_queries import MATCH_ALL, build_trigram_query
from kioskledger.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    Capture group ``group`` holds the secret and must end the match. Non-overlapping matches are
    found left to right, then those with a secret shorter than ``min_length`` characters are dropped.
    A span covers only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Documented formats of common tokens and keys:
FORMAT_RULES = (
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer\x20+([A-Za-z0-9+/_.=-]{24,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]+-----)?",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def with_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add the secrets found in each text as an array of (``start``, ``end``, ``kind``) spans.

    Spans are sorted by start, then by rule order; different kinds may overlap. Null or empty texts
    have no spans. Each row is matched against its own text, even if its id is duplicated or null.
    Rules without a required trigram scan every text. ``index`` may be a materialized result of
    :func:`build_trigram_index` for the same documents.
    """
    queries = {
        f"rule_{rank}": build_trigram_query(rule.pattern)
        for rank, rule in enumerate(rules)
    }
    indexed_queries = {
        column: query for column, query in queries.items() if query != MATCH_ALL
    }

    def scan_candidates(bitmaps: Column | None) -> dict[str, Column]:
        rule_matches = []
        for rank, (column, rule) in enumerate(zip(queries, rules)):
            matches = _find_matches(text_or_empty(), rule, rank)
            if column in indexed_queries:
                matches = when(bitmaps[column].bitwiseAND(document_bit()) != 0, matches)
            rule_matches.append(coalesce(matches, array()))
        return {name: sort_array(concat(*rule_matches))["secret"]}

    if not indexed_queries:
        return docs.withColumns(scan_candidates(None))
    candidates_df = find_candidates(
        build_trigram_index(docs) if index is None else index, indexed_queries
    )
    lookup_df = broadcast_if_small(
        stored(candidates_df.withColumnRenamed("block", "key"))
    )
    return with_lookup(docs, document_block(), lookup_df, scan_candidates)


def redacted(text: Column, secrets: Column, replacement: str = "[REDACTED]") -> Column:
    """Replace each secret, or group of overlapping secrets, with a single ``replacement``."""
    return replace_spans(text, merge_spans(secrets), replacement)


def _find_matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return a rule's secret spans, each prefixed with its sort keys, or null if nothing matches.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def get_lengths(group: int) -> Column:
        return transform(regexp_extract_all(text, lit(rule.pattern), group), length)

    def build_entry(match: Column, secret_length: Column) -> Column:
        start = match["start"] if rule.whole_match else match["end"] - secret_length
        secret = span(start, match["end"]).withField("kind", lit(rule.kind))
        sort_keys = [start.alias("start"), lit(rank).alias("rank")]
        return when(
            secret_length >= rule.min_length, struct(*sort_keys, secret.alias("secret"))
        )

    def locate_matches(match_lengths: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(match_lengths))
        ends = running_totals(
            zip_with(gaps, match_lengths, lambda gap, n: length(gap) + n)
        )
        spans = zip_with(ends, match_lengths, lambda end, n: span(end - n, end))
        entries = zip_with(
            spans, get_lengths(rule.group) if rule.group else match_lengths, build_entry
        )
        return when(size(match_lengths) > 0, F.filter(entries, isnotnull))

    return let(get_lengths(0), locate_matches)
