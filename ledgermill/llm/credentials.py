"""Secret scanning that links the parts of a credential: identifier, secret and endpoint.

Strong patterns are reported wherever they match. Weak patterns, such as a username, URL or random
token, are common in harmless text and are reported only near a complementary part in the same scope.
The scan uses only Spark SQL expressions and shuffles match positions rather than text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgermill.functions.grids import bind_once
from ledgermill.llm.columns import row_key, text_or_empty
from ledgermill.llm.joins import broadcast_if_small, join_on_key
from ledgermill.sources.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, is_linked: boolean>>"
)


@dataclass(frozen=True)
class CredentialPattern:
    """A regex detection rule for one kind of credential part.

    Matches are leftmost and non-overlapping; those that fail ``accepts`` are dropped.
    """

    kind: str
    role: str | None
    pattern: str
    is_strong: bool = False
    accepts: Callable[[Column], Column] = lambda match: lit(True)


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""


def _has_long_value(match: Column) -> Column:
    return length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 8


def _looks_random(match: Column) -> Column:
    return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")


STRONG_PATTERNS = (
    CredentialPattern(
        "assign", SECRET, _ASSIGNMENT_PATTERN, is_strong=True, accepts=_has_long_value
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}+", is_strong=True),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{32,}+", is_strong=True),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|uid|(?:client|app|key|account)_?id){_ASSIGNMENT_OPERATOR}[\w.@+-]++",
    ),
    CredentialPattern(
        "password",
        SECRET,
        rf"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret(?:_access)?(?:_?key)?){_ASSIGNMENT_OPERATOR}[^\s"';,]{{4,}}+""",
        accepts=lambda match: ~_has_long_value(match),
    ),
    CredentialPattern("userinfo", SECRET, r"://[^\s/:@]*+:[^\s/@]++@"),
    CredentialPattern(
        "random",
        SECRET,
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+={0,2}",
        accepts=_looks_random,
    ),
    CredentialPattern(
        "url", ENDPOINT, r"""(?<![a-z0-9+])[a-z][a-z0-9+]*+://[^\s"'<>]++"""
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[\w-]++(?:\.[\w-]++)*+(?!://)(?::[0-9]++)?",
    ),
)

# A scope ends at a blank line or before a config section header such as "[default]".
_SCOPE_BREAK = CredentialPattern("break", None, r"\n(?:\s*\n|(?=\[[^\]\n]*+\]))")


def find_credentials(
    docs: DataFrame,
    rules: Sequence[CredentialPattern] = STRONG_PATTERNS + WEAK_PATTERNS,
    reach: int = 256,
) -> DataFrame:
    """Add a ``credentials`` array of ``(kind, start, end, is_linked)`` spans, sorted by start, then by ``rules`` order.

    Offsets are in code points, and ``end`` is exclusive. A match is linked if a complementary match in
    the same scope is at most ``reach`` code points away. Secrets complement identifiers and endpoints,
    and vice versa. Documents with no findings get an empty array. Rows with a duplicate or null id get
    the findings for their own text.
    """
    candidates = materialize(_find_candidates(docs, rules))
    is_linked = coalesce("is_linked", lit(False)).alias("is_linked")
    reported = candidates.join(
        _find_linked_candidates(candidates, reach), ["key", "part", "start"], "left"
    ).filter(col("is_strong") | is_linked)
    sorted_spans = sort_array(
        collect_list(struct("start", "part", "kind", "end", is_linked))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(span.kind, span.start, span.end, span.is_linked),
    )
    findings = materialize(
        reported.groupBy("key").agg(spans.cast(SPANS_SCHEMA).alias("credentials"))
    )
    joined_df = join_on_key(
        docs, row_key("text"), broadcast_if_small(findings, size("credentials"))
    )
    return joined_df.withColumn(
        "credentials", coalesce("credentials", array().cast(SPANS_SCHEMA))
    )


def _steps(text: Column, rule_index: int, rule: CredentialPattern) -> Column:
    """Return each match's length and its end offset relative to the end of the previous match.

    Spark does not expose match offsets, but splitting on the same pattern gives the gaps between matches.
    """

    def build_steps(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                lit(rule_index).alias("part"),
                index.alias("match_no"),
                (length(get(gaps, index)) + length(match)).alias("step"),
                length(match).alias("length"),
                rule.accepts(match).alias("is_accepted"),
            ),
        )

    def build_steps_if_matched(matches: Column) -> Column:
        steps = bind_once(
            split(text, rule.pattern), lambda gaps: build_steps(matches, gaps)
        )
        return when(size(matches) > 0, steps).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(rule.pattern), 0), build_steps_if_matched
    )


def _find_candidates(docs: DataFrame, rules: Sequence[CredentialPattern]) -> DataFrame:
    """Return all accepted matches with their offsets and scope, skipping texts that cannot produce a finding."""
    text = col("text")
    all_rules = [*rules, _SCOPE_BREAK]
    # A text can only produce a finding if it matches a strong pattern or contains a secret.
    prefilters = [
        text.rlike(rule.pattern)
        for rule in rules
        if rule.is_strong or rule.role == SECRET
    ]
    texts = docs.select(row_key("text").alias("key"), text_or_empty().alias("text"))
    steps = concat(*(_steps(text, index, rule) for index, rule in enumerate(all_rules)))
    matches = (
        texts.filter(reduce(operator.or_, prefilters, lit(False)))
        .select("key", inline(steps))
        .distinct()
    )

    def lookup_by_rule(values: list) -> Column:
        return get(lit(values), col("part"))

    end = F.sum("step").over(Window.partitionBy("key", "part").orderBy("match_no"))
    offsets_df = (
        matches.repartition("key")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
    )
    is_break = col("part") == len(rules)
    scoped_df = offsets_df.withColumn(
        "scope", count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    )
    return scoped_df.filter(col("is_accepted") & ~is_break).select(
        "key",
        "scope",
        "part",
        "start",
        "end",
        lookup_by_rule([rule.kind for rule in all_rules]).alias("kind"),
        lookup_by_rule([rule.role == SECRET for rule in all_rules]).alias("is_secret"),
        lookup_by_rule([rule.is_strong for rule in all_rules]).alias("is_strong"),
    )


def _find_linked_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return candidates with a complementary match within ``reach``, using a range join on bins of that width.

    Each bin is pre-aggregated to its minimum start and maximum end to avoid a pairwise join. The result
    is exact because the search interval is wider than a bin, so at most one of its ends falls in any bin.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        bin_width = max(reach, 1)
        return explode(sequence(floor(start / bin_width), floor(end / bin_width)))

    start, end = col("start"), col("end")
    complement_bounds = (
        candidates.withColumn("bin", explode_bins(start, end))
        .groupBy("key", "scope", "bin", (~col("is_secret")).alias("is_secret"))
        .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    )
    probes = candidates.withColumn("bin", explode_bins(start - reach, end + reach))
    linked_df = probes.join(
        complement_bounds, ["key", "scope", "bin", "is_secret"]
    ).filter((col("first_start") <= end + reach) & (col("last_end") >= start - reach))
    return linked_df.select(
        "key", "part", "start", lit(True).alias("is_linked")
    ).distinct()
