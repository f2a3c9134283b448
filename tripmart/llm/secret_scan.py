"""Detect credentials in text with three regex rules, plus a trained network for secrets the rules miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import make_arrow_udf
from tripmart.llm.secret_network import AFTER, BEFORE, Candidate, SecretModel, train


class Rule(NamedTuple):
    """A detection regex. A match is reported if the secret in ``group`` has at least ``least_length`` characters."""

    pattern: re.Pattern
    group: int
    least_length: int


# The rules match assignments to credential keywords, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": Rule(re.compile(_ASSIGNMENT, re.ASCII), 2, 8),
    "access": Rule(re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": Rule(re.compile("[0-9a-f]{32,}"), 0, 32),
}
NETWORK_KIND = "network"

# The network also scores every long run of key characters with a digit or a lowercase-to-uppercase transition.
_LONG_RUN = re.compile(r"[A-Za-z0-9+/_.-]{11,}[A-Za-z0-9+/_-]={0,2}")
_NON_WORD_PATTERN = re.compile("[0-9]|[a-z][A-Z]")

# It also scores any non-whitespace value after a cue: a URL username, an assignment operator, or "Bearer".
_MIN_VALUE_LENGTH = 8
_ANY_CUE = re.compile("(?i)[:=]|bearer")
_CUE = re.compile(
    r"://[^\s/:@]*:|:(?!//)=?[ \t]*|=(?:> )?[ \t]*|B(?i:earer)[ \t]+|bearer[ \t]+"
)
_NEXT_FIELD = r"""[&;,]["']?[\w.-]+["']?[:=]"""
_VALUE = re.compile(
    rf"""(?:"([^\s"]*)|'([^\s']*)|(\S{{{_MIN_VALUE_LENGTH}}}(?:(?!{_NEXT_FIELD})\S)*))"""
)
_TRAILING_PUNCTUATION = ".,;:\"')]}"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.utf8(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "value_start": pa.int64(),
    }
)
_FINDING_TYPE = pa.struct(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int

    def within(self, text: str) -> Candidate:
        before = text[max(self.value_start - BEFORE, 0) : self.value_start]
        return Candidate(
            before, text[self.value_start : self.end], text[self.end : self.end + AFTER]
        )


def scan_secrets(
    docs: DataFrame, model: SecretModel, output_col: str = "secrets"
) -> DataFrame:
    """Add or replace ``output_col`` with the secrets detected in the full ``text``. Requires no shuffle.

    Each finding has a ``kind``, the ``start`` and exclusive ``end`` of the full match in code points, the network's
    ``probability``, and the ``value_start`` of the secret itself (after the name and operator in an assignment).
    Findings are sorted by start, then by kind in ``RULES`` order. Rule matches are always reported; other candidates
    are reported only if the network accepts them. A null or empty text yields an empty list.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "array<struct<kind: string, start: bigint, end: bigint, probability: double, value_start: bigint>>"
    scan_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: _scan_texts(texts, broadcast_model.value),
        return_type,
    )
    return docs.withColumn(output_col, scan_udf("text"))


def label_candidates_by_rule(docs: DataFrame) -> DataFrame:
    """Return every candidate as ``before``, ``value`` and ``after``, with ``is_secret`` true for rule matches.

    The output is meant for manual review. Unreviewed labels only train the network to imitate the rules.
    """

    def label_batch(texts: pa.Array) -> pa.Array:
        rows = [
            [(*span.within(text), span.kind in RULES) for span in spans]
            for text, spans in _find_candidates(texts)
        ]
        return pa.array(rows, pa.list_(_FINDING_TYPE))

    return_type = "array<struct<before: string, value: string, after: string, is_secret: boolean>>"
    findings = docs.select(
        make_arrow_udf(docs.sparkSession, label_batch, return_type)("text").alias(
            "findings"
        )
    )
    return findings.select(F.inline("findings"))


def fit_secret_model(
    findings: DataFrame,
    recall: float = 0.99,
    max_examples: int = 20_000,
    unreviewed: DataFrame | None = None,
) -> SecretModel:
    """Train on up to ``max_examples`` distinct labelled findings in the :func:`label_candidates_by_rule` schema.

    Rule matches in ``unreviewed`` grow with the corpus, so they are capped at 20% of ``max_examples``. Each class in
    ``findings`` is guaranteed half of the remaining quota, plus whatever the other class leaves unused. Thresholds
    target ``recall`` on the secrets that no rule matches. Findings with a null value or label are ignored. With too
    few examples of either class, the model detects nothing beyond the rules.
    """
    unreviewed_quota = 0 if unreviewed is None else max_examples // 5
    reviewed_quota = max_examples - unreviewed_quota
    positives = _sample_findings(findings, True, reviewed_quota)
    negatives = _sample_findings(findings, False, reviewed_quota)
    positives = positives[: max(reviewed_quota // 2, reviewed_quota - len(negatives))]
    reviewed = positives + negatives[: reviewed_quota - len(positives)]
    candidates = reviewed + (
        _sample_findings(unreviewed, True, unreviewed_quota) if unreviewed_quota else []
    )
    indices = np.arange(len(candidates))
    is_reviewed = indices < len(reviewed)
    is_secret = (indices < len(positives)) | ~is_reviewed
    needs_network = is_reviewed & ~np.array(
        list(map(_is_found_by_rule, candidates)), bool
    )
    return train(candidates, is_secret, is_reviewed, needs_network, recall)


def _sample_findings(
    findings: DataFrame, is_secret: bool, limit: int
) -> list[Candidate]:
    """Sample up to ``limit`` distinct findings of one class, in a deterministic pseudo-random order."""
    valid_df = (
        findings.filter(F.col("is_secret") == is_secret)
        .select(*Candidate._fields)
        .dropna(subset="value")
    )
    ordered_df = valid_df.fillna("").distinct().orderBy(F.xxhash64(*Candidate._fields))
    return [Candidate(*row) for row in ordered_df.limit(limit).collect()]


def _is_found_by_rule(candidate: Candidate) -> bool:
    text = "".join(candidate)
    start = len(candidate.before)
    spans = (span for kind in RULES for span in _find_rule_spans(text, kind))
    return any(
        span.value_start <= start and start + len(candidate.value) <= span.end
        for span in spans
    )


def _scan_texts(texts: pa.Array, model: SecretModel) -> pa.Array:
    matches = [
        (row, span, span.within(text))
        for row, (text, spans) in enumerate(_find_candidates(texts))
        for span in spans
    ]
    probabilities = model.probabilities([candidate for _, _, candidate in matches])
    secrets = [[] for _ in range(len(texts))]
    for (row, span, candidate), probability in zip(
        matches, probabilities.tolist(), strict=True
    ):
        if span.kind in RULES or model.accepts(candidate, probability):
            secrets[row].append(
                (span.kind, span.start, span.end, probability, span.value_start)
            )
    return pa.array(secrets, pa.list_(_SPAN_TYPE))


def _find_candidates(texts: pa.Array) -> Iterator[tuple[str, list[_Span]]]:
    """Yield each text with its rule matches and other candidate spans, sorted by start offset."""
    # Prefilter with Arrow's regex matcher, which is fast but does not report match positions.
    patterns = [*(rule.pattern for rule in RULES.values()), _NON_WORD_PATTERN, _ANY_CUE]
    match_flags = [
        pc.match_substring_regex(texts, pattern.pattern).to_pylist()
        for pattern in patterns
    ]
    for text, *rule_flags, has_non_word, has_cue in zip(
        texts.to_pylist(), *match_flags, strict=True
    ):
        spans = [
            span
            for kind, matched in zip(RULES, rule_flags)
            if matched
            for span in _find_rule_spans(text, kind)
        ]
        candidate_bounds = {
            *(_find_long_runs(text) if has_non_word else ()),
            *(_find_values_after_cues(text) if has_cue else ()),
        }
        if candidate_bounds:
            spans += _find_uncovered_spans(text, candidate_bounds, spans)
        yield text, sorted(spans, key=lambda span: span.start)


def _find_rule_spans(text: str, kind: str) -> list[_Span]:
    pattern, group, min_length = RULES[kind]
    matches = (
        match for match in pattern.finditer(text) if len(match[group]) >= min_length
    )
    return [_Span(kind, *match.span(), match.start(group)) for match in matches]


def _find_long_runs(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _LONG_RUN.finditer(text)
        if _NON_WORD_PATTERN.search(match[0])
    )


def _find_values_after_cues(text: str) -> Iterator[tuple[int, int]]:
    """Yield the value span after each cue, ending at whitespace, a closing quote, the next field, or a URL host."""
    cues, max_end = list(_CUE.finditer(text)), 0
    for cue, next_cue in zip_longest(cues, cues[1:]):
        limit = len(text)
        if cue.end() < max_end:
            # End a nested value at the next cue, so chained assignments are scanned at most twice.
            limit = min(max_end, next_cue.start()) if next_cue else max_end
        if not (match := _VALUE.match(text, cue.end(), limit)):
            continue
        start = match.start(match.lastindex)
        value = match[match.lastindex]
        max_end = max(max_end, match.end())
        if cue[0].startswith("://"):
            value = value.rsplit("@", 1)[0]
        if len(value) >= _MIN_VALUE_LENGTH:
            is_bare = (start, start + len(value)) == match.span()
            yield start, start + max(
                len(value.rstrip(_TRAILING_PUNCTUATION) if is_bare else value),
                _MIN_VALUE_LENGTH,
            )


def _find_uncovered_spans(
    text: str, candidate_bounds: set[tuple[int, int]], rule_spans: list[_Span]
) -> list[_Span]:
    is_covered = np.zeros(len(text), bool)
    for span in rule_spans:
        is_covered[span.value_start : span.end] = True
    return [
        _Span(NETWORK_KIND, start, end, start)
        for start, end in sorted(candidate_bounds)
        if not is_covered[start:end].all()
    ]
