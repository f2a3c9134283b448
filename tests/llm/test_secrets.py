"""All credentials in these tests are fake, and most are randomly generated."""

import hashlib
import random
import re
import string
from functools import partial

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, random_text, table
from tripmart.llm import queries, secret_network
from tripmart.llm.secret_network import Candidate
from tripmart.llm.secret_scan import (
    label_candidates_by_rule,
    fit_secret_model,
    scan_secrets,
)

FINDINGS = "before string, value string, after string, is_secret boolean"


def random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def make_findings(seed, count):
    """Generate findings with keys identified by format and short hex strings identified only by the preceding word."""
    rng = random.Random(seed)
    generators = [
        lambda: (
            " ",
            "key_"
            + random_string(
                rng, string.ascii_letters + string.digits, rng.randint(24, 90)
            ),
            True,
        ),
        lambda: (" auth: ", random_string(rng, "0123456789abcdef", 24), True),
        lambda: (" commit ", random_string(rng, "0123456789abcdef", 24), False),
        lambda: (" ", random_string(rng, string.digits, 16), False),
        lambda: (
            " ",
            "get"
            + random_string(
                rng, ["User", "Name", "List", "Of", "All", "Items"], rng.randint(4, 20)
            ),
            False,
        ),
    ]
    samples = (rng.choice(generators)() for _ in range(count))
    return [
        (random_text(rng, 4) + prefix, value, f" {random_text(rng, 2)}", is_secret)
        for prefix, value, is_secret in samples
    ]


def find_rule_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, model, texts):
    docs = table(
        spark,
        [(n, text, 0) for n, text in enumerate(texts)],
        "doc_id int, text string, secrets int",
    )
    return [
        [span[:3] for span in row.secrets]
        for row in scan_secrets(docs, model).orderBy("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "no context", None, False),
        ("", None, "", True),
        ("", "no label", "", None),
    ]
    return fit_secret_model(
        table(spark, make_findings(1, 3000) + edge_cases, FINDINGS), recall=0.99
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(values, 0.05)
        for name, values in secret_network.init_weights(rng).items()
    }
    windows = rng.integers(
        128, size=secret_network.encode([Candidate("", "", "")] * 4)[0].shape
    )
    targets = np.array([0, 1, 1, 0])

    def compute_loss(overrides):
        logits = secret_network.forward(weights | overrides, windows)[-1]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in secret_network.gradients(weights, windows, targets).items():
        step = rng.normal(0, 1e-8, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx(np.sum(gradient * step), rel=1e-3)


def test_model_meets_target_recall_and_is_calibrated_on_held_out_findings(model):
    held_out = make_findings(2, 2000)
    candidates = [Candidate(*row[:3]) for row in held_out]
    labels = np.array([row[3] for row in held_out])
    probabilities = model.probabilities(candidates)
    predictions = np.array(list(map(model.accepts, candidates, probabilities)))
    assert predictions[labels].mean() >= 0.99 and predictions[~labels].mean() <= 0.01
    assert np.mean((probabilities - labels) ** 2) < 0.01


def test_threshold_is_lowered_to_meet_target_recall():
    scores = np.arange(1, 1000) / 1000
    assert [
        secret_network.recall_threshold(scores, recall) for recall in (0.25, 0.75, 1.0)
    ] == [0.5, 0.25, 0.001]


def test_rule_spans_match_reference_regardless_of_network_predictions(spark, model):
    rng = random.Random(3)
    parts = ["Token", "API_KEY", "paſſword", "to\u212aen", "=", ": ", '"', " ", "🚲"]
    parts += ["AKIA", "ABCDEF", "0a1b2c3d" * 2, "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        "f" * 100_000,
        *(random_string(rng, parts, 40) for _ in range(300)),
    ]
    rule_spans = [
        [span for span in spans if span[0] != "network"]
        for spans in collect_secret_spans(spark, model, texts)
    ]
    assert rule_spans == [find_rule_spans(text) for text in texts]
    assert {span[0] for spans in rule_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_assignment_span_starts_at_key_name(spark, model, monkeypatch):
    docs = table(spark, [(1, f'🚲 Token = "{"0a" * 16}" AKIA{"B" * 12} secret=short')])
    assert [span.value_start for span in scan_secrets(docs, model).first().secrets] == [
        11,
        11,
        45,
    ]

    monkeypatch.setattr(queries, "read_documents", lambda *_: docs)
    spans = "assign:2:43,hex:11:43,access:45:61"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert queries.document_secrets(spark, "").collect() == [
        (1, 1, 1, 1, digest, spans)
    ]


def test_network_detects_secrets_by_format_and_context(spark, model):
    digest = "9f3c07d1e5a2b8460c7e1fd3"
    key = "key_Zq8LmN3vB7xT1cR5wY9kH2"
    text = f"{random_text(random.Random(4), 20_000)} é commit {digest} or auth: {digest} and {key}. 4111111111111111"
    (spans,) = collect_secret_spans(spark, model, [text])
    assert spans == [
        ("network", text.rindex(value), text.rindex(value) + len(value))
        for value in (digest, key)
    ]


def test_extracts_candidates_after_context_cues(spark):
    expected = {
        "pwd=Xk9mQ2vL7a.": ["Xk9mQ2vL7a"],
        "db://user:Xk9m@Q2vL@host": ["Xk9m@Q2vL"],
        "note: password: Xk9#mQ2$vL7!pR4w": ["password", "Xk9#mQ2$vL7!pR4w"],
        "BEARER qzkxwvjhtrpl": ["qzkxwvjhtrpl"],
        '{"user":"bob","pwd":"Xk9#mQ2v)"}': ["Xk9#mQ2v)"],
        "?pwd=Xk9&m=Q2vL&name=somebody": ["Xk9&m=Q2vL", "somebody"],
        "url=db://u:Xk9mQ2vL@host": ["db://u:Xk9mQ2vL@host", "Xk9mQ2vL"],
        "pwd=Xk9mQ2v at https://host.example": [],
        "a=" * 50_000: ["a=" * 49_999],
    }
    candidates = label_candidates_by_rule(table(spark, enumerate(expected))).collect()
    assert sorted(row.value for row in candidates) == sorted(
        value for values in expected.values() for value in values
    )


def test_detects_short_special_character_and_single_case_credentials_in_documents(
    spark,
):
    rng = random.Random(6)
    alphanumeric = string.ascii_letters + string.digits
    formats = [
        (alphanumeric, 8),
        (alphanumeric + "#$!%", 16),
        (string.ascii_lowercase, 20),
        (string.ascii_uppercase, 10),
    ]
    contexts = [
        (" pwd=", " "),
        (" db://user:", "@host "),
        (" Bearer ", " "),
        (" auth: '", "' "),
    ]
    rows = []
    for _ in range(2000):
        (prefix, suffix), value = rng.choice(contexts), random_string(
            rng, *rng.choice(formats)
        )
        rows.append(
            (random_text(rng, 8) + prefix, value, suffix + random_text(rng, 3), True)
        )
        non_secret = random_string(rng, ["north", "side", "lake", "town"], 3)
        rows.append(
            (
                random_text(rng, 8) + rng.choice([" name=", ": "]),
                non_secret,
                f" {random_text(rng, 3)}",
                False,
            )
        )
    model = fit_secret_model(table(spark, rows[:3000], FINDINGS))
    held_out = rows[3000:]
    doc_spans = collect_secret_spans(
        spark, model, ["".join(row[:3]) for row in held_out]
    )
    is_detected = np.array(
        [
            ("network", len(row[0]), len(row[0] + row[1])) in spans
            for row, spans in zip(held_out, doc_spans)
        ]
    )
    assert is_detected[::2].mean() >= 0.99 and is_detected[1::2].mean() <= 0.01


def test_predictions_are_stable_when_rule_findings_far_exceed_sample_size(
    spark, monkeypatch
):
    monkeypatch.setattr(
        queries, "fit_secret_model", partial(fit_secret_model, max_examples=1000)
    )
    reviewed_df = table(spark, make_findings(1, 800), FINDINGS)
    held_out = make_findings(5, 200)
    held_out_df = table(spark, enumerate("".join(row[:3]) for row in held_out))
    expected = [
        f"network:{len(row[0])}:{len(row[0] + row[1])}" if row[3] else ""
        for row in held_out
    ]
    for count in (10, 300_000):
        leaks_df = spark.range(count).selectExpr(
            "-1 - id", "'password=' || left(base64(unhex(md5(string(id)))), 16)"
        )
        monkeypatch.setattr(
            queries, "read_documents", lambda *_, docs=held_out_df.union(leaks_df): docs
        )
        scanned_df = (
            queries.document_secrets(spark, "", reviewed_df)
            .filter("doc_id >= 0")
            .orderBy("doc_id")
        )
        assert [row.spans for row in scanned_df.collect()] == expected


def test_sampling_preserves_minority_class(spark):
    negatives_df = spark.range(300_000).selectExpr(
        "' '", "string(abs(xxhash64(id)))", "' '", "false"
    )
    model = fit_secret_model(
        table(spark, make_findings(1, 800), FINDINGS).union(negatives_df),
        max_examples=500,
    )
    assert collect_secret_spans(
        spark, model, ["use key_Zq8LmN3vB7xT1cR5wY9kH2aF4 here"]
    ) == [[("network", 4, 33)]]


def test_falls_back_to_rules_without_enough_examples_of_both_classes(spark):
    texts = ["secret = abcdefgh1 and key_Zq8LmN3vB7xT1cR5wY9kH2"]
    labelled_df = label_candidates_by_rule(table(spark, enumerate(texts)))
    assert [(row.value[:4], row.is_secret) for row in labelled_df.collect()] == [
        ("abcd", True),
        ("key_", False),
    ]
    assert collect_secret_spans(spark, fit_secret_model(labelled_df), texts) == [
        [("assign", 0, 18)]
    ]
