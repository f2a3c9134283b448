"""Lexicon-based toxicity scoring from the weighted density of abusive terms in a text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import make_arrow_udf
from tripmart.llm.corpus import sample_labelled_docs
from tripmart.llm.learning import Adam, sigmoid
from tripmart.llm.lexicon import Matcher, normalize_texts
from tripmart.llm.shingles import SUMMARY_SCHEMA, TOKEN_BYTES, summarise
from tripmart.operators.dedup import least_row
from tripmart.storage.scratch import stage

# Common English insults that seed the lexicon before training.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dickhead*",
    "dimwit*",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "jackass*",
    "kill yourself",
    "loser*",
    "moron*",
    "piece of shit",
    "scum",
    "scumbag*",
    "shut up",
    "stupid*",
)

# Benign phrases containing a word that is an insult in other contexts.
HARMLESS_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "garbage collect*",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "winners and losers",
)

# Added to every word count so that a single match does not dominate the score of a short text.
_EXTRA_WORDS = 150
# logit = `_STEEPNESS * log((density + _DENSITY_SMOOTHING) / _DENSITY_THRESHOLD)`, where density is weight per word.
_DENSITY_THRESHOLD = 0.005
_DENSITY_SMOOTHING = 0.001
_STEEPNESS = 3.0

_STEM_LENGTHS = range(3, 9)
_MIN_ODDS_RATIO = 2
_REGULARIZATION_STRENGTH = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms (1 for an ordinary insult) and exception phrases within which matches are ignored."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES

    @cached_property
    def _matcher(self) -> Matcher:
        return Matcher(list(self.weights), self.exceptions)

    def matches(self, normalized: pa.Array) -> pa.Array:
        """Return the indices in ``weights`` of the terms matched in each normalized text."""
        return pa.array(
            [self._matcher.find(text) for text in normalized.to_pylist()],
            pa.list_(pa.int32()),
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        weights = np.array(list(self.weights.values()), float)
        normalized = normalize_texts(texts.to_pylist())
        total_weights = np.array(
            [weights[self._matcher.find(text)].sum() for text in normalized]
        )
        word_counts = np.array([text.count(" ") - 1 for text in normalized])
        return pa.array(
            _toxicity_probability(total_weights / (word_counts + _EXTRA_WORDS))
        )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace ``output_col`` with a score from 0 to 1, where 0.5 or more marks ``text`` as toxic.

    Searches the full text and requires no shuffle. Null or blank texts score near 0, like any text with no match.
    """
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    score_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: lexicon_bc.value.scores(texts), "double"
    )
    return docs.withColumn(output_col, score_udf("text"))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    initial: Lexicon = Lexicon(dict.fromkeys(INSULTS, 1.0)),
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Extend and reweight the ``initial`` lexicon using ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    Trains on at most ``max_examples`` full texts, deduplicated. Spark selects the ``max_terms`` words and stems
    most associated with toxic texts and counts their matches. A regression on those counts then assigns weight
    to the terms that predict the labels rather than those that merely co-occur. With no usable labels, the
    result is ``initial``.
    """
    spark = docs.sparkSession
    examples, _ = sample_labelled_docs(docs, labels, max_examples)
    normalize = make_arrow_udf(
        spark,
        lambda texts: pa.array(normalize_texts(texts.to_pylist()), pa.string()),
        "string",
    )
    # Near duplicates usually share a MinHash prefix. Without deduplication, every word of one text would look toxic.
    summary = make_arrow_udf(
        spark, partial(summarise, words_per_shingle=3), SUMMARY_SCHEMA
    )("text")
    examples = examples.withColumns(
        {
            "text": normalize("text"),
            "family": summary["signature"].substr(1, 2 * TOKEN_BYTES),
        }
    )
    examples = stage(least_row(examples, ["family", "label"]).drop("family"), "folded")

    priors = dict.fromkeys(_select_toxic_terms(examples, max_terms), 0.0) | dict(
        initial.weights
    )
    candidates_bc = spark.sparkContext.broadcast(Lexicon(priors, initial.exceptions))
    match_udf = make_arrow_udf(
        spark, lambda texts: candidates_bc.value.matches(texts), "array<int>"
    )
    word_count = F.length("text") - F.length(F.replace("text", F.lit(" "))) - 1
    matches = examples.select(
        "doc_id", "label", word_count.alias("words"), match_udf("text").alias("terms")
    )
    counts = (
        matches.withColumn("term", F.explode("terms"))
        .groupBy("doc_id", "label", "words", "term")
        .count()
    )

    counts = counts.toArrow().sort_by([("doc_id", "ascending"), ("term", "ascending")])
    weights = _fit_weights(counts, np.array(list(priors.values()), float))
    return Lexicon(
        {term: weight for term, weight in zip(priors, weights.tolist()) if weight > 0},
        initial.exceptions,
    )


def _toxicity_probability(density: np.ndarray) -> np.ndarray:
    return sigmoid(
        _STEEPNESS
        * np.log((np.maximum(density, 0) + _DENSITY_SMOOTHING) / _DENSITY_THRESHOLD)
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems overrepresented in toxic texts, ranked by likelihood ratio."""
    doc_words = examples.select(
        "label", F.explode(F.array_distinct(F.split(F.trim("text"), " "))).alias("word")
    )
    word_stats = doc_words.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("uses")
    )
    word = F.col("word")
    stems = [
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in _STEM_LENGTHS
    ]
    terms = word_stats.withColumn("term", F.explode(F.array(word, *stems))).filter(
        "term != ''"
    )
    terms = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")
    )

    base_rate = word_stats.select(F.try_divide(F.sum("toxic"), F.sum("uses"))).scalar()
    lift = F.try_divide(F.col("toxic") / (F.col("uses") + 1), base_rate)
    odds_ratio = F.try_divide(
        F.col("toxic") / (F.col("uses") - F.col("toxic") + 1) * (1 - base_rate),
        base_rate,
    )
    candidates = terms.filter((F.col("toxic") > 1) & (odds_ratio >= _MIN_ODDS_RATIO))
    top_terms = candidates.orderBy(F.desc(F.col("toxic") * F.log(lift)), "term").limit(
        max_terms
    )
    return [row.term for row in top_terms.collect()]


def _fit_weights(counts: pa.Table, prior: np.ndarray) -> np.ndarray:
    """Fit non-negative term weights to the labels, with L2 regularization toward ``prior``."""
    _, first_rows, doc_idx = np.unique(
        counts["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    term_idx = counts["term"].to_numpy()
    labels = counts["label"].to_numpy()[first_rows]
    tf = counts["count"].to_numpy() / (counts["words"].to_numpy() + _EXTRA_WORDS)
    weights = prior.copy()
    optimizer = Adam({"weights": weights})
    for learning_rate in np.linspace(0.03, 0, 300):
        density = np.bincount(doc_idx, weights[term_idx] * tf, len(labels))
        errors = (
            (_toxicity_probability(density) - labels)
            * _STEEPNESS
            / (density + _DENSITY_SMOOTHING)
        )
        gradient = np.bincount(
            term_idx, errors[doc_idx] * tf, len(prior)
        ) + _REGULARIZATION_STRENGTH * (weights - prior)
        optimizer.step({"weights": gradient}, learning_rate)
        np.maximum(weights, 0, out=weights)
    return weights
