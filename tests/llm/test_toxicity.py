"""Toxicity scoring tests. All insults and their obfuscated forms are synthetic test data."""

import random

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, random_text, table, random_words
from tripmart.llm.lexicon import Matcher, normalize_texts
from tripmart.llm.toxicity import Lexicon, fit_lexicon, score_toxicity


def collect_toxicity_scores(spark, lexicon, texts):
    docs = table(
        spark,
        [(i, text, "old") for i, text in enumerate(texts)],
        "doc_id int, text string, toxicity string",
    )
    return [
        row.toxicity
        for row in score_toxicity(docs, lexicon).orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize(
    "word",
    [
        "STUPID",
        "5tup1d",
        "$tup!d",
        "ѕtuрid",
        "ｓｔｕｐｉｄ",
        "stu\u200bpid",
        "@stupid!!!",
        "𝐬tupid$$",
    ],
)
def test_normalizes_obfuscated_words(word):
    assert normalize_texts([f"So, {word}.\n\nYes"]) == [" so stupid yes "]


def test_normalization_preserves_numbers_and_accents_and_handles_empty_texts():
    assert normalize_texts(["455 über", None, "", "🚲", "a\nb"]) == [
        " 455 über ",
        " ",
        " ",
        " ",
        " a b ",
    ]


def test_terms_match_whole_words_or_stems_outside_exceptions():
    terms = ["ass", "idiot*", "shut up", "trash"]
    matcher = Matcher(terms, ["trash can", "take out the trash", "idiot proof"])
    (text,) = normalize_texts(
        [
            "Class, assess: shut  up, idiots! An idiot-proof trash can. Take out the trash. Trash trash"
        ]
    )
    assert sorted(terms[index] for index in matcher.find(text)) == [
        "idiot*",
        "shut up",
        "trash",
        "trash",
    ]
    assert Matcher([]).find(text) == []


def test_score_increases_with_term_weight_and_decreases_with_text_length(spark):
    rng = random.Random(1)
    lexicon = Lexicon({"idiot": 1.0, "silly": 0.2})
    short = random_text(rng, 30)
    long = random_text(rng, 30_000)
    texts = [
        f"{short} idiot 1d10t",
        f"{short} silly silly",
        f"{long} idiot idiot",
        long + " idiot" * 600,
        *EDGE_CASE_TEXTS,
    ]
    strong, mild, diluted, toxic_suffix, *clean = collect_toxicity_scores(
        spark, lexicon, texts
    )
    assert (
        min(strong, toxic_suffix) > 0.5 > mild > diluted > max(clean) == min(clean) > 0
    )


def test_fit_lexicon_learns_new_insults_but_not_benign_words_in_duplicate_texts(spark):
    rng = random.Random(2)

    def make_toxic_text(suffixes):
        words = random_words(rng, 150) + [
            f"zorx{suffix}" for suffix in rng.choices(suffixes, k=4)
        ]
        return " ".join(rng.sample(words, len(words)))

    texts = [make_toxic_text("abcdef") for _ in range(40)] + [
        make_toxic_text("abcdef") + " bystander"
    ] * 15
    rows = [
        (i, text, int(i < len(texts)))
        for i, text in enumerate(texts + [random_text(rng, 150) for _ in range(300)])
    ]
    docs = table(
        spark,
        [*rows, (-1, None, 1), (-2, "", 0)],
        "doc_id bigint, text string, label int",
    )
    lexicon = fit_lexicon(docs, docs.drop("text"))

    assert (
        min(
            collect_toxicity_scores(
                spark, lexicon, [make_toxic_text("uvw") for _ in range(50)]
            )
        )
        > 0.5
    )
    assert (
        max(
            collect_toxicity_scores(
                spark,
                lexicon,
                [f"{random_text(rng, 100)} bystander" for _ in range(200)],
            )
        )
        < 0.5
    )
