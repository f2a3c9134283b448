"""Builders for small test corpora. All texts are synthetic."""

import random

from tripmart.operators.literals import create_small_dataframe

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = [consonant + vowel for consonant in "bdfglmnprst" for vowel in "aeiouéü"]
VOCABULARY = sorted(
    {"".join(random.Random(n).choices(_SYLLABLES, k=1 + n % 3)) for n in range(4000)}
)
_FREQUENCIES = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "It's  42°C\u00a0in Zürich;\r\n\r\n  they'll   melt!!! ",
    "日本語のテキスト 🚲🚲 e\u0301 İ ß ΟΔΟΣ \x00 \x1c \x85 \u2028 <|endoftext|>",
    "x" * 30_000,
]


def random_words(rng, num_words):
    return rng.choices(VOCABULARY, _FREQUENCIES, k=num_words)


def random_text(rng, num_words):
    return " ".join(random_words(rng, num_words))


def replace_random_words(rng, text, num_replacements):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark, rows, schema="doc_id bigint, text string"):
    return create_small_dataframe(spark, rows, schema).repartition(3)


def connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
