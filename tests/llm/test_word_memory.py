import random

import pyarrow as pa

from tripmart.llm.word_memory import WordCache


def to_list_array(word_lists):
    return pa.array(word_lists, pa.list_(pa.string()))


def make_recording_encoder(calls):
    def encode(words):
        calls.extend(words.to_pylist())
        return pa.array(
            [f"<{word}>".encode() for word in words.to_pylist()], pa.binary()
        )

    return encode


def test_caches_short_words_but_not_long_words():
    calls, long_word = [], "x" * 100
    cache = WordCache(make_recording_encoder(calls))
    for _ in range(2):
        encoded = cache.encode(to_list_array([["a", "é", "a"], [], [long_word, ""]]))
        assert encoded.to_pylist() == [
            "<a><é><a>".encode(),
            b"",
            f"<{long_word}><>".encode(),
        ]
    assert calls == ["a", "é", long_word, "", long_word]
    assert cache.encode(to_list_array([])).to_pylist() == []


def test_full_cache_stays_within_capacity_and_encodes_correctly():
    rng = random.Random(0)
    cache = WordCache(make_recording_encoder([]), capacity=16)
    for _ in range(30):
        words = [str(rng.randrange(60)) for _ in range(rng.randrange(50))]
        assert cache.encode(to_list_array([words])).to_pylist() == [
            "".join(f"<{word}>" for word in words).encode()
        ]
        assert len(cache) <= 16
