import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, random_text, table
from tests.support import plain
from tests.support.compare import sorted_rows
from tests.support.plans import capture_explain
from tripmart.llm import queries, recipe
from tripmart.llm.bpe import SPLIT_PATTERN, Vocabulary

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def read_ranks(filename):
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_text().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def agrees(request):
    ranks = read_ranks(request.param)
    vocabulary = Vocabulary(ranks)
    reference_encode = make_reference_encoder(ranks)

    def assert_matches_reference(text):
        ids = vocabulary.encode(pa.array([text], pa.string()))
        assert ids.to_pylist() == [reference_encode(text or "")]
        assert vocabulary.decode(ids).to_pylist() == [(text or "").encode()]

    return assert_matches_reference


def test_encoding_matches_tiktoken_on_edge_cases_and_long_pieces(agrees):
    rng = random.Random(1)
    long_word = "".join(rng.choices("etaoinsh", k=50_000))
    for text in [
        *EDGE_CASE_TEXTS,
        long_word,
        " " * 5000 + "a",
        "ab" * 5000,
        "0" * 4999,
        "=" * 4097,
        random_text(rng, 5000),
    ]:
        agrees(text)


@HYPOTHESIS_SETTINGS
@given(text=st.text() | st.text("aet 's\n1!é"))
def test_encoding_matches_tiktoken_on_arbitrary_text(agrees, text):
    agrees(text)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=40),
)
def test_backtracking_matches_tiktoken_with_arbitrary_rank_order(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *map(str.encode, tokens)]
        )
    }
    assert Vocabulary(ranks, ".+").encode(pa.array([text])).to_pylist() == [
        make_reference_encoder(ranks, ".+")(text)
    ]


def test_codec_round_trips_columns_and_rejects_unknown_token_id(spark):
    codec = recipe.load_byte_pair_codec(spark)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    decoded_df = table(spark, rows).select(
        "doc_id", codec.decode(codec.encode("text")).cast("string")
    )
    assert sorted_rows(decoded_df) == sorted_rows(
        [(doc_id, text or "") for doc_id, text in rows]
    )
    assert sorted_rows(
        table(spark, [(None,)], "ids array<int>").select(codec.decode("ids"))
    ) == [(b"",)]
    with pytest.raises(Exception, match="out of bounds"):
        table(spark, [([10**6],)], "ids array<int>").select(
            codec.decode("ids")
        ).collect()


def test_round_trip_query_hashes_every_document_and_encodes_once(spark, sample_dir):
    encode = make_reference_encoder(read_ranks("byte_bpe_multi_50k.tiktoken"))
    expected = []
    for row in plain.read_table_rows(sample_dir, "documents"):
        ids = encode(row["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"] or "")
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.byte_pair_round_trip(spark, sample_dir)
    assert capture_explain(result_df, "simple").count("apply(text") == 1
    assert sorted_rows(result_df) == sorted_rows(expected)
