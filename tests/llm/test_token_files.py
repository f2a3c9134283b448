import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, random_text, table
from tests.support import plain
from tests.support.compare import sorted_rows
from tripmart.llm import queries, recipe
from tripmart.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tripmart.llm.token_files import read_token_files, write_token_files

RNG = np.random.default_rng(1)
BLOCKS = {
    "empty": np.zeros(0, int),
    "one id": np.array([7]),
    "all the same": np.full(70_001, 2**20 - 1),
    "every id once": RNG.permutation(2**20),
    "skewed": np.minimum(RNG.zipf(1.3, 300_007), 49_407),
    "surprises in a long run": np.where(
        RNG.random(200_000) < 0.001, RNG.integers(50_000, size=200_000), 3
    ),
}


def expected_rows(docs, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    docs = sorted(docs, key=lambda row: (row[0] is not None, row[0]))
    ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for _, text in docs
    ]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (doc_id, offset, len(tokens), tokens.tobytes())
        for (doc_id, _), offset, tokens in zip(docs, offsets, ids)
    ]


def bits_per_id(ids):
    return 8 * len(encode_block(np.array(ids))) / len(ids)


@pytest.mark.parametrize("name", BLOCKS)
def test_block_encoding_round_trips(name):
    assert np.array_equal(decode_block(encode_block(BLOCKS[name])), BLOCKS[name])


def test_each_context_order_captures_patterns_missed_by_lower_orders():
    prefixes = RNG.integers(16, size=(100_000, 2))
    assert bits_per_id(1000 * prefixes.ravel()) < 4 + 0.4
    # Every second (or third) id is determined by the preceding ids, so it should take almost no bits to encode.
    assert (
        bits_per_id(np.column_stack([prefixes[:, 0], 16 + prefixes[:, 0]]).ravel())
        < 5 / 2 + 0.5
    )
    assert (
        bits_per_id(np.column_stack([prefixes, 16 + prefixes.sum(axis=1) % 16]).ravel())
        < 4.6 * 2 / 3 + 0.5
    )


def test_detects_corruption_anywhere_in_block():
    block = encode_block(RNG.integers(99, size=600))
    flipped = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupted in [*flipped, block[:-4], block[:10], b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, settings, name, by_word
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    noise = [
        "".join(rng.choices("aJΣ's7 .,!=<|>\t\u030c\u0338\u00a0", k=60))
        for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        *(random_text(rng, rng.choice([1, 40, 900])) for _ in range(60)),
    ]
    docs = [
        *zip(rng.sample(range(10**12), len(texts)), texts),
        (-5, "twice"),
        (-5, "twice"),
        (None, "no id"),
    ]
    name_collision_df = table(spark, docs).withColumns(
        {column: F.lit(0) for column in ("part", "version", "ids")}
    )

    output_dir = str(tmp_path / "tokens")
    write_token_files(
        name_collision_df,
        output_dir,
        recipe.resolve_tokenizer_file(name),
        end_id=9,
        by_word=by_word,
        block_ids=2000,
    )
    assert (
        spark.read.parquet(output_dir).filter("part > 0 AND start_in_part > 0").count()
        > 3
    )
    assert sorted_rows(read_token_files(spark, output_dir)) == sorted_rows(
        expected_rows(docs, name, 9)
    )


def test_stored_token_ids_match_tokenizer_output(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in plain.read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_rows(docs, "word_bpe_49k.json", 1)
    ]
    assert sorted_rows(queries.stored_token_ids(spark, sample_dir)) == sorted_rows(
        expected
    )
