"""Linear-time byte-level BPE that produces the same token ids as merging pairs by rank.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
The encoder therefore greedily picks the longest token compatible with the previous one, and backtracks if there is
none. Only one valid sequence can end at any position, so no position is tried twice.
"""

from __future__ import annotations

import base64
from array import array
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tripmart.llm.batches import make_arrow_udf, lengths_to_offsets, chunk_bounds
from tripmart.llm.corpus import read_small_file
from tripmart.llm.word_memory import WordCache

# Standard pre-tokenization pattern for byte-level BPE. Each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Prime, so that the cache slot depends on both tokens of a pair.
_PAIR_CACHE_SIZE = 1_000_003
_TEXT_BYTES_PER_CALL = 2**21


class BytePairCodec:
    """Column functions for BPE encoding and decoding, using a ranks file with one base64 token and its id per line.

    Rows are processed independently, so there is no shuffle, and duplicate rows and empty tables need no special
    handling. Texts are never truncated. Special tokens in the input are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ):
        lines = (
            line.split()
            for line in read_small_file(spark, ranks_file).splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        # Workers cache broadcast variables across tasks, so the automaton and caches are reused too.
        vocab = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))
        self._encode = make_arrow_udf(
            spark,
            lambda texts: vocab.value.encode(texts),
            "array<int>",
            _TEXT_BYTES_PER_CALL,
        )
        self._decode = make_arrow_udf(
            spark, lambda ids: vocab.value.decode(ids), "binary"
        )
        schema = "struct<ids: array<int>, decoded: binary>"
        self._round_trip = make_arrow_udf(
            spark,
            lambda texts: vocab.value.round_trip(texts),
            schema,
            _TEXT_BYTES_PER_CALL,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null input produces an empty array."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array produces empty bytes; an out-of-vocabulary id fails the job."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, to verify a corpus with one worker per task."""
        return self._round_trip(text)


class Vocabulary:
    """A ranked BPE vocabulary. Token bytes are stored as Latin-1 strings because the automaton matches characters."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = pa.concat_arrays(
            [self._split(texts[start:end]) for start, end in chunk_bounds(texts)]
        )
        encoded = self._encoded_pieces.encode(pieces)
        ids = np.frombuffer(b"".join(encoded.to_pylist()), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(pc.binary_length(encoded).to_numpy() // ids.itemsize),
            ids,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = self._token_bytes.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _split(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._pattern.findall(text or "") for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    def _encode_piece(self, piece: str) -> bytes:
        chars = piece.encode().decode("latin-1")
        token_strings = self._spellings
        prefix_tokens = self._shorter
        is_compatible = self._compatible
        longest_match = [0] * len(chars)
        for end_index, (token, end_offset) in self._automaton.iter(chars):
            longest_match[end_index - end_offset] = token

        tokens, position = [], 0
        while position < len(chars):
            token = longest_match[position]
            while tokens and not is_compatible(tokens[-1], token):
                while (token := prefix_tokens[token]) is None:
                    token = tokens.pop()
                    position -= len(token_strings[token])
            tokens.append(token)
            position += len(token_strings[token])
        return array("i", tokens).tobytes()

    def _compatible(self, left: int, right: int) -> int:
        """Memoize ``_stay_apart`` in a fixed-size cache. Each entry packs the token pair followed by a result bit."""
        pair = left << 31 | right
        entry = self._answers[pair % _PAIR_CACHE_SIZE]
        if entry >> 1 != pair:
            entry = self._answers[pair % _PAIR_CACHE_SIZE] = (
                pair << 1 | self._stay_apart(left, right)
            )
        return entry & 1

    def _stay_apart(self, *tokens: int) -> bool:
        """Return whether BPE-encoding the concatenated bytes of two tokens reproduces the same two tokens."""
        pair = [self._spellings[token] for token in tokens]
        parts = list("".join(pair))
        no_merge_rank = len(self._spellings)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, no_merge_rank)
                for left, right in pairwise(parts)
            ]
            if min(ranks) == no_merge_rank:
                break
            merge_index = ranks.index(min(ranks))
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return parts == pair

    @cached_property
    def _encoded_pieces(self) -> WordCache:
        return WordCache(
            lambda pieces: pa.array(
                list(map(self._encode_piece, pieces.to_pylist())), pa.binary()
            )
        )

    @cached_property
    def _answers(self) -> array:
        return array("q", [-1]) * _PAIR_CACHE_SIZE

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token_str, rank in self._ranks.items():
            automaton.add_word(token_str, (rank, len(token_str) - 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _spellings(self) -> list[str]:
        by_rank = {rank: token_str for token_str, rank in self._ranks.items()}
        return [by_rank.get(rank, "") for rank in range(max(by_rank) + 1)]

    @cached_property
    def _shorter(self) -> list[int | None]:
        """For each token, the id of its longest proper prefix in the vocabulary, or None."""

        def find_longest_prefix(token_str: str) -> int | None:
            prefixes = (
                token_str[:length] for length in range(len(token_str) - 1, 0, -1)
            )
            return next(
                (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
                None,
            )

        return [find_longest_prefix(token_str) for token_str in self._spellings]

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array(
            [token_str.encode("latin-1") or None for token_str in self._spellings],
            pa.binary(),
        )
