"""Batch tokenization with the tokenizers library, using a cache to avoid re-encoding common words."""

from __future__ import annotations

import os
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tripmart.llm.batches import lengths_to_offsets, chunk_bounds
from tripmart.llm.range_coder import ID_DTYPE
from tripmart.llm.word_memory import WordCache

_WORDS_PER_TEXT = 64


class TextEncoder:
    """Encode texts as packed token ids. Each worker reuses one encoder and its word cache for the whole job."""

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        self._definition = tokenizer_json
        self._end = np.array([end_id], ID_DTYPE).tobytes()
        self._by_word = by_word

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(self._encode_words, self._usual_spelling)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain_tokenizer(self) -> Tokenizer:
        """Tokenizer for a-z words that skips preprocessing, the main cost, if it leaves such words unchanged."""
        tokenizer = self._tokenizer
        sample = string.ascii_lowercase
        normalized = (
            tokenizer.normalizer.normalize_str(sample)
            if tokenizer.normalizer
            else sample
        )
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if tokenizer.pre_tokenizer
            else []
        )
        has_added_word = any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        if has_added_word or [pre_token for pre_token, _ in pre_tokens] != [sample]:
            return tokenizer
        minimal_tokenizer = Tokenizer(tokenizer.model)
        minimal_tokenizer.pre_tokenizer = WhitespaceSplit()
        return minimal_tokenizer

    @cached_property
    def _byte_kinds(self) -> bytes:
        """Byte class table: 3 for whitespace, 2 for punctuation not in any special token, 0 for letters, else 1."""
        special_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        char_classes = {
            char: 2 for char in string.punctuation if char not in special_chars
        }
        char_classes |= dict.fromkeys(string.whitespace, 3) | dict.fromkeys(
            string.ascii_letters, 0
        )
        return bytes(char_classes.get(chr(byte), 1) for byte in range(256))

    @cached_property
    def _ignores_case(self) -> bool:
        normalizer = self._tokenizer.normalizer
        return (
            normalizer is not None
            and normalizer.normalize_str(string.ascii_uppercase)
            == string.ascii_lowercase
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return ends_word

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        if self._by_word:
            encoded = self._memory.encode(self._split(texts))
        else:
            chunks = (
                texts[start:end].to_pylist() for start, end in chunk_bounds(texts)
            )
            encoded = pa.concat_arrays(
                [
                    ids_as_bytes(*_encode_texts(self._tokenizer, chunk))
                    for chunk in chunks
                ]
            )
        return pc.binary_join_element_wise(encoded, self._end, b"")

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text before whitespace and before punctuation that follows a letter."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b"".join(encoded)
        text_offsets = lengths_to_offsets(list(map(len, encoded)))
        byte_classes = np.frombuffer(data.translate(self._byte_kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] == 3) | (byte_classes[1:] == 2) & (
            byte_classes[:-1] == 0
        )
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(np.searchsorted(bounds, text_offsets), words)

    def _usual_spelling(self, words: pa.Array) -> pa.Array:
        words = pc.ascii_ltrim_whitespace(words)
        return (
            pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
            if self._ignores_case
            else words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.utf8_is_alpha(words)
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        is_non_alpha = pc.invert(is_alpha)
        non_alpha_ids = ids_as_bytes(
            *_encode_texts(self._tokenizer, words.filter(is_non_alpha).to_pylist())
        )
        encoded = pc.replace_with_mask(
            pa.nulls(len(words), pa.binary()), is_non_alpha, non_alpha_ids
        )
        for mask, tokenizer in (
            (is_plain, self._plain_tokenizer),
            (pc.xor(is_alpha, is_plain), self._tokenizer),
        ):
            encoded = pc.replace_with_mask(
                encoded, mask, self._tokenize_together(tokenizer, words.filter(mask))
            )
        return encoded

    def _tokenize_together(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating them to reduce per-text overhead when tokens mark word boundaries."""
        if self._ends_word.any():
            word_groups = pa.ListArray.from_arrays(
                [*range(0, len(words), _WORDS_PER_TEXT), len(words)], words
            )
            ids, _ = _encode_texts(
                tokenizer, pc.binary_join(word_groups, " ").to_pylist()
            )
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(words):
                return ids_as_bytes(ids, np.append(0, word_ends))
        return ids_as_bytes(*_encode_texts(tokenizer, words.to_pylist()))


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), ID_DTYPE), lengths_to_offsets(
        list(map(len, ids))
    )


def ids_as_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * ID_DTYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
