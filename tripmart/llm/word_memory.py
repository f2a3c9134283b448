"""A compact, bounded cache that avoids re-encoding the same word across texts."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

ArrayFunction = Callable[[pa.Array], pa.Array]

_MAX_WORD_BYTES = 32


class WordCache:
    """Cache the bytes returned by ``encode`` for up to ``capacity`` short words.

    Entries are stored in Arrow arrays, a quarter the size of a dict. Every call scans the whole cache, so pass a few
    megabytes of text at a time. Common words are seen first, so a full cache evicts its newer half.
    ``normalize`` can map words with the same encoding to a canonical form so that they share an entry.
    """

    def __init__(
        self,
        encode: ArrayFunction,
        normalize: ArrayFunction = lambda words: words,
        capacity: int = 2**20,
    ):
        self._encode = encode
        self._respell = normalize
        self._capacity = capacity
        self._known = pa.schema(
            {"word": pa.string(), "encoded": pa.binary()}
        ).empty_table()

    def __len__(self) -> int:
        return len(self._known)

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Return the concatenated encodings for each list of words."""
        words = texts.values.dictionary_encode()
        normalized = self._respell(words.dictionary).dictionary_encode()
        encoded = (
            self._look_up(normalized.dictionary)
            .take(normalized.indices)
            .take(words.indices)
        )
        return pc.binary_join(pa.ListArray.from_arrays(texts.offsets, encoded), b"")

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["word"], distinct_words))
        encoded = (
            hits["encoded"]
            .combine_chunks()
            .take(pc.index_in(distinct_words, hits["word"].combine_chunks()))
        )
        new_words = distinct_words.filter(encoded.is_null())
        new_encodings = self._encode(new_words)
        self._remember(pa.table([new_words, new_encodings], schema=self._known.schema))
        return pc.replace_with_mask(encoded, encoded.is_null(), new_encodings)

    def _remember(self, new_entries: pa.Table) -> None:
        cacheable = new_entries.filter(
            pc.less_equal(pc.binary_length(new_entries["word"]), _MAX_WORD_BYTES)
        )
        entries = (
            pa.concat_tables([self._known, cacheable])
            if len(cacheable)
            else self._known
        )
        self._known = (
            entries
            if len(entries) <= self._capacity
            else entries[: self._capacity // 2]
        )
