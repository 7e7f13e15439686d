"""Tokenization of a batch of texts into flat word arrays, for operators that find and remove word spans."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    find_covered_ranges,
    get_list_offsets,
    to_list_array,
    get_parent_indices,
    to_struct_array,
)

# Half-open ranges of zero-based word indices.
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Schema of the result of `Words.cut`.
SPAN_REMOVAL_SCHEMA = (
    f"n_words: long, n_cut: long, spans: {SPANS_SCHEMA}, remainder: string"
)

_IS_WORD_BYTE = np.array(
    [
        byte > 0x7F or chr(byte) in string.ascii_lowercase + string.digits
        for byte in range(256)
    ]
)


class Words:
    """Tokenized texts. A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Word indices are batch-wide: text `n` covers `bounds[n]` to `bounds[n + 1]`. Null texts have no words.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts.cast(pa.string()).fill_null("")
        self._data, self._text_bounds = flatten_binary_array(
            pc.binary_join_element_wise(pc.ascii_lower(self._texts), "", " ")
        )
        self._inside = _IS_WORD_BYTE.take(self._data)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_bounds)

    def mapped(self, encode_word: Callable[[bytes], int], dtype: type) -> np.ndarray:
        """Map every word to an integer, calling `encode_word` once per distinct word."""
        words = to_binary_array(
            self._data[self._inside], sizes_to_offsets(self._ends - self._starts)
        ).dictionary_encode()
        vocab = words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(encode_word, vocab), dtype, len(vocab))[
            words.indices.to_numpy()
        ]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def located(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text spans (`SPANS_SCHEMA`) to batch-wide start and end word indices."""
        offsets = self.bounds[get_parent_indices(get_list_offsets(spans))]
        flat_spans = spans.flatten()
        return (
            offsets + flat_spans.field("start").to_numpy(),
            offsets + flat_spans.field("end").to_numpy(),
        )

    def cut(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        """Merge possibly overlapping spans and remove each from its text, up to the start of the next word.

        Returns the `SPAN_REMOVAL_SCHEMA` fields for every text. `remainder` is null for texts with no spans.
        """
        shift = self.text_of(starts)
        starts, ends = find_covered_ranges(starts + shift, ends + shift)
        shifted_bounds = self.bounds + np.arange(len(self.bounds))
        span_offsets = np.searchsorted(starts, shifted_bounds)
        text_indices = get_parent_indices(span_offsets)
        starts = starts - shifted_bounds[text_indices]
        ends = ends - shifted_bounds[text_indices]
        remainders: list[bytes | None] = [None] * len(self._texts)
        for text_index in np.unique(text_indices):
            span_slice = slice(span_offsets[text_index], span_offsets[text_index + 1])
            remainders[text_index] = self._without(
                text_index, starts[span_slice], ends[span_slice]
            )
        return {
            "n_words": np.diff(self.bounds),
            "n_cut": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
            "spans": to_list_array(
                to_struct_array(start=starts, end=ends), span_offsets
            ),
            "remainder": pa.array(remainders, pa.binary()).view(pa.string()),
        }

    def _without(self, text_index: int, starts: np.ndarray, ends: np.ndarray) -> bytes:
        text = self._texts[text_index].as_buffer().to_pybytes()
        offsets = (
            self._starts[self.bounds[text_index] : self.bounds[text_index + 1]]
            - self._text_bounds[text_index]
        )
        offsets = np.append(offsets, len(text))
        return b"".join(
            text[a:b]
            for a, b in zip(
                [0, *offsets[ends]], [*offsets[starts], len(text)], strict=True
            )
        )
