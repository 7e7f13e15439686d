"""Array operations for passage deduplication: compact windows, interval joins and candidate verification.

A passage is `PassageMatch.min_words` consecutive words, identified by the index of its first word. Its tokens are
its word shingles. See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.batches import (
    sizes_to_offsets,
    flatten_binary_array,
    find_covered_ranges,
    get_list_offsets,
    to_list_array,
    get_parent_indices,
    expand_ranges,
    to_struct_array,
)
from tillhouse.llm.words import Words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)

# Break ties between equal tokens with an invertible hash of their positions, so the tree of "a a a ..." stays balanced.
_MIX_MULTIPLIER = np.uint32(0x9E3779B1)
_MIX_INVERSE = np.uint32(pow(int(_MIX_MULTIPLIER), -1, 1 << 32))

_GROUP_STRIDE = 1 << 32
_PASSAGES_PER_BATCH = 8192


@dataclass(frozen=True)
class PassageMatch:
    """Two passages are near duplicates if the Jaccard similarity of their shingles is at least `min_similarity`.

    A passage becomes a candidate for verification once `min_shared` of its `hashes` min-hashes have been seen before.
    The defaults give 98% recall at the similarity threshold and 100% for exact duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 6
    min_shared: int = 3

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words < self.min_words
            and 1 <= self.min_shared <= self.hashes
        ):
            raise ValueError(
                "shingle_words must be from 1 to under min_words, and min_shared from 1 to hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


class Shingles:
    """Hashes of the shingles starting at each word. Those that run past the end of a text are invalid and unused."""

    def __init__(self, texts: pa.Array, match: PassageMatch) -> None:
        self.words, self.match = Words(texts), match
        count = self.words.bounds[-1] + 1
        word_hashes = np.pad(
            self.words.mapped(xxhash.xxh3_64_intdigest, np.uint64),
            (0, match.shingle_words),
        )
        self.hashes = _combine_hashes(
            word_hashes[offset : offset + count]
            for offset in range(match.shingle_words)
        )

    def windows(self) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        """Yield the text indices and fields of all compact windows, once per hash function.

        All passages in [`start`, `end`) share the min-hash `key`, which comes from the shingle at `centre`.
        """
        offsets = self.words.bounds
        width = self.match.width
        positions = np.append(
            expand_ranges(np.zeros_like(offsets[1:]), np.diff(offsets)), 0
        )
        tie_breaks = (positions.astype(np.uint32) * _MIX_MULTIPLIER).astype(np.uint64)
        ends = offsets[1:] - self.match.shingle_words + 1
        for seed in range(self.match.hashes):
            keys = self.hashes * np.uint64(xxhash.xxh64_intdigest(b"", seed) | 1)
            text_idx, left, centre, right = find_cartesian_nodes(
                keys & _HIGH_32_BITS_MASK | tie_breaks, offsets[:-1], ends, width
            )
            first = np.maximum(left, centre - width + 1)
            last = np.minimum(centre, right - width)
            span = {"centre": centre, "start": first, "end": last + 1}
            relative_span = {
                name: (pos - offsets[text_idx]).astype(np.int32)
                for name, pos in span.items()
            }
            yield text_idx, {"key": keys[centre].view(np.int64), **relative_span}

    def of_passages(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit shingle hashes of the given passage runs, and the offsets of each run."""
        stops = ends + self.match.width - 1
        return (self.hashes[expand_ranges(starts, stops)] >> np.uint64(32)).astype(
            "<u4"
        ), sizes_to_offsets(stops - starts)

    def passage_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Return one hash per passage, covering all of its words."""
        offsets = [
            *range(0, self.match.width, self.match.shingle_words),
            self.match.width - 1,
        ]
        return _combine_hashes(self.hashes[starts + offset] for offset in offsets).view(
            np.int64
        )


def _combine_hashes(hash_arrays: Iterator[np.ndarray]) -> np.ndarray:
    combined = np.uint64(0)
    for hashes in hash_arrays:
        combined = (combined + hashes) * _HASH_MULTIPLIER
    return combined ^ combined >> np.uint64(32)


def find_cartesian_nodes(
    order: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the text index, start, centre and exclusive end of each node that spans at least `width` tokens.

    The root of a text's Cartesian tree is its smallest token, and its subtrees are built from the tokens on either
    side. A node's centre is therefore the minimum of any subrange of its span that contains it. All trees are built
    together, level by level, and a text of n tokens yields about 2n / width nodes.
    """
    levels = [np.empty((4, 0), np.int64)]
    text_idx = np.arange(len(starts))
    left = starts
    right = ends
    while (has_min_width := right - left >= width).any():
        text_idx = text_idx[has_min_width]
        left = left[has_min_width]
        right = right[has_min_width]
        min_keys = np.minimum.reduceat(order, _interleave(left, right))[::2]
        centre = starts[text_idx] + min_keys.astype(np.uint32) * _MIX_INVERSE
        levels.append(np.stack([text_idx, left, centre, right]))
        text_idx = np.repeat(text_idx, 2)
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)
    return np.concatenate(levels, axis=1)


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.stack([even, odd], axis=1).ravel()


def find_candidate_runs(windows: pa.Array, match: PassageMatch) -> pa.Array:
    """Interval-join each document's repeated windows, each of which references the `first` window with its key.

    `aligned` holds the passage runs to compare with a source document at an offset of `shift` words. They come from
    windows that overlap a passage with enough repeated hashes. `suspect` holds the runs whose hashes are all repeats,
    and `likely` holds those with enough hashes from earlier documents.
    """
    flat = windows.flatten()
    doc_idx = get_parent_indices(get_list_offsets(windows))
    current = {
        name: flat.field(name).to_numpy().astype(np.int64)
        for name in ("centre", "start", "end")
    }
    first = {
        field.name: flat.field("first").field(field.name).to_numpy()
        for field in flat.type["first"].type
    }
    starts = doc_idx * _GROUP_STRIDE + current["start"]
    ends = doc_idx * _GROUP_STRIDE + current["end"]
    candidate_starts, candidate_ends = find_covered_ranges(
        starts, ends, match.min_shared
    )
    overlaps_candidate = np.searchsorted(
        candidate_ends, starts, "right"
    ) < np.searchsorted(candidate_starts, ends)

    shift = first["centre"] - current["centre"]
    low = np.maximum(current["start"], first["start"] - shift)
    high = np.minimum(current["end"], first["end"] - shift)
    is_cross_doc = flat.field("foreign").to_numpy(zero_copy_only=False)
    selected = np.flatnonzero(overlaps_candidate & (low < high) & is_cross_doc)
    alignment_keys = np.stack([shift, first["variant"], first["doc"], doc_idx])[
        :, selected
    ]
    order = np.lexsort(alignment_keys)
    selected = selected[order]
    is_group_start = np.diff(alignment_keys[:, order], prepend=-1).any(axis=0)
    group_base = (np.cumsum(is_group_start) - 1) * _GROUP_STRIDE
    run_starts, run_ends = find_covered_ranges(
        group_base + low[selected], group_base + high[selected]
    )
    window_idx = selected[is_group_start][run_starts // _GROUP_STRIDE]
    source = to_struct_array(
        doc=first["doc"][window_idx], variant=first["variant"][window_idx]
    )
    aligned = to_struct_array(
        source=source,
        shift=shift[window_idx],
        start=run_starts % _GROUP_STRIDE,
        end=run_ends % _GROUP_STRIDE,
    )

    suspect_starts, suspect_ends = find_covered_ranges(starts, ends, match.hashes)
    suspect = to_struct_array(
        start=suspect_starts % _GROUP_STRIDE, end=suspect_ends % _GROUP_STRIDE
    )
    likely_starts, likely_ends = find_covered_ranges(
        starts[is_cross_doc], ends[is_cross_doc], match.min_shared
    )
    likely = to_struct_array(
        start=likely_starts % _GROUP_STRIDE, end=likely_ends % _GROUP_STRIDE
    )
    return to_struct_array(
        aligned=_group_by_text(aligned, doc_idx[window_idx], len(windows)),
        suspect=_group_by_text(suspect, suspect_starts // _GROUP_STRIDE, len(windows)),
        likely=_group_by_text(likely, likely_starts // _GROUP_STRIDE, len(windows)),
    )


def verify_candidate_runs(
    texts: pa.Array, candidates: pa.Array, suspect: pa.Array, match: PassageMatch
) -> pa.Array:
    """Compare each text's candidate passage runs with the aligned `shingles` of their sources.

    Return the word `spans` of passages that meet the similarity threshold and, in `left`, a hash of each unmatched
    suspect passage.
    """
    shingles = Shingles(texts, match)
    flat = candidates.flatten()
    words = shingles.words
    starts, ends = words.located(candidates)
    hashes, run_offsets = shingles.of_passages(starts, ends)
    source_hashes = np.frombuffer(
        flatten_binary_array(flat.field("shingles"))[0], "<u4"
    )
    positions = expand_ranges(run_offsets[:-1], run_offsets[1:] - match.width + 1)
    positions = positions[_are_similar(hashes, source_hashes, positions, match)]
    first, last = (
        positions[np.diff(positions, prepend=-2) > 1],
        positions[np.diff(positions, append=len(hashes) + 2) > 1],
    )
    run_idx = np.searchsorted(run_offsets, first, "right") - 1
    first, last = (
        pos - run_offsets[run_idx] + starts[run_idx] for pos in (first, last)
    )
    text_idx = words.text_of(first)
    base = words.bounds[text_idx]
    spans = to_struct_array(
        start=first - base,
        end=last - base + match.min_words,
        source_id=flat.field("source_id").take(run_idx),
    )

    is_unmatched = np.zeros(words.bounds[-1], bool)
    is_unmatched[expand_ranges(*words.located(suspect))] = True
    is_unmatched[expand_ranges(first, last + 1)] = False
    unmatched = np.flatnonzero(is_unmatched)
    unmatched_text_idx = words.text_of(unmatched)
    hashed = to_struct_array(
        key=shingles.passage_hashes(unmatched),
        start=unmatched - words.bounds[unmatched_text_idx],
    )
    return to_struct_array(
        spans=_group_by_text(spans, text_idx, len(texts)),
        left=_group_by_text(hashed, unmatched_text_idx, len(texts)),
    )


def merged_spans(spans: pa.Array, depth: int = 1) -> pa.Array:
    """For each text, return the maximal spans of words covered by at least `depth` input spans."""
    flat = spans.flatten()
    base = get_parent_indices(get_list_offsets(spans)) * _GROUP_STRIDE
    starts, ends = find_covered_ranges(
        base + flat.field("start").to_numpy(),
        base + flat.field("end").to_numpy(),
        depth,
    )
    return _group_by_text(
        to_struct_array(start=starts % _GROUP_STRIDE, end=ends % _GROUP_STRIDE),
        starts // _GROUP_STRIDE,
        len(spans),
    )


def find_unresolved_runs(
    runs: pa.Array, spans: pa.Array, match: PassageMatch
) -> pa.Array:
    """For each text, return the passages in its disjoint `runs` that are not fully covered by its merged `spans`."""

    def get_positions(ranges: pa.Array, name: str) -> np.ndarray:
        return (
            get_parent_indices(get_list_offsets(ranges)) * _GROUP_STRIDE
            + ranges.flatten().field(name).to_numpy()
        )

    # A range with swapped endpoints subtracts one from the coverage count.
    range_starts = np.concatenate(
        [
            get_positions(runs, "start"),
            get_positions(spans, "end") - match.min_words + 1,
        ]
    )
    starts, ends = find_covered_ranges(
        range_starts,
        np.concatenate([get_positions(runs, "end"), get_positions(spans, "start")]),
    )
    return _group_by_text(
        to_struct_array(start=starts % _GROUP_STRIDE, end=ends % _GROUP_STRIDE),
        starts // _GROUP_STRIDE,
        len(runs),
    )


def _are_similar(
    hashes: np.ndarray,
    source_hashes: np.ndarray,
    starts: np.ndarray,
    match: PassageMatch,
) -> np.ndarray:
    cumulative_mismatches = sizes_to_offsets(hashes != source_hashes)
    is_similar = (
        cumulative_mismatches[starts + match.width] == cumulative_mismatches[starts]
    )
    inexact = np.flatnonzero(~is_similar)
    for batch in (
        inexact[i : i + _PASSAGES_PER_BATCH]
        for i in range(0, len(inexact), _PASSAGES_PER_BATCH)
    ):
        left, right = (
            sliding_window_view(side, match.width)[starts[batch]]
            for side in (hashes, source_hashes)
        )
        union_size = _count_distinct_per_row(np.hstack([left, right]))
        is_similar[batch] = (
            _count_distinct_per_row(left) + _count_distinct_per_row(right) - union_size
            >= match.min_similarity * union_size - 1e-9
        )
    return is_similar


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    rows.sort(axis=1)
    return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)


def _group_by_text(values: pa.Array, text_idx: np.ndarray, num_texts: int) -> pa.Array:
    return to_list_array(values, np.searchsorted(text_idx, np.arange(num_texts + 1)))
