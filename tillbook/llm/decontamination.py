"""Detect benchmark passages in documents within an edit budget, using q-gram filtering.

If a passage of m characters occurs with at most k edits, then m - q + 1 - kq of its q-grams are
preserved, on at most k + 1 adjacent diagonals of the alignment matrix. Counting shared q-grams in
a sliding window over overlapping diagonal bands therefore has no false negatives, wherever in an
item the match starts. Only regions that reach this threshold need to be aligned (Rasmussen, Stoye
and Myers, Journal of Computational Biology 13, 2006).
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import map_text
from tillbook.operators.joins import union_by_name
from tillbook.operators.ordered import with_running_aggregates, total
from tillbook.sources import materialize

_LEAKS_SCHEMA = "array<struct<item_id: long, start: long, end: long, edits: int>>"
_SPACE = ord(" ")
# Padding sentinels. No character normalizes to either value.
_PAST_TEXT, _PAST_ITEM = 0, 1
# To bound the q-gram hits held in memory, long texts are searched in overlapping slices, and a
# slice with more than `_HITS_AT_ONCE` hits is matched in overlapping batches.
_SLICE_CHARS = 1 << 15
_HITS_AT_ONCE = 1 << 17
_BATCH_ROWS = 1 << 15
# A common phrase can meet a passage's q-gram threshold, but not the threshold for shorter q-grams.
_SHORT_QGRAM_LENGTH = 4


@dataclass(frozen=True)
class MatchRules:
    """Matching thresholds for benchmark leak detection.

    Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters to
    one space. A passage is any substring of an item with `match_chars` to `passage_chars`
    characters, or the whole item if it is shorter. A match allows `edit_rate` edits per character,
    capped so that at least one q-gram stays intact. Shorter substrings count if they contain
    `match_words` words and match exactly. Matches under `min_chars` are ignored because they would
    occur by chance.
    """

    q: int = 10
    edit_rate: float = 0.08
    passage_chars: int = 120
    min_chars: int = 32
    match_chars: int = 80
    match_words: int = 13

    def __post_init__(self) -> None:
        if not 1 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("expected 1 < q <= min_chars <= passage_chars")
        if self.match_words < 1:
            raise ValueError("expected match_words >= 1")

    def edit_budget(self, length: int) -> int:
        return min(int(length * self.edit_rate), length // self.q - 1)

    def passage_lengths(self, item_length: int) -> range:
        max_length = min(item_length, self.passage_chars)
        return range(
            max(min(max_length, self.match_chars), self.min_chars), max_length + 1
        )

    def surviving_grams(self, item_length: int, width: int) -> int:
        """Return the minimum number of intact `width`-grams in any match for this item length."""
        lengths = self.passage_lengths(item_length)
        intact = [length - self.edit_budget(length) * width for length in lengths]
        return min([self.min_chars, *intact]) - width + 1


def mark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Add the `leaks` found in each document's `text` and a `contaminated` flag to `documents`.

    `benchmark` has `item_id` and `text`. Each matched item produces one leak with its `item_id`,
    the minimum `edits` over its matched passages, and the code point range from `start` to `end`
    that covers them, accurate to within the edit budget. The benchmark is indexed and broadcast in
    blocks of `block_chars` characters plus at most one item, and each task holds only one block.
    Each block takes one scan of the documents, and all hits are joined back in a single join. No
    join is needed if there is only one block.

    Null and empty texts on either side never match. Long texts are not truncated. Rows are
    evaluated independently, so ids may be null or duplicated. Existing `leaks` and `contaminated`
    columns are overwritten, and other columns pass through. An empty benchmark flags no documents.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", F.lit(0).alias("all")
    )
    items = items.filter(F.length("text") >= rules.min_chars).distinct()
    items = with_running_aggregates(
        items, ["all"], ["item_id", "text"], before=total(F.length("text"))
    )
    block_col = F.floor(F.col("before") / block_chars)
    last_block_id = items.agg(F.max(block_col)).first()[0] or 0

    alphabet = _alphabet()
    digest = F.sha2("text", 256)

    def build_leaks_column(block_id: int) -> Column:
        rows = items.filter(block_col == block_id).select("item_id", "text").collect()
        return map_text(
            "text", _PassageIndex(rows, rules, alphabet).leaks, _LEAKS_SCHEMA
        )

    def find_block_hits(block_id: int) -> DataFrame:
        hits = documents.select(
            digest.alias("digest"), build_leaks_column(block_id).alias("found")
        )
        return materialize(
            hits.select("digest", F.explode("found").alias("leak")).distinct()
        )

    marked = documents.withColumn("leaks", build_leaks_column(last_block_id))
    if last_block_id:
        hits = union_by_name(map(find_block_hits, range(last_block_id))).groupBy(
            "digest"
        )
        hits = materialize(hits.agg(F.collect_list("leak").alias("found")))
        marked = (
            marked.join(hits, digest == hits["digest"], "left")
            .withColumn(
                "leaks", F.concat("leaks", F.coalesce(hits["found"], F.array()))
            )
            .drop(hits["digest"], hits["found"])
        )
    return marked.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def _alphabet() -> np.ndarray:
    """Build a lookup table from each code point to its normalized code point."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in characters], np.uint32
    )


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash each q-gram. Collisions can only increase hit counts, so 32 bits are enough."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes into one array."""
    return np.arange(sizes.sum()) + (starts - sizes.cumsum() + sizes).repeat(sizes)


class _PassageIndex:
    """A q-gram index over one block of benchmark items.

    Items are concatenated, and a block offset is a position in the result. A region is a row of
    four values: the item index, the start and end block offsets of a span in that item, and the
    lowest diagonal of a band.
    """

    def __init__(
        self, items: Iterable[tuple], rules: MatchRules, alphabet: np.ndarray
    ) -> None:
        self._rules, self._alphabet = rules, alphabet
        ids_by_text: dict[bytes, set] = {}
        for item_id, text in items:
            codes, _ = self._normalize(text)
            if len(codes) >= rules.min_chars:
                ids_by_text.setdefault(codes.tobytes(), set()).add(item_id)
        self._item_ids = list(ids_by_text.values())
        self._codes = np.frombuffer(b"".join(ids_by_text), np.uint32)
        texts = [np.frombuffer(text, np.uint32) for text in ids_by_text]
        self._borders = np.cumsum([0, *map(len, texts)])
        self._verbatim = np.concatenate(
            [np.empty(0, np.int32), *map(self._least_verbatim, texts)]
        )

        lengths = range(rules.passage_chars + 1)
        max_lengths = np.diff(self._borders).clip(max=rules.passage_chars)
        self._shortest = np.array([rules.passage_lengths(n).start for n in lengths])[
            max_lengths
        ]
        self._needed, self._needed_short = (
            np.array([rules.surviving_grams(n, width) for n in lengths])[max_lengths]
            for width in (rules.q, _SHORT_QGRAM_LENGTH)
        )
        self._fewest_needed = int(self._needed.min(initial=rules.min_chars))
        self._budgets = np.array([rules.edit_budget(n) for n in lengths])
        self._stride = int(self._budgets[max_lengths].max(initial=0)) + 1

        # Each entry packs a q-gram hash into the high 32 bits and its block offset into the low 32.
        block_offsets = _ranges(
            self._borders[:-1], np.diff(self._borders) - rules.q + 1
        )
        hashes = _hash_qgrams(self._codes, rules.q)[block_offsets]
        self._entries = np.sort((hashes.astype(np.int64) << 32) + block_offsets)
        self._sieve_shift = max(8, 27 - len(hashes).bit_length())
        self._sieve = np.zeros(1 << (32 - self._sieve_shift), bool)
        self._sieve[hashes >> self._sieve_shift] = True

    def leaks(self, text: str) -> list[tuple]:
        codes, offsets = self._normalize(text)
        overlap = self._rules.passage_chars + self._stride
        matches_by_id: dict[int | None, list[tuple]] = {}
        for base in range(0, len(codes), _SLICE_CHARS):
            text_slice = slice(base, base + _SLICE_CHARS + overlap)
            for item_index, first, last, edits in self._matches(codes[text_slice]):
                match = offsets[base + first], offsets[base + last] + 1, edits
                for item_id in self._item_ids[item_index]:
                    matches_by_id.setdefault(item_id, []).append(match)
        fields_by_id = {
            item_id: zip(*matches) for item_id, matches in matches_by_id.items()
        }
        return [
            (item_id, min(starts), max(ends), min(edits))
            for item_id, (starts, ends, edits) in fields_by_id.items()
        ]

    def _normalize(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points and their offsets in the original text."""
        codes = self._alphabet.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        keep_mask = codes != _SPACE
        keep_mask[1:] |= codes[:-1] != _SPACE
        offsets = np.flatnonzero(keep_mask)
        if len(offsets) and codes[offsets[-1]] == _SPACE:
            offsets = offsets[:-1]
        return codes.take(offsets), offsets

    def _least_verbatim(self, item: np.ndarray) -> np.ndarray:
        """Return the minimum length of an exact match starting at each offset of an item."""
        rules = self._rules
        min_passage_length = rules.passage_lengths(len(item)).start
        word_starts = np.concatenate(
            ([0], np.flatnonzero(item == _SPACE) + 1, [len(item) + 1])
        )
        starts = word_starts[: -rules.match_words]
        ends = word_starts[rules.match_words :] - 1
        min_lengths = np.full(len(item), min_passage_length, np.int32)
        min_lengths[starts] = np.clip(
            ends - starts, rules.min_chars, min_passage_length
        )
        return min_lengths

    def _matches(self, codes: np.ndarray) -> Iterator[tuple]:
        """Yield each match's item index, first and last position in `codes`, and edit count."""
        hashes = _hash_qgrams(codes, self._rules.q)
        positions = np.flatnonzero(self._sieve.take(hashes >> self._sieve_shift))
        keys = hashes[positions].astype(np.int64) << 32
        for hits in self._hits(keys, positions, 0, len(self._codes)):
            for regions in self._candidate_regions(*hits):
                regions = regions[self._has_enough_short_grams(codes, regions)]
                if len(regions):
                    yield from self._align(codes, regions)

    def _hits(
        self, keys: np.ndarray, positions: np.ndarray, low: int, high: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the block offsets and diagonals of q-gram hits in the offset range `[low, high)`.

        Hits come in bounded batches. For any match, at least one batch contains all of its hits.
        """
        entry_starts = self._entries.searchsorted(keys + low)
        hit_counts = self._entries.searchsorted(keys + high) - entry_starts
        total_hits = hit_counts.sum()
        if total_hits < self._fewest_needed:
            return
        overlap = self._rules.passage_chars + self._stride
        if total_hits <= _HITS_AT_ONCE or max(high - low, len(keys)) <= 3 * overlap:
            block_offsets = (
                self._entries[_ranges(entry_starts, hit_counts)] & 0xFFFFFFFF
            )
            yield block_offsets, positions.repeat(hit_counts) - block_offsets
        elif high - low > len(keys):
            middle = (low + high - overlap) // 2
            keys = keys[hit_counts > 0]
            positions = positions[hit_counts > 0]
            yield from self._hits(keys, positions, low, middle + overlap)
            yield from self._hits(keys, positions, middle, high)
        else:
            middle = (len(keys) - overlap) // 2
            for key_slice in (slice(middle + overlap), slice(middle, None)):
                yield from self._hits(keys[key_slice], positions[key_slice], low, high)

    def _candidate_regions(
        self, block_offsets: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of the regions around windows that meet the hit threshold."""
        # Bands are two strides wide and start at every stride, so each hit falls in two bands.
        hits = (diagonals // self._stride << 32) + block_offsets
        hits = np.sort(np.concatenate((hits, hits - (1 << 32))))
        width = self._rules.passage_chars
        window = width - self._rules.q
        lookahead = hits[self._fewest_needed - 1 :]
        seed_indices = np.flatnonzero(lookahead - hits[: len(lookahead)] <= window)
        if not len(seed_indices):
            return
        seeds = hits[seed_indices]
        items = self._borders.searchsorted(seeds & 0xFFFFFFFF, "right") - 1
        meets_threshold = (
            hits.searchsorted(seeds + window, "right") - seed_indices
            >= self._needed[items]
        )
        seeds = seeds[meets_threshold]
        items = items[meets_threshold]
        if not len(seeds):
            return

        is_boundary = (seeds[1:] - seeds[:-1] > width + window) | (
            items[1:] != items[:-1]
        )
        is_boundary = np.concatenate(([True], is_boundary, [True]))
        first_seeds = seeds[is_boundary[:-1]]
        last_seeds = seeds[is_boundary[1:]]
        items = items[is_boundary[1:]]
        starts = np.maximum((first_seeds & 0xFFFFFFFF) - window, self._borders[items])
        ends = np.minimum((last_seeds & 0xFFFFFFFF) + width, self._borders[items + 1])
        regions = np.array([items, starts, ends, (first_seeds >> 32) * self._stride]).T
        batch_size = _BATCH_ROWS // (ends - starts).max() + 1
        for start in range(0, len(regions), batch_size):
            yield regions[start : start + batch_size]

    def _compare(
        self, codes: np.ndarray, regions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the match mask by diagonal and row, each row's block offset, and rows per region.

        Each region is padded with enough non-matching rows that no alignment can cross them.
        """
        _, starts, ends, diagonals = regions.T
        band_width = 2 * self._stride
        sizes = ends - starts + band_width + _SHORT_QGRAM_LENGTH
        block_offsets = _ranges(starts, sizes)
        item_codes = self._codes.take(block_offsets, mode="clip")
        item_codes[block_offsets >= ends.repeat(sizes)] = _PAST_ITEM
        padding = np.full(band_width, _PAST_TEXT, np.uint32)
        columns = block_offsets + (diagonals + band_width).repeat(sizes)
        text_codes = np.concatenate((padding, codes, padding)).take(
            columns, mode="clip"
        )
        text_codes = sliding_window_view(
            np.concatenate((text_codes, padding[1:])), len(item_codes)
        )
        return np.equal(text_codes, item_codes, order="C"), block_offsets, sizes

    def _has_enough_short_grams(
        self, codes: np.ndarray, regions: np.ndarray
    ) -> np.ndarray:
        match_mask, _, sizes = self._compare(codes, regions)
        for _ in range(_SHORT_QGRAM_LENGTH - 1):
            match_mask = match_mask[:, :-1] & match_mask[:, 1:]
        hit_counts = np.add.reduceat(
            match_mask.any(axis=0), sizes.cumsum() - sizes, dtype=int
        )
        return hit_counts >= self._needed_short[regions[:, 0]]

    def _align(self, codes: np.ndarray, regions: np.ndarray) -> Iterator[tuple]:
        """Yield the matches within the regions, aligning from all starting rows at once.

        `furthest` is the furthest row reachable from each cell with the current number of edits,
        extending over all matching characters after each edit (Landau and Vishkin, Journal of
        Algorithms 10, 1989).
        """
        match_mask, block_offsets, sizes = self._compare(codes, regions)
        items, _, ends, diagonals = regions.repeat(sizes, axis=0).T
        rows = np.arange(len(block_offsets), dtype=np.int32)
        furthest = np.minimum.accumulate(
            np.where(match_mask, rows[-1], rows)[:, ::-1], axis=1
        )[:, ::-1]
        next_mismatch = furthest + np.arange(len(match_mask))[:, None] * len(rows)
        min_lengths = self._verbatim.take(block_offsets, mode="clip")
        max_lengths = ends - block_offsets
        for edits in range(self._stride):
            lengths = np.minimum(furthest.max(axis=0) - rows, max_lengths)
            within_budget = self._budgets.take(lengths, mode="clip") >= edits
            match_rows = np.flatnonzero((lengths >= min_lengths) & within_budget)
            if len(match_rows):
                starts = (
                    block_offsets[match_rows]
                    + diagonals[match_rows]
                    + furthest[:, match_rows].argmax(axis=0)
                )
                group_starts = np.flatnonzero(np.diff(items[match_rows], prepend=-1))
                first_positions = np.minimum.reduceat(starts, group_starts)
                last_positions = np.maximum.reduceat(
                    starts + lengths[match_rows] - 1, group_starts
                )
                spans = np.clip([first_positions, last_positions], 0, len(codes) - 1)
                yield from zip(items[match_rows[group_starts]], *spans, repeat(edits))
            min_lengths, max_lengths[match_rows] = self._shortest[items], 0
            if (max_lengths < min_lengths).all():
                return
            after_edit = furthest.copy()
            np.maximum(after_edit[:, :-1], furthest[:, 1:], out=after_edit[:, :-1])
            np.maximum(after_edit[1:, :-1], furthest[:-1, 1:], out=after_edit[1:, :-1])
            np.maximum(after_edit[:-1], furthest[1:], out=after_edit[:-1])
            furthest = after_edit.take(next_mismatch)
