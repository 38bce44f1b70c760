"""Order MinHash text sketches and exact verification of near-duplicate candidates.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
2019. ``text_dedup`` runs these steps over a corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quitanda.llm.alignment import is_within_edit_distance
from quitanda.llm.arrays import (
    get_lengths,
    list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from quitanda.llm.tasks import slice_by_size
from quitanda.llm.words import EncodedWords

SKETCH_SCHEMA = "struct<digest: string, kmers: long, buckets: array<long>>"

# SplitMix64 generator constants.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_TAKEN = np.iinfo(np.uint64).max


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


@dataclass(frozen=True)
class _Kmers:
    """The k-mer hashes of a batch of texts, in text order, with their prior occurrence counts."""

    plain: np.ndarray
    occurrences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, k: int) -> _Kmers:
        words = EncodedWords.between_spaces(pc.utf8_lower(texts))
        vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        word_counts = np.diff(words.offsets)
        padding = np.maximum(k - word_counts, 0)
        word_hashes = np.insert(word_hashes, np.repeat(words.offsets[1:], padding), 0)

        window_hashes = np.zeros(len(word_hashes) - k + 1, np.uint64)
        for offset in range(k):
            window_hashes = (
                window_hashes * _STEP
                + word_hashes[offset : offset + len(window_hashes)]
            )
        kmer_counts = word_counts + padding - k + 1
        kmer_hashes = window_hashes[
            concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], kmer_counts)
        ]
        return cls(
            kmer_hashes,
            _count_prior_occurrences(kmer_hashes, kmer_counts),
            lengths_to_offsets(kmer_counts),
        )

    def texts(self, start: int, stop: int) -> _Kmers:
        span = slice(self.offsets[start], self.offsets[stop])
        offsets = self.offsets[start : stop + 1] - span.start
        return _Kmers(self.plain[span], self.occurrences[span], offsets)

    def distinct(self) -> _Kmers:
        is_first = self.occurrences == 0
        offsets = lengths_to_offsets(is_first)[self.offsets]
        return _Kmers(self.plain[is_first], self.occurrences[is_first], offsets)

    def span(self, text_index: int) -> slice:
        return slice(self.offsets[text_index], self.offsets[text_index + 1])


def _count_prior_occurrences(kmers: np.ndarray, kmer_counts: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each k-mer within the same text."""
    order = np.argsort(kmers, kind="stable")
    text_indices = np.repeat(np.arange(len(kmer_counts)), kmer_counts)[order]
    is_repeat = np.append(
        False, (np.diff(kmers[order]) == 0) & (np.diff(text_indices) == 0)
    )
    positions = np.arange(len(kmers))
    prior_counts = np.empty(len(kmers), np.uint64)
    prior_counts[order] = positions - np.maximum.accumulate(
        np.where(is_repeat, 0, positions)
    )
    return prior_counts


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detector with a configurable similarity threshold and LSH parameters.

    A text is represented as a sequence of k-mers: shingles of ``words`` lowercased words, or all
    its words if it has fewer. Two texts are near duplicates if both their edit similarity
    (1 - edits / longer sequence length) and the Jaccard similarity of their distinct k-mers reach
    ``similarity``. Requiring both rules out matches from reordered passages or repetitive filler.

    Each of the ``hashes`` hash functions selects a text's ``sampled`` smallest k-mers, treating
    each occurrence as distinct, and lists them in text order. Texts with an identical list are
    candidates. With the defaults, the false negative rate at the threshold is below one in a
    million for typical pairs, and about one in 500 for pairs with many repeats or moved passages.
    """

    words: int = 5
    similarity: float = 0.8
    sampled: int = 3
    hashes: int = 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.words, self.sampled, self.hashes) < 1
        ):
            raise ValueError(
                f"Expected a similarity in (0, 1] and positive counts: {self}"
            )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text: k-mer digest, k-mer count and LSH buckets."""
        kmers = _Kmers.of(texts, self.words)
        starts = kmers.offsets[:-1]
        kmer_counts = np.diff(kmers.offsets)
        occurrence_hashes = _mix_hash(kmers.plain + _mix_hash(kmers.occurrences))
        multipliers = (
            _mix_hash(np.arange(1, self.hashes + 1, dtype=np.uint64) * _STEP) | 1
        )
        buckets = np.tile(multipliers, (len(texts), 1))
        for bucket, multiplier in zip(buckets.T, multipliers):
            ranks = occurrence_hashes * multiplier
            sampled_positions = []
            for _ in range(self.sampled):
                min_positions = np.flatnonzero(
                    ranks == np.minimum.reduceat(ranks, starts).repeat(kmer_counts)
                )
                sampled_positions.append(
                    min_positions[np.searchsorted(min_positions, starts)]
                )
                ranks[sampled_positions[-1]] = _TAKEN
            for positions in np.sort(sampled_positions, axis=0):
                bucket[:] = _mix_hash(bucket + kmers.plain[positions])
        digests = [
            xxhash.xxh3_128_hexdigest(kmers.plain[kmers.span(i)])
            for i in range(len(texts))
        ]
        columns = [
            pa.array(digests),
            pa.array(kmer_counts),
            matrix_to_list_array(buckets.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, ["digest", "kmers", "buckets"])

    def distinct_kmers(self, texts: pa.Array) -> pa.Array:
        """Return the hashes of each text's distinct k-mers."""
        kmers = _Kmers.of(texts, self.words).distinct()
        return list_array(kmers.plain.view(np.int64), kmers.offsets)

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges (``a``, ``b``) connecting all near duplicates within each ``members`` list.

        Each member is a struct of a ``text`` and its graph ``node`` id.
        """
        for batch in batches:
            members = batch["members"].flatten()
            group_offsets = lengths_to_offsets(get_lengths(batch["members"]))
            nodes = members.field("node").to_numpy()
            texts = members.field("text")
            for chunk in slice_by_size(segment_sums(get_lengths(texts), group_offsets)):
                base_offset = group_offsets[chunk.start]
                kmers = _Kmers.of(
                    texts[base_offset : group_offsets[chunk.stop]], self.words
                )
                edges = []
                for start, stop in pairwise(
                    group_offsets[chunk.start : chunk.stop + 1]
                ):
                    group_kmers = kmers.texts(start - base_offset, stop - base_offset)
                    edges += self._spanning_links(nodes[start:stop], group_kmers)
                endpoints = np.array(edges, np.int64).reshape(-1, 2)
                yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    def _spanning_links(
        self, nodes: np.ndarray, kmers: _Kmers
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges, aligning only unconnected pairs that pass the Jaccard filter."""
        kmer_sets = kmers.distinct()
        lengths = np.diff(kmers.offsets)
        set_sizes = np.diff(kmer_sets.offsets)
        _, terms, doc_freqs = np.unique(
            kmer_sets.plain, return_inverse=True, return_counts=True
        )
        postings = np.repeat(np.arange(len(nodes)), set_sizes)[np.argsort(terms)]
        starts = lengths_to_offsets(doc_freqs)
        kmer_doc_freqs = doc_freqs[terms]
        is_candidate = segment_sums(
            kmer_doc_freqs == 1, kmer_sets.offsets
        ) <= self._allowed(set_sizes)
        probe_order = np.argsort(
            -segment_sums(kmer_doc_freqs, kmer_sets.offsets) / set_sizes
        )
        probes = probe_order[is_candidate[probe_order]]
        components = nodes.copy()

        for probe in probes:
            # Any missing edge has an endpoint outside the first component and is found from there.
            if probe != probes[0] and components[probe] == components[probes[0]]:
                continue
            is_candidate[probe] = False
            probe_terms = terms[kmer_sets.span(probe)]
            probe_kmers = kmers.plain[kmers.span(probe)]
            overlaps = np.bincount(
                postings[concat_ranges(starts[probe_terms], doc_freqs[probe_terms])],
                minlength=len(nodes),
            )
            union_sizes = set_sizes + set_sizes[probe] - overlaps
            max_edits = self._allowed(np.maximum(lengths, lengths[probe]))
            for candidate in np.flatnonzero(
                is_candidate & (union_sizes - overlaps <= self._allowed(union_sizes))
            ):
                if components[candidate] != components[
                    probe
                ] and is_within_edit_distance(
                    probe_kmers,
                    kmers.plain[kmers.span(candidate)],
                    int(max_edits[candidate]),
                ):
                    components[components == components[candidate]] = components[probe]
                    yield nodes[probe], nodes[candidate]

    def _allowed(self, kmer_counts: np.ndarray) -> np.ndarray:
        """Return the maximum number of differing k-mers the threshold allows for each count."""
        return np.floor((1 - self.similarity) * kmer_counts + 1e-6).astype(np.int64)
