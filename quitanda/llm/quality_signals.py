"""Language-independent text quality signals, computed over the full text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from quitanda.llm.arrays import (
    get_binary_buffers,
    get_lengths,
    matrix_to_list_array,
    lengths_to_offsets,
)
from quitanda.llm.words import EncodedWords

# Each pattern defines one signal: the fraction of a text's words that match it.
_WORD_PATTERNS = {
    "plain_words": r"^\pL+$",
    "shouted_words": r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$",
    "capitalised_words": r"^\p{Lu}",
    "words_without_letters": r"^\PL*$",
    "words_with_digits": r"\pN",
    "words_with_symbols": r"""[^\pL\pM\pN.,;:!?'"()\-’“”]""",
    "words_with_piled_marks": r"[\pP\pS]{2}",
    "sentence_ends": r"[\pL\pN][.!?。]$",
    "clause_ends": r"[\pL\pN][,;:]$",
    "short_words": r"^\pL{1,3}[.,]?$",
    "overlong_words": r"^.{20}",
}
_NGRAM_SIZES = (1, 2, 5)

SIGNALS = (
    *_WORD_PATTERNS,
    *(f"repeated_runs_of_{n}" for n in _NGRAM_SIZES),
    "stutters",
    "top_word_share",
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "repeated_lines",
    "finished_lines",
    "compressed_share",
)

_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per text. All values are finite, even for empty text."""
    words = EncodedWords.between_spaces(texts)
    starts = words.offsets[:-1]
    word_counts = np.diff(words.offsets)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)

    def average_over_words(vocabulary_values: pa.Array) -> np.ndarray:
        values = vocabulary_values.to_numpy(zero_copy_only=False)[words.codes]
        return np.add.reduceat(values, starts, dtype=np.int64) / word_counts

    signals = {
        name: average_over_words(pc.match_substring_regex(words.distinct, pattern))
        for name, pattern in _WORD_PATTERNS.items()
    }
    for n in _NGRAM_SIZES:
        signals[f"repeated_runs_of_{n}"] = (
            _count_repeated_ngrams(words.codes, text_indices, n) / word_counts
        )
    text_word_keys = text_indices << 32 | words.codes
    signals["stutters"] = (
        np.bincount(text_indices, np.diff(text_word_keys, prepend=-1) == 0)
        / word_counts
    )
    unique_keys, term_freqs = np.unique(text_word_keys, return_counts=True)
    key_offsets = np.searchsorted(unique_keys, np.arange(len(texts)) << 32)
    signals["top_word_share"] = (
        np.maximum.reduceat(term_freqs, key_offsets) - 1
    ) / word_counts
    signals["log_words"] = np.log(word_counts)
    signals["log_word_length"] = np.log1p(
        average_over_words(pc.utf8_length(words.distinct))
    )
    signals["compressed_share"] = _compression_ratio(texts)
    signals |= _compute_line_signals(texts, word_counts)
    return np.column_stack([signals[name] for name in SIGNALS])


def signal_lists(texts: pa.Array) -> pa.Array:
    """Return the output of ``compute_text_signals`` as an Arrow array with one list per text."""
    return matrix_to_list_array(compute_text_signals(texts))


def _count_repeated_ngrams(
    codes: np.ndarray, text_indices: np.ndarray, n: int
) -> np.ndarray:
    """Count the n-grams in each text that already occurred earlier in that text."""
    num_texts = text_indices[-1] + 1
    num_ngrams = max(len(codes) - n + 1, 0)
    ngram_hashes = text_indices[:num_ngrams].astype(np.uint64)
    for offset in range(n):
        ngram_hashes = ngram_hashes * _NGRAM_HASH_MULTIPLIER + codes[
            offset : offset + num_ngrams
        ].astype(np.uint64)
    is_within_text = text_indices[:num_ngrams] == text_indices[n - 1 :]
    ngram_hashes = ngram_hashes[is_within_text]
    text_indices = text_indices[:num_ngrams][is_within_text]
    order = np.argsort(ngram_hashes)
    return np.bincount(
        text_indices[order[1:]][np.diff(ngram_hashes[order]) == 0], minlength=num_texts
    )


def _compute_line_signals(
    texts: pa.Array, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(lines_by_text.flatten())
    line_counts = get_lengths(lines_by_text)
    # Drop blank lines, but always keep the first line of each text.
    keep_mask = get_lengths(lines) > 0
    keep_mask[lengths_to_offsets(line_counts)[:-1]] = True
    lines = lines.filter(keep_mask)
    text_indices = np.repeat(np.arange(len(texts)), line_counts)[keep_mask]
    line_counts = np.bincount(text_indices)
    has_terminal_punctuation = pc.match_substring_regex(
        lines, r"""[.!?。]["')”]?$"""
    ).to_numpy(False)
    codes = lines.dictionary_encode().indices.to_numpy()
    return {
        "log_words_per_line": np.log(word_counts / line_counts),
        "repeated_lines": _count_repeated_ngrams(codes, text_indices, 1) / line_counts,
        "finished_lines": np.bincount(text_indices, has_terminal_punctuation)
        / line_counts,
    }


def _compression_ratio(texts: pa.Array) -> np.ndarray:
    data, offsets = get_binary_buffers(texts)
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = [len(compress(text)) for text in np.split(data, offsets[1:-1])]
    return np.minimum(compressed_sizes / (np.diff(offsets) + 1), 1)
