"""Task-local byte-level BPE: encoding, decoding, and exact concatenation of encodings."""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from quitanda.llm.arrays import (
    binary_array,
    get_binary_buffers,
    get_lengths,
    list_array,
    lengths_to_offsets,
)
from quitanda.llm.words import WordCache

# The pre-tokenization pattern that byte-level tokenizers apply before merging bytes.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Whether the pattern splits at a position depends on at most four characters on either side.
_SPLIT_CONTEXT_BYTES = 16
# It always splits before this whitespace after a visible character, and this punctuation after a letter.
WORD_DELIMITERS = {"spaces": b" \n", "marks": b".,;:!?"}
# Vocabulary files store these bytes as is, and map the others to code points from 256 up.
_PRINTABLE_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}

_FIRST_WINDOW_TOKENS = 64
# Up to this length, a linear scan for the best merge is faster than maintaining a heap.
_SHORT_PIECE_BYTES = 64
# Used as the padding token at both ends of a piece, and as the rank of a pair with no merge rule.
_SENTINEL = 2**30 - 1


def is_plain_byte_bpe(tokenizer: dict) -> bool:
    """Return whether a ``tokenizer.json`` uses only standard pre-tokenization and byte merges."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer.get("normalizer")
        and not any(map(model.get, unsupported_options))
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and not any(
            re.search(r"[\s.,;:!?]", token["content"]) for token in added_tokens
        )
    )


class ByteBpe:
    """A byte-level BPE tokenizer built from the vocabulary and merges of a ``tokenizer.json``."""

    def __init__(self, content: bytes) -> None:
        tokenizer = json.loads(content)
        if not is_plain_byte_bpe(tokenizer):
            raise ValueError(
                "Expected a byte-level BPE tokenizer that does not rewrite its input"
            )
        vocab = tokenizer["model"]["vocab"]
        merges = tokenizer["model"]["merges"]
        code_points = count(256)
        alphabet = [
            chr(byte if byte in _PRINTABLE_BYTES else next(code_points))
            for byte in range(256)
        ]
        self._byte_ids = [vocab[char] for char in alphabet]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._ranks = {
            vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)
        }
        self._merged = array("i", (vocab[a + b] for a, b in pairs))

        self._specials = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        # Regex engines disagree on which recently added Unicode characters are letters.
        self._splitter = Split(Regex(_PRETOKENIZE_PATTERN), "isolated")
        max_special_bytes = max(
            (len(token.encode()) for token in self._specials), default=0
        )
        self._margin = _SPLIT_CONTEXT_BYTES + max_special_bytes

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: token.translate(char_to_byte).encode("latin-1")
            for token, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self._specials.items()}
        self._tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        self._lengths = get_lengths(self._tokens)
        self._cache = WordCache(
            lambda words: map(self._encode, words), **WORD_DELIMITERS
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Special tokens in the text map to their own ids."""
        return list_array(*self._cache.apply(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, skipping unknown ids and replacing invalid UTF-8."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._tokens) - 1
        data, offsets = get_binary_buffers(
            self._tokens.take(np.where(ids < 0, unk_id, ids.clip(0, unk_id)))
        )
        texts = binary_array(
            data, offsets[lengths_to_offsets(get_lengths(id_lists))]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Recursively merge the encodings of consecutive chunks into that of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        mid = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:mid]), self.concatenate(chunks[mid:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a window around the boundary, doubling it until it aligns with both sides.

        A token sequence is a text's encoding if and only if each adjacent pair either straddles a
        pre-tokenizer split or is the encoding of its own bytes. Two encodings can therefore be spliced
        at a shared token far enough from their chunk boundaries that both pre-tokenize correctly there.
        """
        radius = _FIRST_WINDOW_TOKENS
        while True:
            start = self._character_edge(left, max(len(left) - radius, 0), -1)
            stop = self._character_edge(right, min(radius, len(right)), 1)
            old_ids = np.concatenate([left[start:], right[:stop]])
            window = (
                get_binary_buffers(self._tokens.take(old_ids))[0].tobytes().decode()
            )
            new_ids = np.array(self._encode(window), np.int32)

            old_offsets = lengths_to_offsets(self._lengths[old_ids])
            new_offsets = lengths_to_offsets(self._lengths[new_ids])
            old_to_new = np.searchsorted(new_offsets, old_offsets[:-1]).clip(
                max=len(new_ids) - 1
            )
            is_aligned = (new_offsets[old_to_new] == old_offsets[:-1]) & (
                new_ids[old_to_new] == old_ids
            )
            boundary = len(left) - start
            for offset in old_offsets[[0, boundary, -1]]:
                is_aligned &= (old_offsets[1:] <= offset - self._margin) | (
                    old_offsets[:-1] >= offset + self._margin
                )
            anchors = np.flatnonzero(is_aligned)

            # No aligned token is needed on a side where the window reaches the end of the text.
            at_start, at_end = start == 0, stop == len(right)
            if (at_start or is_aligned[:boundary].any()) and (
                at_end or is_aligned[boundary:].any()
            ):
                first, new_first = (
                    (0, 0) if at_start else (anchors[0], old_to_new[anchors[0]])
                )
                last, new_last = (
                    (len(old_ids), len(new_ids))
                    if at_end
                    else (anchors[-1], old_to_new[anchors[-1]])
                )
                parts = [
                    left[: start + first],
                    new_ids[new_first:new_last],
                    right[last - boundary :],
                ]
                return np.concatenate(parts)
            radius *= 2

    def _character_edge(self, ids: np.ndarray, index: int, step: int) -> int:
        """Return the nearest token index in direction ``step`` on a UTF-8 character boundary."""
        while (
            0 < index < len(ids) and self._tokens[ids[index]].as_py()[0] & 0xC0 == 0x80
        ):
            index += step
        return index

    def _encode(self, text: str) -> list[int]:
        if _LATIN_WORD.fullmatch(text) and not self._special.search(text):
            return self._merge(text)
        ids = []
        for part in self._special.split(text):
            if part in self._specials:
                ids.append(self._specials[part])
            else:
                for piece, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._merge(piece)
        return ids

    def _merge(self, piece: str) -> list[int]:
        """Apply BPE merges to a piece's bytes in rank order, leftmost first on ties."""
        ids = [_SENTINEL, *map(self._byte_ids.__getitem__, piece.encode()), _SENTINEL]
        if len(ids) > _SHORT_PIECE_BYTES:
            return self._merge_long(ids)
        get_rank = self._ranks.get
        merged_ids = self._merged
        ranks = [get_rank(a << 32 | b, _SENTINEL) for a, b in pairwise(ids)]
        while (rank := min(ranks)) != _SENTINEL:
            i = ranks.index(rank)
            del ids[i], ranks[i]
            ids[i] = token = merged_ids[rank]
            ranks[i - 1] = get_rank(ids[i - 1] << 32 | token, _SENTINEL)
            ranks[i] = get_rank(token << 32 | ids[i + 1], _SENTINEL)
        return ids[1:-1]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Apply BPE merges in near-linear time, using a heap of pairs and a doubly linked list."""
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids) + 1))

        def make_entry(i: int) -> tuple[int, int]:
            return self._ranks.get(ids[i] << 32 | ids[next_idx[i]], _SENTINEL), i

        heap = sorted(map(make_entry, range(len(ids) - 1)))
        while heap[0][0] != _SENTINEL:
            rank, i = entry = heapq.heappop(heap)
            if make_entry(i) == entry:
                ids[i], ids[next_idx[i]] = self._merged[rank], _SENTINEL
                next_idx[i] = next_idx[next_idx[i]]
                prev_idx[next_idx[i]] = i
                heapq.heappush(heap, make_entry(prev_idx[i]))
                heapq.heappush(heap, make_entry(i))
        return [token for token in ids if token != _SENTINEL]
