"""Count tokens under a unigram vocabulary without materialising them.

An Aho-Corasick automaton yields vocabulary matches in order of end offset. The Viterbi recurrence
stores only the best score and its token count at each position, so no backtracking is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from quitanda.llm.arrays import segment_sums
from quitanda.llm.frames import text_or_empty
from quitanda.llm.tasks import SharedVocabulary, sliced_udf
from quitanda.llm.words import WordCache

# SentencePiece's space marker, and the unknown-character penalty relative to the lowest score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0


def count_tokens(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best segmentation of each row's full text.

    ``model_path`` points to a SentencePiece model that supplies the normalisation, pieces and
    scores. Counts match the ``tokenizers`` library's unigram model with the same inputs. A BPE
    model is also treated as unigram, so counts may differ from those produced by its merges.

    Null or empty texts have zero tokens. Rows are processed independently, so null ids, duplicate
    rows and empty tables need no special handling. An existing ``n_tokens`` column is replaced.
    """
    counter = SharedVocabulary(
        docs.sparkSession, model_path, UnigramCounter.from_sentencepiece
    )
    count_udf = sliced_udf(
        docs.sparkSession, lambda texts: counter.get().count(texts), "long"
    )
    return docs.withColumn("n_tokens", count_udf(text_or_empty(text_column)))


class UnigramCounter:
    """Counts the pieces in the highest-scoring unigram segmentation.

    Scores are summed in double precision. Ties at a position go to the path with the longest final
    piece. Out-of-vocabulary characters count as one token per UTF-8 byte with ``byte_fallback``;
    otherwise each consecutive run counts as a single unknown token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalise: Callable[[str], str] = str,
    ) -> None:
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece.replace(_SPACE, " "), (len(piece), score))
        self._pieces.make_automaton()
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._normalise = normalise
        # If no piece crosses a word boundary, words can be segmented and counted independently.
        spans_words = any(" " in piece.lstrip(" ") for piece in self._pieces.keys())
        self._counts_by_word = " " in self._pieces and not spans_words
        self._cache = WordCache(
            lambda words: ([self._best_count(word)] for word in words)
        )

    @classmethod
    def from_sentencepiece(cls, model_proto: bytes) -> UnigramCounter:
        """Build a counter from the non-reserved pieces of a SentencePiece model."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            i for i in ids if not any(is_reserved(i) for is_reserved in reserved_checks)
        ]
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in normal_ids}
        return cls(scores, any(map(processor.is_byte, ids)), processor.normalize)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        normalised = [
            self._normalise(text).replace(_SPACE, " ") for text in texts.to_pylist()
        ]
        if not self._counts_by_word:
            return pa.array(map(self._best_count, normalised), pa.int64())
        return pa.array(
            segment_sums(*self._cache.apply(pa.array(normalised, pa.large_string())))
        )

    def _best_count(self, text: str) -> int:
        scores, counts, prev_unknown = [0.0], [0], False
        # For each end offset, the automaton yields the longest match first.
        matches = self._pieces.iter(text)
        sentinel = (len(text), (0, 0.0))
        end, (length, piece_score) = next(matches, sentinel)
        for position, character in enumerate(text):
            best_score, count, min_length = -math.inf, 0, 0
            while end == position:
                if scores[-length] + piece_score > best_score:
                    best_score = scores[-length] + piece_score
                    count = counts[-length] + 1
                min_length = length
                end, (length, piece_score) = next(matches, sentinel)
            is_unknown = (
                min_length != 1 and scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                increment = (
                    len(character.encode()) if self._byte_fallback else not prev_unknown
                )
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + increment
            prev_unknown = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]
