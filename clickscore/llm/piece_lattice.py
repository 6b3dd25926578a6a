"""Batch Viterbi segmentation that reuses computation across common word prefixes.

Iterating over sorted words is a depth-first traversal of their trie. A prefix's forward score does
not depend on later characters, so each word reuses the scores it shares with the previous word.

For a unigram model, the best path maximizes the sum of piece scores. A BPE model is defined by its
merges instead, but a path is the BPE segmentation if and only if no adjacent pieces would merge
across their boundary. The search allows only those transitions, so only that path remains.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

# SentencePiece scores unknown characters this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_CACHED_PAIRS = 1 << 18


class PieceLattice:
    """Segments words into the pieces in ``scores``, falling back to single characters."""

    def __init__(self, scores: dict[str, float], is_bpe: bool):
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._endings = lru_cache(_CACHED_PAIRS)(self._pieces_ending)
        self._history = lru_cache(_CACHED_PAIRS)(self._merge_history)
        self._may_follow = (
            lru_cache(_CACHED_PAIRS)(self._stay_apart) if is_bpe else None
        )

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield each word's pieces. Any order works, but sorted input maximizes prefix reuse."""
        prefixes = self._beginnings
        get_suffix_pieces = self._endings
        can_follow = self._may_follow
        # One entry per node on the current trie path: (forward score, last piece of the best
        # segmentation, earliest start offset of a piece that could extend past this node).
        path = [(0.0, "", 0)]
        prev_word = ""
        for word in words:
            del path[_common_prefix_length(prev_word, word) + 1 :]
            start = path[-1][2]
            for end in range(len(path), len(word) + 1):
                while start < end - 1 and word[start:end] not in prefixes:
                    start += 1
                best_score, best_piece = -math.inf, ""
                for piece, length, score in get_suffix_pieces(word[start:end]):
                    prev_score, prev_piece, _ = path[-length]
                    if prev_score + score > best_score and (
                        not can_follow or can_follow(prev_piece, piece)
                    ):
                        best_score, best_piece = prev_score + score, piece
                path.append((best_score, best_piece, start))
            pieces, end = [], len(word)
            while end:
                pieces.append(piece := path[end][1])
                end -= len(piece)
            yield pieces[::-1]
            prev_word = word

    def _pieces_ending(self, text: str) -> list[tuple[str, int, float]]:
        suffixes = (text[start:] for start in range(len(text)))
        return [
            (suffix, len(suffix), self._scores.get(suffix, self._unknown_score))
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Run BPE on a piece and return (first symbol, last symbol, next merge score) per step."""
        symbols, history = list(piece), []
        while True:
            merge_scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(merge_scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that BPE splits ``left + right`` into these pieces. Ties go to the leftmost merge."""
        right_states = self._history(right)
        if right_states[-1][0] != right:
            return False
        if not left:
            return True
        left_states = self._history(left)
        left_step = right_step = 0
        while True:
            _, left_symbol, left_score = left_states[left_step]
            right_symbol, _, right_score = right_states[right_step]
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1


def _common_prefix_length(left: str, right: str) -> int:
    length = 0
    for a, b in zip(left, right):
        if a != b:
            break
        length += 1
    return length
