"""Subword segmentation using a Viterbi search that reuses states across common prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The forward state after a prefix does not depend
on the suffix, so the search keeps one state per character of the current word and computes only those past the prefix
it shares with the previous word.

A unigram vocabulary scores pieces, and the best path has the highest total score. A BPE vocabulary ranks merges
instead, and its segmentation is the unique path in which every adjacent pair, encoded in isolation, yields the same two
pieces. Running the same search with transition scores of zero or negative infinity therefore reproduces BPE exactly.
"""

from collections.abc import Callable, Container, Iterable, Iterator
from itertools import pairwise

# An out-of-vocabulary character scores this much below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 1 << 19

# The best path to a character: (last piece, backpointer to the state where that piece starts, path score).
State = tuple[str, "State | None", float]


class PieceLattice:
    """Viterbi segmenter for one vocabulary. Any single character is a valid piece, so every word has a path.

    Words in `whole` are never split.
    """

    def __init__(
        self, scores: dict[str, float], merges: bool, whole: Container[str] = ()
    ):
        self.scores, self._whole = scores, whole
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        } | {""}
        self._steps = _MemoCache(self._step)
        self._neighbours = _MemoCache(self._stay_apart)
        self._choose = self._admissible if merges else self._highest

    def split(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Input order does not affect the segmentation, but sorted input is fastest."""
        transitions = self._steps
        select_state = self._choose
        states: list[State] = [("", None, 0.0)]
        suffixes, prev_word = [""], ""
        for word in words:
            if word in self._whole:
                yield [word]
                continue
            prefix_len = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_len += 1
            del states[prefix_len + 1 :], suffixes[prefix_len + 1 :]
            suffix, prev_word = suffixes[-1], word
            for char in word[prefix_len:]:
                suffix, candidates = transitions[suffix + char]
                suffixes.append(suffix)
                states.append(select_state(states, candidates))

            pieces = []
            piece, prev_state, _ = states[-1]
            while prev_state:
                pieces.append(piece)
                piece, prev_state, _ = prev_state
            pieces.reverse()
            yield pieces

    def _step(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix that is a prefix of some piece, and the pieces `text` ends with, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        longest_suffix = next(suffix for suffix in suffixes if suffix in self._prefixes)
        return longest_suffix, [
            suffix for suffix in suffixes if suffix in self.scores or len(suffix) == 1
        ]

    def _highest(self, states: list[State], candidates: list[str]) -> State:
        best_state = None
        for piece in candidates:
            prev_state = states[-len(piece)]
            score = prev_state[2] + self.scores.get(piece, self._unknown)
            if best_state is None or score > best_state[2]:
                best_state = piece, prev_state, score
        return best_state

    def _admissible(self, states: list[State], candidates: list[str]) -> State:
        """Select the valid BPE transition. Exactly one candidate is valid, so the last one needs no check."""
        for piece in candidates:
            prev_state = states[-len(piece)]
            if len(piece) == 1 or self._neighbours[prev_state[0], piece]:
                break
        return piece, prev_state, 0.0

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE-encoding the concatenated pair (best, then leftmost merge first) yields the same pair."""
        left, right = pair
        symbols = list(left + right)
        boundary = len(left)
        neg_inf = float("-inf")
        merge_scores = [
            self.scores.get(first + second, neg_inf)
            for first, second in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > neg_inf:
            idx = merge_scores.index(best_score)
            if idx == boundary - 1:
                return False
            boundary -= idx < boundary
            symbols[idx] += symbols.pop(idx + 1)
            del merge_scores[idx]
            if idx:
                merge_scores[idx - 1] = self.scores.get(
                    symbols[idx - 1] + symbols[idx], neg_inf
                )
            if idx < len(merge_scores):
                merge_scores[idx] = self.scores.get(
                    symbols[idx] + symbols[idx + 1], neg_inf
                )
        return symbols[-1] == right


class _MemoCache(dict):
    """Bounded memoization cache with plain dict lookup speed. It is cleared when full."""

    def __init__(self, func: Callable):
        super().__init__()
        self._function = func

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value
