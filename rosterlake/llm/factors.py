"""Relative Lempel-Ziv parsing of a word sequence against one indexed block of words."""

from collections.abc import Hashable, Iterator, Sequence

Span = tuple[int, int]


class BlockIndex:
    """A linear-size suffix automaton. Every substring of the block is a path from state 0."""

    def __init__(self, words: Sequence[Hashable]):
        transitions: list[dict[Hashable, int]] = [{}]
        max_length, suffix_link, last = [0], [-1], 0
        for word in words:
            state, last = last, len(transitions)
            transitions.append({})
            max_length.append(max_length[state] + 1)
            suffix_link.append(0)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_link[state]
            if state < 0:
                continue
            next_state = suffix_link[last] = transitions[state][word]
            if max_length[next_state] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[next_state].copy())
                max_length.append(max_length[state] + 1)
                suffix_link.append(suffix_link[next_state])
                suffix_link[next_state] = suffix_link[last] = clone
                while state >= 0 and transitions[state][word] == next_state:
                    transitions[state][word] = clone
                    state = suffix_link[state]
        self._moves = transitions

    def match_end(self, words: Sequence[Hashable], start: int, stop: int) -> int:
        """Return the end index of the longest prefix of ``words[start:stop]`` in the block."""
        state = 0
        for position in range(start, stop):
            state = self._moves[state].get(words[position])
            if state is None:
                return position
        return stop


def factorize_greedily(words: Sequence[Hashable], index: BlockIndex) -> Iterator[Span]:
    """Yield the longest matches against the block from left to right, skipping unmatched words."""
    start = 0
    while start < len(words):
        end = index.match_end(words, start, len(words))
        if end > start:
            yield start, end
        start = max(end, start + 1)


def find_duplicate_spans(
    words: Sequence[Hashable], index: BlockIndex, min_words: int
) -> Iterator[Span]:
    """Yield spans that together cover every window of ``min_words`` that occurs in the block.

    A greedy parse can split such a window, but only across two adjacent factors; otherwise the
    second factor would be longer. Only windows crossing that boundary need an extra lookup.
    """
    previous_start = previous_end = -1
    for start, end in factorize_greedily(words, index):
        if end - start >= min_words:
            yield start, end
        if start == previous_end:
            earliest_start = max(previous_start, start - min_words) + 1
            for window_start in range(earliest_start, min(start, end - min_words + 1)):
                if (
                    index.match_end(words, window_start, window_start + min_words)
                    == window_start + min_words
                ):
                    yield window_start, window_start + min_words
        previous_start, previous_end = start, end
