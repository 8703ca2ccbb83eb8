"""Front coding and k-way merging of sorted string runs (Bingmann, Eberle and Sanders, "Engineering Parallel String
Sorting", 2017).

A run is a sequence of ``(lcp, suffix, payload)`` entries, where ``lcp`` is the length of the longest common prefix
(LCP) with the previous string. Each string is the first ``lcp`` bytes of the previous string followed by ``suffix``.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

Entry = tuple[int, bytes, Any]

_EXHAUSTED = -1


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, skipping the first ``known`` bytes, which are assumed to be equal."""
    end = min(len(first), len(second))
    diff_bits = int.from_bytes(first[known:end], "big") ^ int.from_bytes(
        second[known:end], "big"
    )
    return end - (diff_bits.bit_length() + 7) // 8


def front_encode(items: Iterable[tuple[bytes, Any]]) -> Iterator[Entry]:
    """Encode ``(string, payload)`` pairs, sorted in ascending order, as a front-coded run."""
    previous = b""
    for string, payload in items:
        lcp = common_prefix(previous, string)
        yield lcp, string[lcp:], payload
        previous = string


def front_decode(run: Iterable[Entry]) -> Iterator[bytes]:
    string = b""
    for lcp, suffix, _ in run:
        string = string[:lcp] + suffix
        yield string


class LoserTree:
    """LCP-aware loser tree that merges sorted runs into a single front-coded run.

    Each node stores the loser of its comparison and the loser's LCP with the winner. As a result, the LCP with the
    last output is known for the winning run's next string and for every loser on its path to the root. The string
    with the longer LCP sorts first, so bytes are compared only on a tie, starting after the common prefix.
    """

    def __init__(self, runs: Sequence[Iterable[Entry]]):
        self._runs = [iter(run) for run in runs] or [iter(())]
        n_runs = len(self._runs)
        self._strings = [b""] * n_runs
        self._shared = [0] * n_runs
        self._payloads = [None] * n_runs
        for run in range(n_runs):
            self._advance(run)
        self._losers = [0] * n_runs
        winners = [0] * n_runs + list(range(n_runs))
        for node in range(n_runs - 1, 0, -1):
            winners[node], self._losers[node] = self._match(
                winners[2 * node], winners[2 * node + 1]
            )
        self._winner = winners[1]

    def __iter__(self) -> Iterator[Entry]:
        winner, losers = self._winner, self._losers
        while (lcp := self._shared[winner]) != _EXHAUSTED:
            yield lcp, self._strings[winner][lcp:], self._payloads[winner]
            self._advance(winner)
            node = (winner + len(losers)) // 2
            while node:
                winner, losers[node] = self._match(winner, losers[node])
                node //= 2

    def _advance(self, run: int) -> None:
        lcp, suffix, self._payloads[run] = next(
            self._runs[run], (_EXHAUSTED, b"", None)
        )
        self._strings[run] = self._strings[run][:lcp] + suffix
        self._shared[run] = lcp

    def _match(self, one: int, other: int) -> tuple[int, int]:
        """Compare the current strings of two runs and return the run indices as ``(winner, loser)``."""
        known_lcp = self._shared[one]
        if known_lcp < self._shared[other]:
            return other, one
        if known_lcp > self._shared[other] or known_lcp == _EXHAUSTED:
            return one, other
        lcp = common_prefix(self._strings[one], self._strings[other], known_lcp)
        if self._strings[one][lcp : lcp + 1] > self._strings[other][lcp : lcp + 1]:
            one, other = other, one
        self._shared[other] = lcp
        return one, other
