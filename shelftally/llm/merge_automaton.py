"""A deterministic finite automaton that accepts exactly the token sequences BPE can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). The DFA
starts as one state with a self-loop per byte. Each merge ``(u, v)`` then adds a transition ``uv``
alongside every path ``u v``, and a copy of the state after ``u`` without the transition ``v``.

Two properties keep the transition table small. First, all transitions with the same label lead to
the same state. Second, the transitions a merge removes (``v`` and its right extensions from later
merges) form a contiguous column range if each token's extensions directly follow it, latest first.
Each row therefore stores only the sorted bounds of a few ranges instead of one cell per token.
"""

from array import array
from bisect import bisect_right
from collections.abc import Iterable, Sequence

_START_STATE = 0


class MergeAutomaton:
    """A DFA compiled from an ``alphabet`` of single-character tokens and ``merges`` in priority order.

    Raises ``ValueError`` unless each merge combines two existing tokens into a new one.
    """

    def __init__(
        self, alphabet: Iterable[str], merges: Sequence[tuple[str, str]]
    ) -> None:
        alphabet = list(alphabet)
        columns, range_ends = _lay_out_columns(alphabet, merges)
        rows = [array("H" if len(columns) < 2**16 else "I")]
        targets = dict.fromkeys(alphabet, _START_STATE)
        for left, right in merges:
            reachable = left in targets and right in targets
            if reachable and _has_transition(rows[targets[left]], columns[right]):
                targets[left + right] = targets[right]
                rows.append(
                    _exclude_column_range(
                        rows[targets[left]], columns[right], range_ends[right]
                    )
                )
                targets[left] = len(rows) - 1
            # Later merges that remove the ``left`` transition must preserve this extension.
            range_ends[left] = columns[left + right]

        used_states = {_START_STATE, *targets.values()}
        self._rows = [
            row if state in used_states else None for state, row in enumerate(rows)
        ]
        # Label prefixes map to None, so a scan can stop at the first missing key.
        self._arcs = {
            label[:size]: None for label in targets for size in range(1, len(label))
        }
        self._arcs |= {
            label: (columns[label], target) for label, target in targets.items()
        }

    def accepts(self, labels: Iterable[str]) -> bool:
        """Return whether these tokens are the BPE tokenization of their concatenation."""
        state = _START_STATE
        for label in labels:
            transition = self._arcs.get(label)
            if transition is None or not _has_transition(
                self._rows[state], transition[0]
            ):
                return False
            state = transition[1]
        return True

    def path(self, word: str) -> list[str]:
        """Return the BPE tokens of ``word``: the labels along the unique path that matches it.

        Tries the longest match first and backtracks at dead ends. Only one path matches each
        prefix, so no position is visited twice and the run time is linear in the word's length.
        """
        transitions, rows = self._arcs, self._rows
        backpointers: dict[int, int] = {}
        stack = []
        pos, state = 0, _START_STATE
        while pos < len(word):
            for end in range(pos + 1, len(word) + 1):
                transition = transitions.get(word[pos:end], False)
                if transition is False:
                    break
                if transition and _has_transition(rows[state], transition[0]):
                    backpointers[end] = pos
                    stack.append((end, transition[1]))
            pos, state = stack.pop()
        labels = []
        while pos:
            labels.append(word[backpointers[pos] : pos])
            pos = backpointers[pos]
        return labels[::-1]


def _has_transition(row: array, column: int) -> bool:
    return not bisect_right(row, column) & 1


def _exclude_column_range(row: array, start: int, stop: int) -> array:
    """Return a copy of the row that also excludes the columns in ``[start, stop)``."""
    low = bisect_right(row, start)
    high = bisect_right(row, stop)
    bounds = [start] if high & 1 else [start, stop]
    return row[:low] + array(row.typecode, bounds) + row[high:]


def _lay_out_columns(
    alphabet: list[str], merges: Sequence[tuple[str, str]]
) -> tuple[dict[str, int], dict[str, int]]:
    """Return each token's column and the exclusive end of its range of right extensions."""
    extensions: dict[str, list[str]] = {token: [] for token in alphabet}
    for left, right in merges:
        if (
            left not in extensions
            or right not in extensions
            or left + right in extensions
        ):
            raise ValueError(
                f"The merge {(left, right)} is out of order or repeats a token"
            )
        extensions[left].append(left + right)
        extensions[left + right] = []

    columns: dict[str, int] = {}
    range_ends: dict[str, int] = {}
    stack = list(alphabet)
    while stack:
        token = stack.pop()
        if token in columns:
            range_ends[token] = len(columns)
        else:
            columns[token] = len(columns)
            stack += [token, *extensions[token]]
    return columns, range_ends
