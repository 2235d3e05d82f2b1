"""Compilation of marked-up text templates into word-level automata.

A text must match a template word for word, except in regions that use this markup:

* ``[some words]`` is optional.
* ``{these words|those words}`` matches one of the listed alternatives.
* ``<holder:12>`` is a placeholder that matches any words, in this case up to twelve.

Regions may be nested. As in the SPDX matching guidelines, case, punctuation and line breaks are ignored,
so a notice still matches when it is line-wrapped or inside a code comment.
"""

import re
import string
from collections import deque
from collections.abc import Sequence

_MARKUP = re.compile(r"([\[\]{}|]|<\w+:\d+>)")
_PLACEHOLDER = re.compile(r"<\w+:(\d+)>")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_FOLD_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

_ANY_WORD = None


def split_words(text: bytes) -> list[bytes]:
    """Split a UTF-8 text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_FOLD_TABLE).split()


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) with one state per template word (Glushkov's construction).

    All active states advance together, so matching time is linear in the length of the text.
    A text can match only if it contains all the ``mandatory`` words.
    """

    def __init__(self, template: str):
        self._expects: list[bytes | None] = [b""]
        self._successors: list[set[int]] = [set()]
        self.mandatory: set[bytes] = set()
        tokens = deque(_MARKUP.split(template))
        self._accepting = self._compile_sequence(tokens, {0}, is_mandatory=True)
        if tokens:
            raise ValueError(f"Unexpected {tokens[0]} in a template")
        if not self.mandatory:
            raise ValueError("A template needs mandatory wording")
        # A match must start and end on a literal word, never on a placeholder.
        self._successors[0] = {
            state
            for state in self._successors[0]
            if self._expects[state] is not _ANY_WORD
        }
        self._first_words = {self._expects[state] for state in self._successors[0]}

    def find(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the (start, end) word offsets of all non-overlapping, leftmost-longest matches."""
        matches = [(0, 0)]
        while match := self._next_match(words, matches[-1][1]):
            matches.append(match)
        return matches[1:]

    def _next_match(
        self, words: Sequence[bytes], offset: int
    ) -> tuple[int, int] | None:
        """Return the leftmost-longest match starting at or after ``offset``, or None."""
        active: dict[int, int] = {}
        best = None
        for position in range(offset, len(words)):
            word = words[position]
            if not active and word not in self._first_words:
                continue
            # States are ordered by match start, so the first transition into a state has the earliest start.
            previous, active = active | {0: position}, {}
            for state, start in previous.items():
                if best and start > best[0]:
                    break
                for successor in self._successors[state]:
                    if self._expects[successor] in (word, _ANY_WORD):
                        active.setdefault(successor, start)
            if starts := [
                start
                for state, start in active.items()
                if state in self._accepting and self._expects[state]
            ]:
                best = starts[0], position + 1
            if best and not active:
                break
        return best

    def _compile_sequence(
        self, tokens: deque[str], end_states: set[int], is_mandatory: bool = False
    ) -> set[int]:
        """Append states after ``end_states`` for tokens up to a closing bracket or ``|``; return the new end states."""
        while tokens and tokens[0] not in ("]", "}", "|"):
            token = tokens.popleft()
            if token in _CLOSING_BRACKETS:
                end_states = self._compile_choice(tokens, end_states, token)
            elif placeholder := _PLACEHOLDER.fullmatch(token):
                wildcard_states = end_states
                for _ in range(int(placeholder[1])):
                    wildcard_states = self._add_state(_ANY_WORD, wildcard_states)
                    end_states = end_states | wildcard_states
            else:
                for word in split_words(token.encode()):
                    end_states = self._add_state(word, end_states)
                    if is_mandatory:
                        self.mandatory.add(word)
        return end_states

    def _compile_choice(
        self, tokens: deque[str], predecessors: set[int], opening_bracket: str
    ) -> set[int]:
        end_states = set(predecessors) if opening_bracket == "[" else set()
        delimiter = "|"
        while delimiter == "|":
            end_states |= self._compile_sequence(tokens, predecessors)
            delimiter = tokens.popleft() if tokens else None
        if delimiter != _CLOSING_BRACKETS[opening_bracket]:
            raise ValueError(f"A template does not close {opening_bracket}")
        return end_states

    def _add_state(self, word: bytes | None, predecessors: set[int]) -> set[int]:
        state = len(self._expects)
        self._expects.append(word)
        self._successors.append(set())
        for predecessor in predecessors:
            self._successors[predecessor].add(state)
        return {state}
