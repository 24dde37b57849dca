"""The split pattern of byte-level tokenizers as a deterministic transducer over character classes.

The pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`` cuts a
text into pre-tokens. The transducer reads one character at a time and says where pre-tokens
start; some starts are known one character late, so a transition marks this character, the one
before, or both.

A text is read in chunks side by side. A chunk's entry state isn't known at first, so each chunk
is run from every state, which gives a map from entry state to exit state. The maps compose, and a
parallel prefix scan over them gives every chunk its entry state; a second run then marks starts.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import regex

CHUNK = 256

# Character classes; END stands between texts.
SPACE, WHITE, LETTER, NUMBER, OTHER, QUOTE, ONE, TWO, ELL, E, END = range(11)
# States: what has just been read. FRESH: a pre-token has ended, whatever follows starts the next.
(FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, QUOTED, QUOTED_TWO, QUOTED_ELL, ONE_SPACE, ONE_WHITE, RUN_SPACE, RUN_WHITE) = range(11)
STATES, CLASSES = 11, 11
HERE, BEFORE = 16, 32


def _class_table() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    valid = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, valid))
    shift = lambda i: i if i < 0xD800 else i + 0x800
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", WHITE)):
        for m in regex.finditer(pattern, every):
            table[shift(m.start()) : shift(m.end() - 1) + 1] = kind
    for text, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", ONE), ("rv", TWO), ("l", ELL), ("e", E)):
        table[[ord(c) for c in text]] = kind
    return table


def _step(state: int, kind: int) -> int:
    """The next state, plus HERE and BEFORE where a pre-token starts."""
    late = 0
    if state in (QUOTED_TWO, QUOTED_ELL):
        if (state, kind) in ((QUOTED_TWO, E), (QUOTED_ELL, ELL)):
            return FRESH
        state, late = IN_LETTERS, BEFORE  # no contraction after all: the letter before starts a word
    if kind == END:
        return FRESH | late
    if kind in (SPACE, WHITE):
        if state in (ONE_SPACE, ONE_WHITE, RUN_SPACE, RUN_WHITE):
            return RUN_SPACE if kind == SPACE else RUN_WHITE
        return (ONE_SPACE if kind == SPACE else ONE_WHITE) | HERE | late
    if state == QUOTED and kind in (ONE, TWO, ELL):
        return {ONE: FRESH, TWO: QUOTED_TWO, ELL: QUOTED_ELL}[kind]
    into = {NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, QUOTE: IN_OTHERS}.get(kind, IN_LETTERS)
    if state in (RUN_SPACE, RUN_WHITE):  # the last white space of a run stands apart from the rest
        late = BEFORE
    if state in (ONE_SPACE, RUN_SPACE) or state == into or state == QUOTED and into == IN_OTHERS:
        return into | late
    return (QUOTED if kind == QUOTE else into) | HERE | late


@cache
def machine() -> tuple[np.ndarray, np.ndarray]:
    """The table of classes, and that of transitions at ``state * CLASSES + class``."""
    return _class_table(), np.array([_step(s, c) for s in range(STATES) for c in range(CLASSES)], np.uint8)


def chunk_maps(kinds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The exit state of every chunk (column of ``kinds``) for every entry state."""
    following = (moves & 15).astype(np.intp) * CLASSES
    exits = np.repeat(np.arange(STATES)[:, None] * CLASSES, kinds.shape[1], axis=1)
    for i, row in enumerate(kinds):
        exits = following[exits + row]
        if len(exits) > 1 and i % 8 == 7 and (exits == exits[0]).all():
            exits = exits[:1]  # all entry states have met; one path stands for them all
    return np.broadcast_to(exits // CLASSES, (STATES, kinds.shape[1]))


def entry_states(maps: np.ndarray) -> np.ndarray:
    """Entry states of all chunks when the first is entered in FRESH, by a parallel prefix scan."""
    composed, reach = maps.copy(), 1
    while reach < composed.shape[1]:
        composed[:, reach:] = np.take_along_axis(composed[:, reach:], composed[:, :-reach].copy(), axis=0)
        reach *= 2
    return np.concatenate([[FRESH], composed[FRESH, :-1]])


def starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts in one string, each followed by a NUL; where every pre-token starts in it; where each text ends."""
    classes, moves = machine()
    joined = "\0".join([*texts, ""])
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = classes[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    kinds[ends] = END
    kinds = np.pad(kinds, (0, -len(kinds) % CHUNK), constant_values=END).reshape(-1, CHUNK).T.astype(np.intp)
    state = entry_states(chunk_maps(kinds, moves))
    marks = np.empty(kinds.shape, np.uint8)
    for i, row in enumerate(kinds):
        marks[i] = moves[state * CLASSES + row]
        state = marks[i] & 15
        state = state.astype(np.intp)
    marks = marks.T.ravel()[: len(joined)]
    begins = (marks & HERE) > 0
    begins[:-1] |= (marks[1:] & BEFORE) > 0
    return joined, np.flatnonzero(begins), ends
