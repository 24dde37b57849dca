"""The merges of a byte-level tokenizer as a deterministic transducer that emits token counts.

Merging is local: tokens in a row are the encoding of their text exactly if each two neighbours are
the encoding of theirs. So the last token of a text that has been read up to here is the only one that
ends here and goes with the last token of the text before it. Whatever is read later, no more needs
to be known than the places where a token that is still going on may have begun: the last token
before each of them, and how many tokens fewer the text had there.

That is a state, and there are finitely many, since tokens have a greatest length. Reading a byte leads
to the next state and emits by how many tokens the text read so far has grown: one, none, or a
negative number where tokens have merged. The sum over a word is its number of tokens. Transitions are
compiled when a text first needs them.
"""

from __future__ import annotations

from tokenizers.models import BPE

from tarmac.llm.text import Memo

#: Transitions that are kept; when there are more, compiling starts afresh.
MOST_TRANSITIONS = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 characters
    stand for themselves, the other bytes are numbered from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class TokenTransducer(dict):
    """``self[state << 8 | byte]`` is (next state, tokens emitted); every word begins in state 0.

    A state is known by its open places, the earliest first. Of each place it has the letters read since
    then, the last token before it ("" at the word's begin) and by how many tokens the word was shorter there.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], most: int = MOST_TRANSITIONS):
        self.vocabulary, self.most = vocabulary, most
        beginnings = {token[:n] for token in vocabulary for n in range(1, len(token))}
        self.unfinished = {letters: letters for letters in beginnings}  # so that all states share one text
        self.letters = byte_letters()
        merge = BPE(vocabulary, merges).tokenize
        self.neighbours = Memo(lambda pair: [t.value for t in merge("".join(pair))] == [t for t in pair if t])
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.neighbours.clear()
        begin = (("", "", 0),)
        self.states, self.numbers = [begin], {begin: 0}

    def __missing__(self, key: int) -> tuple[int, int]:
        letter, unfinished = self.letters[key & 255], self.unfinished
        since = [(letters + letter, last, fewer) for letters, last, fewer in self.states[key >> 8]]
        for token, last, fewer in since:
            if token in self.vocabulary and self.neighbours[last, token]:
                break
        emitted = 1 - fewer
        state = (*[(unfinished[new], last, fewer + emitted) for new, last, fewer in since if new in unfinished], ("", token, 0))
        full = len(self) >= self.most
        if full:
            self._forget()
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        if not full:  # else the state that this transition leaves is forgotten
            self[key] = number, emitted
        return number, emitted

    def count(self, word: str) -> int:
        """The number of tokens of one pre-token."""
        state = total = 0
        for byte in word.encode():
            state, emitted = self[state << 8 | byte]
            total += emitted
        return total
