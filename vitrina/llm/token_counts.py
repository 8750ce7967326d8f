"""Counting tokens with a finite-state transducer compiled from a BPE vocabulary.

Any stretch of a text's tokens is also how the text under it is encoded alone, and tokens
follow one another exactly when each neighbouring pair does so. Hence the last token of
every prefix follows from the characters before it, as far back as the longest piece, and
reading a character changes the count by a number that this bounded past decides. Those
pasts are the states; transitions are compiled when a text first takes them.

No piece continues past a white-space marker, so the machine is back in one known state at
the start of every word. A chunk of text is summed up by what comes before its first word
start, the tokens from there on and the state it ends in. Such summaries compose in any
grouping, so chunks can be read independently. For a whole word the summary is just its
number of tokens, which is kept for the next time the word comes up.
"""

from __future__ import annotations

import functools
import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "▁"
#: Texts are read in chunks of this many characters.
CHUNK = 1 << 16
_NONE = -math.inf


class State(dict):
    """Character to (next state, tokens added); compiled on demand."""

    __slots__ = ("machine", "past", "ends")

    def __init__(self, machine: "TokenCounter", past: str, ends: tuple):
        super().__init__()
        self.machine = machine
        #: The longest end of the text read that a piece can begin with.
        self.past = past
        #: For each place in ``past``: the last token before it and the tokens up to it,
        #: less those up to the end. None where no piece can begin.
        self.ends = ends

    def __missing__(self, char: str):
        step = self[char] = self.machine.compile(self, char)
        return step


class WordTokens(dict):
    """Marked word to its number of tokens, read on demand."""

    def __init__(self, machine: "TokenCounter"):
        super().__init__()
        self.machine = machine

    def __missing__(self, word: str) -> int:
        tokens = 1 + self.machine.read(self.machine.word_start, word[1:])[1]
        if len(word) <= 48:
            self[word] = tokens
        return tokens


class TokenCounter:
    """Counts tokens of whole texts as the library does, without begin or end ids.

    ``limit`` bounds the memory: compiled transitions and known words are forgotten
    between two texts once there are more than that of either.
    """

    def __init__(self, model_file: str, limit: int = 800_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids
                       if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in self.scores):
            raise ValueError("pieces of this model cross white-space markers")
        self.beginnings = {piece[:n] for piece in self.scores for n in range(1, len(piece))}
        self.halves: dict[str, tuple[str, str]] = {}
        self.limit = limit
        self.reset()

    def reset(self) -> None:
        """Forget the compiled states."""
        self.states: dict[tuple, State] = {}
        self.pairs: dict[tuple[str | None, str], bool] = {}
        self.compiled = 0
        self.words = WordTokens(self)
        self.start = self._state("", ((None, 0),))
        self.word_start = self.start[MARKER][0]

    def _state(self, past: str, ends: tuple) -> State:
        return self.states.setdefault((past, ends), State(self, past, ends))

    def merged(self, text: str) -> list[str]:
        """``text`` after merging, again and again, the neighbours that form the best piece."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, _NONE), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == _NONE:
                break
            self.halves.setdefault(parts[-at] + parts[-at + 1], (parts[-at], parts[-at + 1]))
            parts[-at:-at + 2] = [parts[-at] + parts[-at + 1]]
        return parts

    def follows(self, left: str | None, right: str) -> bool:
        """Whether ``left`` and then ``right`` is how the two together are encoded.

        Merges are undone from the latest: the two stay apart when the parts that touch
        could never have merged before either of them was made.
        """
        known = self.pairs.get((left, right))
        if known is None:
            known = self.pairs[left, right] = self._follows(left, right)
        return known

    def _follows(self, left: str | None, right: str) -> bool:
        if left is None:
            return self.merged(right) == [right]
        if left[-1] == MARKER and right[0] == MARKER:  # runs of markers all have the same score
            return self.merged(left + right) == [left, right]
        scores, limit, from_left = self.scores, _NONE, True
        while True:
            joined = scores.get(left + right, _NONE)
            if joined > limit or joined == limit != _NONE and not from_left:
                return False
            made_left = scores[left] if len(left) > 1 else math.inf
            made_right = scores[right] if len(right) > 1 else math.inf
            if made_left == made_right == math.inf:
                return True
            from_left = made_left < made_right
            if from_left:
                left, limit = self._half(left)[1], made_left
            else:
                right, limit = self._half(right)[0], made_right

    def _half(self, piece: str) -> tuple[str, str]:
        """The two parts that ``piece`` is merged from."""
        if piece not in self.halves:
            self.merged(piece)
        return self.halves[piece]

    def compile(self, state: State, char: str) -> tuple[State, int]:
        """The transition from ``state`` on ``char``."""
        self.compiled += 1
        if char == " ":
            return state[MARKER]
        if char == MARKER and state.past[-1:] != MARKER and state is not self.start:
            return self.word_start, 1
        text = state.past + char
        for begin in range(len(text)):
            token, end = text[begin:], state.ends[begin]
            known = token in self.scores
            if end and (known or begin == len(text) - 1) and (not known or self.follows(end[0], token)):
                # A character outside the vocabulary becomes one token for each byte.
                tokens = end[1] + (1 if known else len(char.encode("utf-8", "surrogatepass")))
                break
        else:
            raise AssertionError(f"no token ends in {text!r}")
        ends = [(e[0], e[1] - tokens) if e else None for e in state.ends] + [(token if known else None, 0)]
        keep = next(i for i in range(len(text) + 1) if i == len(text) or text[i:] in self.beginnings)
        useful = [e if i == len(text) or text[i:] in self.beginnings else None
                  for i, e in enumerate(ends) if i >= keep]
        return self._state(text[keep:], tuple(useful)), tokens

    def read(self, state: State, text: str) -> tuple[State, int]:
        """The state after ``text`` and the tokens that it adds."""
        tokens = 0
        for char in text:
            state, added = state[char]
            tokens += added
        return state, tokens

    def summary(self, chunk: str) -> "Summary":
        """What ``chunk`` adds after any text."""
        found = _WORD_START.search(chunk)
        if not found:
            return Summary(chunk, 0, None)
        *words, last = _MARKED_WORD.findall(chunk, found.end() - 1)
        state, tokens = self.read(self.word_start, last[1:])
        return Summary(chunk[:found.end() - 1], sum(map(self.words.__getitem__, words)) + 1 + tokens, state)

    def compose(self, left: "Summary", right: "Summary") -> "Summary":
        """The summary of the text under ``left`` and ``right`` together."""
        if left.state is None:
            joined = left.lead + right.lead
            return Summary(joined, right.tokens, right.state)
        state, tokens = self.read(left.state, right.lead)
        # A state without compiled transitions is an empty dict, hence the test for None.
        return Summary(left.lead, left.tokens + tokens + right.tokens, state if right.state is None else right.state)

    def count(self, text: str) -> int:
        """Tokens of ``text``."""
        if not text:
            return 0
        if self.compiled > self.limit:
            self.reset()
        elif len(self.words) > self.limit:
            self.words.clear()
        # The library puts a marker in front, where the first word starts.
        whole = Summary("", 1, self.word_start)
        for i in range(0, len(text), CHUNK):
            whole = self.compose(whole, self.summary(text[i:i + CHUNK]))
        return whole.tokens


#: A marker after another character: where a word starts, whatever came before.
_WORD_START = re.compile(f"[^ {MARKER}][ {MARKER}]")
_MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


@dataclass(frozen=True)
class Summary:
    """A chunk's effect: ``lead`` is still to be read from the state before the chunk."""

    lead: str
    tokens: int
    state: State | None


@functools.lru_cache(maxsize=1)
def _counter(model_file: str) -> TokenCounter:
    """The table of this Python worker, which serves all its tasks."""
    return TokenCounter(model_file)


def count_tokens(text: Column, model_file: str) -> Column:
    """Tokens of each text; null counts as empty, which has none."""

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(model_file)
        return pa.array([counter.count(t or "") for t in texts.to_pylist()], pa.int64())

    return count(F.coalesce(text, F.lit("")))
