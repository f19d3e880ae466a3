"""Exact token counts of every prefix of a text, for a byte-pair vocabulary with byte fallback.

Of all tokens that a prefix can end with, exactly one fits behind the tokens of
what comes before it: the one that merging the two last tokens leaves as it is.
So the count of a prefix is that of a shorter prefix plus one, and one pass
over the text gives the counts of all prefixes. They are stored as steps from
one character to the next; a step can be negative, as 'hell' may take two
tokens and 'hello' one. What a text costs when cut somewhere, or how much of it
fits a budget, is then read off the steps, without encoding anything again.

No token holds a space behind another character, so a text is counted in chunks
of spaces and what follows them. Chunks also end between characters that stand
side by side in no token, as a letter and a full stop. Each task counts a repeated
chunk once. New chunks are taken in order, so a beginning that several share is
counted once too.
A null text counts as empty and has no steps. Rows are independent of each
other, so repeated rows, ties and other columns change nothing.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, ShortType, StructField, StructType

from ridestats.llm import words
from ridestats.tasks import ship_by_value

# Bytes of text whose chunks are looked at together.
SLICE_BYTES = 1 << 22
# Chunks a task remembers at once, besides those of the texts at hand, and the longest of them in characters.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 64

SPACE = "▁"  # stands for a space in the pieces, and before the first character of a text

COUNTED = StructType([StructField("n_tokens", LongType()), StructField("steps", ArrayType(ShortType()))])


def read_pieces(model_path: str) -> dict[str, float]:
    """The pieces of a sentencepiece model that texts can be made of, with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = (model.is_control, model.is_byte, model.is_unknown, model.is_unused)
    own = (k for k in range(model.get_piece_size()) if not any(kind(k) for kind in special))
    pieces = {model.id_to_piece(k): model.get_score(k) for k in own}
    if model.encode(" ", out_type=str) != [SPACE * 2] or any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("the vocabulary must put spaces before words, keep all of them, and add one in front")
    return pieces


class _Remembered(dict):
    """Values by key, made when first asked for; those of long keys are made each time."""

    def __init__(self, make: Callable):
        super().__init__()
        self._make = make

    def __missing__(self, key):
        value = self._make(key)
        if len(key) <= REMEMBERED_LENGTH:
            self[key] = value
        return value


def _apart(pieces: Iterable[str]) -> np.ndarray:
    """For each two ASCII characters whether they stand side by side in no piece, so that no token spans them."""
    apart = np.zeros((256, 256), dtype=bool)
    apart[:128, :128] = True
    for a, b in {pair for piece in pieces for pair in zip(piece, piece[1:]) if "".join(pair).isascii()}:
        apart[ord(a), ord(b)] = False
    return apart


def _chunks(texts: pa.Array, apart: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The chunks of all texts, and the bounds of the texts among them; each text starts with a space."""
    data, offsets = words.text_bytes(texts)
    space = np.zeros(len(data), dtype=bool)
    first, second, third = SPACE.encode()
    space[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    starts = space.copy()
    starts[3:] &= ~space[:-3]
    starts[1:] |= apart[data[:-1], data[1:]]
    starts[offsets[:-1]] = True
    at = np.append(np.flatnonzero(starts), len(data))
    found = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
    return found.dictionary_encode(), np.searchsorted(at, offsets)


class _Place(dict):
    """What may go on at the end of a text: by the next character the place behind it, found when first asked for.

    ``text`` is the longest end of the text that a piece begins with, and
    ``endings`` has the pieces that end here, the longest first.
    """

    __slots__ = ("text", "endings", "_behind")

    def __init__(self, text: str, endings: list[tuple], behind: Callable[[str], _Place]):
        super().__init__()
        self.text, self.endings, self._behind = text, endings, behind

    def __missing__(self, char: str) -> _Place:
        self[char] = place = self._behind(self.text + char)
        return place


class PrefixCounter:
    """Counts the tokens of all prefixes of texts; remembers chunks and pairs of tokens it met."""

    def __init__(self, pieces: dict[str, float]):
        self._pieces = pieces
        self._apart = _apart(pieces)
        # For each piece the tokens met before it, and whether it fits behind them.
        self._fits = _Remembered(lambda piece: _Remembered(partial(self._fit, piece)))
        self._beginnings = {"", *(piece[:n] for piece in pieces for n in range(1, len(piece) + 1))}
        self._places: dict[str, _Place] = {}
        self._sides = _Remembered(self._merge_alone)
        self._steps: dict[str, bytes] = {}

    def _place(self, text: str) -> _Place:
        while text not in self._beginnings:
            text = text[1:]
        if text not in self._places:
            ends = (text[n:] for n in range(len(text)))
            endings = [(len(end), end, self._fits[end]) for end in ends if end in self._pieces]
            self._places[text] = _Place(text, endings, self._place)
        return self._places[text]

    def _merge_alone(self, piece: str) -> tuple[list, list] | None:
        """What stands at the left and at the right end of a piece while its characters merge.

        Each with the lowest score among the merges until it is merged itself, as the
        best merge comes first. None if the characters do not end up as one piece.
        """
        parts, score = list(piece), self._pieces.get
        left, right = [], []
        low_left = low_right = math.inf
        while len(parts) > 1:
            scores = [score(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -math.inf:
                return None
            at = scores.index(best)
            low_left, low_right = min(low_left, best), min(low_right, best)
            if at == 0:
                left.append((parts[0], low_left))
                low_left = math.inf
            if at == len(parts) - 2:
                right.append((parts[-1], low_right))
                low_right = math.inf
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (piece, -math.inf)], [*right, (piece, -math.inf)]

    def _fit(self, piece: str, before: str) -> bool:
        """Whether two tokens stay as they are when their characters merge side by side.

        They do unless what stands at their border at some time merges first. Of equal scores the left one does.
        """
        sides = self._sides[piece]
        if sides is None or not before:
            return sides is not None
        lefts, rights = iter(sides[0]), iter(self._sides[before][1])
        (a, until_a), (b, until_b) = next(rights), next(lefts)
        while True:
            score = self._pieces.get(a + b)
            if until_a >= until_b:
                if score is not None and score > until_a:
                    return False
                if until_a == -math.inf:
                    return True
                a, until_a = next(rights)
            else:
                if score is not None and score >= until_b:
                    return False
                b, until_b = next(lefts)

    def _count(self, chunks: Iterable[str]) -> None:
        """Find the steps of new chunks."""
        # For each prefix of the chunk at hand its last token, its number of tokens and what may go on there.
        last, counts, places, steps = [""], [0], [self._place("")], []
        before = ""
        for chunk in sorted(chunks):
            same = 0
            for a, b in zip(before, chunk):
                if a != b:
                    break
                same += 1
            del last[same + 1 :], counts[same + 1 :], places[same + 1 :], steps[same:]
            place, count = places[-1], counts[-1]
            for char in chunk[same:]:
                place = place[char]
                for length, piece, fits in place.endings:
                    if fits[last[-length]]:
                        now = counts[-length] + 1
                        last.append(piece)
                        break
                else:  # characters outside the vocabulary take one token for each of their bytes
                    now = count + len(char.encode())
                    last.append(char)
                steps.append(now - count)
                counts.append(now)
                places.append(place)
                count = now
            self._steps[chunk] = array("h", steps).tobytes()
            before = chunk

    def _known(self, chunks: list[str]) -> list[bytes]:
        """The steps of each of these distinct chunks."""
        new = set(chunks) - self._steps.keys()
        if len(self._steps) + len(new) > REMEMBERED:
            self._steps.clear()
            for fits in self._fits.values():
                fits.clear()
            new = chunks
        self._count(new)
        found = [self._steps[chunk] for chunk in chunks]
        for chunk in new:
            if len(chunk) > REMEMBERED_LENGTH:
                del self._steps[chunk]
        return found

    def steps_of_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each character how many tokens it adds to those before it in its text, and the bounds of the texts.

        ``texts`` is a large_string array without nulls.
        """
        front, none = pa.scalar(SPACE, texts.type), pa.scalar("", texts.type)
        marked = pc.binary_join_element_wise(front, pc.replace_substring(texts, " ", SPACE), none)
        chunks, bounds = _chunks(marked, self._apart)
        distinct = chunks.dictionary
        sizes = pc.utf8_length(distinct).to_numpy()
        known = np.frombuffer(b"".join(self._known(distinct.to_pylist())), dtype=np.int16)
        which = chunks.indices.to_numpy()
        size = sizes[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        steps = known[np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[bounds]
        # The space in front comes with the first character.
        front = bounds[:-1]
        followed = front[np.diff(bounds) > 1]
        steps[followed + 1] += steps[followed]
        return np.delete(steps, front), bounds - np.arange(len(bounds))

    def steps(self, text: str) -> np.ndarray:
        """The steps of a single text."""
        return self.steps_of_all(pa.array([text], pa.large_string()))[0]


def token_counter(pieces: dict[str, float]) -> Callable[[str | Column], Column]:
    """A function of a text column that gives its number of tokens and the ``steps`` of all its prefixes."""
    counter: list[PrefixCounter] = []  # made once in each task

    @F.arrow_udf(COUNTED)
    def counted(texts: pa.Array) -> pa.Array:
        if not counter:
            counter.append(PrefixCounter(pieces))
        parts = []
        for _, piece in words.slices(texts, SLICE_BYTES):
            steps, ends = counter[0].steps_of_all(piece)
            before = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
            totals = pa.array(np.diff(before[ends]))
            steps = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(steps))
            parts.append(pa.StructArray.from_arrays([totals, steps], ["n_tokens", "steps"]))
        return pa.concat_arrays(parts)

    return counted


def tokens_before(steps: str | Column, n_chars: int | Column) -> Column:
    """The exact number of tokens of the first ``n_chars`` characters of a text, from its steps."""
    steps = F.col(steps) if isinstance(steps, str) else steps
    cut = F.slice(steps, F.lit(1), F.lit(n_chars) if isinstance(n_chars, int) else n_chars)
    return F.aggregate(cut, F.lit(0).cast(LongType()), lambda total, step: total + step)


def chars_within(steps: str | Column, budget: int | Column) -> Column:
    """The most characters from the start of a text whose tokens fit the budget, from its steps."""
    steps = F.col(steps) if isinstance(steps, str) else steps
    budget = F.lit(budget) if isinstance(budget, int) else budget

    def state(at: Column, total: Column, fitting: Column) -> Column:
        return F.struct(at.cast(IntegerType()).alias("at"), total.cast(LongType()).alias("total"), fitting.cast(IntegerType()).alias("fitting"))

    def onward(s: Column, step: Column) -> Column:
        at, total = s["at"] + 1, s["total"] + step
        return state(at, total, F.when(total <= budget, at).otherwise(s["fitting"]))

    return F.aggregate(steps, state(F.lit(0), F.lit(0), F.lit(0)), onward, lambda s: s["fitting"])


ship_by_value(__name__)
