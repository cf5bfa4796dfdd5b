"""SentencePiece encoding and decoding by a shared-prefix Viterbi search.

A text is cut into marked words: a run of spaces with the characters after it,
and single characters that occur in no piece (line feeds, usually). No piece
crosses these borders, so each distinct word is encoded once. The distinct
words are sorted, which is a depth-first walk through their trie: a word takes
over the forward scores of the prefix it shares with the word before it, and
the search goes on from there.

Two kinds of model are supported:

* *unigram*: the segmentation with the largest sum of piece scores;
* *bpe*: the segmentation that merging by priority gives. There a path may
  only go on with a piece that merging would leave apart from the piece before
  it, and exactly one path to every position survives. The forward score of a
  position is then its last piece.

Characters without a piece are written as their UTF-8 bytes, so decoding gives
back the text exactly. The ids are those of the SentencePiece library, except
that a U+2581 in a text is also written as bytes; the library cannot tell it
from a space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from candela.llm.tables import output_schema, slices, with_columns
from candela.llm.words import Numbers

MARK = "▁"
UNKNOWN_PENALTY = 10.0
# What a task remembers, in bytes of words with their tokens, in pairs of pieces and in
# ends of words.
KNOWN_BYTES = 48 << 20
WORD_OVERHEAD = 240
KNOWN_PAIRS = 250_000
KNOWN_ENDINGS = 100_000
# Text encoded at once (its words take more than ten times as much while they are looked
# up), and tokens decoded at once.
SLICE_BYTES = 1 << 20
NEVER = float("-inf")
Ending = tuple[str, list[tuple[int, int]]]


class PieceModel:
    """Pieces with their ids and scores, and the ids of the 256 bytes."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], kind: str):
        self.ids = {piece: held[0] for piece, held in pieces.items()}
        self.scores = {piece: held[1] for piece, held in pieces.items()}
        self.byte_ids = byte_ids
        self.kind = kind
        self.heads = {piece[:size] for piece in pieces for size in range(1, len(piece) + 1)}
        # What _ending found for each text, and for each end that begins a piece.
        self._endings: dict[str, Ending] = {}
        self._tails: dict[str, Ending] = {}
        apart = "".join(c for c in "\n\r\t" if not any(c in piece for piece in pieces))
        apart = apart.encode("unicode_escape").decode()
        self.word = re.compile(f" *[^ {apart}]+| +" + (f"|[{apart}]" if apart else ""))
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Whether merging leaves two neighbours apart, by both their numbers in one.
        self._apart: dict[int, bool] = {}
        self._numbers = max(self.ids.values(), default=0) + 1  # single characters follow

    @classmethod
    def load(cls, path: str, kind: str = "bpe") -> PieceModel:
        """Read a .model file. ``kind`` is bpe or unigram, as it was trained."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids = {}, [model.unk_id()] * 256
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                byte_ids[int(piece[1:-1], 16)] = number
            elif not (model.is_control(number) or model.is_unknown(number)
                      or model.is_unused(number)):
                pieces[piece.replace(MARK, " ")] = (number, model.get_score(number))
        return cls(pieces, byte_ids, kind)

    def merged(self, text: str) -> list[str]:
        """``text`` cut by merging the best-scored neighbours again and again."""
        parts, score = list(text), self.scores.get
        joined = [score(first + second, NEVER) for first, second in pairwise(parts)]
        while joined and (best := max(joined)) > NEVER:
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def _stay_apart(self, key: int, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` apart from the one before; remembered."""
        if len(self._apart) >= KNOWN_PAIRS:
            self._apart.clear()
        parts = [before, piece] if before else [piece]
        known = self._apart[key] = self.merged(before + piece) == parts
        return known

    def _ending(self, text: str) -> Ending:
        """The longest end of ``text`` that begins a piece, and the pieces it ends in.

        The pieces have two characters or more and are given by size and number,
        longest first. Remembered.
        """
        if len(self._endings) >= KNOWN_ENDINGS:
            self._endings.clear()
        tail = text
        while tail and tail not in self.heads:
            tail = tail[1:]
        if tail not in self._tails:
            ends = [tail[at:] for at in range(len(tail) - 1)]
            self._tails[tail] = tail, [(len(end), self.ids[end]) for end in ends if end in self.ids]
        found = self._endings[text] = self._tails[tail]
        return found

    def segment(self, words: list[str]) -> Iterator[list[str]]:
        """Pieces of each of the sorted ``words``."""
        extend = self._extend_merged if self.kind == "bpe" else self._extend_scored
        endings = self._endings
        # By position: best score or (for bpe) number of the last piece, start of the last
        # piece, and the longest end that begins a piece.
        before, total, start, tails = "", [-1 if self.kind == "bpe" else 0.0], [0], [""]
        for word in words:
            shared = 0
            for old, new in zip(before, word, strict=False):
                if old != new:
                    break
                shared += 1
            del total[shared + 1:], start[shared + 1:], tails[shared + 1:]
            tail = tails[shared]
            for end in range(shared + 1, len(word) + 1):
                text = tail + word[end - 1]
                tail, found = endings.get(text) or self._ending(text)
                tails.append(tail)
                extend(word, end, found, total, start)
            before, parts, end = word, [], len(word)
            while end:
                parts.append(word[start[end]:end])
                end = start[end]
            yield parts[::-1]

    def _extend_merged(self, word: str, end: int, found: list[tuple[int, int]],
                       last: list[int], start: list[int]) -> None:
        """Add the last piece that merging leaves at position ``end``."""
        for size, piece in found:
            place = end - size
            key = last[place] << 32 | piece
            apart = self._apart.get(key)
            if apart is None:
                apart = self._stay_apart(key, word[start[place]:place], word[place:end])
            if apart:
                last.append(piece)
                start.append(place)
                return
        last.append(self._numbers + ord(word[end - 1]))
        start.append(end - 1)

    def _extend_scored(self, word: str, end: int, found: list[tuple[int, int]],
                       total: list[float], start: list[int]) -> None:
        """Add the forward score of position ``end``."""
        at = end - 1
        best = total[at] + self.scores.get(word[at], self.unknown)
        for size, _ in found:
            place = end - size
            score = total[place] + self.scores[word[place:end]]
            if score > best:
                best, at = score, place
        total.append(best)
        start.append(at)

    def numbers(self, parts: list[str]) -> list[int]:
        found = []
        for part in parts:
            number = self.ids.get(part)
            if number is not None:
                found.append(number)
            else:
                found.extend(self.byte_ids[byte] for byte in part.encode("utf-8", "replace"))
        return found


class WordCodes:
    """Token ids of the words met so far, end to end in one array.

    Beyond ``limit`` bytes, words met only once are forgotten, or all if that is not enough.
    """

    def __init__(self, model: PieceModel, limit: int = KNOWN_BYTES):
        self.model = model
        self.limit = limit
        self._forget_all()

    def _forget_all(self) -> None:
        self.numbers = Numbers()
        self.tokens = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.again = np.zeros(0, dtype=bool)  # met more than once
        self.bytes = 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts end to end, and the offsets of each text."""
        if self.bytes > self.limit:
            self._forget_rare()
        known = len(self.numbers)
        split = [self.model.word.findall(" " + text) if text else [] for text in texts]
        words = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        at = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)),
                         dtype=np.int64, count=words.sum())
        self._add(self.numbers.take_new())
        times = np.bincount(at, minlength=len(self.again))
        times[:known] += 1
        self.again |= times > 1
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        places = np.repeat(self.starts[at] - (ends - sizes), sizes) + np.arange(total)
        return self.tokens[places], np.r_[0, ends][np.r_[0, np.cumsum(words)]]

    def _forget_rare(self) -> None:
        """Keep the words met more than once, if they take at most half of the limit."""
        kept = list(compress(self.numbers, self.again))
        starts, sizes = self.starts[self.again], self.sizes[self.again]
        tokens = self.tokens
        self._forget_all()
        size = _held_bytes(kept)
        if size > self.limit // 2:
            return
        for word in kept:
            self.numbers[word]
        self.numbers.take_new()
        self.bytes, self.sizes, self.starts = size, sizes, np.cumsum(sizes) - sizes
        self.tokens = tokens[np.repeat(starts - self.starts, sizes) + np.arange(sizes.sum())]
        self.again = np.zeros(len(kept), dtype=bool)

    def _add(self, new: list[str]) -> None:
        self.bytes += _held_bytes(new)
        order = sorted(range(len(new)), key=new.__getitem__)
        codes = [self.model.numbers(parts)
                 for parts in self.model.segment([new[i] for i in order])]
        held = np.fromiter(map(len, codes), dtype=np.int64, count=len(codes))
        starts, sizes = np.zeros_like(held), np.zeros_like(held)
        starts[order] = np.cumsum(held) - held + len(self.tokens)
        sizes[order] = held
        self.tokens = np.r_[self.tokens, np.fromiter(chain.from_iterable(codes), np.int32,
                                                     held.sum())]
        self.starts, self.sizes = np.r_[self.starts, starts], np.r_[self.sizes, sizes]
        self.again = np.r_[self.again, np.zeros(len(new), dtype=bool)]


def _held_bytes(words: list[str]) -> int:
    return sum(map(len, words)) + WORD_OVERHEAD * len(words)


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` plus ``token_ids`` (array<int>), the encoding of ``text``.

    A null text has null ids and an empty one none. An existing token_ids
    column is replaced; all others are kept.
    """
    schema, arrow = output_schema(docs, "token_ids array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = WordCodes(model)
        for batch in slices(batches, limit=SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            tokens, offsets = held.encode([text or "" for text in texts])
            missing = pa.array([text is None for text in texts] + [False])
            ids = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32(), mask=missing.to_numpy(zero_copy_only=False)),
                pa.array(tokens))
            yield with_columns(batch, arrow, token_ids=ids)

    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """``tokens`` plus ``decoded``, the text that ``token_ids`` stand for.

    Ids outside the model are left out. Null ids give a null text.
    """
    schema, arrow = output_schema(tokens, "decoded string")
    size = max([*model.ids.values(), *model.byte_ids], default=0) + 1
    parts = [b""] * (size + 1)  # the last one stands for ids outside the model
    for byte, number in enumerate(model.byte_ids):
        parts[number] = bytes([byte])
    for piece, number in model.ids.items():
        parts[number] = piece.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.array(parts, pa.binary())
        for batch in slices(batches, "token_ids", SLICE_BYTES):
            lists = batch.column("token_ids")
            ids = pc.fill_null(lists.flatten(), -1).to_numpy()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            found = held.take(pa.array(np.where((ids >= 0) & (ids < size), ids, size)))
            joined = pc.binary_join(pa.ListArray.from_arrays(
                pa.array(np.r_[0, ends], pa.int32()), found), b"").to_pylist()
            texts = [text.removeprefix(b" ").decode("utf-8", "replace") if known else None
                     for text, known in zip(joined, lists.is_valid().to_pylist(), strict=True)]
            yield with_columns(batch, arrow, decoded=texts)

    return tokens.mapInArrow(run, schema)
