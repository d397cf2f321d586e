"""SentencePiece merge models as a streaming shortest-path search.

In a merge model a segmentation is the right one exactly when every two neighbouring pieces are
stable, that is, when encoding the two alone gives them back. So each position of a text has one
surviving last piece: the one that is stable after the survivor at its own start. The search keeps
these backpointers for a window of the longest piece's length; as soon as the paths from all
positions in the window meet in one boundary, the ids up to there are final and leave the window.
Memory doesn't grow with the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tenderlake.llm.batches import kept, text_slices

SPACE = "▁"
ONE = (1,)
# Words and pairs of pieces that a Python worker remembers.
REMEMBERED = 500_000


class SubwordCodec:
    """Encoder and decoder for the merge model (type BPE) in ``model``, a serialised file."""

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if vocabulary.is_byte(i)}
        plain = [i for i in range(size) if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: vocabulary.get_score(i) for i in plain}
        self.unknown = vocabulary.unk_id()
        self.longest = max(map(len, self.ids), default=1)
        # Without pieces that hold a space after another character, every path meets before one.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.runs = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+").findall
        # The lengths, longest first, that pieces with the same last two characters have.
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            lengths.setdefault(piece[-2:], {1}).add(len(piece))
        self.lengths = {ending: tuple(sorted(found, reverse=True)) for ending, found in lengths.items()}
        self.known: dict[str, bytes] = {}
        self.stable: dict[tuple[str, str], bool] = {}
        self.texts = [piece.replace(SPACE, " ") if piece in self.ids else "" for piece in self.pieces]

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored piece first and the leftmost of equals."""
        parts = list(text)
        while True:
            options = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                       if a + b in self.scores]
            if not options:
                return parts
            _, i = min(options)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, left: str, right: str) -> bool:
        """Whether two pieces are stable side by side; an empty one stands for the text's start."""
        pair = left, right
        stable = self.stable.get(pair)
        if stable is None:
            if len(self.stable) > REMEMBERED:
                self.stable.clear()
            stable = self.stable[pair] = self.merged(left + right) == [x for x in pair if x]
        return stable

    def extend(self, text: str, last: list[str], base: int, stop: int) -> None:
        """Find the surviving piece of every position up to ``stop``. ``last[i]`` is the one that
        ends at ``base + i``; ``last[0]`` ends at the window's start."""
        scores, stable, lengths = self.scores, self.stable, self.lengths
        for end in range(base + len(last), stop + 1):
            found = None
            for length in lengths.get(text[max(0, end - 2):end], ONE):
                start = end - length
                if start < base:
                    continue
                piece, before = text[start:end], last[start - base]
                if before is None or (length > 1 and piece not in scores):
                    continue
                fits = stable.get((before, piece))
                if fits or (fits is None and self.follows(before, piece)):
                    found = piece
                    break
            last.append(found)

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, each given out once no later character can change it."""
        base, last, window = 0, [""], self.longest
        while base + len(last) <= len(text):
            self.extend(text, last, base, min(len(text), base + len(last) + 3 * window))
            meeting = {i for i in range(max(0, len(last) - window), len(last)) if last[i] is not None}
            while len(meeting) > 1:
                latest = max(meeting)
                meeting.remove(latest)
                meeting.add(latest - len(last[latest]))
            boundary = meeting.pop()
            yield from self.path(last, boundary)
            base, last = base + boundary, last[boundary:]
        yield from self.path(last, len(last) - 1)

    @staticmethod
    def path(last: list[str], end: int) -> list[str]:
        """The pieces on the surviving path from the window's start to ``end``."""
        out = []
        while end > 0:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def packed(self, pieces: Iterable[str]) -> bytes:
        """The ids of pieces; characters outside the vocabulary become their bytes."""
        out = []
        for piece in pieces:
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.bytes.get(b, self.unknown) for b in piece.encode()]
        return array("i", out).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        split = [self.runs(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        # In alphabetical order a word goes on from the positions that it shares with the one before.
        previous, last, long = "", [""], {}
        for word in sorted(set().union(*split).difference(known)):
            if len(word) > 4 * self.longest:
                long[word] = self.packed(self.stream(word))
                continue
            shared = min(len(previous), len(word))
            while previous[:shared] != word[:shared]:
                shared -= 1
            del last[shared + 1:]
            self.extend(word, last, 0, len(word))
            known[word] = self.packed(self.path(last, len(word)))
            previous = word
        of = {**known, **long}.__getitem__ if long else known.__getitem__
        return [np.frombuffer(b"".join(map(of, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: pieces joined, bytes read as UTF-8, without the space put first."""
        low, high = min(self.bytes.values(), default=0), max(self.bytes.values(), default=-1)
        is_byte = (ids >= low) & (ids <= high)
        texts = self.texts
        if not is_byte.any():
            return "".join([texts[i] for i in ids.tolist()])[1:]
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        return b"".join([values[i] if i in values else texts[i].encode() for i in ids.tolist()]).decode(errors="replace")[1:]


def encoded(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per document: its id, ``ids`` (those that the model's own library gives),
    ``n_tokens`` and ``restored``, whether decoding gives the text back. It does for all texts
    without the character U+2581, which the models use for a space. Null and empty texts have no
    ids. Rows are independent of each other; other columns are ignored."""
    with open(model_file, "rb") as file:
        model = file.read()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept("subwords", model, lambda: SubwordCodec(model))
        for part in text_slices(batches, "text"):
            texts = pc.fill_null(part["text"], "").to_pylist()
            ids = codec.encode(texts)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            restored = [codec.decode(i) == text for i, text in zip(ids, texts, strict=True)]
            yield pa.record_batch([part["id"], pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                                   pa.array(np.diff(ends)), pa.array(restored)], ["id", "ids", "n_tokens", "restored"])

    return (docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
            .mapInArrow(code, f"id {dict(docs.dtypes)[id_col]}, ids array<int>, n_tokens int, restored boolean")
            .withColumnRenamed("id", id_col))
