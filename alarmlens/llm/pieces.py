"""SentencePiece encoding and decoding of whole texts with a merge-type vocabulary.

Encoding starts from single characters. An agenda holds every adjacent pair of
symbols whose union is in the vocabulary, ordered by the union's score and then
by position; the best pair is merged until none is left. Characters that no
piece covers become bytes.

No piece mixes Latin letters with other characters or has a space behind one, so no
merge reaches across words and the marks between them. They repeat a lot, and
each distinct one is encoded once per task: short ones side by side in arrays,
with one step of every word's agenda at a time. New words are checked against
the sentencepiece library, batch by batch; a difference is an error.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Distinct words of up to SHORT_CHARS characters remembered by a task, with their ids as bytes:
# about 200 bytes each. When full, the memory starts anew. Longer ones are forgotten at once.
REMEMBERED = 200_000
# Characters of text handled together.
TEXT_CHARS = 1 << 20
# Longest word, in characters, that is merged side by side with others.
SHORT_CHARS = 40
# Latin letters, or other characters, with the spaces in front of them.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORDS = re.compile(f"{SPACE}*(?:[{_LATIN}]+|[^{_LATIN}{SPACE}]+)|{SPACE}+")


class PieceCodec:
    """Encoder and decoder for a SentencePiece model of merge type (its file's content).

    The model puts a space in front of a text, leaves white space as it is and
    covers unknown characters by bytes.
    """

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self._ids: dict[str, int] = {}
        self._bytes: dict[int, int] = {}
        scores: dict[str, float] = {}
        for i in range(size):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self._bytes[int(piece[3:-1], 16)] = i
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                self._ids[piece] = i
                scores[piece] = library.get_score(i)
        if len(self._bytes) < 256 or not all(_WORDS.fullmatch(piece) for piece in self._ids) or "\n" in "".join(self._ids):
            raise ValueError("the model has no bytes for unknown characters, or pieces that reach across words or lines")
        self._lead = len(library.encode("\n"))
        self._rank = {piece: -score for piece, score in scores.items()}
        # Places in the order of scores, the best piece first; one more stands for
        # "no piece". Runs of spaces may share a score, and words with them stand aside.
        best_first = sorted((piece for piece in scores if piece.strip(SPACE)), key=self._rank.get)
        if len({scores[piece] for piece in best_first}) < len(best_first):
            raise ValueError("pieces of this model have equal scores")
        places = {piece: place for place, piece in enumerate(best_first)}
        self._none = len(best_first)
        self._at_place = np.array([self._ids[piece] for piece in best_first], dtype=np.int32)
        self._letters = np.full(0x110000, -1, dtype=np.int32)
        for code in range(128):
            self._letters[code] = self._bytes[code]
        pairs = []
        for piece, i in self._ids.items():
            if len(piece) == 1:
                self._letters[ord(piece)] = i
            for k in range(1, len(piece)):
                if piece in places and piece[:k] in self._ids and piece[k:] in self._ids:
                    pairs.append((self._ids[piece[:k]] << 32 | self._ids[piece[k:]], places[piece]))
        self._pairs, self._unions = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T.copy()
        self._known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word of any length, by merging pairs from its agenda."""
        ids, rank, symbols = self._ids, self._rank, list(word)
        count = len(symbols)
        agenda = []
        for k in range(count - 1):
            pair = symbols[k] + symbols[k + 1]
            if pair in ids:
                agenda.append((rank[pair], k, k + 1, pair))
        heapq.heapify(agenda)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while agenda:
            _, a, b, pair = heapq.heappop(agenda)
            # An entry is stale when one of its symbols has grown or gone since.
            if after[a] != b or len(symbols[a]) + len(symbols[b]) != len(pair) or not symbols[a]:
                continue
            symbols[a], symbols[b] = pair, ""
            after[a] = c = after[b]
            if c < count:
                before[c] = a
                wider = pair + symbols[c]
                if wider in ids:
                    heapq.heappush(agenda, (rank[wider], a, c, wider))
            c = before[a]
            if c >= 0:
                wider = symbols[c] + pair
                if wider in ids:
                    heapq.heappush(agenda, (rank[wider], c, a, wider))
        out: list[int] = []
        for symbol in symbols:
            if symbol in ids:
                out.append(ids[symbol])
            elif symbol:
                out += [self._bytes[b] for b in symbol.encode()]
        return out

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places in the order of scores of the pieces that neighbours make together."""
        code = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, code), len(self._pairs) - 1)
        return np.where(self._pairs[at] == code, self._unions[at], self._none).astype(np.int32)

    def _merge_together(self, words: list[str], symbols: np.ndarray) -> None:
        """Remember the ids of words of one length, given the single characters' ids."""
        names, known = np.arange(len(words)), self._known
        agenda = self._union(symbols[:, :-1], symbols[:, 1:])
        # Every word that goes on loses one symbol in each turn, so widths stay equal.
        for width in range(symbols.shape[1], 0, -1):
            rows = np.arange(len(names))
            best = agenda.argmin(axis=1) if width > 1 else np.zeros(len(names), dtype=np.int64)
            place = agenda[rows, best] if width > 1 else np.full(len(names), self._none)
            going = place < self._none
            if not going.all():
                for name, ids in zip(names[~going].tolist(), symbols[~going], strict=True):
                    known[words[name]] = ids.tobytes()
                names, symbols, agenda, best, place = names[going], symbols[going], agenda[going], best[going], place[going]
                rows = rows[: len(names)]
            if not len(names):
                break
            symbols[rows, best] = self._at_place[place]
            stays = np.ones(symbols.shape, dtype=bool)
            stays[rows, best + 1] = False
            symbols = symbols[stays].reshape(len(names), width - 1)
            stays = np.ones(agenda.shape, dtype=bool)
            stays[rows, best] = False
            agenda = agenda[stays].reshape(len(names), width - 2)
            for shift in (-1, 0):
                some = np.flatnonzero((best + shift >= 0) & (best + shift < width - 2))
                at = best[some] + shift
                agenda[some, at] = self._union(symbols[some, at], symbols[some, at + 1])

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before, and compare their ids with the library's."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, same in by_length.items():
            if length <= SHORT_CHARS:
                codes = np.frombuffer("".join(same).encode("utf-32-le"), dtype=np.uint32)
                symbols = self._letters[codes].reshape(len(same), length)
                plain = (symbols >= 0).all(axis=1) & ((symbols == self._letters[ord(SPACE)]).sum(axis=1) < 2)
                self._merge_together([same[k] for k in np.flatnonzero(plain)], symbols[plain])
                same = [same[k] for k in np.flatnonzero(~plain)]
            for word in same:
                self._known[word] = np.array(self.merge(word), dtype=np.int32).tobytes()
        # A line break in front keeps the library from adding a space to the word.
        for word, ids in zip(words, self.library.encode(["\n" + word for word in words], num_threads=1), strict=True):
            if np.array(ids[self._lead :], dtype=np.int32).tobytes() != self._known[word]:
                raise ValueError(f"sentencepiece encodes {word!r} otherwise")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with the end id behind and nothing in front."""
        split = [_WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list(set(chain.from_iterable(split)).difference(self._known))
        self._learn(new)
        ids, end = self._known.__getitem__, np.array([self.library.eos_id()], dtype=np.int32).tobytes()
        encoded = [np.frombuffer(b"".join(map(ids, words)) + end, dtype=np.int32) for words in split]
        for word in new:
            if len(word) > SHORT_CHARS:
                del self._known[word]
        return encoded

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts of lists of ids, as the library gives them."""
        return [self.library.decode(own.tolist()) for own in ids]


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of each document's text and the text they decode to.

    Returns ``doc_id``, ``ids`` (with the model's end id last) and ``decoded``,
    one row for each row of ``docs``. A null text counts as empty. The model
    file is read here and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or PieceCodec(model)
            texts, row = batch.column(1), 0
            while row < batch.num_rows:
                part, chars = [], 0
                while row + len(part) < batch.num_rows and chars < TEXT_CHARS:
                    part.append(texts[row + len(part)].as_py() or "")
                    chars += len(part[-1])
                ids = codec.encode(part)
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                flat = np.concatenate(ids)
                columns = [
                    batch.column(0).slice(row, len(part)),
                    pa.ListArray.from_arrays(offsets, pa.array(flat)),
                    pa.array(codec.decode(ids), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])
                row += len(part)

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
