"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut at multiples of the sequence length: full pieces are
sequences already, and the remainders go into a pool. Each further sequence is
the subset of the pool whose lengths sum closest to the sequence length
(minimum bin slack). The reachable sums are the bits of one integer, shifted
once per group of equal lengths; walking the saved bitsets backwards gives how
many pieces of each length to take.

Everything happens inside the task that reads the documents: nothing is
shuffled, and a task holds one pool of remainders, not its partition.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from string import punctuation

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from covermart.llm.bpe import byte_letters, pack_ids
from covermart.llm.columns import id_and_text
from covermart.llm.memo import Memo

#: Remainders that wait in a task's pool before a sequence is filled from them.
POOL = 1024
#: Words a task remembers the ids of (up to twice as many, some 300 MB).
WORDS = 600_000
#: Characters that Python counts as white space and the vocabularies' patterns don't.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest
    to ``capacity`` without passing it, with one of the longest among them.

    ``counts``: pieces by length, each length from 1 to ``capacity``.
    """
    longest = max(counts)
    mask = (1 << (capacity + 1)) - 1
    full = 1 << capacity
    reach = 1 << longest
    steps: list[tuple[int, int, int]] = []
    for length in sorted(counts, reverse=True):
        left, group = counts[length] - (length == longest), 1
        while left and reach < full:
            group = min(group, left)
            steps.append((length, group, reach))
            reach |= (reach << (length * group)) & mask
            left, group = left - group, group * 2
        if reach >= full:
            break
    total = reach.bit_length() - 1
    taken: dict[int, int] = defaultdict(int)
    taken[longest] = 1
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += group
            total -= length * group
    return dict(taken)


class Packer:
    """Fills sequences from pieces ``(doc_id, start, length, crc, doc_tokens, ids)``."""

    def __init__(self, capacity: int, first_id: int, pool: int = POOL):
        self.capacity, self.next_id, self.pool_size = capacity, first_id, pool
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self.next_id, offset
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        if piece[2] == self.capacity:
            yield from self._sequence([piece])
            return
        self.pool[piece[2]].append(piece)
        self.waiting += 1
        if self.waiting > self.pool_size:
            yield from self._sequence(self._take())

    def _take(self) -> list[tuple]:
        pieces = []
        for length, n in closest_fill({k: len(v) for k, v in self.pool.items()}, self.capacity).items():
            pieces += self.pool[length][-n:]
            del self.pool[length][-n:]
            if not self.pool[length]:
                del self.pool[length]
        self.waiting -= len(pieces)
        return pieces

    def finish(self) -> Iterator[tuple]:
        """Pack what is left. Where the last pieces don't fill a sequence, one
        is cut to fit; the very end becomes sequences of a power of two each,
        which need no padding."""
        rest: list[tuple] = []
        while self.waiting:
            pieces = self._take()
            if sum(p[2] for p in pieces) == self.capacity:
                yield from self._sequence(pieces)
            else:
                rest += pieces
        left = sum(p[2] for p in rest)
        rest.reverse()
        while left:
            room = size = min(self.capacity, 1 << (left.bit_length() - 1))
            pieces = []
            while room:
                piece = rest.pop()
                if piece[2] > room:
                    piece, tail = cut(piece, room)
                    rest.append(tail)
                pieces.append(piece)
                room -= piece[2]
            yield from self._sequence(pieces)
            left -= size


def make_piece(doc_id, ids: bytes, start: int, end: int, total: int) -> tuple:
    part = ids[4 * start:4 * end]
    return doc_id, start, end - start, zlib.crc32(part), total, part


def cut(piece: tuple, at: int) -> tuple[tuple, tuple]:
    doc_id, start, length, _, total, ids = piece
    return tuple((doc_id, start + a, b - a, zlib.crc32(part := ids[4 * a:4 * b]), total, part)
                 for a, b in ((0, at), (at, length)))


class WordIds:
    """Ids of whole texts by the ``tokenizers`` library, for byte-level
    vocabularies that fold case and drop white space: no token then spans two
    words, so each distinct word is tokenised once and remembered. Plain words
    go straight to the library's model, all others through its whole pipeline."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models

        self.tokenizer = Tokenizer.from_str(spec)
        model = {k: v for k, v in json.loads(spec)["model"].items() if v is not None}
        model["merges"] = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        # Words are remembered here; the library's own memory of them only costs time.
        self.model = getattr(models, model.pop("type"))(**model, cache_capacity=0)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        letters = byte_letters()
        self.letters = {b: letter for letter, b in letters.items()}
        self.word = Memo(self._word, WORDS)
        self.stem = Memo(self._stem, WORDS)
        self.other = Memo(self._whole)

    def _whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _stem(self, letters: str) -> bytes:
        spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.letters)
        return pack_ids([t.id for t in self.model.tokenize(spelled)])

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if stem.isascii() and stem.isalpha():
            found = self.stem(stem.lower())
            return found if len(stem) == len(word) else found + self.other(word[len(stem):])
        if stem.isalpha() and "\u03a3" not in stem:  # a capital sigma's lower case depends on its place
            lower = unicodedata.normalize("NFC", stem).lower()
            if lower.isalpha():
                end = word[len(stem):]
                return self.stem(lower) + (self.other(end) if end else b"")
        return self.other(word)

    def encode(self, text: str) -> bytes:
        if any(c in text for c in _SEPARATORS):
            return self._whole(text)
        return b"".join(self.word.many(text.split()))


_loaded: dict[str, WordIds] = {}


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 4096,
                   with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts and pack them into sequences of ``capacity`` tokens.

    ``vocabulary`` is the path of a ``tokenizers`` file whose pattern drops
    white space; ``end_id`` ends each document. Returns one row per piece:
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence and, unless
    ``with_ids`` is false, ``ids``. Each id lies in exactly one piece.

    A null or empty text is a document of the end id alone; repeated rows are
    packed once each; an empty table gives no pieces; other columns are dropped.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    source = id_and_text(docs, id_col, text_col)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset"]
    id_type = source.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if spec.value not in _loaded:
            _loaded.clear()
            _loaded[spec.value] = WordIds(spec.value)
        encode = _loaded[spec.value].encode
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        doc_type = pa.int64()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = dict(zip(names, zip(*rows)))
            kinds = dict.fromkeys(names, pa.int64()) | {"doc_id": doc_type}
            ids = columns.pop("ids")
            arrays = {n: pa.array(v, kinds[n]) for n, v in columns.items()}
            if with_ids:
                flat = pa.Array.from_buffers(pa.int32(), sum(map(len, ids)) // 4, [None, pa.py_buffer(b"".join(ids))])
                ends = pa.array([0, *columns["length"]], pa.int32())
                arrays["ids"] = pa.ListArray.from_arrays(pa.compute.cumulative_sum(ends), flat)
            return pa.RecordBatch.from_pydict(arrays)

        rows: list[tuple] = []
        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = encode(text) + end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        rows += packer.add(make_piece(doc_id, ids, start, min(start + capacity, total), total))
                    if len(rows) >= 4096:
                        yield batch_of(rows)
                        rows = []
        rows += packer.finish()
        for at in range(0, len(rows), 4096):
            yield batch_of(rows[at:at + 4096])

    schema = (f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + ", ids array<int>" * with_ids)
    return source.mapInArrow(run, schema)
