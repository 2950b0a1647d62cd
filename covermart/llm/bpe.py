"""Byte-level BPE encoding and decoding.

Texts are cut into pieces at spaces that start a word, so a piece never shares
a merge with its neighbour, and each distinct piece is merged once per worker.
A word is merged over two contiguous arrays: the boundaries of its parts and,
beside them, the rank of each adjacent pair. The smallest rank is found by
scanning, its boundary is deleted and the two neighbouring ranks are looked up
again. Words of more than ``SHORT`` bytes keep the same pairs in a heap, so a
text without spaces costs n log n, not n squared.
"""

from __future__ import annotations

import heapq
import json
import struct
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from covermart.llm.columns import id_and_text
from covermart.llm.memo import Memo

SHORT = 96
_NO_RANK = 1 << 60
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies of this family split a text into words.
_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACES}\p{{L}}\p{{N}}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
#: A space that is not directly before a word: such texts are split by _WORDS alone.
_LOOSE_SPACE = regex.compile(rf" (?:[{_SPACES}]|$)")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file:
    printable Latin-1 bytes stand for themselves, the rest for 256 onwards."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    others = (b for b in range(256) if b not in set(plain))
    return letters | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes and decodes with a ``tokenizers`` byte-level BPE file, as that
    library does with its default settings: a special token's string in a text
    becomes that token."""

    def __init__(self, spec: str):
        """``spec``: the JSON text of the vocabulary file."""
        data = json.loads(spec)
        letters = byte_letters()
        vocab = data["model"]["vocab"]
        self.byte_ids = [0] * 256
        self.tokens: list[bytes] = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in data["added_tokens"])]))
        for token, i in vocab.items():
            self.tokens[i] = bytes(letters[c] for c in token)
            if len(token) == 1:
                self.byte_ids[letters[token]] = i
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.pairs.setdefault((vocab[left], vocab[right]), (rank, vocab[left + right]))
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.word = Memo(lambda word: pack_ids(self.merge(word.encode())))
        self.bare = Memo(self._words)
        self.after_space = Memo(lambda piece: self._words(" " + piece))

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > SHORT:
            return self._merge_long(ids)
        pairs = self.pairs
        none = (_NO_RANK, -1)
        # ranks[i] belongs to the boundary between parts i and i + 1.
        ranks = [pairs.get(p, none) for p in zip(ids, ids[1:])]
        while ranks:
            least = min(ranks)
            if least[0] == _NO_RANK:
                break
            i = ranks.index(least)
            ids[i] = least[1]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = pairs.get((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = pairs.get((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        pairs, n = self.pairs, len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(*pairs[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in pairs]
        heap = [(rank, i, merged, p) for rank, merged, i, p in heap]
        heapq.heapify(heap)
        while heap:
            _, i, merged, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (found := pairs.get((ids[a], ids[b]))):
                    heapq.heappush(heap, (found[0], a, found[1], (ids[a], ids[b])))
        return [x for x in ids if x >= 0]

    def _words(self, text: str) -> bytes:
        return b"".join(self.word.many(_WORDS.findall(text)))

    def _segment(self, text: str) -> bytes:
        """The ids of a text that holds no special token."""
        if _LOOSE_SPACE.search(text):
            return self._words(text)
        first, *rest = text.split(" ")
        return b"".join([self.bare(first), *self.after_space.many(rest)])

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return self._segment(text) if text else b""
        return b"".join(pack_ids([self.special[part]]) if part in self.special else self._segment(part)
                        for part in self.special_pattern.split(text) if part)

    def decode(self, ids: bytes) -> str:
        """The text of ids packed as ``encode`` packs them, special tokens
        included; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_loaded: dict[str, ByteBpe] = {}


def load(spec: str) -> ByteBpe:
    """One codec per worker process and vocabulary, with its cache of words."""
    if spec not in _loaded:
        _loaded.clear()
        _loaded[spec] = ByteBpe(spec)
    return _loaded[spec]


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    ``vocabulary`` is the path of a ``tokenizers`` byte-level BPE file. Returns
    one row per input row: ``doc_id``, ``ids`` (binary: little-endian unsigned
    32-bit ids) and ``decoded``. A null or empty text has no ids and decodes to
    an empty text; repeated rows are each encoded; other columns are dropped.
    """
    return _map_batches(docs, vocabulary, id_col, text_col, "ids binary, decoded string",
                        lambda codec, text: (ids := codec.encode(text), codec.decode(ids)))


def digest_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode_documents``, with each result reduced to its size and SHA-256:
    ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``. Digests are
    taken beside the codec, so the ids never travel between processes."""
    from hashlib import sha256

    def digest(codec: ByteBpe, text: str) -> tuple:
        ids = codec.encode(text)
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(codec.decode(ids).encode("utf-8")).hexdigest()

    return _map_batches(docs, vocabulary, id_col, text_col,
                        "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _map_batches(docs, vocabulary, id_col, text_col, columns, row) -> DataFrame:
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    source = id_and_text(docs, id_col, text_col)
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [row(codec, text) for text in part.column("text").to_pylist()]
                frame = pd.DataFrame(rows, columns=names)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(frame[c]) for c in names)], ["doc_id", *names])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {columns}")
