"""Byte-pair encoding by one pass over prefixes, and decoding.

Byte-pair merging gives every prefix of a piece of text exactly one last
token.  The set of all suffixes of tokens serves as an automaton that is read
backwards from each byte and finds all tokens ending there; of these, the last
token is the one that stands beside the last token of the text before it
without any merge across their border.  Following the last
tokens back from the end gives the ids that merging would give, in time
linear in the piece.

Vocabularies are read from a ``tokenizers`` JSON file with a byte-level model.
The file is opened where the work runs, so its path must exist on every
executor.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from martforge.sources.tables import read_table

#: How byte-level vocabularies cut text before merging.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A single space between other characters always starts a piece, so text is first cut there.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Where white space stands alone everywhere, a plain split at spaces finds the same places faster.
NEIGHBOURING_SPACE = re.compile(r"\s\s|^\s|\s\Z")
#: Strings whose ids are remembered per worker, and the longest such string.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 64
#: Texts encoded between two results.
ROWS = 256


class _Memory(dict):
    """Results of a function by argument; starts anew when full, so its size is bounded."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        found = self.function(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and their automaton; ``encode`` packs ids as little-endian 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, letters = spec["model"], byte_letters()
        if model["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} holds no byte-level BPE model")
        ids = model["vocab"]
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.rank, self.parts, self.merged = {}, {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            token, sides = ids[left + right], (ids[left], ids[right])
            self.merged[sides] = rank
            self.rank[token], self.parts[token] = rank, sides
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", [])):
            raise ValueError("added tokens that take in white space or match whole words only are not supported")
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.endings: dict[bytes, int] = {}
        for i, token in self.bytes.items():
            if i not in self.added.values():
                for start in range(1, len(token)):
                    self.endings.setdefault(token[start:], -1)
                self.endings[token] = i
        self.bytes |= {i: content.encode() for content, i in self.added.items()}
        self.length = np.zeros(max(self.bytes) + 1, np.int64)
        self.length[list(self.bytes)] = [len(b) for b in self.bytes.values()]
        self.begin = np.cumsum(self.length) - self.length
        self.all_bytes = np.frombuffer(b"".join(self.bytes[i] for i in sorted(self.bytes)), np.uint8)
        self.last_of: dict[bytes, int] = {}  # of short prefixes; words share many
        self.follows = _Memory(lambda pair: self.stands_beside(*pair))
        self.of_piece = _Memory(self.encode_piece)
        self.after_space = _Memory(self._encode_word)

    def stands_beside(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether merging leaves the border between two neighbouring tokens.

        Merges of either side are undone from the latest on.  If the symbols
        that then touch the border could merge earlier than the merge just
        undone, they would have, and the border would be gone.  Of equal
        merges the leftmost comes first.
        """
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                before, left = a, self.parts[left][1]
            else:
                before, right = b + 1, self.parts[right][0]

    @lru_cache(maxsize=None)
    def is_own_encoding(self, token: int) -> bool:
        """Whether merging the bytes of a token gives that token; some are never reached."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self.is_own_encoding(left) and self.is_own_encoding(right) and self.stands_beside(left, right, self.rank[token])

    def _last_token(self, text: bytes, end: int, last: list[int]) -> int:
        """The last token of ``text[:end]``, given those of all shorter prefixes."""
        for start in range(end - 1, -1, -1):
            token = self.endings.get(text[start:end])
            if token is None:
                break
            if token >= 0 and (self.follows[last[start - 1], token] if start else self.is_own_encoding(token)):
                if end <= LONGEST_REMEMBERED:
                    if len(self.last_of) >= REMEMBERED:
                        self.last_of.clear()
                    self.last_of[text[:end]] = token
                return token
        raise ValueError(f"the vocabulary has no tokens for {text[:end]!r}")

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece between cuts."""
        text = piece.encode("utf-8")
        whole = self.endings.get(text, -1)
        if whole >= 0 and self.is_own_encoding(whole):
            return struct.pack("<I", whole)
        last: list[int] = []
        for end in range(1, len(text) + 1):
            known = self.last_of.get(text[:end]) if end <= LONGEST_REMEMBERED else None
            last.append(self._last_token(text, end, last) if known is None else known)
        found, end = [], len(text)
        while end:
            found.append(last[end - 1])
            end -= len(self.bytes[last[end - 1]])
        return struct.pack(f"<{len(found)}I", *reversed(found))

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.of_piece.__getitem__, PIECE.findall(text)))

    def _encode_word(self, text: str) -> bytes:
        """Ids of what follows a single space, together with that space; a lone piece is remembered once."""
        pieces = PIECE.findall(" " + text)
        return self.encode_piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self.of_piece.__getitem__, pieces))

    def _encode_plain(self, text: str) -> bytes:
        first, *rest = SINGLE_SPACE.split(text) if NEIGHBOURING_SPACE.search(text) else text.split(" ")
        return self._encode_pieces(first) + b"".join(map(self.after_space.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        if self.cut is None:
            return self._encode_plain(text)
        out, done = [], 0
        for m in self.cut.finditer(text):
            out += [self._encode_plain(text[done : m.start()]), struct.pack("<I", self.added[m[0]])]
            done = m.end()
        return b"".join([*out, self._encode_plain(text[done:] if done else text)])

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4")
        length = self.length[tokens]
        at = np.repeat(self.begin[tokens] - np.cumsum(length) + length, length) + np.arange(length.sum())
        return self.all_bytes[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode(docs: DataFrame, path: str, decoded: str | None = None) -> DataFrame:
    """``docs`` with a column ``token_ids``: the text's ids, little-endian 32-bit integers in a row.

    With ``decoded``, a column of that name holds the text that the ids stand
    for.  NULL and empty texts have no ids.  Existing columns of these names
    are replaced.
    """
    docs = docs.drop("token_ids", *([decoded] if decoded else []))
    added = [StructField("token_ids", BinaryType()), *([StructField(decoded, StringType())] if decoded else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(path)
        for part in _parts(batches):
            ids = [own.encode(t.as_py() or "") for t in part.column("text")]
            columns = [pa.array(ids, pa.binary()), *([pa.array(map(own.decode, ids), pa.string())] if decoded else [])]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def decode(encoded: DataFrame, path: str, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ``token_ids`` stand for; NULL ids give an empty text."""
    encoded = encoded.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(path)
        for part in _parts(batches):
            text = pa.array([own.decode(t.as_py() or b"") for t in part.column("token_ids")], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, column])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField(column, StringType())]))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small runs of rows, so that few texts are held as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Count and digests of each document's ids and of the text decoded from them."""
    coded = encode(docs.select(F.col("doc_id").cast("long"), "text"), path, "decoded")
    return coded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents in ``folder`` with the default vocabulary."""
    return token_digests(read_table(spark, folder, "documents"), default_vocabulary())
