"""Byte-pair encoding and decoding with a published byte-level vocabulary.

A text is cut into words, and each word into tokens by its own merges.  A short word is
held as a contiguous array of part boundaries with the rank of each adjacent pair beside
it: scan for the lowest rank, delete that boundary, refresh the two neighbouring ranks.
For a word of a few letters nothing beats that scan; a run of thousands of letters takes
the same merges from a heap.  Every task keeps the words it met most recently, so a
frequent word is merged once per task and not once per occurrence.
"""

from __future__ import annotations

import heapq
import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.arrow import with_arrow_columns
from dunlin.llm.tables import read_table

#: Contractions, letters, digits and symbols, each with one leading space, and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SHORT_BYTES = 64
CACHED_WORDS = 400_000
NO_RANK = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable characters stand for themselves, the other bytes for letters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary(dict):
    """Maps a word's text to its token ids, packed as 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.of_byte = [0] * 256
        for letter, b in letters.items():
            self.of_byte[b] = vocab[letter]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        ids = [self.of_byte[b] for b in raw]
        ids = self.merge_short(ids) if len(ids) <= SHORT_BYTES else self.merge_long(ids)
        packed = np.array(ids, np.int32).tobytes()
        if len(raw) <= SHORT_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def merge_short(self, parts: list[int]) -> list[int]:
        """Merge by scanning the adjacent ranks; ``parts`` holds the token of each part."""
        look, none = self.merges.get, (NO_RANK, -1)
        ranks = [look(pair, none) for pair in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best[0] == NO_RANK:
                break
            at = ranks.index(best)
            parts[at] = best[1]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = look((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = look((parts[at], parts[at + 1]), none)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges, lowest rank and leftmost first, from a heap of linked parts."""
        n, look = len(parts), self.merges.get
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(m[0], i, m[1], parts[i], parts[i + 1]) for i in range(n - 1) if (m := look((parts[i], parts[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, token, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = token, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := look((token, parts[k])):
                    heapq.heappush(heap, (m[0], i, m[1], token, parts[k]))
            if (h := before[i]) >= 0 and (m := look((parts[h], token))):
                heapq.heappush(heap, (m[0], h, m[1], parts[h], token))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """The token ids of a text, packed; special tokens in the text keep their own ids."""
        if self.splitter is None or not any(s in text for s in self.special):
            return b"".join(map(self.__getitem__, WORDS.findall(text)))
        return b"".join(np.int32(self.special[part]).tobytes() if part in self.special
                        else b"".join(map(self.__getitem__, WORDS.findall(part)))
                        for part in self.splitter.split(text))


_loaded: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per Python process."""
    if path not in _loaded:
        _loaded[path] = Vocabulary(path)
    return _loaded[path]


def encode(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text (NULL and empty texts: an empty array).

    ``vocabulary_path`` must exist on every machine, as the installed libraries do.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        vocab = vocabulary(vocabulary_path)
        packed = [vocab.encode(t) if t else b"" for t in texts.to_pylist()]
        offsets = np.zeros(len(packed) + 1, np.int32)
        np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))]

    return with_arrow_columns(df, text, compute, f"{ids} array<int>")


def decode(df: DataFrame, vocabulary_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of every id array, special tokens included (NULL: an empty text)."""
    def compute(arrays: pa.Array) -> list[pa.Array]:
        token = vocabulary(vocabulary_path).token_bytes.__getitem__
        return [pa.array([b"".join(map(token, a)).decode("utf-8", "replace") if a else "" for a in arrays.to_pylist()],
                         pa.string())]

    return with_arrow_columns(df, ids, compute, f"{text} string")


def token_digests(df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode every text and reduce both results to counts and SHA-256 digests."""
    coded = decode(encode(df.select("doc_id", "text"), vocabulary_path).drop("text"), vocabulary_path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table, by the 50k vocabulary."""
    return token_digests(read_table(spark, data_dir, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
