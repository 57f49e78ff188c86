"""Byte-pair encoding of texts with the vocabulary of a given tokenizer file, and decoding.

A task takes its partition in pieces.  It lays out all distinct words of a piece
that it has not met before side by side, and indexes every mergeable pair with all
its positions.  Ranks are applied in ascending order, each at all its positions at
once, and only the lists of the pairs beside a merge change.  So the work grows with
the merges made, not with the words times the ranks.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from freightline.llm.hashing import pieces

#: Characters whose lower case and classes no Unicode version changes: printable ASCII to Latin Extended-A.
_SETTLED = re.compile("[ -~\xa1-\u012f]*")
#: Distinct words whose tokens a task remembers.
_REMEMBERED = 300_000
_PIECE = 4 << 20
_GONE = -2


class PairVocabulary:
    """Tokens, merges and text rules of a tokenizer file with byte letters and word-end tokens.

    The file's own normaliser and word pattern say what a word is; merging is done here.
    """

    def __init__(self, definition: str):
        spec, library = json.loads(definition), Tokenizer.from_str(definition)
        model, added = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.plain_words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.byte_letters = {c: "".join(w for w, _ in self.split(c)) for c in map(chr, range(0xA1, 0x130))}
        self.pairs = [(self.ids[left], self.ids[right]) for left, right in model["merges"]]
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b])
                       for rank, (a, b) in enumerate(model["merges"])}
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self.added_parts = re.compile("(" + "|".join(map(re.escape, added)) + ")").split if added else None
        self.names = [""] * (1 + max(*self.ids.values(), *added.values(), 0))
        for token, i in (self.ids | added).items():
            self.names[i] = token
        self.remembered: dict[str, bytes] = {}

    def words(self, chunk: str) -> list[str]:
        """The words of a stretch of text, in the vocabulary's byte letters."""
        if _SETTLED.fullmatch(chunk):
            found = self.plain_words(chunk.lower())
            return found if chunk.isascii() else ["".join(self.byte_letters.get(c, c) for c in w) for w in found]
        return [word for word, _ in self.split(self.normalize(chunk))]

    def parts(self, chunk: str) -> list[str]:
        """Words and added tokens, which stand for themselves wherever they occur."""
        if not self.added_parts or "<" not in chunk:
            return self.words(chunk)
        return [w for i, part in enumerate(self.added_parts(chunk)) if part
                for w in ([part] if i % 2 else self.words(part))]

    def merge(self, words: Iterable[str]) -> dict[str, bytes]:
        """The token ids of each word, packed as 32-bit integers."""
        ids, end, merges, words = self.ids, self.end, self.merges, list(words)
        symbols, starts = [-1], []
        for word in words:
            starts.append(len(symbols))
            symbols += [ids[c] for c in word[:-1]]
            symbols += (ids[word[-1] + end], -1)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        where: defaultdict[int, list[int]] = defaultdict(list)
        for at, pair in enumerate(zip(symbols, symbols[1:])):
            if pair in merges:
                where[merges[pair][0]].append(at)
        active = list(where)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right = self.pairs[rank]
            new = merges[left, right][1]
            places = where.pop(rank)
            for at in sorted(places) if left == right else places:
                gone = after[at]
                if symbols[at] != left or symbols[gone] != right:
                    continue  # an earlier merge took one of the two
                symbols[at], symbols[gone] = new, _GONE
                behind, ahead = after[gone], before[at]
                after[at], before[behind] = behind, at
                for place, pair in (ahead, (symbols[ahead], new)), (at, (new, symbols[behind])):
                    found = merges.get(pair)
                    if found:
                        if found[0] not in where:
                            heapq.heappush(active, found[0])
                        where[found[0]].append(place)
        packed = np.array(symbols, "<i4")
        ends = np.flatnonzero(packed == -1)
        kept = packed >= 0
        bounds = 4 * np.concatenate([[0], np.cumsum(kept)])[ends]
        data = packed[kept].tobytes()
        return {word: data[a:b] for word, a, b in zip(words, bounds.tolist(), bounds[1:].tolist())}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The packed token ids of each text; the words of all texts are merged together."""
        chunks = [(t or "").replace("\n", " ").split(" ") for t in texts]  # a word never reaches over a blank
        parts = {c: self.parts(c) for c in set().union(*chunks)}
        if len(self.remembered) > _REMEMBERED:
            self.remembered.clear()
        known = self.remembered | self.added
        new = self.merge({w for found in parts.values() for w in found if w not in known})
        self.remembered |= new
        known |= new
        coded = {c: b"".join([known[w] for w in found]) for c, found in parts.items()}
        return [b"".join([coded[c] for c in text]) for text in chunks]

    def decode(self, ids: bytes) -> str:
        """The tokens' names, separated by blanks: the file names no other way to put them together."""
        names = self.names
        return " ".join([names[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> PairVocabulary:
    return PairVocabulary(definition)


def _shared(docs: DataFrame, vocabulary: str):
    with open(vocabulary, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, without tokens added at its start or end.

    ``vocabulary`` is a tokenizer file (JSON), which the driver reads and sends along.
    Returns id, n_tokens and ids: the token ids packed as little-endian unsigned
    32-bit integers, the way training shards store them.  A NULL or empty text has none.
    Rows are encoded one by one, so repeated rows, ids and NULL ids stay as they are.
    """
    definition = _shared(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(definition.value)
        for piece in pieces(batches, size=_PIECE):
            ids = tokens.encode(piece.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "n_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_tokens long, ids binary"))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``text``, decoded from the packed ``ids``, added tokens included, to encoded rows."""
    definition = _shared(encoded, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(definition.value)
        for piece in pieces(batches, "ids", _PIECE):
            texts = [tokens.decode(ids or b"") for ids in piece.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(texts, pa.string())],
                                             names=[*piece.schema.names, "text"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))


def token_ids_job(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text decoded from them.

    Without a ``vocabulary`` the 49,000-entry one in the folder TOKENIZER_DIR is used.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return decode(encode(docs, path), path).select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
