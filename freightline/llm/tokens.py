"""Token counts that follow edits.

A text is cut into segments at places where the tokenizer always starts anew,
and each segment's tokens are counted once.  The counts are the leaves of a
segment tree.  An edit encodes again only the segments that it touches, and
neighbours where the cut between them no longer holds, and then updates the
sums on the way to the root.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-level vocabularies split text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters in a segment, at least.
SEGMENT = 512
#: No pre-token reaches from other characters into white space.
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: E-mail addresses, internet addresses, long numbers and keys, and what replaces them.
PERSONAL = re.compile(r"(?P<mail>[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
                      r"|(?P<address>\b\d{1,3}(?:\.\d{1,3}){3}\b)|(?P<number>\b\d{13,19}\b)|(?P<key>\b[0-9a-f]{32,}\b)")

Edit = tuple[int, int, str]


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs})


class TokenTree:
    """Token counts of a text's segments, with sums over ranges of them."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.parts, at = count, [], 0
        while at < len(text):
            cut = _CUT.search(text, at + SEGMENT)
            end = cut.start() if cut else len(text)
            self.parts.append(text[at:end])
            at = end
        self.encoded = len(self.parts)
        self.leaves = 1 << max(0, len(self.parts) - 1).bit_length()
        self.tokens, self.chars = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for i, part in enumerate(self.parts):
            self.tokens[self.leaves + i], self.chars[self.leaves + i] = count(part), len(part)
        for i in range(self.leaves - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]

    def _set(self, part: int, text: str) -> None:
        self.parts[part], i = text, self.leaves + part
        self.tokens[i], self.chars[i] = self.count(text) if text else 0, len(text)
        self.encoded += bool(text)
        while i > 1:
            i //= 2
            self._add_up(i)

    def _leaf(self, at: int) -> tuple[int, int]:
        """The segment that holds a character, and where in it."""
        i = 1
        while i < self.leaves:
            i *= 2
            if at >= self.chars[i] and self.chars[i + 1]:
                at -= self.chars[i]
                i += 1
        return i - self.leaves, at

    @property
    def total(self) -> int:
        return self.tokens[1]

    def edit(self, start: int, stop: int, new: str) -> None:
        """Replaces the characters from start to stop."""
        if not self.parts:
            self.__init__(new, self.count)
            return
        first, inner = self._leaf(start)
        last, _ = self._leaf(max(start, stop - 1))
        old = "".join(self.parts[first:last + 1])
        text = old[:inner] + new + old[inner + stop - start:]
        holds = lambda left, right: bool(_CUT.match(left[-1:] + right[:1], 1))
        while first and not (text and (not self.parts[first - 1] or holds(self.parts[first - 1], text))
                             and self.parts[first - 1]):
            first -= 1
            text = self.parts[first] + text
        while last + 1 < len(self.parts) and not (text and self.parts[last + 1] and holds(text, self.parts[last + 1])):
            last += 1
            text += self.parts[last]
        self._set(first, text)
        for i in range(first + 1, last + 1):
            if self.parts[i]:
                self._set(i, "")


def personal_data(text: str) -> Iterable[Edit]:
    """Edits that replace personal data and keys by the name of their kind."""
    return [(m.start(), m.end(), f"<{m.lastgroup}>") for m in PERSONAL.finditer(text)]


def token_counts(docs: DataFrame, vocabulary: str, edits: Callable[[str], Iterable[Edit]] = personal_data,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text before and after its edits.

    ``vocabulary`` is a file of byte-level BPE ranks; the driver reads it and
    sends it along.  ``edits`` gives (start, stop, new text) by places in the
    original, in order and without overlap.  Returns id, n_tokens, n_edits,
    n_tokens_after, n_segments and n_encoded_again.  A NULL or empty text has
    no tokens.  Rows are counted one by one, without a shuffle.
    """
    with open(vocabulary, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks.value).encode_ordinary
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                tree = TokenTree(text, lambda part: len(encode(part)))
                before, segments, changes = tree.total, tree.encoded, list(edits(text))
                for start, stop, new in reversed(changes):  # from the end, so that places stay right
                    tree.edit(start, stop, new)
                rows.append((before, len(changes), tree.total, segments, tree.encoded - segments))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in columns)],
                                             names=["id", *_COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
               .mapInArrow(run, f"id {kind}, " + ", ".join(f"{c} long" for c in _COUNTS))


_COUNTS = ("n_tokens", "n_edits", "n_tokens_after", "n_segments", "n_encoded_again")


def redacted_token_counts_job(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document, as it is and with personal data replaced.

    Without a ``vocabulary`` the 50,000-entry one in the folder TOKENIZER_DIR is used.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), path).withColumnRenamed("id", "doc_id")
