"""Byte-pair encoding and decoding with a published vocabulary file.

The rules come from a ``tokenizers`` JSON file of the kind that lower-cases the
text, drops white space and marks the ends of words. Words are merged on a
contiguous array of ranks: it holds the rank of each pair of neighbouring
parts, is scanned for its least value, loses that boundary and gets the ranks
of the two pairs beside it anew.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import text_or_empty, text_parts

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: From this many parts on, scanning the array costs more than keeping a heap.
SHORT_WORD = 200
NO_TOKEN = -1
#: Short words whose pieces a task remembers, at most: those used last.
CACHE_WORDS = 200_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it is
    printable Latin-1, else the next letter from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = [], 256
    for b in range(256):
        letters.append(chr(b if b in printable else spare))
        spare += b not in printable
    return letters


class BytePairEncoder:
    """Encodes texts to ids and decodes ids to text as the vocabulary file says."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            rules = json.load(f)
        ids: dict[str, int] = rules["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in rules["model"]["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        # The id of each byte inside a word and at its end; bytes without one give no token.
        letters, word_end = byte_letters(), rules["model"]["end_of_word_suffix"]
        self.inner = [ids.get(c, NO_TOKEN) for c in letters]
        self.final = [ids.get(c + word_end, NO_TOKEN) for c in letters]
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def merge(self, parts: list[int]) -> list[int]:
        """Merge the parts of a short word in place. ``ranks`` has one entry for each
        boundary between them."""
        rank, none = self.ranks.get, len(self.merged)
        ranks = [rank(a << 32 | b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < none:
            k = ranks.index(least)
            parts[k] = part = self.merged[least]
            del parts[k + 1], ranks[k]
            if k:
                ranks[k - 1] = rank(parts[k - 1] << 32 | part, none)
            if k < len(ranks):
                ranks[k] = rank(part << 32 | parts[k + 1], none)
        return parts

    def merge_long(self, parts: list[int | None]) -> list[int]:
        """The same merges for a word of thousands of parts, by a heap of pairs."""
        left, right = [*range(-1, len(parts) - 1)], [*range(1, len(parts) + 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(k: int) -> None:
            if k >= 0 and right[k] < len(parts):
                a, b = parts[k], parts[right[k]]
                if (rank := self.ranks.get(a << 32 | b)) is not None:
                    heapq.heappush(heap, (rank, k, a, b))

        for k in range(len(parts)):
            offer(k)
        while heap:
            rank, k, a, b = heapq.heappop(heap)
            nxt = right[k]
            if parts[k] != a or nxt >= len(parts) or parts[nxt] != b:
                continue
            parts[k], parts[nxt], right[k] = self.merged[rank], None, right[nxt]
            if right[k] < len(parts):
                left[right[k]] = k
            offer(left[k])
            offer(k)
        return [p for p in parts if p is not None]

    def encode_word(self, word: str) -> tuple[int, ...]:
        data = word.encode("utf-8")
        parts = [self.inner[b] for b in data]
        parts[-1] = self.final[data[-1]]
        found = self.merge(parts) if len(parts) <= SHORT_WORD else self.merge_long(parts)
        return tuple([i for i in found if i != NO_TOKEN] if NO_TOKEN in found else found)

    def remember(self) -> Callable[[str], tuple[int, ...]]:
        """``encode_word`` that remembers the words used last, for as long as the caller keeps it."""
        return lru_cache(CACHE_WORDS)(self.encode_word)

    def encode(self, text: str, encode_short: Callable[[str], tuple[int, ...]] | None = None) -> list[int]:
        """The ids of ``text``. The vocabulary's special tokens are recognised in it."""
        encode_short = encode_short or self.encode_word
        ids: list[int] = []
        for piece in self.specials.split(text) if self.specials else [text]:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            # Each letter is lower-cased alone, so a closing sigma stays a plain one.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            for word in self.words.findall(piece):
                ids.extend(encode_short(word) if len(word) <= SHORT_WORD else self.encode_word(word))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` joined by spaces, as for a vocabulary without a decoder."""
        return " ".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def encoder(vocabulary_file: str) -> BytePairEncoder:
    """One encoder for each vocabulary file in a process."""
    return BytePairEncoder(vocabulary_file)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, vocabulary_file: str, text_col: str = "text", decode: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` (array<int>) and, with ``decode``, the text that the
    ids give back as ``decoded``.

    NULL counts as an empty text, which has no ids and decodes to an empty text.
    Columns of these names are replaced.
    """

    columns = ["token_ids", "decoded"] if decode else ["token_ids"]

    @F.pandas_udf("token_ids array<int>" + ", decoded string" * decode)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = encoder(vocabulary_file)
        encode_short = bpe.remember()
        for texts in batches:
            for part in text_parts(texts):
                rows = []
                for text in part:
                    ids = bpe.encode(text, encode_short)
                    packed = np.array(ids, np.int32)
                    rows.append((packed, bpe.decode(ids)) if decode else (packed,))
                yield pd.DataFrame(rows, columns=columns)

    out = docs.withColumn("__bpe", run(text_or_empty(text_col)))
    return out.withColumns({c: F.col("__bpe")[c] for c in columns}).drop("__bpe")


def encoding_digests(docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with n_tokens, ids_sha256 and decoded_sha256 in place of the ids and
    texts of ``encode_texts``, to compare encodings without moving them.

    ids_sha256 is taken of the decimal ids joined by one space, decoded_sha256 of
    the decoded text in UTF-8, both in lower-case hexadecimal.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = encoder(vocabulary_file)
        encode_short = bpe.remember()
        for texts in batches:
            rows = []
            for text in texts:
                ids = bpe.encode(text, encode_short)
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    out = docs.withColumn("__bpe", run(text_or_empty(text_col)))
    return out.withColumns({c: F.col("__bpe")[c] for c in ("n_tokens", "ids_sha256", "decoded_sha256")}).drop("__bpe")
