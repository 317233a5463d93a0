"""Token counts under a unigram vocabulary, without encoding each word anew.

The words of the texts go into a trie. Its nodes hold the best score of any
split of the letters so far into vocabulary pieces, and how many pieces that
split has. A new word only adds the nodes after the longest prefix it shares
with earlier words; the count at its last node is the word's number of tokens.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import text_or_empty

WORD_START = "▁"
#: Nodes that a task's trie may have before it starts anew.
TRIE_NODES = 1_000_000
#: Letters of a word that get nodes; what follows is rarely shared with another word.
SHARED_LETTERS = 1_000


class PrefixTrie:
    """Best splits of all prefixes seen, under ``pieces`` (piece -> log-probability).

    A letter that no piece holds costs one token for each of its UTF-8 bytes. Its score
    is ``letter_score`` and ``byte_score`` for each byte. Of equally good splits the
    shorter one counts. Memory doesn't grow with the longest word.
    """

    def __init__(self, pieces: dict[str, float], byte_score: float, letter_score: float = 0.0, max_nodes: int = TRIE_NODES):
        self.pieces, self.byte_score, self.letter_score, self.max_nodes = pieces, byte_score, letter_score, max_nodes
        self.longest = max(map(len, pieces), default=1)
        self._clear()

    def _clear(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.best: list[tuple[float, int]] = [(0.0, 0)]  # score, minus the number of tokens

    def count(self, word: str) -> int:
        """Tokens in the best split of ``word``."""
        if len(self.best) + min(len(word), SHARED_LETTERS) > self.max_nodes and len(self.best) > 1:
            self._clear()
        node, scores = 0, [self.best[0]]
        for end, letter in enumerate(word[:SHARED_LETTERS], 1):
            child = self.children[node].get(letter)
            if child is None:
                child = self.children[node][letter] = len(self.best)
                self.children.append({})
                self.best.append(self._forward(word, end, scores))
            node = child
            scores.append(self.best[node])
        for end in range(SHARED_LETTERS + 1, len(word) + 1):
            scores.append(self._forward(word, end, scores))
            if len(scores) > 2 * self.longest + SHARED_LETTERS:
                del scores[:-self.longest]
        return -scores[-1][1]

    def _forward(self, word: str, end: int, scores: list[tuple[float, int]]) -> tuple[float, int]:
        """Best split of the first ``end`` letters, given those of the prefixes before, longest last."""
        n_bytes = len(word[end - 1].encode("utf-8", "surrogatepass"))
        score, tokens = scores[-1]
        best = score + self.letter_score + n_bytes * self.byte_score, tokens - n_bytes
        for length in range(1, min(self.longest, end) + 1):
            piece = self.pieces.get(word[end - length:end])
            if piece is not None:
                score, tokens = scores[-length]
                best = max(best, (score + piece, tokens - 1))
        return best


def read_pieces(model_file: str) -> tuple[dict[str, float], float, float]:
    """Pieces of a SentencePiece model with log-probabilities, and the scores of a byte and of
    a letter that no piece holds.

    A unigram model has log-probabilities of its own; an unknown letter then lies 10 below
    the least likely piece, as in the SentencePiece library. Models of merges score their pieces by whole
    numbers, which only rank them. Such pieces are weighted by Zipf's law: the k-th most
    frequent one has a share of 1 / k.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = [k for k in range(model.get_piece_size())
             if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    scores = {model.id_to_piece(k): model.get_score(k) for k in plain}
    if not all(score.is_integer() for score in scores.values()):
        return scores, 0.0, min(scores.values()) - 10
    ranked = sorted(scores, key=lambda piece: -scores[piece])
    total = math.log(sum(1 / k for k in range(1, len(ranked) + 1)))
    pieces = {piece: -math.log(rank) - total for rank, piece in enumerate(ranked, 1)}
    return pieces, -2 * math.log(len(ranked) + 1) - total, 0.0


@lru_cache(maxsize=2)
def _trie(model_file: str) -> PrefixTrie:
    return PrefixTrie(*read_pieces(model_file))


def count_tokens(docs: DataFrame, model_file: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` (long): tokens of the whole text, split at white space.

    ``model_file`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.
    NULL and blank texts have no tokens. A column named ``n_tokens`` is replaced.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        words = [Counter(t.split()) for t in texts]
        trie = _trie(path)
        # Sorted words share long prefixes with the one before.
        counts = {w: trie.count(WORD_START + w) for w in sorted(set().union(*words))}
        return pd.Series([sum(n * counts[w] for w, n in ws.items()) for ws in words], dtype="int64")

    return docs.withColumn("n_tokens", tokens(text_or_empty(text_col)))
