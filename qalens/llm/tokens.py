"""Counting word pieces with one pass over each word.

A word splits greedily into the longest pieces of a vocabulary. Counting
them needs no pieces: the vocabulary is a trie whose failure links say where
matching goes on once the current path ends, and how many pieces are done by
then. Each character is read once, however long the pieces are.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

REMEMBERED = 300_000  # words whose counts a task keeps at a time
MARK = "\N{LOWER ONE EIGHTH BLOCK}"  # stands before every word in a sentencepiece vocabulary


class PieceCounter:
    """``first`` pieces may start a word, ``later`` ones continue it.

    An empty one among the first is the mark before a word as a piece of its
    own: any later piece can follow it. ``by_bytes`` tells that a character
    which no piece covers splits into one piece for each of its UTF-8 bytes.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str], by_bytes: bool = False):
        self.by_bytes = by_bytes
        self.edges: list[dict[str, int]] = [{}, {}]  # 0: a word starts; 1: it goes on
        piece = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for text in pieces:
                node = root
                for letter in text:
                    if letter not in self.edges[node]:
                        self.edges[node][letter] = len(self.edges)
                        self.edges.append({})
                        piece.append(False)
                    node = self.edges[node][letter]
                piece[node] = True
        # Where to go on if a node has no edge, and the pieces that are done then; -1: the word cannot be split.
        self.fail = [-1] * len(self.edges)
        self.done = [0] * len(self.edges)
        if piece[0] or by_bytes:
            self.fail[0], self.done[0] = 1, 1 if piece[0] else len(MARK.encode())
        waiting = deque((0, 1))
        while waiting:
            node = waiting.popleft()
            for letter, child in self.edges[node].items():
                if piece[child]:
                    self.fail[child], self.done[child] = 1, 1
                else:
                    at, done = self.fail[node], self.done[node]
                    while at >= 0 and letter not in self.edges[at]:
                        done += self.done[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[child], self.done[child] = self.edges[at][letter], done
                    elif by_bytes:
                        self.fail[child], self.done[child] = 1, done + len(letter.encode())
                waiting.append(child)

    def count(self, word: str) -> int:
        """The number of pieces of a word; 1, an unknown word, where pieces don't cover it."""
        edges, fail, done = self.edges, self.fail, self.done
        node = total = 0
        for letter in word:
            while letter not in edges[node]:
                total += done[node]
                node = fail[node]
                if node < 0:
                    if not self.by_bytes:
                        return 1
                    total += len(letter.encode())
                    node = 1
                    break
            else:
                node = edges[node][letter]
        while node != 1:
            total += done[node]
            node = fail[node]
            if node < 0:
                return 1
        return total


def read_pieces(path: str) -> tuple[list[str], list[str], bool]:
    """Pieces of a sentencepiece model: those that start a word, those within one, and whether it has pieces for bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in numbers if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p[1:] for p in pieces if p.startswith(MARK)], pieces, any(map(model.is_byte, numbers))


def token_count(text: Column, counter: PieceCounter, spark) -> Column:
    """The pieces of all words of a text, split at white space; 0 for a null or empty text."""
    shared = spark.sparkContext.broadcast(counter)

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        for batch in texts:
            totals = []
            for text in batch:
                total = 0
                for word in (text.as_py() or "").split():
                    pieces = known.get(word)
                    if pieces is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        pieces = known[word] = shared.value.count(word)
                    total += pieces
                totals.append(total)
            yield pa.array(totals, pa.int64())

    return count(text)
