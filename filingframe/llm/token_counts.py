"""Token counts of whole texts under a unigram vocabulary, without building tokens.

An Aho-Corasick automaton lists every vocabulary piece found in a text; dynamic
programming over the end positions carries only the best score and its number of
pieces. Ties follow the tokenizer: a later candidate replaces the best one only
with a strictly higher score, and candidates come longest first.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 500_000
_WORD = re.compile(" *[^ ]+| +")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; unknown characters become bytes or one unknown piece."""

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = True

    @property
    def splits_at_spaces(self) -> bool:
        """Whether no piece holds a space after another character, so words are independent."""
        return not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _ in self.pieces)


def read_vocabulary(path: str) -> Vocabulary:
    """The ordinary pieces of a SentencePiece model file."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = (i for i in range(len(sp)) if not (
        sp.is_byte(i) or sp.is_control(i) or sp.is_unused(i) or sp.is_unknown(i)))
    return Vocabulary(tuple((sp.id_to_piece(i), sp.get_score(i)) for i in plain),
                      any(sp.is_byte(i) for i in range(len(sp))))


def default_vocabulary_path() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCounter(dict):
    """Number of pieces per word, computed on first use and kept for later texts."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        self.as_bytes = vocabulary.byte_fallback
        self.by_word = vocabulary.splits_at_spaces

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        n = self[word] = self.pieces(word.replace(" ", SPACE))
        return n

    def pieces(self, text: str) -> int:
        """Pieces on the best path through the text."""
        n = len(text)
        best, count = [0.0] + [float("-inf")] * n, [0] * (n + 1)
        known, unknown_end = bytearray(n + 1), bytearray(n + 1)

        def settle(stop: int) -> None:
            score = best[stop - 1] + self.unknown
            if not known[stop] and score > best[stop]:
                best[stop], unknown_end[stop] = score, 1
                count[stop] = count[stop - 1] + (
                    len(text[stop - 1].encode()) if self.as_bytes else not unknown_end[stop - 1])

        done = 0
        for at, (length, score) in self.automaton.iter(text) if n else ():
            while done < at:
                done += 1
                settle(done)
            start, stop = at + 1 - length, at + 1
            score += best[start]
            if score > best[stop]:
                best[stop], count[stop] = score, count[start] + 1
            if length == 1:
                known[stop] = 1
        while done < n:
            done += 1
            settle(done)
        return count[n]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text, which the tokenizer starts with a space."""
        if not text:
            return 0
        if not self.by_word or (not self.as_bytes):
            return self.pieces(SPACE + text.replace(" ", SPACE))
        return sum(map(self.__getitem__, _WORD.findall(" " + text)))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_chars, n_tokens) for every row of the documents.

    Null and empty texts have no tokens. Rows are counted one by one, so repeated
    rows and null ids come back as they are; other columns are ignored. Pieces
    never cross from one word into the next in usual vocabularies, which lets each
    task score a repeated word once.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t or "") for t in texts], pa.int64()),
                 pa.array([counter.count(t) for t in texts], pa.int64())],
                ["doc_id", "n_chars", "n_tokens"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(
        counted, "doc_id long, n_chars long, n_tokens long")
