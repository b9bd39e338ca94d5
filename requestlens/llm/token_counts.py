"""Token counts under a unigram vocabulary, scored over a trie of words.

A word is segmented into the vocabulary pieces with the highest total
log-probability. The best score of a prefix depends on the prefix alone, so
the distinct words of a batch are put in a trie and every shared prefix is
scored once; a word's token count is read where it ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.llm.tables import text_or_empty

WORD_START = "▁"
CACHED_WORDS = 800_000
TEXTS_AT_ONCE = 256


def ranked_pieces(model_path: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with log-probabilities by Zipf's law of their rank.

    A merge vocabulary lists its pieces from frequent to rare but has no
    probabilities; the piece of rank r gets a share in proportion to 1/r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class TrieCounter:
    """Token counts of words; an unknown character costs one token per UTF-8 byte.

    `counts` may be a table that other counters with the same scores have filled.
    """

    def __init__(self, scores: dict[str, float], counts: dict[str, int] | None = None):
        self._pieces: dict[str, float | None] = {p[:n]: None for p in scores for n in range(1, len(p))}
        self._pieces |= scores
        self._unknown = min(scores.values(), default=0.0) - 10.0
        self.counts = {} if counts is None else counts

    def learn(self, words: set[str]) -> None:
        """Count the tokens of the words not yet known.

        Sorted words are the leaves of their trie from left to right. The
        lists hold the trie's path to the current word, entry n for its first
        n characters; the next word keeps what it shares and adds the rest.
        """
        if len(self.counts) > CACHED_WORDS:
            self.counts.clear()
        pieces, unknown = self._pieces, self._unknown
        best, tokens, begun = [0.0], [0], [[]]  # forward score, token count, starts of pieces that may go on
        previous = ""
        for word in sorted(words.difference(self.counts)):
            path = WORD_START + word
            shared = 0
            for char, other in zip(path, previous):
                if char != other:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :], begun[shared + 1 :]
            for end in range(shared + 1, len(path) + 1):
                char = path[end - 1]
                width = 1 if char < "\x80" else len(char.encode("utf-8", "surrogatepass"))
                top, count, going_on = best[-1] + width * unknown, tokens[-1] + width, []
                for start in (*begun[-1], end - 1):
                    piece = path[start:end]
                    if piece in pieces:
                        going_on.append(start)
                        score = pieces[piece]
                        if score is not None and best[start] + score > top:
                            top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
                begun.append(going_on)
            self.counts[word] = tokens[-1]
            previous = path


def count_tokens(
    docs: DataFrame, scores: dict[str, float], *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Words and tokens of every document, row for row.

    Words are separated by white space. A NULL, empty or blank text has no
    words and no tokens. Repeated rows and NULL ids keep their rows; other
    columns are ignored. Returns the id column, n_words and n_tokens.
    """
    # A worker keeps a broadcast value between tasks, and with it the words counted so far.
    vocabulary = docs.sparkSession.sparkContext.broadcast((scores, {}))

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TrieCounter(*vocabulary.value)
        for texts in batches:
            rows = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                split = [t.split() for t in texts.iloc[start : start + TEXTS_AT_ONCE]]
                counter.learn(set().union(*split))
                rows += [(len(words), sum(map(counter.counts.__getitem__, words))) for words in split]
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    result = docs.select(docs[id_column].alias("_id"), counted(text_or_empty(text_column)).alias("_n"))
    return result.select(F.col("_id").alias(id_column), "_n.n_words", "_n.n_tokens")
