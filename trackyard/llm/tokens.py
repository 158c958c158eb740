"""Token ids of whole texts, cut into pieces that fit a training sequence.

The tokenizer parts words at white space and never merges across it, so a word
has the same ids wherever it stands. Each Python worker remembers the words it
has met, which spares most of the tokenizer's work; the ids equal those of
encoding the text in one go.
"""

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words remembered per Python worker before the memory is started afresh.
REMEMBERED_WORDS = 600_000
END_OF_TEXT = 1
#: Characters that Python lowers or splits at in another way than the tokenizer.
_ODD = ("Σ", "\x1c", "\x1d", "\x1e", "\x1f")


class WordIds(dict):
    """Maps a small-letter word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        #: Tokens such as an end mark that the tokenizer finds anywhere in a text, also inside a word.
        self.marks = tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) > 1 and word[-1] in ".,;:" and word[-2].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            parts = [word] if word.isascii() and word.isalpha() else self._parts(word)
            model = self.tokenizer.model
            ids = np.array([token.id for part in parts for token in model.tokenize(part)], "<u4").tobytes()
        self[word] = ids
        return ids

    def _parts(self, word: str) -> list[str]:
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """Word memory of a tokenizer file, one per Python worker."""
    return WordIds(Tokenizer.from_file(path))


def token_ids(text: str | None, words: WordIds) -> bytes:
    """Ids of a text with the end-of-text id behind them; a null text is empty."""
    text = text or ""
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    marked = any(mark in text for mark in words.marks)
    if text.isascii() and not marked and not any(odd in text for odd in _ODD[1:]):
        return b"".join([*map(words.__getitem__, text.lower().split()), end])
    if marked or any(odd in text for odd in _ODD) or any(0xD800 <= ord(letter) <= 0xDFFF for letter in set(text)):
        whole = words.tokenizer.encode(text.encode("utf-8", "replace").decode(), add_special_tokens=False)
        return np.array(whole.ids, "<u4").tobytes() + end
    return b"".join([*map(words.__getitem__, unicodedata.normalize("NFC", text).lower().split()), end])


def token_pieces(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = 4096) -> DataFrame:
    """Pieces of at most ``sequence_tokens`` ids: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Only longer
    documents are cut. ``ids`` holds little-endian unsigned 32-bit integers. A
    null or empty text is one piece with the end-of-text id. Repeated rows give
    their pieces each; an empty table gives an empty one.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, width = word_ids(tokenizer_path), 4 * sequence_tokens
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = token_ids(text.as_py(), words)
                for piece, first in enumerate(range(0, len(ids), width)):
                    part = ids[first : first + width]
                    found.append((doc_id, piece, first // 4, len(part) // 4, part))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, piece int, start long, length long, ids binary")
