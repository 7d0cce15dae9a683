"""Text tokenization using a Hugging Face ``tokenizers`` file."""

import os
from array import array
from collections.abc import Iterator
from pathlib import Path
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from staylens.llm.arrays import rebatch_by_size, byte_lengths, gather_and_concat
from staylens.llm.running import map_batches, share, select_id_and_text

TOKEN_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 700_000
_MAX_CACHED_WORD_LENGTH = 40


class TextEncoder:
    """Produces the same ids as ``tokenizers``, without special tokens, several times faster.

    If the tokenizer discards whitespace, text can be encoded word by word. Each distinct word in
    a batch is then encoded once, and each Python worker caches words across tasks. If the tokenizer
    also ignores case or splits on punctuation, such variants of a word reuse its cached ids.
    These properties are detected by probing the tokenizer with sample text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        punctuated = [
            f"an{letter}{mark}" for letter in ascii_lowercase for mark in punctuation
        ]
        probe = " ".join(["It's  one,\ttwo\n3", *punctuated])
        self._by_word = self._encoded(probe) == b"".join(
            map(self._encoded, probe.split())
        )
        self._ignores_case = self._encoded(probe) == self._encoded(probe.upper())
        self._isolates_marks = all(
            self._encoded(word) == self._encoded(f"{word[:-1]} {word[-1]}")
            for word in punctuated
        )
        self._passes_plain_words = self._encoded(ascii_lowercase) == self._merged(
            ascii_lowercase
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as little-endian 32-bit integers."""
        if not self._by_word:
            return pa.array(map(self._encoded, texts.to_pylist()), pa.binary())
        split_texts = pc.ascii_split_whitespace(texts)
        words = split_texts.flatten().dictionary_encode()
        ids = list(map(self._word_ids, words.dictionary.to_numpy(zero_copy_only=False)))
        return gather_and_concat(
            pa.array(ids, pa.binary()), words.indices, split_texts.offsets.to_numpy()
        )

    def _word_ids(self, word: str) -> bytes:
        if (ids := self._known.get(word)) is not None:
            return ids
        stem = word.rstrip(punctuation)
        if self._isolates_marks and stem != word and stem.isalpha():
            return self._word_ids(stem) + self._word_ids(word[len(stem) :])
        lower_ascii = word.encode().lower().decode()
        if self._ignores_case and lower_ascii != word and word.isalpha():
            return self._word_ids(lower_ascii)
        skip_preprocessing = self._passes_plain_words and not word.strip(
            ascii_lowercase
        )
        ids = self._merged(word) if skip_preprocessing else self._encoded(word)
        if (
            len(self._known) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._known[word] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _merged(self, word: str) -> bytes:
        """Encode a word needing no normalization or pre-tokenization, skipping their high cost."""
        return array(
            "I", [token.id for token in self._tokenizer.model.tokenize(word)]
        ).tobytes()


def resolve_tokenizer_path(name: str) -> Path:
    """Return the tokenizer file path, resolving a bare filename against ``TOKENIZER_DIR``."""
    return (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


def broadcast_encoder(spark: SparkSession, tokenizer: str) -> Broadcast:
    """Broadcast a ``TextEncoder``. Its size depends on the tokenizer file, not the corpus."""
    tokenizer_json = resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8")
    return share(spark, TextEncoder(tokenizer_json))


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, including one end token.

    Null text is treated as empty.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer)
    return map_batches(
        select_id_and_text(documents),
        _count,
        "doc_id bigint, n_tokens bigint",
        encoder=encoder,
    )


def _count(batches: Iterator[pa.RecordBatch], encoder: Broadcast) -> Iterator[dict]:
    for batch in rebatch_by_size(batches, "text"):
        lengths = (
            byte_lengths(encoder.value.encode(batch["text"])) // TOKEN_DTYPE.itemsize
        )
        yield {"doc_id": batch["doc_id"], "n_tokens": lengths + 1}
