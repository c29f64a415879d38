"""Tokenize texts using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from shelfline.llm.batches import map_texts, sizes_to_offsets

# Each slice of texts requires a full scan of the word cache, so use large slices.
ENCODING_SLICE_BYTES = 5 << 20

# Above this cache size, a worker evicts words that have had no hits since the last eviction.
REMEMBERED_BYTES = 40 << 20

# A tokenizer call costs as much as encoding a word, so uncached words are joined into delimited lines.
_WORDS_PER_LINE = 128
_SEPARATOR = " ~ "

# A tokenizer that preserves or looks across whitespace encodes this differently word by word.
_WHITESPACE_PROBE = (
    " One  two\tthree,\nit 's 4 5\r\n\x0b\x0c(of the) \u0301é 漢 字 . . "
)


class Encoder:
    """Encodes texts to the same ids as the tokenizer, without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words, so
    each distinct word is encoded once and cached. Otherwise whole texts are passed to the tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = self._drops_white_space()
        self._separator = self._ids([_SEPARATOR])[0]
        self._words = pa.array([], pa.string())
        self._packed = pa.array([], pa.binary())
        self._came_again = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the text boundary offsets."""
        if not self.by_word:
            ids = pa.array(self._ids(texts.to_pylist()), pa.large_list(pa.uint32()))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        packed = self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = sizes_to_offsets(pc.binary_length(packed).to_numpy() // 4)[
            words.offsets.to_numpy()
        ]
        return np.frombuffer(packed.buffers()[2], np.uint32, offsets[-1]), offsets

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding and caching any cache misses.

        The hash table is built on the input words because they are far fewer than the cached ones.
        """
        if self._words.nbytes + self._packed.nbytes > REMEMBERED_BYTES:
            self._words = self._words.filter(self._came_again)
            self._packed = self._packed.filter(self._came_again)
            self._came_again = np.zeros(len(self._words), bool)
        distinct_words = distinct_words.cast(pa.string())
        matches = pc.index_in(self._words, distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        is_hit = np.asarray(matches.is_valid())
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(is_hit)
        misses = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))

        starts = range(0, len(misses), _WORDS_PER_LINE)
        lines = (
            self._packed_line(misses[start : start + _WORDS_PER_LINE].to_pylist())
            for start in starts
        )
        self._packed = pa.concat_arrays([self._packed, *lines])
        self._words = pa.concat_arrays([self._words, misses])
        self._came_again = np.pad(self._came_again | is_hit, (0, len(misses)))
        return self._packed.take(cache_idx)

    def _packed_line(self, words: list[str]) -> pa.Array:
        """Encode words as one delimited line, or individually if any word contains the separator id."""
        ids = np.array(self._ids([_SEPARATOR.join([*words, ""])])[0], np.uint32)
        ends = (
            np.flatnonzero(ids == self._separator) if len(self._separator) == 1 else []
        )
        if len(ends) != len(words):
            packed = [
                np.array(word_ids, np.uint32).tobytes() for word_ids in self._ids(words)
            ]
            return pa.array(packed, pa.binary())
        offsets = 4 * np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, ends))]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _drops_white_space(self) -> bool:
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe_ids, *word_ids = self._ids(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        return probe_ids == sum(word_ids, []) and all(
            token.split() == [token] for token in added_tokens
        )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that tasks call to get the encoder.

    Only the driver needs the file. Python workers retain broadcast values between tasks, so the
    encoder's word cache is reused as well.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


def token_count(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null or empty."""
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(get_encoder().encode(texts)[1]))

    return map_texts(text, count_tokens, "long", ENCODING_SLICE_BYTES)
