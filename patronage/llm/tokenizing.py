"""Batch tokenization that produces exactly the token ids defined by a ``tokenizers`` file."""

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from patronage.llm.arrays import encode_binary_rows, sizes_to_offsets, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_MAX_REMEMBERED_BYTES = 12 << 20
_WORDS_PER_LINE = 200
_TEXTS_PER_CALL = 100


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the encoder for a tokenizer file's contents, cached per process so tasks can reuse its word cache."""
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Tokenizer wrapper that caches the token ids of each distinct word.

    Byte-level BPE never merges across the space before a word, so a text's token ids are the concatenation of its
    words' ids. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
            )
            and all(
                re.fullmatch("[!-~]+", token.content)
                and not (token.lstrip or token.rstrip)
                for token in added_tokens
            )
        )
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [*_WIDE_SPACE_LEADS, *(token.content.encode()[0] for token in added_tokens)]
        ] = False
        # A byte-level vocabulary represents each byte as one character, so token length equals byte length.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._sizes = np.empty(0, np.int64)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        if not self._by_words:
            token_ids, token_counts = self._encoded(texts)
            return token_ids, sizes_to_offsets(token_counts)
        words, text_offsets = self._split(texts)
        cache_indices = self._numbered(words)
        token_counts = self._sizes[cache_indices]
        token_ids = self._ids[
            concat_ranges(sizes_to_offsets(self._sizes)[cache_indices], token_counts)
        ]
        self._forget_rare_words()
        return token_ids, sizes_to_offsets(token_counts)[text_offsets]

    def _split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        buffer, text_offsets = _joined([text.encode() for text in texts])
        is_boundary = self._is_word_edge(buffer)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return encode_binary_rows(buffer, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _is_word_edge(self, buffer: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(buffer) + 1, bool)
        is_boundary[:-2] = (buffer[:-1] == ord(" ")) & self._starts_word.take(
            buffer[1:]
        )
        return is_boundary

    def _numbered(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return each word's cache index."""
        num_cached = len(self._words)
        dictionary_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dictionary_array.dictionary
        token_ids, token_counts = self._encoded_words(
            self._words[num_cached:].to_pylist()
        )
        self._ids, self._sizes = np.concatenate([self._ids, token_ids]), np.concatenate(
            [self._sizes, token_counts]
        )
        return dictionary_array.indices.to_numpy()[num_cached:]

    def _encoded_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words joined into lines (much faster than one at a time) and split the ids by byte offset."""
        buffer, word_offsets = _joined(words)
        is_line_break = ~self._is_word_edge(buffer)[word_offsets]
        is_line_break[::_WORDS_PER_LINE] = True
        token_ids, _ = self._encoded(
            encode_binary_rows(buffer, word_offsets[is_line_break])
            .cast(pa.string())
            .to_pylist()
        )
        return token_ids, np.diff(
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[token_ids]), word_offsets
            )
        )

    def _forget_rare_words(self) -> None:
        """Evict the newer half of the cache until it fits the size limit. Common words tend to be cached first."""
        while self._words.nbytes > _MAX_REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._sizes = self._words[:half], self._sizes[:half]
            self._ids = self._ids[: self._sizes.sum()]

    def _encoded(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


def _joined(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(chunks), np.uint8), sizes_to_offsets(
        np.fromiter(map(len, chunks), np.int64)
    )
