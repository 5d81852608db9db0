"""Encoding of texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mizzle.llm.arrays import lengths_to_offsets
from mizzle.llm.texts import Texts, binary_column

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Memory budget and hash table size of each worker's word-to-token-ids cache.
MEMORY_BYTES = 40_000_000
MEMORY_SLOTS = 2**22
WORDS_PER_CALL = 256

_LETTERS = string.ascii_letters.encode()
# ASCII control characters, the space, and the UTF-8 lead bytes of all other whitespace.
_MAY_BEGIN_SPACE = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def read_vocabulary(path: str | None) -> str:
    """Read a vocabulary file, defaulting to the byte-level one in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a vocabulary file, or set TOKENIZER_DIR to a folder of them"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Path(path).read_text(encoding="utf-8")


def token_id_dtype(vocabulary: str, extra_id: int) -> np.dtype:
    """Return uint16 if it can hold every vocabulary id and ``extra_id``, otherwise uint32."""
    max_id = max(extra_id, *Tokenizer.from_str(vocabulary).get_vocab().values())
    return np.dtype("<u2" if max_id < 2**16 else "<u4")


class Encoder:
    """Encodes texts without adding special tokens or truncating."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        ids_per_text = [self._plain_ids(text) for text in strings.to_pylist()]
        return np.fromiter(chain(*ids_per_text), np.uint32), lengths_to_offsets(
            list(map(len, ids_per_text))
        )

    def _plain_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class WordEncoder(Encoder):
    """Produces the same ids as ``Encoder`` for byte-level BPE, several times faster.

    Such a tokenizer never merges across the space or newline before a word, or between a letter and
    the punctuation after it. Texts are split there, and each distinct word is encoded only once.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder()
        added_bytes = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        self._never_cut_before = _MAY_BEGIN_SPACE + bytes(
            token[0] for token in added_bytes.values()
        )
        self._marks = bytes(
            set(string.punctuation.encode()).difference(*added_bytes.values())
        )
        tokens = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | added_bytes
        self._token_bytes = np.zeros(max(tokens) + 1, np.int64)
        self._token_bytes[list(tokens)] = list(map(len, tokens.values()))
        self._memory = _WordCache()

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(strings)
        is_boundary = self._safe_cuts(texts)
        is_boundary[1:-1] |= texts.among(_LETTERS)[:-1] & texts.among(self._marks)[1:]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_column(texts.data, boundaries).dictionary_encode()
        ids_per_word = self._memory.ids_of(words.dictionary, self._encode_words)
        encoded = Texts.of(ids_per_word.take(words.indices))
        offsets = encoded.offsets[np.searchsorted(boundaries, texts.offsets)] // 4
        return np.frombuffer(encoded.data, np.uint32), offsets

    def _safe_cuts(self, texts: Texts) -> np.ndarray:
        """Return a mask of safe split points: spaces or newlines that directly precede a word."""
        begins_word = np.append(~texts.among(self._never_cut_before), False)
        begins_word[texts.offsets] = False
        return np.append(texts.among(b" \n") & begins_word[1:], False)

    def _encode_words(self, words: Texts) -> pa.Array:
        """Encode words in batches, then split the ids by word using the tokens' byte lengths."""
        is_batch_start = ~self._safe_cuts(words)[words.offsets]
        is_batch_start[::WORDS_PER_CALL] = True
        batch_spans = pairwise(words.offsets[is_batch_start].tolist())
        ids_per_batch = (
            self._plain_ids(words.data[start:end].decode())
            for start, end in batch_spans
        )
        ids = np.fromiter(chain.from_iterable(ids_per_batch), np.uint32)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), words.offsets
        )
        return binary_column(ids, token_offsets * ids.itemsize)


class _WordCache:
    """Caches words and their token ids in two Arrow columns, several times smaller than a dict.

    Each word hashes to a slot that stores an entry index. Words are compared in full, so a collision
    only causes re-encoding. Entry 0 is the empty word and marks a free slot.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(MEMORY_SLOTS, np.int32)
        self._words = self._ids = pa.array([b""])

    def ids_of(self, words: pa.Array, encode: Callable[[Texts], pa.Array]) -> pa.Array:
        """Return the packed token ids of distinct words, encoding and caching any misses."""
        self._make_room()
        word_bytes = Texts.of(words)
        slots = word_bytes.hashes(word_bytes.offsets[:-1], word_bytes.offsets[1:]) & (
            MEMORY_SLOTS - 1
        )
        entries = self._slots[slots]
        is_missing = pc.not_equal(self._words.take(entries), words)
        missing = np.flatnonzero(is_missing)
        free = np.flatnonzero(entries == 0)[::-1]
        entries[missing] = len(self._words) + np.arange(len(missing))
        new_words = words.filter(is_missing)
        self._ids = pa.concat_arrays([self._ids, encode(Texts.of(new_words))])
        self._words = pa.concat_arrays([self._words, new_words])
        self._slots[slots[free]] = entries[free]
        return self._ids.take(entries)

    def _make_room(self) -> None:
        # Evict the newest entries, since the words seen first tend to be the most frequent.
        while self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            n_retained = max(len(self._words) * 3 // 4, 1)
            self._slots[self._slots >= n_retained] = 0
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> Encoder:
    """Return the worker's encoder, which is reused across tasks along with any cached words."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder_cls = WordEncoder if _is_plain_byte_bpe(json.loads(vocabulary)) else Encoder
    return encoder_cls(Tokenizer.from_str(vocabulary))


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check whether tokens reproduce the input bytes exactly and never cross word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
