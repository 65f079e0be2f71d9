"""Encode batches of texts as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
import string
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sanmetrics.llm.batches import build_binary_array
from sanmetrics.llm.texts import SPACE_BYTE, sizes_to_bounds, flatten_to_bytes, gather

DEFAULT_FILE = "word_bpe_49k.json"
END_ID = 2
REMEMBERED_BYTES = 40 << 20

_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_WORDS_PER_CHUNK = 200
_SEPARATOR = "~"
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])

# Pre-tokenizers that drop whitespace and split letters from punctuation, and normalizers that
# preserve those boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


class Encoder:
    """A tokenizer for use in Spark tasks. The tokenizer file only needs to exist on the driver.

    ``path`` defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory. If the tokenizer
    encodes each word independently, workers cache the token ids of each word, which gives the
    same output several times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer_json = tokenizer.to_str()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        self.end_id = end_id
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self.by_word = _supports_word_cache(json.loads(tokenizer_json))
        # Each worker deserializes a broadcast once, so state added to it is reused by later tasks.
        self._worker = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and the text offsets."""
        if self.by_word:
            word_lists = pc.ascii_split_whitespace(_separate_punctuation(texts))
            words = word_lists.flatten().dictionary_encode()
            cached_ids, cached_bounds = self._unpacked(self._recall(words.dictionary))
            word_idx = words.indices.to_numpy()
            sizes = np.diff(cached_bounds).take(word_idx)
            ids = gather(cached_ids, cached_bounds.take(word_idx), sizes)
            bounds = sizes_to_bounds(sizes)[word_lists.offsets.to_numpy()]
        else:
            packed = [self._ids(text or "").tobytes() for text in texts.to_pylist()]
            ids, bounds = self._unpacked(pa.array(packed, pa.binary()))
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def _recall(self, unique_words: pa.Array) -> pa.Array:
        """Look up each word's token ids, encoding misses. A full cache is reset to these words."""
        worker_state = self._worker.value
        cache = worker_state.get("memory", _CACHE_SCHEMA.empty_table())
        hits = cache.filter(pc.is_in(cache["word"], unique_words))
        misses = unique_words.filter(pc.invert(pc.is_in(unique_words, hits["word"])))
        chunks = batched(misses.to_numpy(zero_copy_only=False), _WORDS_PER_CHUNK)
        new_ids = [ids for chunk in chunks for ids in self._ids_of_words(chunk)]
        new_entries = pa.table([misses, new_ids], schema=_CACHE_SCHEMA)
        entries = pa.concat_tables([hits, new_entries]).combine_chunks()
        is_full = cache.nbytes > REMEMBERED_BYTES
        worker_state["memory"] = (
            entries if is_full else pa.concat_tables([cache, new_entries])
        )
        return (
            entries["ids"]
            .take(pc.index_in(unique_words, entries["word"]))
            .combine_chunks()
        )

    def _ids_of_words(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode words in one separator-delimited call, or individually if that is ambiguous."""
        separator_ids = self._ids(_SEPARATOR)
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        if len(separator_ids) != 1 or np.count_nonzero(ids == separator_ids) != len(
            words
        ):
            return [self._ids(word).tobytes() for word in words]
        data, width = ids.tobytes(), ids.itemsize
        ends = (np.flatnonzero(ids == separator_ids) * width).tolist()
        return [
            data[prev_end + width : end] for prev_end, end in zip([-width, *ends], ends)
        ]

    def _ids(self, text: str) -> np.ndarray:
        worker_state = self._worker.value
        if "tokenizer" not in worker_state:
            # Disable tokenizer threads by default, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["tokenizer"] = Tokenizer.from_str(worker_state["definition"])
        (encoding,) = worker_state["tokenizer"].encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)

    def _unpacked(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_to_bytes(packed)
        return data.view(self.dtype), bounds // self.dtype.itemsize


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and punctuation so "word," reuses the cached "word"."""
    data, bounds = flatten_to_bytes(texts)
    punct_idx = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    punct_idx = punct_idx[_IS_LETTER[data[punct_idx - 1]]]
    spaced = build_binary_array(
        np.insert(data, punct_idx, SPACE_BYTE),
        bounds + np.searchsorted(punct_idx, bounds),
    )
    return spaced.cast(pa.binary()).view(pa.string())


def _supports_word_cache(config: dict) -> bool:
    """Check whether encoding words and punctuation separately always gives the same token ids."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_chars = "".join(token["content"] for token in config["added_tokens"])
    return (
        first in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(step in _WORD_NORMALIZERS for step in normalizers)
        and not any(
            character.isspace() or character in _PUNCTUATION
            for character in added_chars
        )
        and not config["model"].get("dropout")
    )
