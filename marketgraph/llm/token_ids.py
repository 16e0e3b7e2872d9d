"""Batch-encode texts into token ids using a ``tokenizers`` JSON config.

The library takes about a microsecond per byte. When a tokenizer lowercases the text and encodes
each word independently, only a chunk's distinct words need encoding, and the simple ones can use
vectorized BPE merges. Everything else falls back to the library.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketgraph.llm import arrays

# Pipeline steps of tokenizers that encode each lowercased word independently.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# These steps split a matching word into lowercase letters and punctuation in any Unicode version.
_SIMPLE_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[[:punct:]]*)$"
_MAX_SIMPLE_WORD_LENGTH = 48


class Encoder:
    """Produces the same token ids as the library, as ``dtype``, without adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        config = json.loads(tokenizer_json)
        self._merges = (
            _BpeMerges(config["model"])
            if _encodes_words_independently(config)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset."""
        if self._merges is None:
            data, offsets = arrays.raw_bytes(self._by_library(texts))
        else:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.values.dictionary_encode()
            data, offsets = arrays.raw_bytes(
                self._words(words.dictionary).take(words.indices)
            )
            offsets = offsets[word_lists.offsets.to_numpy()]
        return data.view(self.dtype), offsets // self.dtype.itemsize

    def _words(self, words: pa.Array) -> pa.Array:
        parts = pc.extract_regex(words, _SIMPLE_WORD_PATTERN)
        is_short = pc.less_equal(pc.binary_length(words), _MAX_SIMPLE_WORD_LENGTH)
        is_simple = pc.and_(parts.is_valid(), is_short)
        letters, punctuation = parts.filter(is_simple).flatten()
        pre_tokens = pa.concat_arrays(
            [pc.utf8_lower(letters), punctuation]
        ).dictionary_encode()
        ids, offsets = self._merges.apply(*arrays.raw_bytes(pre_tokens.dictionary))
        encoded = arrays.binary_array(ids.astype(self.dtype), offsets).take(
            pre_tokens.indices
        )
        joined = pc.binary_join_element_wise(
            encoded[: len(letters)], encoded[len(letters) :], b""
        )
        is_complex = pc.invert(is_simple)
        result = pc.replace_with_mask(
            pa.nulls(len(words), pa.binary()), is_simple, joined
        )
        return pc.replace_with_mask(
            result, is_complex, self._by_library(words.filter(is_complex))
        )

    def _by_library(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        id_lists = (
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(ids, self.dtype).tobytes() for ids in id_lists], pa.binary()
        )


def _encodes_words_independently(config: dict) -> bool:
    model = config["model"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            token["content"].strip("<|>").isalpha() for token in config["added_tokens"]
        )
        and all(token["content"].startswith("<") for token in config["added_tokens"])
    )


class _BpeMerges:
    """Vectorized BPE merges. Each pass applies the lowest-rank merge of every unfinished word."""

    def __init__(self, model: dict) -> None:
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        # Byte-level vocabularies map space and non-printable bytes to code points from 256 upwards.
        remapped = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        chars = [
            chr(256 + remapped.index(byte) if byte in remapped else byte)
            for byte in range(256)
        ]
        self._inner = np.array([ids[char] for char in chars])
        self._final = np.array([ids[char + suffix] for char in chars])
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pa.array(
            [ids[left] << 32 | ids[right] for left, right in pairs], pa.int64()
        )
        self._merged = np.array([ids[left + right] for left, right in pairs], np.int64)

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words and return their token ids and offsets."""
        symbols = self._inner[data]
        is_last = np.zeros(len(data), bool)
        is_last[offsets[offsets > 0] - 1] = True
        symbols[is_last] = self._final[data[is_last]]
        keep_mask = np.ones(len(data), bool)
        active = np.arange(len(data))
        no_merge_rank = len(self._pairs)
        while len(active):
            left = symbols[active]
            ends = np.flatnonzero(is_last[active])
            pair_indices = pc.index_in(left << 32 | np.roll(left, -1), self._pairs)
            rank = pair_indices.fill_null(no_merge_rank).to_numpy().astype(np.int64)
            rank[ends] = no_merge_rank
            starts = np.append(0, ends[:-1] + 1)
            best = np.minimum.reduceat(rank << 32 | np.arange(len(active)), starts)
            has_merge = best >> 32 < no_merge_rank
            merge_pos = best[has_merge] & 0xFFFFFFFF
            symbols[active[merge_pos]] = self._merged[rank[merge_pos]]
            keep_mask[active[merge_pos + 1]] = False
            is_last[active[merge_pos]] = is_last[active[merge_pos + 1]]
            active = active[keep_mask[active] & np.repeat(has_merge, ends - starts + 1)]
        return symbols[keep_mask], arrays.lengths_to_offsets(keep_mask)[offsets]
