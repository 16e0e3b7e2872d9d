"""SentencePiece normalisation that tracks the source offset of each output byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from marketgraph.llm import arrays

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


class CharacterMap:
    """A precompiled replacement table, applied left to right by longest-prefix match.

    The binary layout is the size of a double-array trie, the trie, and the null-terminated
    replacements that its leaves point to. ``protected`` symbols take precedence and are unchanged.
    """

    def __init__(self, compiled: bytes, protected: Sequence[bytes] = ()) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._label = units & 0x800000FF
        self._value = units & 0x7FFFFFFF
        self._has_leaf = units & 0x100 > 0
        self._offset = units >> 10 << ((units & 0x200) >> 6)
        self._replacements = np.frombuffer(compiled[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)
        protected_pattern = b"|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%b))" % protected_pattern) if protected else None
        )

    def apply(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the output bytes, and each consumed prefix's source offset and output length."""
        data = np.frombuffer(text, np.uint8)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        starts = char_offsets[:-1]
        ends = char_offsets[1:].copy()
        if not len(self._label) and not self._protected:
            return data, starts, ends - starts
        replacement_starts = np.full(len(starts), -1)
        for matched, length, value in self._matches(data, starts):
            ends[matched], replacement_starts[matched] = starts[matched] + length, value
        for match in self._protected.finditer(text) if self._protected else ():
            index = np.searchsorted(starts, match.start())
            ends[index], replacement_starts[index] = match.end(1), -1
        is_prefix_start = np.ones(len(starts), bool)
        for index in np.flatnonzero(ends > char_offsets[1:]):
            if is_prefix_start[index]:
                is_prefix_start[index + 1 : np.searchsorted(starts, ends[index])] = (
                    False
                )

        starts, sizes, replacement_starts = (
            starts[is_prefix_start],
            (ends - starts)[is_prefix_start],
            replacement_starts[is_prefix_start],
        )
        is_mapped = replacement_starts >= 0
        replacement_ends = self._terminators[
            np.searchsorted(self._terminators, replacement_starts[is_mapped])
        ]
        sizes[is_mapped] = replacement_ends - replacement_starts[is_mapped]
        output = np.empty(sizes.sum(), np.uint8)
        is_replacement = np.repeat(is_mapped, sizes)
        output[is_replacement] = self._replacements[
            arrays.expand_ranges(replacement_starts[is_mapped], sizes[is_mapped])
        ]
        output[~is_replacement] = data[
            arrays.expand_ranges(starts[~is_mapped], sizes[~is_mapped])
        ]
        return output, starts, sizes

    def _matches(self, data: np.ndarray, starts: np.ndarray):
        """Traverse the trie from all characters at once.

        Yields (matched indices, match length, replacement offsets) in order of increasing length.
        """
        if not len(self._label):
            return
        active = np.arange(len(starts))
        node = np.full(len(starts), self._offset[0])
        length = 0
        while len(active):
            byte = data[starts[active] + length]
            child, length = node ^ byte, length + 1
            has_child = self._label[child] == byte
            active = active[has_child]
            child = child[has_child]
            node = child ^ self._offset[child]
            is_key = self._has_leaf[child]
            yield active[is_key], length, self._value[node[is_key]]
            has_more = starts[active] + length < len(data)
            active, node = active[has_more], node[has_more]


@dataclass(frozen=True)
class Normaliser:
    """Normalises text using a character map and a model's whitespace rules."""

    characters: CharacterMap
    adds_space: bool
    collapses_spaces: bool
    marks_spaces: bool
    space_follows_word: bool

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each byte's source offset, followed by the end offset."""
        output, starts, sizes = self.characters.apply(text)
        source_offsets = np.repeat(starts.astype(np.int32), sizes)
        source_start = 0
        source_end = len(text)
        if self.collapses_spaces:
            output_starts = arrays.lengths_to_offsets(sizes)[:-1]
            is_space = (sizes == 1) & (np.append(output, 0)[output_starts] == _SPACE)
            source_start = starts[~is_space].min(initial=source_end)
            # Strip a replacement's leading spaces at the start of the text or after another space.
            last_non_space = np.maximum.accumulate(
                np.where(output == _SPACE, -2, np.arange(len(output)))
            )
            keep_mask = last_non_space >= np.repeat(output_starts, sizes) - 1
            output = output[keep_mask]
            source_offsets = source_offsets[keep_mask]
        if source_start == source_end:
            return b"", np.array([source_end], np.int32)
        space = SPACE_MARK if self.marks_spaces else b" "
        prefix = space * (self.adds_space and not self.space_follows_word)
        suffix = space * (self.adds_space and self.space_follows_word)
        normalised = prefix + output.tobytes().replace(b" ", space)
        expanded_offsets = np.repeat(
            source_offsets, (output == _SPACE) * (len(space) - 1) + 1
        )
        source_offsets = np.concatenate(
            [np.full(len(prefix), source_start), expanded_offsets, [source_end]],
            dtype=np.int32,
        )
        end = len(normalised)
        while self.collapses_spaces and normalised.endswith(space, 0, end):
            end -= len(space)
        return normalised[:end] + suffix, np.append(
            source_offsets[:end], [source_offsets[end]] * (len(suffix) + 1)
        )
