"""Prefix token counts of full texts for a lowercasing BPE tokenizer with end-of-word tokens."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tablewright.llm.arrays import (
    binary_array,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from tablewright.llm.tokens.prefix_program import PrefixTokenCounter

# The normalizers and pre-tokenization pattern that a tokenizer file must declare.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_UNSEEN, _SPACE, _LETTER, _DIGIT, _OTHER = range(5)
_GRAPHEME = regex.compile(r"\X")
_STRETCH = re.compile(r".{1,2200000}[^ ]*", re.DOTALL)


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ``ValueError`` if a ``tokenizer.json`` definition is not supported by this module."""
    config = json.loads(definition)
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        config["model"].get("end_of_word_suffix")
        and [step["type"] for step in normalizers] == _NORMALIZERS
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": _WORD_PATTERN}
    ):
        raise ValueError(
            "prefix counts need a lower-casing byte-level BPE with word-end tokens"
        )


class WordTokenizer:
    """Normalizes texts, splits them into words and accumulates per-word prefix token counts.

    The ``tokenizers`` library is used only to classify and normalize characters, so that results
    match its Unicode version.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        hf_tokenizer = Tokenizer.from_str(definition)
        self._normalize = hf_tokenizer.normalizer.normalize_str
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._program = _build_prefix_counter(config["model"])
        specials = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, specials[::-1])) or '(?!)'})"
        )
        self._kind = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._lower = np.zeros(sys.maxunicode + 1, np.uint32)

    def prefix_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return, for each text, the token counts of its first 0, 1, 2, ... code points."""
        split_texts = [self._special.split(text) for text in texts]
        # A special token counts as ordinary text until its last character completes it.
        segments = [
            plain + special[:-1]
            for parts in split_texts
            for plain, special in zip(parts[::2], [*parts[1::2], ""])
        ]
        segment_counts = iter(self._ordinary_counts(segments))
        counts = []
        for parts in split_texts:
            token_offset, cumulative_counts = 0, []
            for plain in parts[::2]:
                cumulative_counts.append(next(segment_counts) + token_offset)
                token_offset = cumulative_counts[-1][len(plain)] + 1
            counts.append(np.concatenate(cumulative_counts))
        return counts

    def _ordinary_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        composed_texts, offset_maps = zip(*map(self._composed, texts))
        # Words never span a space, so even a very large text can be counted in chunks.
        chunk_counts = [np.zeros(1, np.int32)]
        for chunk in _STRETCH.finditer(" " + " ".join(composed_texts)):
            chunk_counts.append(self._running_counts(chunk[0]) + chunk_counts[-1][-1])
        totals = np.concatenate(chunk_counts[1:])
        offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in composed_texts])
        )
        return [
            totals[start:end][offset_map] - totals[start]
            for start, end, offset_map in zip(offsets, offsets[1:], offset_maps)
        ]

    def _composed(self, text: str) -> tuple[str, np.ndarray | slice]:
        """Rewrite the text so that its code points normalize one-to-one.

        Return the new text and a mapping from original to new prefix lengths.
        """
        if _normalizes_one_to_one(text):
            return text, slice(None)
        parts, offset_map = [], [0]
        for grapheme in _GRAPHEME.findall(text):
            if _normalizes_one_to_one(grapheme):
                parts.append(grapheme)
                offset_map.extend(
                    range(offset_map[-1] + 1, offset_map[-1] + 1 + len(grapheme))
                )
            else:
                parts.append(self._normalize(grapheme))
                offset_map.extend([offset_map[-1] + len(parts[-1])] * len(grapheme))
        return "".join(parts), np.array(offset_map)

    def _running_counts(self, text: str) -> np.ndarray:
        """Return the token count up to and including each code point."""
        codes, classes = self._lower_and_classify(
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
        )
        starts = _find_word_starts(codes, classes)
        data = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_offsets = np.append(byte_offsets[starts], len(data))

        words = binary_array(data, word_offsets).dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        dict_data, dict_offsets = get_string_buffers(words.dictionary.take(order))
        counts = self._program.counts(dict_data, dict_offsets)
        counts[dict_data == ord(" ")] = 0
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[dict_offsets[:-1]] = counts[dict_offsets[:-1]]

        dict_starts = np.empty(len(order), np.int64)
        dict_starts[order] = dict_offsets[:-1]
        byte_deltas = deltas[
            concat_ranges(dict_starts[words.indices.to_numpy()], np.diff(word_offsets))
        ]
        return np.cumsum(byte_deltas, dtype=np.int32)[byte_offsets[1:] - 1]

    def _lower_and_classify(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = codes.astype(np.intp)
        for code in np.unique(codes[self._kind[codes] == _UNSEEN]).tolist():
            lower = self._normalize(chr(code))
            self._lower[code] = ord(lower)
            if not self._split(lower):
                self._kind[code] = _SPACE
            elif len(self._split("a" + lower)) == 1:
                self._kind[code] = _LETTER
            else:
                self._kind[code] = (
                    _OTHER if len(self._split("!" + lower)) == 1 else _DIGIT
                )
        return self._lower[codes], self._kind[codes]


def _normalizes_one_to_one(text: str) -> bool:
    # The dotted capital I is the only character that lowercases to two code points.
    return unicodedata.is_normalized("NFC", text) and "İ" not in text


def _find_word_starts(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the start offsets of word pattern matches and of the whitespace runs between them."""
    is_start = classes == _DIGIT
    is_start[0] = True
    is_start[1:] |= classes[1:] != classes[:-1]
    apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(contraction) <= len(codes)]
        for offset, character in enumerate(contraction):
            matches = matches[codes[matches + offset] == ord(character)]
        ends = matches + len(contraction)
        is_start[matches + 1], is_start[ends[ends < len(codes)]] = False, True
    return np.flatnonzero(is_start)


def _build_prefix_counter(model: dict) -> PrefixTokenCounter:
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_map = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
    suffix = model["end_of_word_suffix"]
    ids = {token: index for index, token in enumerate(model["vocab"])}
    tokens = [
        (
            token.removesuffix(suffix).translate(byte_map).encode("latin-1"),
            token.endswith(suffix),
        )
        for token in ids
    ]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = {(ids[left], ids[right]): ids[left + right] for left, right in pairs}
    return PrefixTokenCounter(tokens, merges)
