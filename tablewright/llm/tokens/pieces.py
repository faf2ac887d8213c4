"""Regex pre-tokenization with exactly the same boundaries as ``tiktoken``.

The ``regex`` module may use a newer Unicode version and match characters as letters or digits that
``tiktoken`` treats as unassigned. ``tiktoken`` is used only to identify those characters.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import regex
import tiktoken

from tablewright.llm.arrays import get_string_buffers

# A code point that no version of Unicode will assign.
_NONCHARACTER = 0xFFFF


def split_texts(texts: pa.Array, splitter: regex.Pattern) -> pa.ListArray:
    """Return the matches of ``splitter`` in each text as UTF-8 bytes."""
    placeholders = dict.fromkeys(
        map(ord, _find_unassigned_characters(texts)), _NONCHARACTER
    )

    def split_with_placeholders(text: str) -> list[str]:
        matches = splitter.finditer(text.translate(placeholders))
        return [text[match.start() : match.end()] for match in matches]

    split = split_with_placeholders if placeholders else splitter.findall
    return pa.array(map(split, texts.to_pylist()), pa.list_(pa.binary()))


def _find_unassigned_characters(texts: pa.Array) -> str:
    data, _ = get_string_buffers(texts)
    non_ascii_chars = set(data[data >= 0x80].tobytes().decode())
    return bytes(
        _get_unassigned_filter().encode_ordinary("".join(non_ascii_chars))
    ).decode()


@cache
def _get_unassigned_filter() -> tiktoken.Encoding:
    """Return an encoding that emits the bytes of unassigned characters and skips all others."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    return tiktoken.Encoding(
        "bytes", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
