"""Convert texts to code point arrays, normalizing case and punctuation."""

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa

from postbag.llm.tasks import lengths_to_offsets

GAP = 0


def normalize_code_points(
    texts: pa.Array, keep: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts and their boundary offsets.

    Characters rejected by `keep` become `GAP`. Each text is also padded with one `GAP` at each end.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), dtype="<u4")
    return _build_normalization_table(keep).take(code_points), lengths_to_offsets(
        [len(text) for text in padded]
    )


@cache
def _build_normalization_table(keep: Callable[[str], bool]) -> np.ndarray:
    table = np.full(sys.maxunicode + 1, GAP, dtype=np.uint32)
    allowed_chars = list(filter(keep, map(chr, range(len(table)))))
    table[list(map(ord, allowed_chars))] = [
        ord(char.lower()[0]) for char in allowed_chars
    ]
    return table
