"""SentencePiece BPE token counting, without materializing the tokens.

The characters of a text form a linked list, and a heap holds the adjacent pairs in the vocabulary.
Each merge of the best pair removes one symbol, so the token count is initial symbols minus merges.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from postbag.llm.memo import WordCache
from postbag.llm.tasks import map_texts

_SPACE_MARKER = "▁"


class PieceCounter:
    """Token counter for a BPE model with byte fallback and no text normalisation.

    `ranks` maps pieces to merge priority: the lowest rank merges first, with ties going leftmost.
    """

    def __init__(self, ranks: Mapping[str, int]):
        self._ranks = dict(ranks)
        self._words = _compile_pretokenizer(self._ranks)

    @classmethod
    def from_file(cls, path: str) -> "PieceCounter":
        """Load the pieces and their scores from a `.model` file."""
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        scores = sorted(set(map(model.get_score, piece_ids)), reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        counter = cls(
            {model.id_to_piece(i): rank_by_score[model.get_score(i)] for i in piece_ids}
        )
        probe = "  Unnormalised ﬁ\tcharacters, \U0010fffd bytes "
        if counter.count(probe) != len(model.encode(probe)):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return counter

    def count(self, text: str) -> int:
        """Count the tokens in `text`. Special tokens such as `<s>` are treated as plain text."""
        if not text:
            return 0
        words = self._words.findall(_SPACE_MARKER + text.replace(" ", _SPACE_MARKER))
        return sum(map(self._remembered.__getitem__, words))

    def __reduce__(self):
        return type(self), (self._ranks,)

    @cached_property
    def _remembered(self) -> WordCache:
        return WordCache(self._count_word)

    def _count_word(self, word: str) -> int:
        """Count a word's tokens. Out-of-vocabulary characters fall back to one per UTF-8 byte."""
        num_symbols = len(word)
        if not word.isascii():
            num_symbols += sum(
                len(c.encode()) - 1 for c in word if c not in self._ranks
            )
        return num_symbols - self._merges(word)

    def _merges(self, word: str) -> int:
        """Count the BPE merges in a word.

        Symbols are identified by start offset. A heap entry is stale once either of its symbols has
        been merged.
        """
        get_rank, length = self._ranks.get, len(word)
        next_start = list(range(1, length + 2))
        prev_start = list(range(-1, length))
        heap = [
            (rank, left, left + 1, left + 2)
            for left in range(length - 1)
            if (rank := get_rank(word[left : left + 2])) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            _, left, right, end = heappop(heap)
            if next_start[left] != right or next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, None, left
            num_merges += 1
            if left and (rank := get_rank(word[prev_start[left] : end])) is not None:
                heappush(heap, (rank, prev_start[left], left, end))
            if (
                end < length
                and (rank := get_rank(word[left : next_start[end]])) is not None
            ):
                heappush(heap, (rank, left, end, next_start[end]))
        return num_merges


def count_tokens(docs_df: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 `n_bytes` and `n_tokens`, excluding BOS and EOS tokens.

    Null and empty texts have zero bytes and tokens. A word of any length n takes O(n log n) time.
    Duplicate rows and null ids are preserved. Other columns are not read, and empty input returns
    no rows.
    """
    broadcast_counter = docs_df.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        token_counts = pa.array(
            map(broadcast_counter.value.count, texts.to_pylist()), pa.int64()
        )
        return [pc.binary_length(texts).cast(pa.int64()), token_counts]

    return map_texts(docs_df, count_batch, "n_bytes bigint, n_tokens bigint")


def _compile_pretokenizer(pieces: Iterable[str]) -> re.Pattern:
    """Compile a regex that splits text into words whose tokens can be counted independently.

    It splits only at boundaries that no piece can span: before a run of spaces, and between letters
    and other characters. Letters are the characters that co-occur with "e" in a piece, directly or
    transitively.
    """
    neighbours = defaultdict(set)
    for piece in pieces:
        body = piece.lstrip(_SPACE_MARKER)
        for char in body:
            neighbours[char].update(body)
    if _SPACE_MARKER in neighbours:
        return re.compile(".+", re.DOTALL)
    letters, frontier = set(), {"e"}
    while frontier:
        letters |= frontier
        frontier = set().union(*(neighbours[char] for char in frontier)) - letters
    escaped = re.escape("".join(sorted(letters)))
    return re.compile(
        f"{_SPACE_MARKER}*+(?:[{escaped}]+|[^{escaped}{_SPACE_MARKER}]+)|{_SPACE_MARKER}+"
    )
