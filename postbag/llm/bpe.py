"""Streaming byte-level BPE encoder and decoder, with state bounded regardless of text length.

Further input can only change tokens within a fixed lookahead of the end of the text read so far.
That lookahead is derived from the merge list (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The encoder emits all earlier tokens and drops their text from its buffer.
"""

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, cached_property
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from postbag.llm.memo import WordCache
from postbag.llm.tasks import (
    BATCH_BYTES,
    map_texts,
    lengths_to_offsets,
    batch_by_weight,
    ship_library,
)

# The standard byte-level BPE pre-tokenization pattern. Merges never cross these word boundaries.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
# A word is final once this many characters follow it: "'" may still become "'ll".
_SPLIT_LOOKAHEAD = 2

_CHARACTER_CLASSES = {"letter": r"\p{L}+", "number": r"\p{N}+", "space": r"\s+"}
_ASSIGNED_PLANES = 4
_NON_BMP_PATTERN = re.compile(r"[\U00010000-\U0010ffff]")

_WINDOW_SIZE = 8192
_NO_MERGE = 2**29


class Vocabulary:
    """A BPE vocabulary: token bytes, ranked merges, and special tokens with their ids."""

    def __init__(
        self,
        tokens: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        specials: Mapping[str, int],
    ):
        self.specials = dict(specials)
        self.lookahead = required_lookahead(merges)
        id_to_bytes = {token_id: token for token, token_id in tokens.items()}
        id_to_bytes |= {token_id: text.encode() for text, token_id in specials.items()}
        self.spellings = [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        self._byte_ids = [tokens[bytes([byte])] for byte in range(256)]
        self._ranks_after = [{} for _ in self.spellings]
        for rank, (left, right) in enumerate(merges):
            self._ranks_after[tokens[left]][tokens[right]] = rank
        self._merged = [tokens[a + b] for a, b in merges]
        self._common_words = _compile_pretokenizer(1)
        self._any_words = _compile_pretokenizer(_ASSIGNED_PLANES)
        longest_first = sorted(specials, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a byte-level BPE tokenizer from a `tokenizer.json` file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # The file stores printable Latin-1 bytes as is, and maps the rest to U+0100 and above.
        escaped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(escaped_bytes, start=256))

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        specials = {added["content"]: added["id"] for added in config["added_tokens"]}
        model = config["model"]
        tokens = {
            to_bytes(t): i for t, i in model["vocab"].items() if t not in specials
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            tokens,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            specials,
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text into words. For BMP-only text, a character class is a table lookup."""
        pattern = (
            self._any_words if _NON_BMP_PATTERN.search(text) else self._common_words
        )
        return pattern.findall(text)

    def merge(self, word_bytes: bytes) -> list[int]:
        """Encode one word as token ids by repeatedly merging the lowest-ranked pair."""
        merge_ranks = self._ranks_after
        merged_ids = self._merged
        byte_ids = self._byte_ids
        ids = [byte_ids[byte] for byte in word_bytes]
        ranks = [
            merge_ranks[left].get(right, _NO_MERGE) for left, right in pairwise(ids)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            idx = ranks.index(min_rank)
            ids[idx] = token_id = merged_ids[min_rank]
            del ids[idx + 1], ranks[idx]
            if idx:
                ranks[idx - 1] = merge_ranks[ids[idx - 1]].get(token_id, _NO_MERGE)
            if idx < len(ranks):
                ranks[idx] = merge_ranks[token_id].get(ids[idx + 1], _NO_MERGE)
        return ids

    def stable_ids(self, word_bytes: bytes, complete: bool) -> tuple[array, int]:
        """Return the ids and byte length of the word prefix that further input cannot change.

        The word is merged in chunks of a few lookaheads, so the cost is linear in its length.
        """
        ids, offset, step = array("i"), 0, self.step_bytes
        while len(word_bytes) - offset > step:
            chunk_ids = self.merge(word_bytes[offset : offset + step])
            ends = accumulate(len(self.spellings[token_id]) for token_id in chunk_ids)
            stable_ends = [end for end in ends if end <= step - self.lookahead]
            ids.extend(chunk_ids[: len(stable_ends)])
            offset += stable_ends[-1]
        if complete:
            ids.extend(self.merge(word_bytes[offset:]))
            offset = len(word_bytes)
        return ids, offset

    def word_ids(self, words: Sequence[str]) -> bytes:
        """Return the token ids of complete words as packed 32-bit integers."""
        return b"".join(map(self._remembered.__getitem__, words))

    @cached_property
    def step_bytes(self) -> int:
        """Chunk size for merging a word, large enough to contain at least one stable token."""
        return 2 * (self.lookahead + max(map(len, self.spellings)))

    @cached_property
    def spelling_array(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        return pa.array([*self.spellings, b""], pa.binary())

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_remembered"
        }

    @cached_property
    def _remembered(self) -> WordCache:
        return WordCache(self._packed)

    def _packed(self, word: str) -> bytes:
        return self.stable_ids(word.encode(), complete=True)[0].tobytes()


def required_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes of a word can be retokenized by further input.

    New input can only invalidate a token by merging with it from the right. That invalidates the
    previous token only through a later merge whose right side starts with the invalidated one, and
    so on. The lookahead is the length of the longest such chain, in bytes.
    """
    left_child, chain_lengths, lookahead = {}, {}, 0
    for left, right in merges:
        operands_exist = all(
            len(side) == 1 or side in left_child for side in (left, right)
        )
        if not operands_exist or left + right in left_child:
            raise ValueError("each merge must join earlier tokens into a new one")
        tail_len, prefix = 0, right
        while prefix:
            tail_len = max(tail_len, chain_lengths.get(prefix, 0))
            prefix = left_child.get(prefix)
        chain_lengths[left] = max(chain_lengths.get(left, 0), len(left) + tail_len)
        left_child[left + right] = left
        lookahead = max(lookahead, chain_lengths[left])
    return lookahead


class Encoder:
    """Incrementally encodes text chunks as token ids. Chunk boundaries do not affect the result.

    `pending` is the only buffered text. Its first `_emitted` bytes are already encoded, and are
    retained only so that the pre-tokenizer recognises the word they belong to.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._held_back = max(map(len, vocabulary.specials), default=1) - 1
        self._emitted = 0
        self.pending = ""

    def feed(self, chunk: str, last: bool = False) -> array:
        """Consume a chunk and return the newly stable ids. `last` flushes and resets the state."""
        vocabulary, ids = self._vocabulary, array("i")
        *segments, tail = vocabulary.special_pattern.split(self.pending + chunk)
        for text, special in zip(segments[::2], segments[1::2]):
            self._emit(vocabulary.split(text), ids)
            ids.append(vocabulary.specials[special])
        if last:
            self._emit(vocabulary.split(tail), ids)
            self.pending = ""
            return ids

        # The tail may end in a partial special token, and the words before it may be incomplete.
        safe_end = stable_end = max(len(tail) - self._held_back, 0)
        words = vocabulary.split(tail[:safe_end])
        partial_word = ""
        while words and safe_end - stable_end < _SPLIT_LOOKAHEAD:
            partial_word = words.pop()
            stable_end -= len(partial_word)
        self._emit(words, ids)
        self.pending = tail[stable_end + self._emit_start(partial_word, ids) :]
        return ids

    def _emit(self, words: list[str], ids: array) -> None:
        if words and self._emitted:
            remainder = words[0].encode()[self._emitted :]
            ids.extend(self._vocabulary.stable_ids(remainder, complete=True)[0])
            words, self._emitted = words[1:], 0
        ids.frombytes(self._vocabulary.word_ids(words))

    def _emit_start(self, partial_word: str, ids: array) -> int:
        """Emit the stable prefix of a partial word and return how many characters can be dropped.

        The last characters stay buffered, since a trailing space may belong to the next word.
        """
        prefix = partial_word[: -_SPLIT_LOOKAHEAD - 1].encode()
        stable_ids, consumed = self._vocabulary.stable_ids(
            prefix[self._emitted :], complete=False
        )
        ids.extend(stable_ids)
        dropped = prefix[: self._emitted + consumed].decode(errors="ignore")
        self._emitted += consumed - len(dropped.encode())
        return len(dropped)


class Decoder:
    """Incrementally decodes token ids to text, buffering only the bytes of a partial character.

    Invalid UTF-8 is replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = vocabulary.spelling_array
        self._unfinished = b""

    def feed(self, ids: Sequence[int], last: bool = False) -> str:
        """Consume ids and return the complete characters. `last` flushes and resets the state."""
        indices = np.minimum(
            np.asarray(ids, np.int32).view(np.uint32), len(self._spellings) - 1
        )
        buffer = (
            self._unfinished + self._spellings.take(indices).buffers()[2].to_pybytes()
        )
        text, consumed = codecs.utf_8_decode(buffer, "replace", last)
        self._unfinished = buffer[consumed:]
        return text


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Return `doc_id` and `token_ids` per row, plus round-tripped `decoded` text if `decode`.

    Special tokens in the text map to their ids, and none are added. Null or empty text yields no
    ids. Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives
    empty output. Apart from a row's own input and output, memory use is independent of text length.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoder = Encoder(vocab_bc.value)
        ids = array("i")
        lengths = []
        for text in texts.to_pylist():
            start = len(ids)
            for chunk, last in _iter_windows(text):
                ids.extend(encoder.feed(chunk, last))
            lengths.append(len(ids) - start)
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.asarray(ids, np.int32)
        )
        return (
            [id_lists, _decode_lists(id_lists, vocab_bc.value)]
            if decode
            else [id_lists]
        )

    return map_texts(
        docs,
        encode_batch,
        "token_ids array<int>" + (", decoded string" if decode else ""),
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `token_ids` per row, including special tokens.

    A null list decodes to an empty string, and null or unknown ids are skipped.
    """
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_by_weight(
                pc.list_value_length(batch["ids"]).to_numpy(), BATCH_BYTES
            ):
                texts = _decode_lists(batch["ids"][rows], vocab_bc.value)
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    ship_library(encoded.sparkSession)
    ids_df = encoded.selectExpr(
        "doc_id", "coalesce(cast(token_ids as array<int>), array()) as ids"
    )
    return ids_df.mapInArrow(
        decode_partition, f"doc_id {ids_df.dtypes[0][1]}, text string"
    )


def _decode_lists(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    decoder = Decoder(vocabulary)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    texts = (
        "".join(
            decoder.feed(chunk, last) for chunk, last in _iter_windows(ids[start:stop])
        )
        for start, stop in zip(offsets, offsets[1:])
    )
    return pa.array(texts, pa.string())


def _iter_windows(sequence: Sequence) -> Iterator[tuple[Sequence, bool]]:
    for start in range(0, len(sequence), _WINDOW_SIZE):
        yield sequence[start : start + _WINDOW_SIZE], start + _WINDOW_SIZE >= len(
            sequence
        )


@cache
def _compile_pretokenizer(planes: int) -> re.Pattern:
    """Compile the pre-tokenizer regex for text within the first `planes` Unicode planes."""
    chars = "".join(map(chr, range(planes * 2**16)))
    classes = {
        name: _supported_unicode_ranges(pattern, chars)
        for name, pattern in _CHARACTER_CLASSES.items()
    }
    return re.compile(_PRETOKENIZER_TEMPLATE.format(**classes))


def _supported_unicode_ranges(pattern: str, characters: str) -> str:
    """Return a character class's ranges, limited to the Unicode version `tokenizers` supports.

    That library treats newer letters and numbers as punctuation, and our ids must match its output.
    """
    members = "".join(regex.findall(pattern, characters))
    supported = pre_tokenizers.Split(
        Regex(pattern), "removed", invert=True
    ).pre_tokenize_str(members)
    codepoints = (ord(character) for run, _ in supported for character in run)
    spans = (
        list(run)
        for _, run in groupby(enumerate(codepoints), lambda pair: pair[1] - pair[0])
    )
    return "".join(f"{chr(span[0][1])}-{chr(span[-1][1])}" for span in spans)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not (config["normalizer"] or pretokenizer["add_prefix_space"])
        and not any(map(model.get, model_options))
        and not any(
            added[option]
            for added in config["added_tokens"]
            for option in token_options
        )
    )
