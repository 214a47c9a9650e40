"""Byte-level BPE encoding that encodes passages shared by documents only once.

A hash of the last eight bytes decides where a text is cut, so equal passages
are cut alike wherever they stand. Each different chunk of a task is encoded
once. Around a cut the tokens may differ from those of the whole text, so the
words on both sides are encoded again together, up to places on either side
that no token can cross; there the new tokens must meet the chunks' own
tokens exactly. The result equals encoding every text whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.llm.text_batches import TextSlice, schema_with, text_slices

CHUNK_BITS = 10  # chunks of 2**10 bytes on average
CACHED_BYTES = 16_000_000  # of chunk text that a task keeps for reuse at most

# The split pattern of byte-level BPE vocabularies.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Runs of white space that the pattern can't be trusted with: it gives up on a million characters.
LONG_BLANK = 10_000
_LONG_BLANKS = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_BLANK},}}")


class Vocabulary:
    """A byte-level BPE tokenizer file, ready for encoding and decoding.

    With ``special_tokens``, their strings in a text become those tokens; else they are ordinary text.
    """

    def __init__(self, definition: str, special_tokens: bool = True):
        import tiktoken

        self._definition, self._blank_encoder = definition, None
        loaded = json.loads(definition)
        shown = _shown_bytes()
        added = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        ranks = {bytes(shown[c] for c in t): i for t, i in loaded["model"]["vocab"].items() if t not in added}
        self.encoding = tiktoken.Encoding("bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.special = set(added) if special_tokens else set()
        self.bytes = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self.bytes[i] = token
        self.sizes = np.array([len(t) for t in self.bytes], dtype=np.int64)
        self.partial = np.array([_is_partial(t) for t in self.bytes])

    def encode(self, text: bytes) -> np.ndarray:
        whole = text.decode("utf-8", "replace")
        pieces, start = [], 0
        for blank in _LONG_BLANKS.finditer(whole) if len(whole) >= LONG_BLANK else ():
            # All of a run but its last character is one piece; that one may belong to the word after it.
            before_word = blank.end() < len(whole) and not any(whole.startswith(token, blank.end()) for token in self.special)
            end = blank.end() - before_word
            pieces += [self._encode(whole[start : blank.start()]), self._encode_blank(whole[blank.start() : end])]
            start = end
        last = self._encode(whole[start:])
        return np.concatenate([*pieces, last]) if pieces else last

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())

    def _encode_blank(self, blank: str) -> np.ndarray:
        from tokenizers import Tokenizer

        if self._blank_encoder is None:
            self._blank_encoder = Tokenizer.from_str(self._definition)
        return np.array(self._blank_encoder.encode(blank, add_special_tokens=False).ids, dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _is_partial(token: bytes) -> bool:
    """True for a token that isn't made of whole characters."""
    try:
        token.decode()
    except UnicodeDecodeError:
        return True
    return False


def _shown_bytes() -> dict[str, int]:
    """The character by which tokenizer files show each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _vocabulary(definition: str, special_tokens: bool) -> Vocabulary:
    return Vocabulary(definition, special_tokens)


class SharedVocabulary:
    """A tokenizer file that the driver has read, for use in tasks."""

    def __init__(self, definition, special_tokens: bool):
        self._definition = definition
        self._special_tokens = special_tokens

    def vocabulary(self) -> Vocabulary:
        """The vocabulary, built once in each Python worker."""
        return _vocabulary(self._definition.value, self._special_tokens)


def load_vocabulary(spark: SparkSession, tokenizer_file: str, special_tokens: bool = True) -> SharedVocabulary:
    """Read a byte-level BPE tokenizer in JSON and send it to the tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return SharedVocabulary(spark.sparkContext.broadcast(file.read()), special_tokens)


class ChunkEncoder:
    """Encodes documents from chunks, remembering the chunks seen so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.known_bytes = 0

    def chunk(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The chunk's tokens and where each ends."""
        found = self.known.get(text)
        if found is None:
            ids = self.vocabulary.encode(text)
            found = ids, np.cumsum(self.vocabulary.sizes[ids])
            if self.known_bytes > CACHED_BYTES:
                self.known.clear()
                self.known_bytes = 0
            self.known[text] = found
            self.known_bytes += len(text)
        return found

    def encode(self, part: TextSlice) -> Iterator[np.ndarray]:
        """The token ids of each document of the slice."""
        cuts, left, right = _cuts(part.data, part.bounds)
        firsts = np.searchsorted(cuts, part.bounds, side="right")
        whole = part.data.tobytes()
        for start, end, a, b in zip(part.bounds.tolist(), part.bounds[1:].tolist(), firsts.tolist(), firsts[1:].tolist(), strict=False):
            yield self._document(whole, start, end, cuts[a:b].tolist(), left[a:b].tolist(), right[a:b].tolist())

    def _document(self, whole: bytes, start: int, end: int, cuts: list[int], left: list[int], right: list[int]) -> np.ndarray:
        pieces, kept_from = [], start
        for begin, stop, low, high in zip([start, *cuts], [*cuts, end], [*left, end], [*right, end], strict=True):
            ids, ends = self.chunk(whole[begin:stop])
            pieces.append(ids[_token_at(ends, kept_from - begin) : _token_at(ends, low - begin)])
            if stop < end:
                pieces.append(self.chunk(whole[low:high])[0])
            kept_from = high
        return np.concatenate(pieces)


def _token_at(ends: np.ndarray, place: int) -> int:
    """The number of tokens up to ``place``, which must lie between two tokens."""
    count = int(np.searchsorted(ends, place, side="right"))
    if (int(ends[count - 1]) if count else 0) != place:
        raise ValueError("a token crosses the end of a repaired join")
    return count


def _cuts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places to cut at, and for each the nearest places before and after it that no token crosses.

    No token crosses from a visible ASCII character to a white space after it,
    whatever surrounds them. Cuts without such a place between them and the
    cut before are left out, so a text without spaces is encoded whole.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < 9:
        return none, none, none
    last_eight = np.ndarray(len(data) - 8, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    cuts = np.flatnonzero((last_eight * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CHUNK_BITS) == 0) + 8
    cuts = cuts[(data[cuts] & 0xC0) != 0x80]
    visible = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    safe = np.union1d(np.flatnonzero(visible & ((data[1:] == 0x20) | (data[1:] == 0x0A))) + 1, bounds)
    at = np.searchsorted(safe, cuts, side="right")
    left, right = safe[at - 1], safe[np.searchsorted(safe, cuts)]
    document = np.searchsorted(bounds, cuts, side="right") - 1
    begin, end = bounds[document], bounds[np.minimum(document + 1, len(bounds) - 1)]
    apart = np.ones(len(cuts), dtype=bool)
    apart[1:] = left[1:] >= right[:-1]
    good = apart & (left > begin) & (right < end)
    return cuts[good], left[good], right[good]


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``documents`` with n_tokens and token_ids (binary: unsigned 32-bit integers, little-endian).

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON, read by the driver
    and sent to the tasks. No tokens are added; the strings of special tokens
    in a text become those tokens. NULL and empty texts give no tokens. Columns
    named as the new ones are replaced.
    """
    shared = load_vocabulary(documents.sparkSession, tokenizer_file)
    rest = documents.drop("n_tokens", "token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(shared.vocabulary())
        for batch in batches:
            for part in text_slices(batch):
                ids = list(encoder.encode(part))
                own = batch.slice(part.first, part.last - part.first)
                new = [pa.array([len(x) for x in ids], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays([*own.columns, *new], names=[*own.schema.names, "n_tokens", "token_ids"])

    return rest.mapInArrow(encode, schema_with(rest, "n_tokens long, token_ids binary"))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with decoded_text, the text of its token_ids (NULL: empty), special tokens included."""
    shared = load_vocabulary(encoded.sparkSession, tokenizer_file)
    rest = encoded.drop("decoded_text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.vocabulary()
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                own = batch.slice(first, 500)
                texts = [vocabulary.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in own.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(texts, pa.string())], names=[*own.schema.names, "decoded_text"])

    return rest.mapInArrow(decode, schema_with(rest, "decoded_text string"))
