"""Encode and decode text chunks, and merge chunk encodings into the encoding of the full text."""

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from rimcast.llm.tokenization import BYTE_TO_CODE_POINT

WORD_CACHE_BYTES = 96 << 20

# A space followed by a UTF-8 byte that cannot start whitespace. Word-splitting tokenizers never merge across it.
WORD_BREAK = regex.compile(rb" [!-~\xC3-\xE0\xE4-\xF4]")
_WORD_BREAK_REVERSE = regex.compile(WORD_BREAK.pattern, regex.REVERSE)

_BYTES_PER_CACHE_ENTRY = 130
_LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_TRAILING_PUNCTUATION = b".,;:!?"

# Configuration of a tokenizer that lowercases text and drops all whitespace.
_WORD_CACHEABLE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# A chunk's start and end byte offsets, and its packed token ids when encoded in isolation.
Piece = tuple[int, int, bytes]


class Codec:
    """Tokenizer built from a JSON definition string. Encodes UTF-8 bytes into token ids packed as ``id_type``."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self.id_type = "H" if vocab_size <= 1 << 16 else "I"
        self._id_bytes = array(self.id_type).itemsize
        self.encode: Callable[[bytes], bytes] = self._encode_whole
        if _supports_word_cache(json.loads(definition)):
            self.encode = _WordCache(
                self._tokenizer, self._encode_whole, self.id_type
            ).encode

    def stitch(self, text: bytes, encoded_chunks: Iterable[Piece]) -> bytearray:
        """Encode the full text, reusing ``encoded_chunks`` (sorted by offset) and encoding the gaps between them."""
        ids = bytearray()
        for start, end, chunk_ids in self._with_gaps(text, encoded_chunks):
            n_before, window_ids, n_after = (
                self._repair(text, ids, chunk_ids, start, end) if start else (0, b"", 0)
            )
            ids[len(ids) - n_before :] = window_ids + chunk_ids[n_after:]
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list, including special tokens. Unknown ids are skipped, and null lists yield empty strings."""
        flat_ids = ids.flatten()
        min_id, max_id = (bound.as_py() or 0 for bound in pc.min_max(flat_ids).values())
        all_in_vocab = (
            not flat_ids.null_count
            and not self._tokens.null_count
            and 0 <= min_id <= max_id < len(self._tokens)
        )
        if self._tokenizer.decoder is None and all_in_vocab and not ids.null_count:
            offsets = pc.subtract(ids.offsets, ids.offsets[0])
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(flat_ids)), " "
            )
        sequences = (
            [id_ for id_ in row_ids or () if id_ is not None and id_ >= 0]
            for row_ids in ids.to_pylist()
        )
        return pa.array(
            (
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ),
            pa.string(),
        )

    def _encode_whole(self, text: bytes) -> bytes:
        return array(
            self.id_type,
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
        ).tobytes()

    def _with_gaps(
        self, text: bytes, encoded_chunks: Iterable[Piece]
    ) -> Iterator[Piece]:
        offset = 0
        for start, end, chunk_ids in encoded_chunks:
            if offset < start:
                yield offset, start, self.encode(text[offset:start])
            yield start, end, chunk_ids
            offset = end
        if offset < len(text):
            yield offset, len(text), self.encode(text[offset:])

    def _repair(
        self, text: bytes, left: bytearray, right: bytes, boundary: int, end: int
    ) -> tuple[int, bytes, int]:
        """Return the token ids spanning a chunk boundary and the bytes to replace on each side, as counts.

        Re-encodes a word-aligned window around the boundary, doubling it until each edge either matches
        the existing token ids or reaches the limit of the text covered so far.
        """
        radius, id_bytes = 1, self._id_bytes
        while True:
            prev_break = _WORD_BREAK_REVERSE.search(
                text, 0, max(boundary + 1 - radius, 0)
            )
            next_break = WORD_BREAK.search(text, min(boundary + radius, end), end)
            lo = prev_break.start() if prev_break else 0
            hi = next_break.start() if next_break else end
            before, after, window_ids = map(
                self.encode, (text[lo:boundary], text[boundary:hi], text[lo:hi])
            )
            left_matches = lo == 0 or (
                left.endswith(before) and window_ids[:id_bytes] == before[:id_bytes]
            )
            right_matches = hi == end or (
                right.startswith(after) and window_ids[-id_bytes:] == after[-id_bytes:]
            )
            if left_matches and right_matches:
                return len(before), window_ids, len(after)
            radius = 2 * max(radius, min(boundary - lo, hi - boundary), 4)


class _WordCache(dict[bytes, bytes]):
    """Cache of token ids for recent words, for tokenizers that encode whitespace-delimited words independently."""

    def __init__(
        self, tokenizer: Tokenizer, encode_whole: Callable[[bytes], bytes], id_type: str
    ):
        super().__init__()
        self._merge = tokenizer.model.tokenize
        self._encode_whole = encode_whole
        self._id_type = id_type
        self._size = 0

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_TRAILING_PUNCTUATION)
        if not _LATIN_LETTERS.fullmatch(letters := stripped.decode()):
            ids = self._encode_whole(word)
        elif (normalized := letters.lower().encode()) != word:
            ids = self[normalized] + self[word[len(stripped) :]]
        else:
            # Skip normalization and pre-tokenization: they are no-ops for this word and would dominate the runtime.
            tokens = self._merge(word.decode("latin-1").translate(BYTE_TO_CODE_POINT))
            ids = array(self._id_type, [token.id for token in tokens]).tobytes()
        if self._size > WORD_CACHE_BYTES:
            self.clear()
            self._size = 0
        self[word] = ids
        self._size += len(word) + len(ids) + _BYTES_PER_CACHE_ENTRY
        return ids


def _supports_word_cache(definition: dict) -> bool:
    """Check that words are encoded independently and no special token can match plain letters or punctuation."""
    special_tokens = definition.get("added_tokens", ())
    all_delimited = all(
        re.fullmatch(r"<[!-~]+>", token["content"]) and not token["normalized"]
        for token in special_tokens
    )
    return all_delimited and all(
        definition.get(step) == expected
        for step, expected in _WORD_CACHEABLE_CONFIG.items()
    )
