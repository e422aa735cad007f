"""Batch text encoding with a tokenizer from the ``tokenizers`` library.

A byte-level tokenizer never merges across word boundaries. Texts are therefore split at word boundaries, and
the library encodes each distinct piece once. That gives the same ids as encoding whole texts, several
times faster. Other tokenizer types receive the texts unsplit.
"""

import json
import os
import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rimcast.llm.batches import get_data_and_offsets

_CACHE_BYTES = 12 << 20

# Byte kinds. A UTF-8 lead byte starts a character from U+00C0 to U+07FF, none of which is whitespace. Marks are
# ASCII digits and punctuation; those that occur in special tokens are reserved.
_OTHER, _LEAD, _LETTER, _RESERVED, _MARK, _SPACE, _NEWLINE = range(7)

# Latin or Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer does not split.
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")

# A byte-level vocabulary maps printable bytes to their Latin-1 characters, and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def default_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``; by default the 50,000-token byte-level BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer loaded from a JSON string, with a bounded cache of encoded pieces."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._byte_kinds = _byte_kinds(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, offsets = get_data_and_offsets(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._byte_kinds is not None:
            is_split_point[2:-1] = _find_safe_split_points(self._byte_kinds[data])
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        cache_indices = self._learn(
            pa.LargeStringArray.from_buffers(
                len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
            )
        )
        token_ids = self._ids.take(cache_indices)
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """Encode and cache any uncached pieces, and return the cache index of every piece."""
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        new_ids = pa.array(
            map(
                self._ids_of,
                dict_encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False),
            ),
            self._ids.type,
        )
        self._pieces, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        return dict_encoded.indices[n_cached:]

    def _ids_of(self, piece: str) -> list[int]:
        if self._byte_kinds is not None and _SINGLE_WORD_PATTERN.fullmatch(piece):
            byte_level_text = (
                piece.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
            )
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._tokenizer.encode(piece, add_special_tokens=False).ids


def _find_safe_split_points(kinds: np.ndarray) -> np.ndarray:
    """Return, for each byte from the third on, whether a byte-level tokenizer is guaranteed to split before it."""
    is_visible = (kinds >= _LETTER) & (kinds <= _MARK)
    before_previous = kinds[:-2]
    previous = kinds[1:-1]
    current = kinds[2:]
    after_letter = (previous == _LETTER) & (current >= _MARK)
    before_space = (current == _SPACE) & (is_visible[1:-1] | (before_previous == _LEAD))
    line_start = (current == _LETTER) & (previous == _NEWLINE) & is_visible[:-2]
    return after_letter | before_space | line_start


def _byte_kinds(config: dict) -> np.ndarray | None:
    """Build a lookup table from byte value to kind, or return None if splitting texts is unsafe for this tokenizer."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    special_tokens = config.get("added_tokens", ())
    is_plain_byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    if (
        not is_plain_byte_level
        or config.get("normalizer")
        or any(map(_is_unsafe_special_token, special_tokens))
    ):
        return None
    kinds = np.full(256, _OTHER, np.uint8)
    reserved_chars = "".join(token["content"] for token in special_tokens)
    kinds[list(string.ascii_letters.encode())] = _LETTER
    for char in string.digits + string.punctuation:
        kinds[ord(char)] = _RESERVED if char in reserved_chars else _MARK
    kinds[ord(" ")], kinds[ord("\n")], kinds[0xC3:0xE0] = _SPACE, _NEWLINE, _LEAD
    return kinds


def _is_unsafe_special_token(token: dict) -> bool:
    """Return whether a special token depends on adjacent text, contains whitespace, or could be part of a word."""
    text = token["content"]
    return (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or text.split() != [text]
        or text.isalpha()
    )
