"""Encode texts as token ids with a `tokenizers` vocabulary, tokenizing each distinct word once."""

import json
import re
import struct
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from farelake.llm.words import TokenizedTexts

TOKEN_DTYPE = np.dtype("<u4")

# Pipeline steps of a lowercasing tokenizer with end-of-word markers; no token spans two words.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_STEPS = {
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
        ],
    },
}

# These steps map each Latin-1 letter independently and split letters from trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = f"^(?P<stem>[{_LETTERS}]+)(?P<rest>[!-&(-/:;?]*)$"

_MAX_CACHED_WORDS = 500_000


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode` without special tokens, padding or truncation.

    If the tokenizer encodes words independently, they are looked up in a bounded cache. On a cache
    miss, plain Latin-1 words go directly to the tokenizer's model. Other tokenizers fall back to
    encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _encodes_words_independently(json.loads(tokenizer_json))
        self._stems: dict[str, bytes] = {}
        self._rests: dict[str, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian 32-bit integers."""
        # Invalid UTF-8 bytes become replacement characters.
        decoded = [text.decode(errors="replace") for text in texts]
        if not self._is_wordwise:
            return list(self._encode_whole(decoded))
        words = TokenizedTexts.of([text.encode() for text in decoded])
        encoded = words.spellings().dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.string())
        stems, suffixes = pc.extract_regex(
            distinct_words, _PLAIN_WORD_PATTERN
        ).flatten()
        stem_ids = _encode_with_cache(
            pc.ascii_lower(stems.fill_null("")), self._stems, self._encode_stems
        )
        remainder_ids = _encode_with_cache(
            pc.coalesce(suffixes, distinct_words), self._rests, self._encode_whole
        )
        word_ids = pc.binary_join_element_wise(stem_ids, remainder_ids, b"").take(
            encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, word_ids), b""
        ).to_pylist()

    def _encode_whole(self, texts: list[str]) -> Iterable[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return (np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings)

    def _encode_stems(self, stems: list[str]) -> Iterable[bytes]:
        normalized = self._tokenizer.normalizer.normalize_str(" ".join(_LETTERS))
        mapped = [
            letter
            for letter, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        char_map = dict(zip(map(ord, _LETTERS), mapped, strict=True))
        tokenize = self._tokenizer.model.tokenize
        for stem in stems:
            ids = [
                token.id
                for token in tokenize(
                    stem if stem.isascii() else stem.translate(char_map)
                )
            ]
            yield struct.pack(f"<{len(ids)}I", *ids)


def _encodes_words_independently(config: dict) -> bool:
    """Check whether the tokenizer config allows each word to be encoded separately.

    Added tokens are matched before any pipeline step, so they must not span words or be plain words.
    """
    added_tokens = (token["content"] for token in config["added_tokens"])
    return (
        all(config[step] == expected for step, expected in _WORDWISE_STEPS.items())
        and all(re.fullmatch(r"<\S+>", token) for token in added_tokens)
        and not config["model"].get("dropout")
    )


def _encode_with_cache(
    words: pa.Array,
    cache: dict[str, bytes],
    encode: Callable[[list[str]], Iterable[bytes]],
) -> pa.Array:
    """Return the token ids of each word, encoding only cache misses.

    A full cache evicts its newer half, since the older half holds the frequent words.
    """
    if len(cache) > _MAX_CACHED_WORDS:
        for _ in range(len(cache) // 2):
            cache.popitem()
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    cache_misses = [word for word in distinct_words if word not in cache]
    cache.update(zip(cache_misses, encode(cache_misses), strict=True))
    return pa.array([cache[word] for word in distinct_words], pa.binary()).take(
        encoded.indices
    )
