"""Encode text as token ids, packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
# A full cache takes about 150 MB.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 40
# Latin-1 letters, which can be case-converted and normalized for the model one character at a time.
LETTERS_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
ALPHABET = "".join(LETTERS_PATTERN.findall(bytes(range(256)).decode("latin-1")))
PROBE_TEXT = f" The  cat's HAT,\tand a\r\nnaïve Émile. 12 3.50, etc...\v(so!), <|endoftext|>\f {ALPHABET}. "

Encoder = Callable[[pa.Array], pa.Array]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def build_text_encoder(tokenizer_json: str) -> Encoder:
    """Return a function that encodes texts as token ids, without adding special tokens.

    If a probe shows that the tokenizer ignores case and whitespace, each distinct word is encoded once
    and cached, which is several times faster. Otherwise, fall back to encoding whole texts.
    """
    cache = _WordTokenCache(Tokenizer.from_str(tokenizer_json))
    probe = pa.array([PROBE_TEXT])
    return (
        cache.by_word
        if cache.by_word(probe) == cache.directly(probe)
        else cache.directly
    )


class _WordTokenCache(dict):
    """Cache of packed token ids, keyed by word."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.spelling = {}
        for letter in (
            ALPHABET if tokenizer.normalizer and tokenizer.pre_tokenizer else ""
        ):
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )
            self.spelling[ord(letter)] = "".join(
                pre_token for pre_token, _ in pre_tokens
            )

    def directly(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._encode, texts.cast(pa.binary()).to_pylist()), pa.binary()
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(texts, self._in_fewer_forms)

    def _in_fewer_forms(self, words: pa.Array) -> pa.Array:
        """Encode words via the cache, first lowercasing alphabetic words and splitting off their trailing comma or period."""
        is_alphabetic = pc.match_substring_regex(
            words, f"^{LETTERS_PATTERN.pattern}[.,]?$"
        )
        normalized = pc.replace_substring(
            pc.replace_substring(pc.ascii_lower(words), ",", " ,"), ".", " ."
        )
        return _encode_by_word(
            pc.if_else(is_alphabetic, normalized, words), self._looked_up
        )

    def _looked_up(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [
                self[word]
                for word in words.cast(pa.binary()).to_numpy(zero_copy_only=False)
            ],
            pa.binary(),
        )

    def __missing__(self, word: bytes) -> bytes:
        if LETTERS_PATTERN.fullmatch(text := word.decode(errors="replace")):
            ids = pack_ids(
                [
                    token.id
                    for token in self.model.tokenize(text.translate(self.spelling))
                ]
            )
        else:
            ids = self._encode(word)
        if len(word) <= MAX_CACHED_WORD_BYTES:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _encode(self, text: bytes) -> bytes:
        return pack_ids(
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )


def _encode_by_word(texts: pa.Array, encode: Encoder) -> pa.Array:
    """Split texts on ASCII whitespace, encode each distinct word once, and concatenate the token ids per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            word_lists.offsets, encode(words.dictionary).take(words.indices)
        ),
        b"",
    )
