"""Text encoding with a `tokenizers` model, tokenising each distinct word only once per batch when that is safe."""

import re
import struct

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A plain word consists of Latin or Cyrillic letters followed by ASCII punctuation other than the apostrophe.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]"
_SIGN = r"[!-&(-/:-@\[-`{-~]"
_PLAIN_WORD = f"^{_LETTER}*{_SIGN}*$"
_LETTERS, _SIGNS = (
    "".join(re.findall(pattern, "".join(map(chr, range(0x500)))))
    for pattern in (_LETTER, _SIGN)
)
_PROBE_TEXT = f" It's  one\tTEXT,\x0b\x0cwith 12 kinds\r\nof é \u0301space.\n\n(Yes) {_LETTERS}{_SIGNS} "


class WordEncoder:
    """Encodes texts as little-endian unsigned `tokenizers` ids, without special tokens, truncation or padding.

    If the tokenizer drops whitespace, lowercases and splits letters from punctuation, a text's ids are the
    concatenation of its words' ids. In that case words are deduplicated across the batch in Arrow, and the letters and
    punctuation of each plain word are passed directly to the tokenizer's model. A probe text checks whether this fast
    path applies; other tokenizers fall back to encoding each full text.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_bytes, self._code = (
            (2, "H")
            if max(*tokenizer.get_vocab().values(), end_id) < 1 << 16
            else (4, "I")
        )
        self._tokenize, self._end = tokenizer.model.tokenize, self._packed([end_id])
        self._spelling = {
            ord(character): self._as_the_model_sees(character) for character in _LETTERS
        }
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        encodings_match = self._by_words(pa.array([_PROBE_TEXT])) == [
            self._whole(_PROBE_TEXT)
        ]
        self.by_words = encodings_match and not any(
            re.match(_PLAIN_WORD, token) for token in added_tokens
        )

    def _as_the_model_sees(self, character: str) -> str:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(character))
            if pre_tokenizer
            else character
        )

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def _whole(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str, is_plain: bool) -> bytes:
        if not is_plain:
            return self._whole(part)
        pre_tokenized = part if part.isascii() else part.translate(self._spelling)
        return self._packed([token.id for token in self._tokenize(pre_tokenized)])

    def _parts(self, parts: pa.StringArray) -> pa.BinaryArray:
        dict_encoded = parts.dictionary_encode()
        is_plain = pc.match_substring_regex(dict_encoded.dictionary, _PLAIN_WORD)
        part_args = (
            column.to_numpy(zero_copy_only=False)
            for column in (dict_encoded.dictionary, is_plain)
        )
        return pa.array(map(self._part, *part_args), pa.binary()).take(
            dict_encoded.indices
        )

    def _words(self, words: pa.StringArray) -> pa.BinaryArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        letters = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _SIGNS)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        return pc.binary_join_element_wise(
            self._parts(letters), self._parts(punctuation), b""
        )

    def _by_words(self, texts: pa.StringArray) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        offsets = words.offsets
        words = words.flatten().dictionary_encode()
        ids = pa.ListArray.from_arrays(
            offsets, self._words(words.dictionary).take(words.indices)
        )
        return pc.binary_join(ids, b"").to_pylist()

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Return each text's packed token ids followed by `end_id`. Larger batches gain more from deduplication."""
        encoded = (
            self._by_words(texts)
            if self.by_words
            else map(self._whole, texts.to_pylist())
        )
        return [ids + self._end for ids in encoded]
