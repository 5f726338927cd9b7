"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

from functools import cache
from itertools import filterfalse, pairwise
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fraudloom.llm.batches import Words, lists, values

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 800_000
_WORDS_PER_CALL = 500


class TextEncoder:
    """Encodes full texts as little-endian uint32 token ids, without special tokens.

    A vocabulary with an end-of-word suffix does not need the whitespace between words. In that case
    each distinct word is encoded once and cached, which is much faster than encoding full texts.
    Word variants share cache entries if the tokenizer ignores case or splits trailing punctuation.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        eow_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(eow_suffix) and self._encodes_like(" a \t\nb ", "a", "b")
        self._ignores_case = self._encodes_like(ascii_uppercase, ascii_lowercase)
        self._parts_from_marks = cache(self._probe_marks)
        vocab = self._tokenizer.get_vocab() if self._by_word else {}
        self._ends_word = np.zeros(max(vocab.values(), default=0) + 1, bool)
        self._ends_word[
            [idx for token, idx in vocab.items() if token.endswith(eow_suffix)]
        ] = True
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [self._ids(text).tobytes() for text in values(texts)]
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words = Words.of(texts)
        stem_ids, suffix_ids = map(self._look_up, self._parted(words.distinct))
        ids = pc.binary_join_element_wise(stem_ids, suffix_ids, b"").take(words.codes)
        return pc.binary_join(lists(ids, words.per_text), b"").to_pylist()

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, ID_TYPE)

    def _encodes_like(self, text: str, *parts: str) -> bool:
        return np.array_equal(
            self._ids(text), np.concatenate([self._ids(part) for part in parts])
        )

    def _probe_marks(self, letter: str) -> bool:
        """Return whether trailing punctuation after `letter` is tokenized separately."""
        joined, spaced = (
            " ".join(f"{letter}{sep}{punct}." for punct in punctuation)
            for sep in ("", " ")
        )
        return self._encodes_like(joined, spaced)

    def _parted(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split each word into (stem, punctuation), or (word, "") if that could change its ids."""
        stems = pc.ascii_rtrim(words, punctuation)
        last_chars = pc.if_else(
            pc.utf8_is_alpha(stems), pc.utf8_slice_codeunits(stems, -1), None
        )
        split_chars = list(
            filter(self._parts_from_marks, last_chars.unique().drop_null().to_pylist())
        )
        can_split = pc.is_in(last_chars, pa.array(split_chars, pa.string()))
        if self._ignores_case:
            stems = pc.if_else(pc.string_is_ascii(stems), pc.ascii_lower(stems), stems)
        has_punct = pc.and_(
            can_split, pc.less(pc.binary_length(stems), pc.binary_length(words))
        )
        trailing_punct = pc.replace_substring_regex(
            words.filter(has_punct), "^[^[:punct:]]+", ""
        )
        suffixes = pc.replace_with_mask(
            pa.repeat("", len(words)), has_punct, trailing_punct
        )
        return pc.if_else(can_split, stems, words), suffixes

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, calling the tokenizer only on cache misses."""
        encoded = words.dictionary_encode()
        ids = pa.array(
            list(map(self._known.get, values(encoded.dictionary))), pa.binary()
        )
        cache_misses = values(encoded.dictionary.filter(ids.is_null())).tolist()
        self._learn(cache_misses)
        new_ids = pa.array(list(map(self._known.get, cache_misses)), pa.binary())
        return pc.replace_with_mask(ids, ids.is_null(), new_ids).take(encoded.indices)

    def _learn(self, words: list[str]) -> None:
        alpha_words = list(filter(str.isalpha, words))
        other_words = list(filterfalse(str.isalpha, words))
        for start in range(0, len(alpha_words), _WORDS_PER_CALL):
            self._learn_letters(alpha_words[start : start + _WORDS_PER_CALL])
        self._known.update((word, self._ids(word).tobytes()) for word in other_words)

    def _learn_letters(self, words: list[str]) -> None:
        """Encode alphabetic words in one call, split at end-of-word tokens and cache the ids."""
        ids = self._ids(" ".join(words))
        end_offsets = (np.flatnonzero(self._ends_word[ids]) + 1) * ID_TYPE.itemsize
        if len(end_offsets) == len(words):
            id_bytes = ids.tobytes()
            encodings = (
                id_bytes[start:end]
                for start, end in pairwise([0, *end_offsets.tolist()])
            )
        else:
            encodings = (self._ids(word).tobytes() for word in words)
        self._known.update(zip(words, encodings))
