"""Token ids from a ``tokenizers`` file, encoding each distinct word only once."""

import json
import os
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillguard.llm.arrays import to_list_array
from tillguard.llm.text import (
    is_ascii_letter,
    strings_from_offsets,
    iter_text_chunks,
    utf8_bytes,
)

_IDS = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 24 << 20
_BYTES_PER_CALL = 1 << 18
# A blank and Latin, Greek or Cyrillic letters, which the tokenizer would not split any further.
_PLAIN_WORD = r"^ ?[^\PL\x{530}-\x{10FFFF}]+$"
# A byte-level vocabulary writes the bytes that do not print as the characters from U+0100 on.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class TokenEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges across certain places, so texts are cut there and the ids of
    a bounded number of words are remembered. Any other tokenizer gets its texts uncut.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _encodes_words_independently(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # A task has one core; more threads would only cost memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, bounds = utf8_bytes(texts)
        is_cut = _word_starts(data) if self._may_cut else np.zeros(len(data), bool)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut[: bounds[-1] + 1])
        words = pc.dictionary_encode(strings_from_offsets(data, cuts))
        ids = self._ids_of(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(cuts, bounds)]
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct ``words``, of which only the unremembered ones are encoded."""
        found_at = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[found_at[found_at >= 0]] = np.flatnonzero(found_at >= 0)
        new_words = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new_words))
        calls = (
            new_words[part] for part in iter_text_chunks(new_words, _BYTES_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._call_tokenizer, calls)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(places)

    def _call_tokenizer(self, words: pa.Array) -> pa.ListArray:
        """Plain words go straight to the tokenizer's model, the others through all its steps."""
        is_plain = (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD)) & self._may_cut
        )
        others = words.filter(~is_plain).to_pylist()
        encodings = iter(
            self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        )
        merge = self._tokenizer.model.tokenize
        ids = [
            (
                [
                    token.id
                    for token in merge(
                        charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                    )
                ]
                if plain
                else next(encodings).ids
            )
            for word, plain in zip(
                words.cast(pa.large_binary()).to_pylist(), is_plain, strict=True
            )
        ]
        return pa.array(ids, _IDS)


def _encodes_words_independently(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and all(map(_is_split_safe_token, definition["added_tokens"]))
    )


def _is_split_safe_token(token: dict) -> bool:
    """Whether an added token can neither span a cut nor hide inside a plain word."""
    reaches_out = (
        token["rstrip"] or token["single_word"] or set(token["content"]) & set(" \n.,")
    )
    return not reaches_out and not token["content"].isalpha()


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Marks a blank or line feed after a visible character, and a stop or comma after a letter."""
    last, second_last, third_last = (np.roll(data, back) for back in (1, 2, 3))
    # All white space beyond ASCII starts with one of the bytes C2, E1, E2 and E3.
    after_wide = (
        (last >= 0x80) & (second_last != 0xC2) & (third_last - np.uint8(0xE1) > 2)
    )
    after_visible = after_wide | (last > ord(" ")) & (last < 0x7F)
    is_blank = (data == ord(" ")) | (data == ord("\n"))
    is_stop = (data == ord(".")) | (data == ord(","))
    return is_blank & after_visible | is_stop & is_ascii_letter(last)
