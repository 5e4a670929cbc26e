"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

END_OF_TEXT = 1
MAX_CACHED = 800_000

# Letters that keep their place under Unicode composition, so only their case needs a look.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ž]+")
# Words that are joined for one call of the tokenizer.
_WORDS_PER_CALL = 200

_encoders: dict[str, WordEncoder] = {}


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts word by word.

    This is right for vocabularies that drop white space, ignore case, split
    letters from marks and close each word with a suffix: a text's ids are then
    those of its words, one after the other.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.any_word = Tokenizer.from_file(path)
        # For words of plain lower-case letters, which need no rules before the merges.
        self.plain_words = Tokenizer.from_file(path)
        self.plain_words.normalizer = normalizers.Sequence([])
        self.plain_words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.any_word.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(self.any_word.model.end_of_word_suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Adds words to ``known``."""
        plain = [w for w in words if _PLAIN_WORD.fullmatch(w)]
        calls = [" ".join(plain[at : at + _WORDS_PER_CALL]).lower() for at in range(0, len(plain), _WORDS_PER_CALL)]
        found = [e.ids for e in self.plain_words.encode_batch_fast(calls, add_special_tokens=False)]
        ids = np.array([i for some in found for i in some], "<u4")
        ends = ((np.flatnonzero(self.closes[ids]) + 1) * ids.itemsize).tolist()
        data = ids.tobytes()
        self.known.update((w, data[start:end]) for w, start, end in zip(plain, [0, *ends], ends))
        others = [w for w in words if w not in self.known]
        encoded = self.any_word.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, encoded))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text; none for a null text."""
        words = pc.ascii_split_whitespace(_apart(texts))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > MAX_CACHED:
            self.known.clear()
            new = distinct
        self._learn(new)
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(coded.indices)
        data = ids.buffers()[2] or b""
        word_ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])
        text_ends = np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy())
        ends = word_ends[text_ends].tolist()
        return [bytes(data[start:end]) for start, end in zip([0, *ends], ends)]


def _apart(texts: pa.Array) -> pa.Array:
    """The texts in lower case with a space between a letter and a mark after it, so that fewer words are distinct.

    The vocabulary splits there too.  Texts with ``<|`` may spell a special token and stay as they are.
    """
    lower = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([!-&(-/:-@\[-`{-~])", r"\1 \2")
    return pc.if_else(pc.match_substring(texts, "<|"), texts, lower)


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
