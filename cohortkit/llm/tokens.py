"""Token ids of whole texts with a public tokenizer file, word by word.

The tokenizer never joins characters across a blank or a line break, so each
word's ids can be looked up once and reused.  New words are encoded together.
Texts are split, and put together again from their words' ids, as Arrow columns.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words remembered per task before the memory is emptied.
MEMORY = 1_000_000
_MARK = "\x01"
_STOPS = ".,;:!?"
# Letters below this code point keep their form, or lose only their case, when
# a text is normalized.
_LATIN_END = "İ"
_LATIN = "".join(c for c in map(chr, range(ord(_LATIN_END))) if c.isalpha())


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does:
    the name of a special token in a text gets that token's id."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = self.plain = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str(_LATIN) == _LATIN.lower()
        if self.lowers:
            # Lower-case letters need no normalizing, which takes long.
            self.plain = Tokenizer.from_file(path)
            self.plain.normalizer = None
        self.known: dict[str, bytes] = {}
        self.mark = self._ids(_MARK)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for word, i in self.tokenizer.get_vocab().items() if word.endswith("</w>")]] = True

    def _ids(self, text: str, plain: bool = False) -> np.ndarray:
        tokenizer = self.plain if plain else self.tokenizer
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _keep(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = ids.tobytes()
        for word, start, end in zip(words, (4 * starts).tolist(), (4 * ends).tolist(), strict=True):
            self.known[word] = raw[start:end]

    def _learn(self, new: set[str]) -> None:
        """Encodes words in two goes: words of letters alone, whose last id
        closes a word, and all others with a mark between them."""
        letters = [w for w in new if w.isalpha() and (w.isascii() or max(w) < _LATIN_END)]
        ids = self._ids(" ".join(letters), plain=True)
        ends = np.flatnonzero(self.closes[ids]) + 1
        self._keep(letters, ids, np.concatenate([[0], ends[:-1]]) if len(ends) else ends, ends)
        others = new.difference(letters)
        marked = [w for w in others if _MARK not in w]
        ids = self._ids("".join(f"{w} {_MARK} " for w in marked))
        ends = np.flatnonzero(ids == self.mark[0])
        self._keep(marked, ids, np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends, ends)
        for word in others.difference(marked):
            self.known[word] = self._ids(word).tobytes()

    def _parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Words without the stops after them, and these stops, which have ids
        of their own.  Words of letters are in lower case if the tokenizer
        does not tell case apart."""
        # Stops that follow another mark form one run with it.
        stopped = pc.match_substring_regex(words, f"[0-9{_LATIN}][{_STOPS}]+$")
        stems = pc.if_else(stopped, pc.ascii_rtrim(words, _STOPS), words)
        stops = pc.if_else(stopped, pc.replace_substring_regex(words, f"^.*[^{_STOPS}]", ""), "")
        if self.lowers:
            stems = pc.if_else(pc.match_substring_regex(stems, f"^[{_LATIN}]+$"), pc.utf8_lower(stems), stems)
        return stems, stops

    def encode(self, texts: list[str]) -> list[bytes]:
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.values.dictionary_encode()
        parts = pa.concat_arrays(self._parts(words.dictionary)).dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(names).difference(self.known)
        if len(self.known) + len(new) > MEMORY:
            self.known.clear()
            new = set(names)
        self._learn(new)
        ids = pa.array(map(self.known.__getitem__, names), pa.large_binary()).take(parts.indices)
        none, n = pa.scalar(b"", pa.large_binary()), len(words.dictionary)
        ids = pc.binary_join_element_wise(ids[:n], ids[n:], none).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), none).to_pylist()
