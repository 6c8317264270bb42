"""Token ids of texts by a byte-level BPE tokenizer file, with a cache of words.

Most running words repeat, and the tokenizer always begins a new pre-token at a
space or newline before a character that is not white space. Texts are therefore cut
there, each distinct word is encoded once per worker, and its ids are reused. Arrow
cuts the texts and puts the words' ids together; Python sees each word once a batch.
New words of plain letters, alone or before a comma or the like, are pre-tokens by
themselves and skip the tokenizer's search for such.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPLIT = re.compile(r" (?=\S)|(?=\n\S)").split
SPACE, NEWLINE = "\u0120", "\u010A"  # as the vocabulary spells them
_LATIN = re.compile("[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+").fullmatch
# The vocabulary spells bytes as characters: those that print as themselves, the others from U+0100 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or b >= 161 and b != 173)]
_SPELT = {b: 256 + i for i, b in enumerate(_UNPRINTED)}
_OTHER_SPACE = ["  ", " \n", "\n ", "\n\n\n", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]


def split_words(texts: list[str]) -> tuple[list[int], list[str], pa.ListArray]:
    """Cut texts at every space or newline before a character that is not white space.

    A space is dropped, a newline stays at the beginning of its word. Returns the texts'
    numbers in a new order and, in that order, their first words and lists of further words.
    """
    plain, other = [], []
    for at, text in enumerate(texts):
        if text.endswith((" ", "\n\n")) or any(c in text for c in _OTHER_SPACE):
            other.append((at, _SPLIT(text)))
        else:  # single spaces give the same cuts, several times faster
            plain.append((at, *text.replace("\n", " \n").partition(" ")))
    further = pa.concat_arrays([
        pc.split_pattern(pa.array([rest if space else None for _, _, space, rest in plain], pa.string()), " "),
        pa.array([words[1:] for _, words in other], pa.list_(pa.string()))])
    return ([x[0] for x in plain + other], [x[1] for x in plain] + [words[0] for _, words in other], further)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, each text followed by ``end_id``."""

    def __init__(self, tokenizer_path: str, end_id: int = 0, cached_words: int = 1_600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        # The same model for texts in which white space alone separates the pre-tokens.
        self._by_space = Tokenizer.from_str(json.dumps(
            json.loads(self._tokenizer.to_str()) | {"pre_tokenizer": {"type": "WhitespaceSplit"}}))
        self._end = np.array([end_id], "<u4").tobytes()
        self._limit = cached_words // 2
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # the words before, from which those still in use return
        self._heads: dict[str, bytes] = {}  # first words, without a space before them
        pieces = self._tokenizer.get_vocab()
        self._begins = np.zeros(max(pieces.values()) + 1, bool)
        self._begins[[i for piece, i in pieces.items() if piece.startswith((SPACE, NEWLINE))]] = True
        self._stops = {stop: np.array([pieces[stop]], "<u4").tobytes() for stop in ".,;:!?" if stop in pieces}
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _keep(self, words: list[str], ids: list[int]) -> None:
        """Cache ``words`` from the ids of one text of them; every word begins at an id that holds white space."""
        ids = np.asarray(ids, "<u4")
        cuts, raw = [*(np.flatnonzero(self._begins[ids]) * 4).tolist(), ids.nbytes], ids.tobytes()
        self._words.update((word, raw[a:b]) for word, a, b in zip(words, cuts[:-1], cuts[1:], strict=True))

    def _learn(self, words: set[str]) -> None:
        """Cache the ids of ``words``, each with the space before it or the newline that it begins with."""
        stopped = [w for w in words if w[-1] in self._stops and _LATIN(w[:-1])]
        words = words.difference(stopped)
        words.update({w[:-1] for w in stopped}.difference(self._words))
        letters = list(filter(_LATIN, words))
        if letters:
            spelt = " ".join(letters).encode().decode("latin-1").translate(_SPELT)  # spaces included
            text = SPACE + spelt.replace(SPACE, f" {SPACE}")
            self._keep(letters, self._by_space.encode_batch_fast([text], add_special_tokens=False)[0].ids)
        words = words.difference(letters)
        spaced = {w: w if w[0] == "\n" else " " + w for w in words}
        plain = [w for w in words if " " not in w and "\n" not in w[1:] and not w[-1].isspace()]
        if plain:
            self._keep(plain, self._ids(["".join(map(spaced.get, plain))])[0])
        rest = list(words.difference(plain))
        for word, ids in zip(rest, self._ids(list(map(spaced.get, rest)))):
            self._words[word] = np.asarray(ids, "<u4").tobytes()
        self._words.update((w, self._words[w[:-1]] + self._stops[w[-1]]) for w in stopped)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text is encoded as an empty one.

        A text that holds one of the tokenizer's added tokens is encoded whole.
        """
        texts = [text or "" for text in texts]
        whole = {at for at, text in enumerate(texts) if any(token in text for token in self._added)}
        order, firsts, further = split_words(["" if at in whole else text for at, text in enumerate(texts)])
        # The first word has no space before it, so the tokenizer gets it as a text of its own.
        firsts = [texts[at] if at in whole else first for at, first in zip(order, firsts)]
        if len(self._heads) > self._limit:
            self._heads = {}
        heads = list(set(firsts).difference(self._heads))
        self._heads.update((head, np.asarray(ids, "<u4").tobytes()) for head, ids in zip(heads, self._ids(heads)))

        words = further.flatten().dictionary_encode()
        ids = pa.array(self._known(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        ids = ids.take(words.indices)
        _, ends, joined = ids.buffers()
        ends = np.frombuffer(ends, np.int64, len(ids) + 1)
        cuts = ends[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(further), 0))])].tolist()
        joined, found = memoryview(joined or b""), [b""] * len(texts)
        for at, first, start, stop in zip(order, firsts, cuts, cuts[1:]):
            found[at] = b"".join((self._heads[first], joined[start:stop], self._end))
        return found

    def _known(self, words: list[str]) -> list[bytes]:
        """The ids of different words, from the cache where it has them."""
        if len(self._words) > self._limit:
            self._older, self._words = self._words, {}
        found = list(map(self._words.get, words))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        new = {words[i] for i in gaps}
        again = {word: self._older[word] for word in new if word in self._older}
        self._words.update(again)
        new.difference_update(again)
        if new:
            self._learn(new)
        for i in gaps:
            found[i] = self._words[words[i]]
        return found


@lru_cache(maxsize=1)
def encoder(tokenizer_path: str, end_id: int = 0) -> Encoder:
    """The worker's encoder, kept between tasks together with its cached words."""
    return Encoder(tokenizer_path, end_id)
