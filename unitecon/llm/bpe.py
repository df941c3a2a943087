"""Byte-level BPE by speculation: guess tokens greedily, check, merge if wrong.

A token sequence is what BPE makes of a word exactly if every token is what
BPE makes of its own bytes and every adjacent pair of tokens stays apart when
the pair is encoded alone. So a word is first cut by greedy longest match, the
pairs of all new words of a batch are checked at once with array operations,
and only words with a failing pair are merged step by step.

The vocabulary comes from a ``tokenizers`` file with a byte-level BPE model;
its path is a parameter. Texts are cut at single spaces first, and each piece
is encoded once and remembered, in a memory that is emptied when full. A worker
keeps its codec, and so that memory, from one task to the next.

Texts full of words never seen before gain little from that memory.
``MergingCodec`` gives the same ids for them in less than half the time, and
holds one text's words at a time instead of those of a whole batch.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import regex
import tiktoken
from pyspark.sql import SparkSession

from unitecon.functions.shipping import ship_by_value
from unitecon.llm.text import once_per_worker

ship_by_value(__name__)

#: How byte-level vocabularies split text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

#: The same words in texts where no two white-space characters meet.
SPACED_WORDS = r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}"

_TWO_BLANKS, _MANY_BLANKS = re.compile(r"\s\s"), re.compile(r"\s{1000}")

#: Pieces remembered per worker before the memory is emptied.
REMEMBERED = 400_000

_NEVER = np.int64(2**40)

#: Parts words that are handled together; UTF-8 never uses this byte.
_GAP = 0xFF

#: White space that makes words depend on their neighbours, in pieces joined by spaces.
_IRREGULAR = re.compile(r"[^\S \n]|  |\A |[ \n]\Z|\n ")


def _joined(words: list[str]) -> bytes:
    return "\udcff".join(words).encode("utf-8", "surrogateescape")


def _slices(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Consecutive groups of ids, as unsigned 32-bit little-endian bytes."""
    data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _byte_letters() -> dict[str, int]:
    """Bytes by the letters that stand for them in byte-level vocabularies:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes texts to ids and back, as the vocabulary file's own library does."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the content of the file."""
        spec = json.loads(vocabulary)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self.token_bytes: list[bytes] = [b""] * size
        for token, i in vocab.items():
            if all(c in letters for c in token):
                self.token_bytes[i] = bytes(letters[c] for c in token)
        self.ids = {token: i for i, token in enumerate(self.token_bytes) if token}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text, i in self.special.items():
            self.token_bytes[i] = text.encode()
            self.ids.pop(text.encode(), None)
        self._matches = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if _GAP not in token:
                self._matches.add_word(token.decode("latin-1"), i)
        self._matches.make_automaton()
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._words = regex.compile(WORDS).findall

        # The merge that forms each token: its rank, left and right part.
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.formed = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocab[a], vocab[b], vocab[a + b]
            self.merges.setdefault((a, b), (rank, whole))
            if self.formed[whole] < 0:
                self.formed[whole], self.left[whole], self.right[whole] = rank, a, b
        keys = np.array([a * size + b for a, b in self.merges])
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], np.array([r for r, _ in self.merges.values()])[order]
        self.sound = self._sound_tokens()
        self._made = np.array([whole for _, whole in self.merges.values()])[order]
        self._word_ids: dict[str, bytes] = {}
        self._piece_ids: dict[str, bytes] = {}

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * len(self.formed) + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the border of each pair of tokens.

        Goes back in time from the finished pair: undoes whichever token was
        formed last and asks if the parts at the border could have merged
        before that. Of two equal merges the left one comes first.
        """
        a, b = a.copy(), b.copy()
        until = np.full(len(a), _NEVER) if until is None else until.copy()
        apart = np.ones(len(a), bool)
        active = np.arange(len(a))
        while len(active):
            x, y = a[active], b[active]
            merged = self._merge_rank(x, y) < until[active]
            apart[active[merged]] = False
            formed_x, formed_y = self.formed[x], self.formed[y]
            undo_left = formed_x > formed_y
            a[active] = np.where(undo_left, self.right[x], x)
            b[active] = np.where(undo_left, y, self.left[y])
            until[active] = np.where(undo_left, formed_x, formed_y + 1)
            active = active[~merged & (np.maximum(formed_x, formed_y) >= 0)]
        return apart

    def _sound_tokens(self) -> np.ndarray:
        """Tokens that BPE makes of their own bytes."""
        made = np.flatnonzero(self.formed >= 0)
        sound = np.ones(len(self.formed), bool)
        sound[made] = self.stay_apart(self.left[made], self.right[made], self.formed[made])
        while True:
            deeper = sound & sound[self.left] & sound[self.right]
            if (deeper == sound).all():
                return sound
            sound = deeper

    def _greedy(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Longest matches from left to right: flat ids and each id's word."""
        data = _joined(words)
        found = np.fromiter(chain.from_iterable(self._matches.iter_long(data.decode("latin-1"))), np.int64).reshape(-1, 2)
        return found[:, 1], np.cumsum(np.frombuffer(data, np.uint8) == _GAP)[found[:, 0]]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Exact BPE of many words side by side: flat ids and each id's word.

        Every round applies each word's lowest-ranked merge wherever it
        occurs, from left to right; a merge never makes room for a lower one.
        """
        single = np.array([self.ids.get(bytes([b]), 0) for b in range(256)])
        data = np.frombuffer(_joined(words), np.uint8)
        ids, owner = single[data[data != _GAP]], np.cumsum(data == _GAP)[data != _GAP]
        done_ids, done_owner = [], []
        while len(ids):
            ranks = np.full(len(ids), _NEVER)
            ranks[:-1] = np.where(owner[1:] == owner[:-1], self._merge_rank(ids[:-1], ids[1:]), _NEVER)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            open_ = lowest < _NEVER
            done_ids.append(ids[~open_])
            done_owner.append(owner[~open_])
            ids, owner, ranks = ids[open_], owner[open_], (ranks == lowest)[open_]
            # In a run such as "a a a", every second pair merges.
            at = np.flatnonzero(ranks)
            run = np.flatnonzero(np.append(True, np.diff(at) != 1))[: len(at)]
            nth = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[nth % 2 == 0]
            ids[at] = self._made[np.searchsorted(self._keys, ids[at] * len(self.formed) + ids[at + 1])]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            ids, owner = ids[stay], owner[stay]
        flat, owner = np.concatenate([*done_ids, ids]), np.concatenate([*done_owner, owner])
        order = np.argsort(owner, kind="stable")
        return flat[order], owner[order]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word: greedy proposals, checked all at once."""
        if not words:
            return []
        flat, owner = self._greedy(words)
        wrong = ~self.sound[flat]
        pairs = np.flatnonzero(owner[1:] == owner[:-1])
        kinds, which = np.unique(flat[pairs] * len(self.formed) + flat[pairs + 1], return_inverse=True)
        wrong[pairs] |= ~self.stay_apart(kinds // len(self.formed), kinds % len(self.formed))[which]
        failed = np.unique(owner[wrong])
        made = _slices(flat, np.bincount(owner, minlength=len(words)))
        if len(failed):
            ids, word = self.merge([words[i] for i in failed])
            for i, own in zip(failed.tolist(), _slices(ids, np.bincount(word, minlength=len(failed)))):
                made[i] = own
        return made

    def _words_to_ids(self, words: list[str]) -> list[bytes]:
        new = list(set(words).difference(self._word_ids))
        self._word_ids.update(zip(new, self.encode_words(new)))
        return list(map(self._word_ids.__getitem__, words))

    def _learn_pieces(self, new: Iterable[str]) -> None:
        """Remember the ids of pieces. Side by side they split into words as
        each does alone, and only their first word starts with a blank."""
        pieces = list(new)
        words = self._words((" " + " ".join(pieces)).replace(" \n", "\n"))
        ids = self._words_to_ids(words)
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        starts = np.append(0, ends)[[i for i, word in enumerate(words) if word[0] in " \n"]].tolist()
        data = b"".join(ids)
        self._piece_ids.update(zip(pieces, [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]))

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as unsigned 32-bit little-endian bytes."""
        for memory in (self._word_ids, self._piece_ids):
            if len(memory) > REMEMBERED:
                memory.clear()
        parts: list[tuple[int, str | list[str]]] = []
        new: set[str] = set()
        for i, text in enumerate(texts):
            cut = self._at_special.split(text) if any(s in text for s in self.special) else [text]
            for part in filter(None, cut):
                if part in self.special:
                    parts.append((i, part))
                    continue
                # A piece is a word and the space before it, or a line break
                # and the word after it; the first piece has neither.
                pieces = ("\n" + part).replace("\n", " \n").split(" ")[1:]
                fresh = set(pieces).difference(self._piece_ids)
                if _IRREGULAR.search(" ".join(fresh)) or "" in fresh:
                    parts.append((i, part))
                else:
                    new |= fresh
                    parts.append((i, pieces))
        if new:
            self._learn_pieces(new)
        made: list[list[bytes]] = [[] for _ in texts]
        for i, part in parts:
            if isinstance(part, list):
                made[i].append(b"".join(map(self._piece_ids.__getitem__, part))[4:])
            elif part in self.special:
                made[i].append(np.uint32(self.special[part]).tobytes())
            else:  # runs of white space: words depend on what follows them
                made[i].append(b"".join(self._words_to_ids(self._words(part))))
        return [b"".join(own) for own in made]

    def decode(self, ids: bytes) -> str:
        """Text of ids given as unsigned 32-bit little-endian bytes."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class MergingCodec(BytePairCodec):
    """The same codec, with every word merged anew by ``tiktoken``.

    ``tiktoken`` merges neighbours whenever their joined bytes are a token. That
    is exact if BPE makes every token of its own bytes, as trained vocabularies
    have it; others are encoded as by the parent, and so are texts with very
    long blanks, which its word pattern can't cross.
    """

    def __init__(self, vocabulary: str) -> None:
        super().__init__(vocabulary)
        made = sorted((self.formed[i], i, token) for token, i in self.ids.items() if len(token) == 1 or self.formed[i] >= 0)
        self._ranked_ids = np.array([i for _, i, _ in made], "<u4")
        ranks = {token: rank for rank, (_, _, token) in enumerate(made)}
        self._exact = bool(self.sound[self._ranked_ids].all()) and all(bytes([b]) in ranks for b in range(256))
        if self._exact:
            self._any, self._spaced = (
                tiktoken.Encoding("words", pat_str=words, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
                for words in (WORDS, SPACED_WORDS)
            )

    def _encode(self, text: str) -> bytes:
        if not _TWO_BLANKS.search(text):
            ranks = self._spaced(text)
        elif not _MANY_BLANKS.search(text):
            ranks = self._any(text)
        else:
            return super().encode_batch([text])[0]
        return self._ranked_ids[np.fromiter(ranks, np.int64, len(ranks))].tobytes()

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        if not self._exact:
            return super().encode_batch(texts)
        made = []
        for text in texts:
            if any(s in text for s in self.special):
                parts = filter(None, self._at_special.split(text))
                made.append(b"".join(np.uint32(self.special[x]).tobytes() if x in self.special else self._encode(x) for x in parts))
            else:
                made.append(self._encode(text))
        return made


def shared_codec(spark: SparkSession, path: str, kind: type[BytePairCodec] = BytePairCodec) -> Callable[[], BytePairCodec]:
    """Gives tasks the codec of a vocabulary file, which only the caller reads."""
    return once_per_worker(spark, kind, Path(path).read_text(encoding="utf-8"))
