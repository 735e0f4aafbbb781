"""Token ids of whole texts, encoding each distinct word once per worker.

Serves tokenizers that drop white space and never join words across it, so that a
text's ids are the ids of its words one after another. Files for which that does not
hold are refused.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import regex

from tremorlake.llm.words import Words, word_hashes

MAX_WORDS = 900_000
#: Printable ASCII and the Latin letters and signs up to U+017F: one character each when lower-cased,
#: never changed by composition.
PLAIN_WORD = regex.compile("[!-~¡-įı-ſ]+")


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file in `folder`, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    ids = lambda text: library.encode(text, add_special_tokens=False).ids
    if ids("one two\n three") != ids("one") + ids("two") + ids("three"):
        raise ValueError(f"{path}: its tokens depend on the white space between words")
    return library


def piece_pattern(spec: dict) -> regex.Pattern | None:
    """The pattern by which a tokenizer file cuts words into pieces that are encoded apart, if it has one."""
    steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]]) if spec.get("pre_tokenizer") else []
    return next((regex.compile(p["pattern"]["Regex"]) for p in steps if "Regex" in p.get("pattern", {})), None)


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the distinct words, the position of one occurrence of each, and each word's entry."""
    return np.unique(word_hashes(words), return_index=True, return_inverse=True)


class IdLists:
    """Lists of token ids by key, one after another in an array."""

    def __init__(self):
        self.entry: dict = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def add(self, keys: list, ids: np.ndarray, counts: np.ndarray) -> None:
        self.entry.update(zip(keys, range(len(self.entry), len(self.entry) + len(keys))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids])

    def entries(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.entry.__getitem__, keys), np.int64, len(keys))

    def take(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these entries in a row, and where each entry's ids start (one more for the end)."""
        begins = self.starts[entries]
        total = np.concatenate([[0], np.cumsum(self.starts[entries + 1] - begins)])
        return self.ids[np.arange(total[-1]) + np.repeat(begins - total[:-1], np.diff(total))], total


class NamedLists(IdLists):
    """The same by 64-bit name, which are kept sorted in an array: a dictionary takes ten times the room."""

    def __init__(self):
        super().__init__()
        self.names, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self.names)

    def missing(self, names: np.ndarray) -> np.ndarray:
        """Positions of the names that have no list yet."""
        at = np.searchsorted(self.names, names)
        known = at < len(self.names)
        known[known] = self.names[at[known]] == names[known]
        return np.flatnonzero(~known)

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys)
        at = np.searchsorted(self.names, keys[order])
        self.places = np.insert(self.places, at, len(self.names) + order)
        self.names = np.insert(self.names, at, keys[order])
        super().add([], ids, counts)

    def entries(self, keys: np.ndarray) -> np.ndarray:
        return self.places[np.searchsorted(self.names, keys)]


class WordIds:
    """Token ids by word. The store is emptied when it holds MAX_WORDS words, so its memory is bounded.

    Plain words are put together from their pieces (letters, digits, signs), which many words
    share. The library encodes new pieces as one text: the vocabulary marks each piece's last token.
    """

    def __init__(self, path: str):
        self.library = load_tokenizer(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        suffix = spec["model"].get("end_of_word_suffix")
        self.pattern = piece_pattern(spec) if suffix else None
        if self.pattern:
            self.last = np.zeros(self.library.get_vocab_size(), bool)
            self.last[[k for token, k in self.library.get_vocab().items() if token.endswith(suffix)]] = True
        self.clear()

    def clear(self) -> None:
        self.words, self.pieces = NamedLists(), IdLists()

    def plain(self, texts: list[str]) -> list[bool]:
        """Which words are plain and hold no special token."""
        if self.pattern is None:
            return [False] * len(texts)
        joined = " ".join(texts)
        special = [s for s in self.special if s in joined]
        return [PLAIN_WORD.fullmatch(t) is not None and not (special and any(s in t for s in special)) for t in texts]

    def encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words in a row, and how many each word has."""
        by_word = [self.pattern.findall(t) for t in " ".join(texts).lower().split(" ")]
        pieces = list(chain.from_iterable(by_word))
        new = [p for p in dict.fromkeys(pieces) if p not in self.pieces.entry]
        if new:
            ids = np.array(self.library.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, np.uint32)
            self.pieces.add(new, ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1))
        ids, at = self.pieces.take(self.pieces.entries(pieces))
        return ids, np.diff(at[np.cumsum([len(p) for p in by_word])], prepend=0)

    def encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words."""
        found = self.library.encode(texts, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(texts))

    def learn(self, names: np.ndarray, texts: list[str]) -> None:
        plain = self.plain(texts)
        for kind, encode in ((True, self.encode_plain), (False, self.encode_each)):
            chosen = [k for k, p in enumerate(plain) if p == kind]
            if chosen:
                self.words.add(names[chosen], *encode([texts[k] for k in chosen]))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (one more entry for the end)."""
        names, one, entry = distinct_words(words)
        if max(len(self.words) + len(names), len(self.pieces.entry)) > MAX_WORDS:
            self.clear()
        new = self.words.missing(names)
        if len(new):
            raw = words.data.tobytes()
            self.learn(names[new], [raw[a:b].decode() for a, b in zip(words.starts[one[new]].tolist(), words.ends[one[new]].tolist())])
        ids, at = self.words.take(self.words.entries(names)[entry])
        return ids, at[words.first]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """This worker's store for a tokenizer file; it lasts from one task to the next."""
    return WordIds(path)
