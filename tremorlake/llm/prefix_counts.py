"""Exact token counts at every prefix of a text, by dynamic programming.

A byte-pair encoding of a prefix is the encoding of a shorter prefix and one more token,
and that token is the only one whose pairing with the token before it stays as it is when
the two are encoded together. So the count at each prefix follows from the counts before
it. States are kept by prefix of a word: a new word costs only the characters that no
earlier word shares. Counts of whole texts are running sums over their words, which also
answer where a text must end to fit a budget, without encoding anything again.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tremorlake.llm.word_tokens import PLAIN_WORD, distinct_words, load_tokenizer, piece_pattern, tokenizer_path
from tremorlake.llm.words import split_words, text_bytes, text_chunks
from tremorlake.session import ship_package

END = "</w>"
#: What a worker has learnt is dropped beyond this many words or prefixes, so its memory is bounded.
MAX_STATES = 900_000
#: Prefixes of longer pieces are not kept: other words hardly share them.
LONG_PIECE = 200


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PrefixCounts:
    """Counts tokens of words and of their prefixes for one byte-pair vocabulary with word ends."""

    def __init__(self, path: str):
        self.library = load_tokenizer(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {tuple(m): k for k, m in enumerate(merges)}
        self.vocabulary = spec["model"]["vocab"]
        self.longest = max(map(len, self.vocabulary))
        self.pieces = piece_pattern(spec)
        self.letters = byte_letters()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.clear()

    def clear(self) -> None:
        self.states: dict[str, tuple[int, str]] = {"": (0, "")}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.counts: dict[int, int] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Encode a few symbols by joining the pair of lowest rank until none is left."""
        while len(symbols) > 1:
            rank, k = min((self.rank.get(p, 1 << 60), k) for k, p in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            symbols = [*symbols[:k], symbols[k] + symbols[k + 1], *symbols[k + 2 :]]
        return symbols

    def stays(self, left: str, right: str) -> bool:
        """Whether two tokens remain as they are when encoded together (an empty left: the right one alone)."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > MAX_STATES:
                self.pairs.clear()
            body = right.removesuffix(END) if len(right) > len(END) else right
            symbols = [*left, *body]
            if body != right:
                symbols[-1] += END
            known = self.pairs[left, right] = self.merged(symbols) == ([left, right] if left else [right])
        return known

    def step(self, letters: str, end: int, tail: str, state: Callable[[int], tuple[int, str]] | None = None) -> tuple[int, str]:
        """Count and last token of letters[:end] followed by `tail` (nothing, or the end of a word).

        `state` gives those of shorter prefixes by their length; by default they are looked up.
        """
        for start in range(max(0, end - self.longest), end):
            token = letters[start:end] + tail
            if token in self.vocabulary:
                count, last = state(start) if state else self.states[letters[:start]]
                if self.stays(last, token):
                    return count + 1, token
        raise ValueError(f"no encoding of {letters[:end]!r}")

    def piece(self, letters: str) -> int:
        """Tokens of one piece of a word; states of all its prefixes are kept unless it is long."""
        if len(letters) > LONG_PIECE:
            return deque(self.endings(letters, [len(letters)]), 1)[0]
        known = len(letters) - 1
        while letters[:known] not in self.states:
            known -= 1
        for end in range(known + 1, len(letters)):
            self.states[letters[:end]] = self.step(letters, end, "")
        return self.step(letters, len(letters), END)[0]

    def endings(self, letters: str, ends: list[int]) -> Iterator[int]:
        """Tokens of letters[:end] as a piece of its own, for each of the rising `ends`, in one pass.

        Only the states that a next token can start from are held.
        """
        recent, at = deque([(0, "")], self.longest), 0
        for end in range(1, ends[-1] + 1):
            state = lambda start: recent[start - end]
            if end == ends[at]:
                yield self.step(letters, end, END, state)[0]
                at += 1
            recent.append(self.step(letters, end, "", state))

    def plain(self, text: str) -> bool:
        return PLAIN_WORD.fullmatch(text) is not None and not any(s in text for s in self.special)

    def beginnings(self, text: str) -> Iterator[int]:
        """Tokens of text[:1], text[:2], ... up to the whole word; one pass if it is plain."""
        if not self.plain(text):
            yield from (self.word(text[:k]) for k in range(1, len(text) + 1))
            return
        done = 0
        for piece in self.pieces.findall(text.lower()):
            if len(piece) <= 3:
                # It may be a contraction such as 're, whose beginning is cut otherwise.
                counts = [self.word(piece[:k]) for k in range(1, len(piece) + 1)]
            else:
                encoded = [self.letters[b] for b in piece.encode()]
                ends = np.cumsum([len(c.encode()) for c in piece]).tolist()
                counts = self.endings("".join(encoded), ends)
            for count in counts:
                yield done + count
            done += count

    def word(self, text: str) -> int:
        """Tokens of a word as the library counts them. Words that are not plain are left to the library itself."""
        if not self.plain(text):
            return len(self.library.encode(text, add_special_tokens=False).ids)
        letters = self.letters
        return sum(self.piece("".join([letters[b] for b in p.encode()])) for p in self.pieces.findall(text.lower()))

    def prefixes(self, text: str) -> list[int]:
        """Tokens of text[:0], text[:1], ... up to the whole text, each as a text of its own."""
        counts, done, at = [0], 0, 0
        for m in regex.finditer(r"[^ \t-\r]+|[ \t-\r]+", text):
            if m[0][0] in " \t\n\x0b\x0c\r":
                counts += [done] * len(m[0])
            else:
                counts += [done + n for n in self.beginnings(m[0])]
                done = counts[-1]
        return counts

    def of_words(self, words) -> np.ndarray:
        """Tokens of each word of split texts."""
        if max(len(self.states), len(self.pairs), len(self.counts)) > MAX_STATES:
            self.clear()
        names, one, entry = distinct_words(words)
        raw, known, keys = words.data.tobytes(), self.counts, names.tolist()
        for k, i in enumerate(one.tolist()):
            if keys[k] not in known:
                known[keys[k]] = self.word(raw[words.starts[i] : words.ends[i]].decode())
        return np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))[entry]


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounts:
    """This worker's counter for a tokenizer file; what it has learnt lasts from task to task."""
    return PrefixCounts(path)


def token_counts(docs: DataFrame, limit: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Exact token counts of whole texts, and the longest prefix of each that fits `limit` tokens.

    Returns one row per input row: doc_id, n_bytes (UTF-8), n_tokens, over_limit, and
    fits_chars, the number of leading characters that hold at most `limit` tokens (all of
    them unless over_limit). Null and empty texts have no bytes and no tokens. Other columns
    of `docs` are not read. Each task works on its own rows; nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or tokenizer_path()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(path)
        for rows in text_chunks(batches):
            words = split_words(rows["text"])
            total = np.concatenate([[0], np.cumsum(counter.of_words(words))])
            tokens = total[words.first[1:]] - total[words.first[:-1]]
            data, at = text_bytes(rows["text"])
            over, fits = tokens > limit, np.zeros(len(tokens), np.int64)
            for i in range(len(tokens)):
                begin, end = at[i], at[i + 1]
                if over[i]:
                    # The first word that passes the limit holds the last character that fits.
                    base = total[words.first[i]]
                    k = int(np.searchsorted(total, base + limit, "right")) - 1
                    word = words.data[words.starts[k] : words.ends[k]].tobytes().decode()
                    room = base + limit - total[k]
                    fits[i] = max((n for n, count in enumerate(counter.beginnings(word), 1) if count <= room), default=0)
                    end = words.starts[k]
                fits[i] += np.count_nonzero((data[begin:end] & 0xC0) != 0x80)
            columns = [rows["doc_id"], np.diff(at), tokens, over, fits]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["doc_id", "n_bytes", "n_tokens", "over_limit", "fits_chars"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fits_chars long")
