"""Token ids of a word-level BPE tokenizer for many texts at once.

A tokenizer that splits at white space gives a word the same ids everywhere, so every distinct word
is encoded once per Python worker and looked up by its hash from then on.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from transitlens.llm.text_blocks import Words

#: Distinct words kept in a worker; past this the memory starts anew.
KEPT_WORDS = 1_000_000

#: Words of these characters need no Unicode normalisation and have one lower-case form.
PLAIN = regex.compile("[!-~À-įı-ſ]+")


class SubwordIds:
    """Ids as ``tokenizers`` gives them without special tokens, whose names in a text are plain text.

    ``path`` is a tokenizer file whose split pattern never joins text across white space, and whose
    pieces that end a word carry a suffix.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        suffix = spec["model"]["end_of_word_suffix"]
        self.pieces = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if "pattern" in p) + "|\n")
        self.parts = Tokenizer.from_file(path)
        self.parts.encode_special_tokens = True
        self.parts.normalizer = normalizers.Sequence([])
        self.parts.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends[[i for piece, i in spec["model"]["vocab"].items() if piece.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.at, self.n = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word."""
        out: list = [None] * len(words)
        plain = [i for i, w in enumerate(words) if PLAIN.fullmatch(w)]
        other = sorted(set(range(len(words))) - set(plain))
        for i, e in zip(other, self.whole.encode_batch_fast([words[i] for i in other], add_special_tokens=False)):
            out[i] = np.array(e.ids, np.int32)
        if plain:
            found = pa.array(self.pieces.findall("\n".join(words[i] for i in plain).lower() + "\n")).dictionary_encode()
            pieces, index = found.dictionary.to_pylist(), found.indices.to_numpy()
            line_end = pieces.index("\n")
            pieces[line_end] = "a"
            groups = [" ".join(pieces[k:k + 1000]) for k in range(0, len(pieces), 1000)]
            ids = np.concatenate([np.array(e.ids, np.int32) for e in self.parts.encode_batch_fast(groups, add_special_tokens=False)])
            piece_ids = np.split(ids, np.flatnonzero(self.ends[ids])[:-1] + 1)
            piece_ids[line_end] = ids[:0]
            n = np.array([len(x) for x in piece_ids])
            starts = np.cumsum(n) - n
            flat = gather(np.concatenate(piece_ids), starts[index], n[index])
            per_word = np.diff(np.r_[0, np.cumsum(n[index])[index == line_end]])
            for i, x in zip(plain, np.split(flat, np.cumsum(per_word)[:-1])):
                out[i] = x
        return out

    def encode(self, texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, Words]:
        """(ids of all texts, number of ids of each word, the words)."""
        words = Words(texts, lower=lower)
        distinct, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) > KEPT_WORDS:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            raw = words.data.tobytes()
            fresh = self.encode_words([raw[a:b].decode("utf-8", "replace") for a, b in
                                       zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())])
            n = np.array([len(x) for x in fresh])
            at = len(self.ids) + np.cumsum(n) - n
            self.ids = np.concatenate([self.ids, *fresh])
            self.known, self.at, self.n = (np.insert(old, place[new], x) for old, x in (
                (self.known, distinct[new]), (self.at, at), (self.n, n)))
            place = np.searchsorted(self.known, distinct)
        n = self.n[place][inverse]
        return gather(self.ids, self.at[place][inverse], n), n, words


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The stretches ``values[start:start + count]``, one after another."""
    shift = starts - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(int(counts.sum()))]


@lru_cache(maxsize=2)
def subword_ids(path: str) -> SubwordIds:
    """One instance for each worker, which keeps what it has encoded."""
    return SubwordIds(path)
