"""Fast tokenization of whole texts with a stored byte-level BPE tokenizer.

A byte-level tokenizer never joins what stands before a space with the word
after it.  So a text falls into pieces that can be encoded on their own, most of
which recur, and each different piece needs encoding only once for each worker.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_BORDER = re.compile(r" (?=\S)")
# Different pieces that a worker remembers before it starts afresh.
REMEMBERED = 700_000


class _Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class PieceEncoder:
    """Encodes texts to the same ids as the tokenizer does, remembering pieces.

    It is exact for byte-level BPE tokenizers that split words before a single
    space: the ids of a text equal those of encoding it whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        # A byte-level token has a character for each byte; an added token is plain text.
        self.byte_length = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, k in vocabulary.items():
            self.byte_length[k] = len(token.encode()) if token in added else len(token)
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers()
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, new: list) -> None:
        """Encode new pieces: a text's first piece (a tuple) alone, others together with
        the space before them, told apart by their length in bytes."""
        found, sizes = [], []
        for alone, run in groupby(new, lambda piece: isinstance(piece, tuple)):
            run = list(run)
            for start in range(0, len(run), 1 if alone else 1000):
                part = run[start][0] if alone else " " + " ".join(run[start : start + 1000])
                ids = np.array(self.tokenizer.encode_batch_fast([part], add_special_tokens=False)[0].ids, np.uint32)
                found.append(ids)
                if alone:
                    sizes.append([len(ids)])
                else:
                    borders = np.cumsum([len(p.encode()) + 1 for p in run[start : start + 1000]])
                    sizes.append(np.diff(np.searchsorted(np.cumsum(self.byte_length[ids]), borders, "right"), prepend=0))
        used, more = int(self.ends[-1]), np.concatenate(found)
        if used + len(more) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(more), len(self.ids)), np.uint32)])
        self.ids[used : used + len(more)] = more
        self.ends = np.concatenate([self.ends, used + np.cumsum(np.concatenate(sizes))])

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all pieces of the texts, and how many pieces each text has."""
        if len(self.known) > REMEMBERED:
            self.forget()
        before, number = len(self.known), self.known.__getitem__
        # Lone surrogates can't be encoded; they count as question marks.
        texts = [t if t.isascii() else t.encode("utf-8", "replace").decode() for t in texts]
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        starts = split.offsets.to_numpy()
        encoded = split.flatten().dictionary_encode()
        codes, words = encoded.indices.to_numpy(), encoded.dictionary.to_numpy(zero_copy_only=False)
        counts, starts = np.diff(starts), starts[:-1] - starts[0]
        # A space is a border only before a visible character; texts with other
        # spaces are split again by that rule.
        spaced = np.fromiter((not w or w[0].isspace() for w in words), bool, len(words))[codes]
        spaced[starts] = False
        again = np.flatnonzero(np.add.reduceat(spaced, starts, dtype=np.int64))
        usual = np.ones(len(texts), bool)
        usual[again] = False
        rows = np.repeat(usual, counts)
        used = np.zeros(len(words), bool)
        used[codes[rows]] = True
        table = np.zeros(len(words), np.int64)
        table[used] = np.fromiter(map(number, words[used]), np.int64, int(used.sum()))
        numbers = table[codes]
        numbers[starts] = np.fromiter((number((words[k],)) for k in codes[starts]), np.int64, len(starts))
        if len(again):
            found = []
            for k in again:
                first, *rest = PIECE_BORDER.split(texts[k])
                found.append([number((first,)), *map(number, rest)])
            counts[again] = [len(f) for f in found]
            whole = np.empty(int(counts.sum()), np.int64)
            place = np.repeat(usual, counts)
            whole[place], whole[~place] = numbers[rows], np.concatenate(found)
            numbers = whole
        if len(self.known) > before:
            self._learn(list(islice(self.known, before, None)))
        return numbers, counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        if not texts:
            return np.zeros(0, np.int64)
        numbers, counts = self.pieces(texts)
        sizes = np.diff(self.ends)[numbers]
        return np.add.reduceat(sizes, np.concatenate([[0], np.cumsum(counts)[:-1]]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        numbers, counts = self.pieces(texts)
        sizes = np.diff(self.ends)[numbers]
        before = np.cumsum(sizes) - sizes
        take = np.arange(int(sizes.sum())) + np.repeat(self.ends[numbers] - before, sizes)
        return self.ids[take], np.add.reduceat(sizes, np.concatenate([[0], np.cumsum(counts)[:-1]]))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process, so that what it learns serves later tasks."""
    return PieceEncoder(path)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
