"""Token ids of many texts at once, each distinct stretch of text encoded once."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

# How the rank files' tokenizers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# White space beyond ASCII, in UTF-8: U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
# Pieces whose tokens a worker keeps, some 200 bytes each.
REMEMBERED = 300_000


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Encoder:
    """Encodes texts with the byte-pair ranks in a file; ``end`` is the first id that the file leaves free."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        self.end = max(ranks.values()) + 1
        if self.end >= 1 << 16:
            raise ValueError(f"{path} has more tokens than 16 bits can number")
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        # The same pieces for text whose white space is single characters before others; much faster to match.
        single = SPLIT.replace(r"\s+(?!\S)|", "")
        self.single_spaced = tiktoken.Encoding("single", pat_str=single, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(self.end, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.forget()

    def forget(self) -> None:
        """Known pieces by row; row r has tokens ``flat[ends[r] - sizes[r]:ends[r]]``."""
        self.rows: dict[bytes, int] = {}
        self.flat, self.sizes = np.zeros(0, np.uint16), np.zeros(0, np.int64)

    def learn(self, pieces: list[bytes], single_spaced: bool) -> None:
        """Add pieces not known yet.

        Pieces of one white-space character and then others keep their
        tokens when joined, so they are encoded together and told apart by
        the bytes of each token.
        """
        if single_spaced:
            tokens = self.single_spaced.encode_to_numpy(b"".join(pieces).decode(), disallowed_special=()).astype(np.uint16)
            ends = np.searchsorted(np.cumsum(self.token_bytes[tokens]), np.cumsum([len(p) for p in pieces])) + 1
            sizes = np.diff(ends, prepend=0)
        else:
            encoded = [self.encoding.encode_ordinary(p.decode()) for p in pieces]
            tokens = np.array([t for e in encoded for t in e], np.uint16)
            sizes = np.array([len(e) for e in encoded], np.int64)
        self.rows.update(zip(pieces, range(len(self.sizes), len(self.sizes) + len(pieces)), strict=True))
        self.flat, self.sizes = np.concatenate([self.flat, tokens]), np.concatenate([self.sizes, sizes])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' tokens in one array, and how many each text has.

        The tokenizer never joins a character with white space after it, so
        a text is cut there and equal pieces are encoded once. A text with
        white space beyond ASCII is one piece.
        """
        data = np.frombuffer(b"".join(texts), np.uint8)
        if not len(data):
            return np.zeros(0, np.uint16), np.zeros(len(texts), np.int64)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        space = np.append(SPACE[data], True)
        cut = np.concatenate([[True], space[1:] & ~space[:-1]])
        whole = np.zeros(len(data) + 1, bool)
        for text, end in zip(texts, ends, strict=True):
            if not text.isascii() and WIDE_SPACE.search(text):
                whole[end - len(text) : end] = True
        cut &= ~whole
        cut[0] = cut[ends] = True
        starts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(
            pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
        ).dictionary_encode()
        ids, distinct = pieces.indices.to_numpy(), pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        simple = np.zeros(len(distinct), bool)
        simple[ids] = (space[starts] & ~space[starts + (starts < len(data))] & ~whole[starts])[:-1]
        if len(self.rows) + len(distinct) > REMEMBERED:
            self.forget()
        for kind in (True, False):
            new = [p for p, s in zip(distinct, simple.tolist(), strict=True) if s is kind and p not in self.rows]
            if new:
                self.learn(new, kind)
        rows = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))[ids]
        n = self.sizes[rows]
        total = np.concatenate([[0], np.cumsum(n)])
        by_text = np.diff(total[np.searchsorted(starts, ends)], prepend=0)
        begins = (np.cumsum(self.sizes) - self.sizes)[rows]
        return self.flat[np.repeat(begins - total[:-1], n) + np.arange(total[-1])], by_text


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """The worker's encoder, which later tasks in the same process find warm."""
    return Encoder(path)
