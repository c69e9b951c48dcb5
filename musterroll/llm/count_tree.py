"""Segment tree over a document's pre-tokens that updates its token count incrementally on edits.

A byte-pair encoding (BPE) tokenizer splits text into pre-tokens with a regex and never merges
across their boundaries, so the total token count is the sum of the pre-token counts. Each leaf
covers a short run of whole pre-tokens; each node stores its subtree's character and token counts.
"""

from base64 import b64decode
from operator import add
from typing import Self

import numpy as np
import regex
import tiktoken

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_PRE_TOKENS = 16
# Maximum number of characters the regex may inspect past the end of a pre-token.
LOOKAHEAD_CHARS = 4

_MAX_CACHED_PRE_TOKENS = 600_000
_MAX_CACHED_LENGTH = 40


class PreTokenCounts(dict[str, int]):
    """Maps pre-tokens to token counts on demand, with a bounded cache for short pre-tokens."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        lines = map(bytes.split, rank_file.strip().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        self.pattern = regex.compile(pattern)
        self._encode = tiktoken.Encoding(
            "pre-token", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def __missing__(self, pre_token: str) -> int:
        count = len(self._encode(pre_token))
        if len(self) >= _MAX_CACHED_PRE_TOKENS:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = count
        return count

    def leaves(
        self, pre_tokens: list[str], n_leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split pre-tokens evenly across leaves and return per-leaf character and token counts."""
        boundaries = np.arange(n_leaves + 1) * len(pre_tokens) // n_leaves
        counts = np.zeros((2, len(pre_tokens) + 1), np.int64)
        counts[0, 1:] = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        counts[1, 1:] = np.fromiter(
            map(self.__getitem__, pre_tokens), np.int64, len(pre_tokens)
        )
        prefix_sums = counts.cumsum(axis=1)[:, boundaries]
        char_counts, token_counts = prefix_sums[:, 1:] - prefix_sums[:, :-1]
        return char_counts, token_counts


class CountTree:
    """A text and its segment tree. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(
        self, text: str, char_counts: list[int], token_counts: list[int]
    ) -> None:
        if char_counts[1] != len(text):
            raise ValueError(
                "a count tree does not belong to the text that it came with"
            )
        self.text = text
        self._chars = char_counts
        self._tokens = token_counts

    @classmethod
    def build(cls, text: str, counts: PreTokenCounts) -> Self:
        """Build a tree by tokenizing the full text."""
        pre_tokens = counts.pattern.findall(text)
        leaf_counts = counts.leaves(pre_tokens, len(pre_tokens) // LEAF_PRE_TOKENS + 1)
        return cls(text, *(_build_sum_tree(values.tolist()) for values in leaf_counts))

    @classmethod
    def from_bytes(cls, text: str, serialized: bytes) -> Self:
        """Deserialize the tree for ``text`` from the output of `to_bytes`."""
        return cls(text, *np.frombuffer(serialized, "<u4").reshape(2, -1).tolist())

    def to_bytes(self) -> bytes:
        """Serialize the tree, excluding its text."""
        return np.array([self._chars, self._tokens], "<u4").tobytes()

    @property
    def n_tokens(self) -> int:
        """Total number of tokens in the text."""
        return self._tokens[1]

    def replace(
        self, start: int, end: int, replacement: str, counts: PreTokenCounts
    ) -> int:
        """Replace ``text[start:end]`` and return the number of characters retokenized.

        Splitting restarts at a leaf boundary early enough to allow for regex lookahead. It stops
        once a pre-token past the edit ends on an old leaf boundary, as later ones cannot change.
        """
        first, scan_start = self._leaf_at(max(start - LOOKAHEAD_CHARS, 0))
        self.text = self.text[:start] + replacement + self.text[end:]
        edit_end = start + len(replacement)
        last = first
        leaf_end = scan_start + self._chars[first] + edit_end - end

        pre_tokens, offset = [], scan_start
        matches = counts.pattern.finditer(self.text, scan_start)
        while offset != leaf_end or offset < edit_end:
            if leaf_end < max(offset, edit_end):
                last += 1
                leaf_end += self._chars[last]
            else:
                pre_tokens.append(next(matches)[0])
                offset += len(pre_tokens[-1])
        self._refill(first, last, pre_tokens, counts)
        return offset - scan_start

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``offset``."""
        node, start = 1, 0
        while 2 * node < len(self._chars):
            node *= 2
            if offset >= start + self._chars[node]:
                start += self._chars[node]
                node += 1
        return node, start

    def _refill(
        self, first: int, last: int, pre_tokens: list[str], counts: PreTokenCounts
    ) -> None:
        """Redistribute pre-tokens across a range of leaves, adding leaves only on overflow."""
        leaf_base = len(self._chars) // 2
        n_leaves = last - first + 1
        if overflow := len(pre_tokens) > 4 * LEAF_PRE_TOKENS * n_leaves:
            n_leaves = len(pre_tokens) // LEAF_PRE_TOKENS
        for sums, values in zip(
            (self._chars, self._tokens), counts.leaves(pre_tokens, n_leaves)
        ):
            sums[first : last + 1] = values.tolist()
            if overflow:
                sums[:] = _build_sum_tree(
                    [value for value in sums[leaf_base:] if value]
                )
            else:
                _update_ancestor_sums(sums, first, last)


def _update_ancestor_sums(sums: list[int], first: int, last: int) -> None:
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build an array-backed sum tree, zero-padding the leaves to a power of two."""
    nodes = level = leaves + [0] * ((1 << (len(leaves) - 1).bit_length()) - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]
