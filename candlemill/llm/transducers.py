"""Streaming byte-pair encoding and decoding, with memory use independent of input size.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), for why a bounded lookahead
is sufficient.
"""

import codecs
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise, repeat


class MergeTransducer:
    """Applies a merge list of ``(left, right, merged)`` ids to a stream of symbols.

    A symbol cannot affect a token that ends ``lookahead`` or more symbols before it. Such tokens
    are safe to emit, so at most ``window`` symbols are buffered.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = [merged for _, _, merged in merges]
        self._lengths = _token_lengths(merges)
        self.lookahead = _sufficient_lookahead(merges, self._lengths)
        self.window = 2 * self.lookahead + max(self._lengths.values(), default=1)

    def transduce(self, symbols: Iterable[int]) -> Iterator[int]:
        """Encode one pre-token's symbols, yielding each token once a full window shows it stable."""
        symbols = iter(symbols)
        buffer = list(islice(symbols, self.window))
        while len(buffer) == self.window:
            consumed = 0
            for token in self._merge(buffer):
                end = consumed + self._lengths.get(token, 1)
                if end > self.window - self.lookahead:
                    break
                consumed = end
                yield token
            buffer = [*buffer[consumed:], *islice(symbols, consumed)]
        yield from self._merge(buffer)

    def _merge(self, symbols: list[int]) -> list[int]:
        """Repeatedly merge the leftmost pair with the lowest rank until no merge applies."""
        get_rank = self._ranks.get
        sentinel_rank = len(self._results)
        tokens = symbols.copy()
        ranks = [*map(get_rank, pairwise(tokens), repeat(sentinel_rank)), sentinel_rank]
        while (rank := min(ranks)) < sentinel_rank:
            pos = ranks.index(rank)
            tokens[pos] = merged = self._results[rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged), sentinel_rank)
            if pos + 1 < len(tokens):
                ranks[pos] = get_rank((merged, tokens[pos + 1]), sentinel_rank)
        return tokens


class TextDecoder:
    """Incrementally decodes token ids to text, given the bytes for each id.

    Incomplete UTF-8 sequences are buffered until a later token completes them. If ``spaced`` is set,
    spaces only separate tokens, so a trailing space is buffered too. Invalid UTF-8 becomes U+FFFD.
    """

    def __init__(self, token_bytes: Sequence[bytes], spaced: bool):
        self._token_bytes = token_bytes
        self._spaced = spaced
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._held = ""

    def feed(self, token_ids: Iterable[int], last: bool = False) -> str:
        """Decode the next token ids and return the newly completed text."""
        data = b"".join(map(self._token_bytes.__getitem__, token_ids))
        text = self._held + self._characters.decode(data, last)
        self._held = " " if self._spaced and text.endswith(" ") else ""
        return text.removesuffix(self._held)


def _token_lengths(merges: Sequence[tuple[int, int, int]]) -> dict[int, int]:
    """Return the number of symbols in each merged token."""
    lengths: dict[int, int] = {}
    used_tokens: set[int] = set()
    for left, right, merged in merges:
        if merged in used_tokens:
            raise ValueError(
                "A merge uses a token that a later one makes: no lookahead is safe."
            )
        used_tokens.update((left, right))
        lengths[merged] = lengths.get(left, 1) + lengths.get(right, 1)
    return lengths


def _sufficient_lookahead(
    merges: Sequence[tuple[int, int, int]], lengths: dict[int, int]
) -> int:
    """Return an upper bound on how many trailing symbols can be retokenized by future input.

    Merges apply in rank order. Each can extend the unstable suffix by its left token, if its right
    token can start that suffix. ``max_suffix_len`` maps each token to the maximum length of an
    unstable suffix that starts with it.
    """
    max_suffix_len: dict[int, int] = defaultdict(int)
    for left, right, merged in merges:
        max_suffix_len[left] = max(
            max_suffix_len[left], max_suffix_len[right] + lengths.get(left, 1)
        )
        max_suffix_len[merged] = max(max_suffix_len[merged], max_suffix_len[left])
    return max(max_suffix_len.values(), default=0)
