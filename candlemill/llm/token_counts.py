"""Token counts that are updated incrementally as documents are edited.

Each text is split into segments at pre-token boundaries, and a segment tree sums their character
and token counts. The tree is a column that can be stored with the document. An edit re-encodes only
the affected segments, allowing for one character of context, and updates their ancestor nodes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, islice, zip_longest
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.bpe import BpeTokenizer
from candlemill.llm.tasks import share, with_computed_columns
from candlemill.llm.vocabularies import SAFE_SPLIT_PATTERN

_SEGMENT_CHARS = 256
_COUNTS_SCHEMA = (
    "n_tokens long, token_tree struct<chars: array<int>, tokens: array<int>>"
)

# The (character count, token count) of one segment.
Leaf = tuple[int, int]


class _Edit(NamedTuple):
    start: int
    end: int
    replacement: str


@dataclass
class TokenTree:
    """Segment tree in heap order: node 1 is the root; leaves fill the second half of each list."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: list[Leaf]) -> Self:
        """Build a tree from ``leaves``, padding with empty leaves to a power of two."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * capacity + leaves + [(0, 0)] * (capacity - len(leaves))
        tree = cls(*map(list, zip(*nodes)))
        for node in reversed(range(1, capacity)):
            tree._add_children(node)
        return tree

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing (or nearest to) ``offset`` and its segment's start offset."""
        offset = max(min(offset, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, changes: list[tuple[range, list[Leaf]]]) -> Self:
        """Replace leaf ranges, given in ascending order, and return the updated tree.

        Updates in place if the new leaves fit their ranges; otherwise builds a new tree.
        """
        if all(len(new_leaves) <= len(nodes) for nodes, new_leaves in changes):
            for nodes, new_leaves in changes:
                for node, leaf in zip_longest(nodes, new_leaves, fillvalue=(0, 0)):
                    self.chars[node], self.tokens[node] = leaf
                    while node := node // 2:
                        self._add_children(node)
            return self
        sums = list(zip(self.chars, self.tokens))
        for nodes, new_leaves in reversed(changes):
            sums[nodes.start : nodes.stop] = new_leaves
        return self.of([leaf for leaf in sums[len(self.chars) // 2 :] if leaf[0]])

    def _add_children(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass
class _Region:
    """Adjacent leaves that are re-encoded together, with their character range and edits."""

    nodes: range
    start: int
    end: int
    edits: list[_Edit] = field(default_factory=list)


def with_token_counts(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` columns computed from each document's full ``text``.

    All rows are preserved and counted independently. Null and empty texts have zero tokens.
    Existing columns with the same names are replaced.
    """
    tokenizer_bc = share(documents, tokenizer)
    return with_computed_columns(
        documents, lambda: partial(count_rows, tokenizer_bc.value), _COUNTS_SCHEMA
    )


def apply_edits(counted_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Apply ``edits`` to the output of ``with_token_counts`` and update the token counts.

    Adds ``n_reencoded``, the number of characters that were re-encoded.

    Each edit replaces the code points in ``[start, end)`` with ``replacement``. Offsets refer to
    the original text and are clamped to its bounds. An edit that starts inside an earlier one is
    trimmed to start at that edit's end. Edits with a null offset are ignored, and a null
    replacement deletes the range. A null text stays null unless edited. The result can be edited
    again.
    """
    tokenizer_bc = share(counted_df, tokenizer)
    output_ddl = f"{_COUNTS_SCHEMA}, text string, n_reencoded long"
    input_cols = ("token_tree", "edits")
    edited_df = with_computed_columns(
        counted_df,
        lambda: partial(edit_rows, tokenizer_bc.value),
        output_ddl,
        *input_cols,
    )
    return edited_df.drop("edits")


def count_rows(tokenizer: BpeTokenizer, rows: pa.StructArray) -> dict[str, object]:
    """Compute the ``with_token_counts`` output columns for one batch."""
    texts = rows.field("text").fill_null("").to_pylist()
    return _build_count_columns(
        [TokenTree.of(leaves) for leaves in _compute_leaves(tokenizer, texts)]
    )


def edit_rows(tokenizer: BpeTokenizer, rows: pa.StructArray) -> dict[str, object]:
    """Compute the ``apply_edits`` output columns for one batch."""
    texts = rows.field("text").to_pylist()
    stored_trees = rows.field("token_tree")
    sums = (
        stored_trees.field(name).to_numpy(zero_copy_only=False)
        for name in ("chars", "tokens")
    )
    trees = [TokenTree(chars.tolist(), tokens.tolist()) for chars, tokens in zip(*sums)]
    n_reencoded = [0] * len(rows)
    for i, raw_edits in enumerate(rows.field("edits").to_pylist()):
        text = texts[i] or ""
        if edits := list(_normalize_edits(raw_edits or [], len(text))):
            regions = _find_edit_regions(trees[i], edits)
            region_texts = [
                _apply_text_edits(text, region.start, region.end, region.edits)
                for region in regions
            ]
            changes = zip(
                (region.nodes for region in regions),
                _compute_leaves(tokenizer, region_texts),
            )
            trees[i] = trees[i].replace(list(changes))
            texts[i], n_reencoded[i] = _apply_text_edits(
                text, 0, len(text), edits
            ), sum(map(len, region_texts))
    return _build_count_columns(trees) | {"text": texts, "n_reencoded": n_reencoded}


def _build_count_columns(trees: list[TokenTree]) -> dict[str, object]:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "token_tree": list(map(vars, trees)),
    }


def _compute_leaves(tokenizer: BpeTokenizer, texts: list[str]) -> list[list[Leaf]]:
    """Split each text into segments and return their character and token counts."""
    segments = [list(_split_segments(text)) for text in texts]
    flat_segments = list(chain.from_iterable(segments))
    token_counts = (
        tokenizer.encode(pa.array(flat_segments, pa.string()))
        .value_lengths()
        .to_numpy()
    )
    leaves = zip(map(len, flat_segments), token_counts.tolist())
    return [list(islice(leaves, len(text_segments))) for text_segments in segments]


def _split_segments(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        split_match = SAFE_SPLIT_PATTERN.search(text, start + _SEGMENT_CHARS)
        end = split_match.start() if split_match else len(text)
        yield text[start:end]
        start = end


def _normalize_edits(edits: list[dict | None], length: int) -> Iterator[_Edit]:
    """Yield valid edits in offset order, clamped to the text and trimmed to remove overlaps."""
    valid_edits = (
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    )
    end = 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), length)
        end = min(max(edit["end"], start), length)
        yield _Edit(start, end, edit["replacement"] or "")


def _find_edit_regions(tree: TokenTree, edits: list[_Edit]) -> list[_Region]:
    """Group edits into regions of leaves that need re-encoding.

    One character on each side of an edit is included, so region boundaries stay safe split points.
    """
    regions: list[_Region] = []
    for edit in edits:
        (first_leaf, start), (last_leaf, last_start) = tree.locate(
            edit.start - 1
        ), tree.locate(edit.end)
        if not regions or first_leaf not in regions[-1].nodes:
            regions.append(_Region(range(first_leaf, first_leaf), start, start))
        region = regions[-1]
        region.nodes = range(region.nodes.start, last_leaf + 1)
        region.end = last_start + tree.chars[last_leaf]
        region.edits.append(edit)
    return regions


def _apply_text_edits(text: str, start: int, end: int, edits: list[_Edit]) -> str:
    parts = []
    for edit in edits:
        parts += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*parts, text[start:end]])
