"""Fingerprint and diff texts using Merkle trees over their paragraphs and sections.

Equal root hashes imply equal texts. When roots differ, only subtrees with differing hashes are
traversed, and their leaves locate the edits. A paragraph is a line including its terminator. A section
ends at a blank line or at a boundary determined by the paragraph's hash. Paragraphs are split into
leaves of about fifty characters by content-defined chunking, using a rolling hash of the last few
characters. As a result, an edit does not shift later section or leaf boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, length, sha2
from pyspark.sql.types import StructType

from crewledger.llm.batches import with_arrow_columns, text_or_empty
from crewledger.operators.frames import alias_columns

_MEAN_SECTION_PARAGRAPHS = 8
_BOUNDARY_WINDOW = 4
_BOUNDARY_BITS = 5
_MIN_LEAF_LENGTH = 8
_TREE_TYPE = (
    "struct<root: binary, sections: array<binary>, section_bounds: array<int>, "
    "paragraphs: array<binary>, paragraph_bounds: array<int>, "
    "leaves: array<binary>, leaf_bounds: array<int>>"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_COMPARISON_TYPE = f"struct<fingerprint: string, likeness: double, removed: {_SPANS_TYPE}, added: {_SPANS_TYPE}>"


def fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the Merkle ``tree``, usable in place of the text in ``compare``, and its hex root hash.

    Null text has the same ``fingerprint`` as empty text, whose tree has no sections. Texts are never
    truncated, and a tree takes less than half the space of its text.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        trees = _to_trees(texts)
        return [[tree.root.hex() for tree in trees], trees]

    return with_arrow_columns(
        docs,
        [text_or_empty(text)],
        fingerprint_batch,
        f"fingerprint string, tree {_TREE_TYPE}",
    )


def compare(df: DataFrame, base: str, others: Mapping[str, str]) -> DataFrame:
    """Add the ``fingerprint`` of column ``base`` and one comparison column per entry in ``others``.

    ``others`` maps output names to the columns to compare against. Input columns contain texts or
    stored trees; null is treated as empty text. Each comparison has the other column's ``fingerprint``,
    the code point spans ``removed`` from the base and ``added`` in the other, and ``likeness``, the
    fraction of both texts covered by shared leaves (1 for equal texts, including empty ones). Duplicate
    leaves are matched in order from the start, and a moved leaf does not count as an edit.
    """

    def to_input_column(name: str) -> Column:
        is_tree = isinstance(df.schema[name].dataType, StructType)
        return col(name) if is_tree else text_or_empty(name)

    def compare_batch(base_column: pa.Array, *other_columns: pa.Array) -> list:
        trees = _to_trees(base_column)
        comparisons = [
            list(map(_MerkleTree.compare, trees, _to_trees(other)))
            for other in other_columns
        ]
        return [[tree.root.hex() for tree in trees], *comparisons]

    schema = ", ".join(
        ["fingerprint string", *(f"`{name}` {_COMPARISON_TYPE}" for name in others)]
    )
    return with_arrow_columns(
        df,
        [to_input_column(name) for name in (base, *others.values())],
        compare_batch,
        schema,
    )


def edit_report(docs: DataFrame) -> DataFrame:
    """Report, per ``doc_id``, the similarity of ``text`` to ``edited_text`` and where the edit starts.

    Similarity to ``next_text``, an unrelated document, is included as a baseline.
    """
    return compare(docs, "text", {"edit": "edited_text", "next": "next_text"}).select(
        "doc_id",
        *alias_columns(
            n_chars=length(text_or_empty("text")).cast("long"),
            edited_sha256=sha2(text_or_empty("edited_text"), 256),
            fingerprint=col("fingerprint"),
            edited_fingerprint=col("edit.fingerprint"),
            near_edited=col("edit.likeness"),
            near_next=col("next.likeness"),
            edit_located_from=get("edit.removed.start", 0),
        ),
    )


class _MerkleTree(NamedTuple):
    """A text's Merkle tree. Section, paragraph and leaf bounds index paragraphs, leaves and code points."""

    root: bytes
    sections: list[bytes]
    section_bounds: list[int]
    paragraphs: list[bytes]
    paragraph_bounds: list[int]
    leaves: list[bytes]
    leaf_bounds: list[int]

    @classmethod
    def of(cls, text: str) -> _MerkleTree:
        line_bounds, leaf_bounds = _line_and_leaf_bounds(text)
        leaves = [
            _digest(b"leaf", text[a:b].encode())
            for a, b in pairwise(leaf_bounds.tolist())
        ]
        paragraph_bounds = leaf_bounds.searchsorted(line_bounds).tolist()
        paragraphs = [
            _digest(b"paragraph", b"".join(leaves[a:b]))
            for a, b in pairwise(paragraph_bounds)
        ]
        section_bounds = [0] + [
            end
            for end, ((a, b), digest) in enumerate(
                zip(pairwise(line_bounds.tolist()), paragraphs), 1
            )
            if b == len(text)
            or text[a:b].isspace()
            or digest[0] % _MEAN_SECTION_PARAGRAPHS == 0
        ]
        sections = [
            _digest(b"section", b"".join(paragraphs[a:b]))
            for a, b in pairwise(section_bounds)
        ]
        root = _digest(b"document", b"".join(sections))
        return cls(
            root,
            sections,
            section_bounds,
            paragraphs,
            paragraph_bounds,
            leaves,
            leaf_bounds.tolist(),
        )

    def compare(self, other: _MerkleTree) -> tuple:
        if self.root == other.root:
            return other.root.hex(), 1.0, [], []
        base_nodes, other_nodes = range(len(self.sections)), range(len(other.sections))
        for (base_digests, base_bounds), (other_digests, other_bounds) in zip(
            self._levels, other._levels
        ):
            removed = _merge_child_spans(
                base_bounds,
                _iter_unmatched_nodes(
                    base_digests, base_nodes, (other_digests[n] for n in other_nodes)
                ),
            )
            added = _merge_child_spans(
                other_bounds,
                _iter_unmatched_nodes(
                    other_digests, other_nodes, (base_digests[n] for n in base_nodes)
                ),
            )
            if base_digests is not self.leaves:
                base_nodes, other_nodes = (
                    [n for span in spans for n in range(*span)]
                    for spans in (removed, added)
                )
        edited_chars = sum(end - start for start, end in removed + added)
        similarity = 1 - edited_chars / (self.leaf_bounds[-1] + other.leaf_bounds[-1])
        return other.root.hex(), similarity, removed, added

    @property
    def _levels(self) -> Iterator[tuple[list[bytes], list[int]]]:
        return zip(self[1::2], self[2::2])


def _line_and_leaf_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return line and leaf boundaries. Each depends only on nearby characters in the same line."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    is_bound = np.append(True, code_points == ord("\n"))
    is_bound[-1] = True
    line_bounds = np.flatnonzero(is_bound)
    rolling_hash = np.zeros(max(len(code_points) - _BOUNDARY_WINDOW, 0), np.uint32)
    for offset in range(_BOUNDARY_WINDOW):
        rolling_hash = (
            rolling_hash + code_points[offset : offset + len(rolling_hash)]
        ) * np.uint32(0x9E3779B1)
    candidates = (
        np.flatnonzero(rolling_hash >> (32 - _BOUNDARY_BITS) == 1) + _BOUNDARY_WINDOW
    )
    candidates = candidates[
        candidates - line_bounds[line_bounds.searchsorted(candidates, "right") - 1]
        >= _BOUNDARY_WINDOW
    ]
    bounds = np.sort(np.append(line_bounds, candidates))
    meets_min_length = bounds[1:] - bounds[:-1] >= _MIN_LEAF_LENGTH
    is_bound[bounds[1:-1][meets_min_length[1:] & meets_min_length[:-1]]] = True
    return line_bounds, np.flatnonzero(is_bound)


def _iter_unmatched_nodes(
    digests: list[bytes], nodes: Iterable[int], other_digests: Iterable[bytes]
) -> Iterator:
    available = Counter(other_digests)
    for node in nodes:
        if available.get(digests[node]):
            available[digests[node]] -= 1
        else:
            yield node


def _merge_child_spans(
    bounds: list[int], nodes: Iterable[int]
) -> list[tuple[int, int]]:
    """Return the spans that ``nodes`` cover on the level below, merging adjacent spans."""
    spans: list[tuple[int, int]] = []
    for node in nodes:
        start, end = bounds[node : node + 2]
        spans.append(
            (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
        )
    return spans


def _to_trees(column: pa.Array) -> list[_MerkleTree]:
    values = column.to_pylist()
    return [
        _MerkleTree(**value) if isinstance(value, dict) else _MerkleTree.of(value or "")
        for value in values
    ]


def _digest(level: bytes, content: bytes) -> bytes:
    return blake2b(content, digest_size=16, person=level).digest()
