"""Extract the main content of web pages by classifying their text blocks.

Each page is flattened into a sequence of blocks. A decision tree separates content from boilerplate using
the word count and link density of each block and its two neighbours (Kohlschütter et al., "Boilerplate
Detection using Shallow Text Features", 2010). These features cannot distinguish reader comments from
article paragraphs, so the tree also uses the block's markup zone and whether it is an h1 heading.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, groupby
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from staylake.llm.html_blocks import ZONES, Block, extract_text_blocks
from staylake.llm.texts import Chunks, add_columns_with_arrow


@dataclass(frozen=True)
class Split:
    """Internal decision tree node. Each child is another split or a boolean leaf prediction."""

    feature: int
    threshold: float
    below: Split | bool
    above: Split | bool


def extract_block_features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    """Return each block's one-hot zone, h1 flag, and its own and its neighbours' word count and link density."""
    stats = [
        (0, 0.0),
        *((block.words, block.linked_words / block.words) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            *(block.zone == zone for zone in ZONES),
            block.heading == 1,
            *block_stats,
            *prev_stats,
            *next_stats,
        )
        for block, prev_stats, block_stats, next_stats in zip(
            blocks, stats, stats[1:], stats[2:], strict=False
        )
    ]


def _entropy(labels: np.ndarray) -> float:
    counts = np.bincount(labels)
    return -sum(count * np.log(count / len(labels)) for count in counts if count)


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int
) -> Split | bool:
    """Recursively split on the highest information gain until a node is pure or `max_depth` is reached."""
    candidate_splits = []
    if max_depth and labels.any() != labels.all():
        for feature, values in enumerate(features.T):
            unique_values = np.unique(values)
            for threshold in (unique_values[:-1] + unique_values[1:]) / 2:
                split_entropy = _entropy(labels[values <= threshold]) + _entropy(
                    labels[values > threshold]
                )
                candidate_splits.append(
                    (round(split_entropy, 9), feature, float(threshold))
                )
    if not candidate_splits:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold = min(candidate_splits)
    below = features[:, feature] <= threshold
    return Split(
        feature,
        threshold,
        *(
            _grow_tree(features[mask], labels[mask], max_depth - 1)
            for mask in (below, ~below)
        ),
    )


def fit_block_tree(
    training_path: str | Path | None = None, max_depth: int = 10
) -> Split | bool:
    """Train the block classifier on a small CSV file of labelled blocks in page order.

    See the default file for the schema. It contains hand-labelled synthetic pages with common layouts.
    """
    path = Path(training_path or Path(__file__).with_name("labelled_blocks.csv"))
    rows = list(csv.DictReader(path.read_text(encoding="utf-8").splitlines()))
    features = []
    for _, page_rows in groupby(rows, key=lambda row: row["page"]):
        features += extract_block_features(
            [
                Block(
                    row["zone"],
                    int(row["heading"]),
                    int(row["words"]),
                    int(row["linked_words"]),
                )
                for row in page_rows
            ]
        )
    return _grow_tree(
        np.array(features, float),
        np.array([int(row["is_main"]) for row in rows]),
        max_depth,
    )


def is_main_content(tree: Split | bool, features: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.below if features[tree.feature] <= tree.threshold else tree.above
    return tree


def extract_page_text(html: str, tree: Split | bool) -> str:
    blocks = extract_text_blocks(html)
    predictions = (
        is_main_content(tree, features) for features in extract_block_features(blocks)
    )
    return "\n".join(block.text for block in compress(blocks, predictions))


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Add a `text` column with the main content of the full `html`, one block per line in page order.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Null or empty pages, and pages without an article, produce an empty string. Rows are processed
    independently without a shuffle, so duplicates are preserved and other columns may be null.
    """
    tree = fit_block_tree() if tree is None else tree

    def extract(chunks: Chunks) -> Iterator[tuple]:
        for chunk in chunks:
            yield ([extract_page_text(html, tree) for html in chunk.to_pylist()],)

    return add_columns_with_arrow(pages, "text string", extract, column="html")
