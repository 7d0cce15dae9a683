"""Extract the main text of web pages by classifying text blocks with a decision tree."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from staylens.llm.decision_tree import Tree, predict, fit_tree
from staylens.llm.html_blocks import (
    FEATURES,
    compute_block_features,
    extract_text_blocks,
)
from staylens.llm.running import map_batches
from staylens.plans.sizing import repartition_if_small

MAX_TRAINING_BLOCKS = 50_000


def train_block_classifier(
    labelled: DataFrame,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    max_depth: int = 8,
    min_leaf: int = 10,
) -> Tree:
    """Train a tree on pages (``html``) and their ``main_text``, whose lines are the blocks to keep.

    The tree is fitted on at most ``max_blocks`` blocks, sampled by hash. Rows with a null label are
    skipped. With no training blocks, the tree keeps everything.
    """
    pages = labelled.filter("main_text IS NOT NULL").select("html", "main_text")
    blocks = map_batches(
        pages, _label_blocks, "draw bigint, features array<double>, keep boolean"
    )
    sample = blocks.orderBy(*blocks.columns).limit(max_blocks).toArrow()
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_tree(feature_matrix, sample["keep"].to_numpy(), max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` (one block per line) and ``n_chars``.

    Null or empty ``html`` gives an empty text. Pages are parsed in full, in linear time, and
    malformed markup is tolerated: an end tag also closes its unclosed descendants. Null and
    duplicate ids and URLs pass through, other columns are ignored, and empty input returns no
    rows. There is no shuffle, except to repartition a small table across the cores.
    """
    inputs = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "html"
    )
    schema = "page_id bigint, url string, text string"
    extracted = map_batches(repartition_if_small(inputs), _extract, schema, tree=tree)
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def main_text(html: str | None, tree: Tree) -> str:
    blocks = extract_text_blocks(html or "")
    predictions = (
        predict(tree, features) for features in compute_block_features(blocks)
    )
    return "\n".join(block.text for block, keep in zip(blocks, predictions) if keep)


def _extract(batches: Iterator[pa.RecordBatch], tree: Tree) -> Iterator[dict]:
    for batch in batches:
        texts = [main_text(html, tree) for html in batch["html"].to_pylist()]
        yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for page in (page for batch in batches for page in batch.to_pylist()):
        blocks, main_lines = extract_text_blocks(page["html"] or ""), set(
            page["main_text"].split("\n")
        )
        yield {
            "draw": [xxhash.xxh32_intdigest(block.text.encode()) for block in blocks],
            "features": [
                list(map(float, features))
                for features in compute_block_features(blocks)
            ],
            "keep": [block.text in main_lines for block in blocks],
        }
