"""Extract the main text of web pages with a tree-structured CRF over the DOM.

Each node is classified as wrapper, content or boilerplate, using its own features and a pairwise potential
with its parent. Belief propagation over the tree gives each text block's marginal probability of being content.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, octet_length, xxhash64

from starwharf.llm.arrays import list_array, lengths_to_offsets, struct_array
from starwharf.llm.documents import bounded_sample, sanitize_text
from starwharf.llm.dom import parse_html
from starwharf.llm.page_features import CONTENT, PRIOR_WEIGHTS, Page
from starwharf.llm.tasks import make_text_udf
from starwharf.llm.tree_crf import Forest, TreeCrf

MAX_TRAINING_PAGES = 400
MAX_TRAINING_NODES = 2000
MAX_TRAINING_BYTES = 1 << 18

# Under the prior, children tend to share their parent's state unless the parent is a wrapper.
PRIOR_MODEL = TreeCrf(
    weights=np.array(list(PRIOR_WEIGHTS.values()), float),
    couplings=np.log([[0.30, 0.20, 0.50], [0.002, 0.948, 0.05], [0.002, 0.002, 0.996]]),
)


def label_by_landmarks(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Sample up to `max_pages` pages and return (html, is_main) for those with an article or main landmark.

    This provides weak labels for training when no hand-labelled pages are available.
    """
    sample = bounded_sample(
        pages.select("page_id", sanitize_text("html").alias("html")),
        max_pages,
        "page_id",
        "html",
    )
    label_udf = make_text_udf(
        pages.sparkSession, _extract_landmark_labels, "array<boolean>"
    )
    return sample.select("html", label_udf("html").alias("is_main")).filter(
        "is_main IS NOT NULL"
    )


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_nodes: int = MAX_TRAINING_NODES,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> TreeCrf:
    """Train on at most `max_pages` rows of (html, is_main), with one label for each of a page's `blocks`.

    The data is augmented with variants stripped of semantic tags and names, so the model does not rely on them.
    Pages that exceed `max_nodes` or `max_bytes`, or have the wrong number of labels, are skipped. Returns
    `PRIOR_MODEL` if no valid pages remain.
    """
    sample = labelled_pages.select(
        sanitize_text("html").alias("html"), "is_main"
    ).filter(octet_length("html") <= max_bytes)
    rows = sample.orderBy(xxhash64("html", "is_main")).limit(max_pages).collect()
    parsed = (
        (Page(parse_html(html)), [bool(label) for label in is_main or []])
        for html, is_main in rows
    )
    valid_pages = [
        (page, labels)
        for page, labels in parsed
        if len(page.nodes) <= max_nodes and page.is_text.sum() == len(labels)
    ]
    if not valid_pages:
        return PRIOR_MODEL
    examples = [
        (variant, page.states(labels))
        for page, labels in valid_pages
        for variant in page.variants()
    ]
    pages, states = zip(*examples)
    return PRIOR_MODEL.fitted(_build_forest(pages), np.concatenate(states))


def extract_main_text(pages: DataFrame, model: TreeCrf) -> DataFrame:
    """Return (page_id, url, text, blocks) for each row of (page_id, url, html), without a shuffle.

    `blocks` lists every visible text block with its `content` probability, and `text` joins the blocks
    above 0.5 with newlines. Null or empty html yields empty text. Ids and URLs are passed through, so nulls
    and duplicates are allowed. Other columns are dropped, and empty input yields no rows.
    """
    score_udf = make_text_udf(
        pages.sparkSession,
        partial(_score_blocks, model),
        "array<struct<text: string, content: double>>",
    )
    scored = pages.select(
        "page_id", "url", score_udf(sanitize_text("html")).alias("blocks")
    )
    text = array_join(
        F.filter("blocks", lambda block: block["content"] > 0.5)["text"], "\n"
    )
    return scored.select("page_id", "url", text.alias("text"), "blocks")


def _extract_landmark_labels(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [Page(parse_html(html)).declared_main() for html in htmls.to_pylist()],
        pa.list_(pa.bool_()),
    )


def _build_forest(pages: list[Page]) -> Forest:
    return Forest.of_trees(
        sizes=np.array([len(page.nodes) for page in pages]),
        parents=np.array([parent for page in pages for parent in page.parents]),
        depths=np.array([node.depth for page in pages for node in page.nodes]),
        features=np.concatenate([page.features() for page in pages], dtype=float),
    )


def _score_blocks(model: TreeCrf, htmls: pa.Array) -> pa.ListArray:
    pages = [Page(parse_html(html)) for html in htmls.to_pylist()]
    marginals, _ = model.marginals(_build_forest(pages))
    blocks = struct_array(
        text=pa.array(
            [node.text for page in pages for node in page.nodes if node.text],
            pa.string(),
        ),
        content=marginals[np.concatenate([page.is_text for page in pages]), CONTENT],
    )
    return list_array(
        blocks, lengths_to_offsets([page.is_text.sum() for page in pages])
    )
