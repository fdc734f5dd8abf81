"""Extract the main text of web pages using a minimum cut over their text blocks.

A classifier scores each block independently. This is unreliable for short blocks: a one-word
paragraph looks like a menu entry. Blocks that are adjacent or close in the DOM tree therefore incur
a penalty for having different labels, and maximum flow finds the minimum-cost labelling.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import split_batches
from cohortkit.llm.html_blocks import (
    TextBlock,
    Element,
    parse_text_blocks,
    tree_distance,
)
from cohortkit.llm.min_cut import solve_min_cut

CHUNK_BYTES = 8 << 20

# Scale factor for converting log-odds to integer edge capacities.
_RESOLUTION = 100
_MAX_TREE_DISTANCE = 8
_TYPICAL_BLOCK_CHARS = 60

# Score multiplier for containers with an h1 heading when locating the main content.
_TITLE_FACTOR = 4

# Boilerplate phrases from notices and ads, checked only in blocks of up to _NOTICE_CHARS characters.
_NOTICE = re.compile(
    r"©|\b(?:copyright|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)"
    r"|subscribe|sign up|log in|advertisement|sponsored|enable javascript)\b",
    re.IGNORECASE,
)
_NOTICE_CHARS = 300


@dataclass(frozen=True)
class BlockModel:
    """A logistic block classifier with pairwise smoothness penalties. All weights are in log-odds.

    Text feature weights:

    - ``length``: log of the block's length relative to a typical block, clamped to [-1, 1];
    - ``links``: fraction of its text that is inside links;
    - ``sentence``: ends with sentence punctuation; ``title``: is the main content's top heading;
    - ``notice``: is short, contains a boilerplate phrase and is not marked as part of the article.

    Structural feature weights, where the main content is the region with the most non-link text:

    - ``body``: amount of non-link text in its container, from -1 for none to 1 for the most;
    - ``article``, ``main``: is in the main content and in an element marked as such;
    - ``apart``: is outside the main content;
    - ``outside``: is outside both the main content and any article, while the main content is in one;
    - ``header``, ``form``, ``chrome``: is in an element marked as such. Chrome covers menus,
      sidebars, footers, ads, notices and comments.

    ``adjacent`` penalises different labels on consecutive blocks, and halves for each step of tree
    distance beyond that of siblings. ``sibling`` penalises different labels on a block and the
    previous block in the same container.
    """

    length: float = 1.0
    links: float = -5.0
    sentence: float = 0.5
    title: float = 4.5
    notice: float = -2.5
    body: float = 1.5
    article: float = 3.0
    main: float = 1.0
    apart: float = -2.8
    outside: float = -1.0
    header: float = -4.0
    form: float = -7.0
    chrome: float = -14.0
    adjacent: float = 1.5
    sibling: float = 0.5

    def log_odds(self, blocks: Sequence[TextBlock]) -> list[float]:
        """Return each block's log-odds of being content rather than boilerplate."""
        weights = vars(self)
        return [
            sum(weights[name] * x for name, x in features.items())
            for features in _features(blocks)
        ]

    def ties(self, blocks: Sequence[TextBlock]) -> Iterator[tuple[int, int, float]]:
        """Yield pairs of block indices with the penalty for labelling them differently."""
        last_idx_by_container: dict[Element, int] = {}
        for idx, block in enumerate(blocks):
            if idx:
                distance = tree_distance(
                    blocks[idx - 1].element, block.element, _MAX_TREE_DISTANCE
                )
                yield idx - 1, idx, self.adjacent / 2 ** max(distance - 2, 0)
            if (container := block.element.container) in last_idx_by_container:
                yield last_idx_by_container[container], idx, self.sibling
            last_idx_by_container[container] = idx

    def main_text(self, html: str) -> str:
        """Return the blocks that the minimum cut labels as content, one per line."""
        blocks = parse_text_blocks(html)
        gains = [round(logit * _RESOLUTION) for logit in self.log_odds(blocks)]
        edges = (
            (a, b, round(weight * _RESOLUTION)) for a, b, weight in self.ties(blocks)
        )
        labelled_blocks = zip(blocks, solve_min_cut(gains, edges), strict=True)
        return "\n".join(
            block.text for block, is_content in labelled_blocks if is_content
        )


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Return page_id, url, text and n_chars for each row of ``pages`` (page_id, url, html).

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts,
    markup and comments. Each block is one line, with its whitespace collapsed.

    Null html and pages without an article produce empty text. Blocks that could fall on either side
    of the cut are excluded. Rows are processed independently, so null or duplicate ids and URLs have
    no effect. Pages are never truncated by length or depth, extra columns are ignored, and empty
    input produces an empty result.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", CHUNK_BYTES):
            texts = [model.main_text(html or "") for html in batch["html"].to_pylist()]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    typed_pages = pages.selectExpr("bigint(page_id)", "string(url)", "string(html)")
    extracted = typed_pages.mapInArrow(
        extract, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _features(blocks: Sequence[TextBlock]) -> Iterator[dict[str, float]]:
    candidates = [block for block in blocks if "chrome" not in block.element.parts]
    char_counts: Counter[Element] = Counter()
    for block in candidates:
        char_counts[block.element.container] += block.unlinked_chars
    headings = [block for block in candidates if block.element.tag == "h1"]
    content_roots = _find_article_containers(
        char_counts, {block.element.container for block in headings}
    )
    has_article_markup = any("article" in element.parts for element in content_roots)
    content_elements = _descendants(content_roots, (block.element for block in blocks))
    title = min(
        headings,
        key=lambda h: (h.element not in content_elements, "header" in h.element.parts),
        default=None,
    )
    form_chars = sum(
        block.unlinked_chars for block in candidates if "form" in block.element.parts
    )
    is_mostly_form = form_chars > 0.9 * char_counts.total()
    char_counts |= Counter(
        dict.fromkeys(
            content_roots, sum(char_counts[element] for element in content_elements)
        )
    )
    max_chars = max([1.0, *char_counts.values()])

    for block in blocks:
        text, parts = block.text, block.element.parts
        in_content = block.element in content_elements or block is title
        may_be_notice = "article" not in parts and len(text) <= _NOTICE_CHARS
        yield {
            "length": max(-1, min(1, math.log(len(text) / _TYPICAL_BLOCK_CHARS))),
            "links": block.link_share,
            "sentence": text[-1] in ".!?…。",
            "title": block is title,
            "notice": may_be_notice and _NOTICE.search(text) is not None,
            "body": 2 * math.sqrt(char_counts[block.element.container] / max_chars) - 1,
            "article": in_content and "article" in parts,
            "main": in_content and "main" in parts and "article" not in parts,
            "apart": not in_content,
            "outside": not in_content and has_article_markup and "article" not in parts,
            "header": "header" in parts and not (block is title and "article" in parts),
            "form": "form" in parts and not is_mostly_form,
            "chrome": "chrome" in parts,
        }


def _find_article_containers(
    char_counts: Counter[Element], h1_containers: set[Element]
) -> set[Element]:
    """Find the top-scoring container or its enclosing article, plus same-tag, same-class siblings."""
    if not char_counts:
        return set()
    best = max(
        char_counts,
        key=lambda element: char_counts[element]
        * (_TITLE_FACTOR if element in h1_containers else 1),
    )
    while best.parent and "article" in best.parent.parts:
        best = best.parent
    if not best.class_names and best.tag != "section":
        return {best}
    sibling_key = attrgetter("parent", "tag", "class_names")
    return {
        best,
        *(
            element
            for element in char_counts
            if sibling_key(element) == sibling_key(best)
        ),
    }


def _descendants(roots: set[Element], elements: Iterable[Element]) -> set[Element]:
    """Return ``roots`` plus any of ``elements`` and their ancestors that descend from a root."""
    memo = {None: False, **dict.fromkeys(roots, True)}
    for element in elements:
        path = []
        while element not in memo:
            path.append(element)
            element = element.parent
        memo.update(dict.fromkeys(path, memo[element]))
    return {element for element, is_inside in memo.items() if is_inside}
