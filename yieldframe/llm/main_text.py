"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged by path. A node whose style (its sequence of children) or text is the same
across pages has low entropy and belongs to the template; one that differs on every page is content. Importance is
propagated up the tree, and low-importance subtrees are pruned from each page.

The merged tree exists only as per-node aggregates, so a host of any size is distributed across all tasks. Pruning
is computed once per layout, that is, for all pages that have the same nodes.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yieldframe.llm.batches import slice_batches, iter_strings
from yieldframe.llm.documents import PAGES_SCHEMA, select_and_cast
from yieldframe.llm.markup import Page, hash_text
from yieldframe.operators.joins import broadcast_if_small, lookup_join
from yieldframe.runtime import spread, store

# Tags, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer invisible masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# These cancel a boilerplate match: an article wrapper may have a class like "has-sidebar", "comments-open" or "tag-social".
STATE_WORDS = frozenset("category has layout no open tag with".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Structural elements of an article. Their text may be identical across all articles of a site.
ARTICLE_PARTS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol pre section table tbody td tfoot th thead tr "
    "ul".split()
)
# Score multiplier for article-like subtrees when searching for the main subtree.
ARTICLE_WEIGHT = 4
# Fraction of a node's importance that comes from its children when it has a single style.
ATTENUATION = 0.9
# Weight, in pages, of the prior that a node is content.
PRIOR_PAGES = 1

_LANDMARKS = frozenset({"main", "article", "h1", "p", "th"})
_TABLE_HEAD = frozenset({"thead", "tbody", "tr", "th"})
_HOST_PATTERN = re.compile(
    r"\s*(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#:]*)"
)
_NODE_TYPE = pa.struct(
    {
        **{
            "key": pa.int64(),
            "parent": pa.int32(),
            "tag": pa.string(),
            "names": pa.string(),
        },
        **{"chars": pa.int64(), "link_chars": pa.int64()},
    }
)
_FEATURE_TYPE = pa.struct(
    {
        "key": pa.int64(),
        "is_style": pa.bool_(),
        "feature": pa.int64(),
        "weight": pa.int64(),
    }
)
_PARSED_SCHEMA = pa.schema(
    {
        **{"page_id": pa.int64(), "url": pa.string(), "layout": pa.int64()},
        **{"nodes": pa.list_(_NODE_TYPE), "features": pa.list_(_FEATURE_TYPE)},
        "blocks": pa.list_(pa.struct({"node": pa.int32(), "text": pa.string()})),
    }
)


@dataclass(frozen=True)
class StyleTree:
    """Prunes subtrees whose importance is below ``min_importance`` times that of the page's main subtree.

    The main subtree is the innermost one with ``main_share`` of the informative text; content outside it is pruned too.
    Entropy cannot distinguish reader comments or rotating adverts from an article, nor score a single-page site, so
    with ``use_hints`` subtrees that the markup identifies as boilerplate get zero importance. Nor can it distinguish a
    template from the structure shared by a site's articles, so a retained subtree keeps its headings and table headers,
    and a marked article keeps its sections, lists and tables unless they are mostly links.
    """

    min_importance: float = 0.35
    main_share: float = 0.7
    use_hints: bool = True

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, ``text`` (one line per block) and ``n_chars`` for every row of ``pages``.

        Pages of any length and depth are parsed in full. A null or empty ``html``, or one without main text, gives an
        empty text. Pages without a host are grouped as one site. Ties for the main subtree are broken by document order.
        Duplicate rows and rows with a null id are all returned, and empty input returns no rows. Other columns are
        ignored, regardless of their names.
        """
        parsed = store(
            spread(select_and_cast(pages, PAGES_SCHEMA)).mapInArrow(
                _parse_pages, from_arrow_schema(_PARSED_SCHEMA)
            )
        )
        keep_masks = store(self._decisions(parsed))
        n_flags = keep_masks.agg(F.sum(F.size("kept"))).first()[0] or 0
        joined = parsed.join(broadcast_if_small(keep_masks, n_flags), "layout")
        text = F.array_join(
            F.filter("blocks", lambda block: F.col("kept")[block["node"]])["text"], "\n"
        )
        texts = joined.select("page_id", "url", text.alias("text"))
        return texts.withColumn("n_chars", F.length("text").cast("bigint"))

    def _decisions(self, parsed: DataFrame) -> DataFrame:
        """Compute ``kept``, a boolean mask of the nodes to retain, for each layout."""

        @F.arrow_udf("array<boolean>")
        def prune(layouts: pa.Array) -> pa.Array:
            return pa.array(
                [self.prune(nodes.as_py()) for nodes in layouts], pa.list_(pa.bool_())
            )

        exploded = parsed.select(
            "layout", F.posexplode("nodes").alias("number", "node")
        )
        layout_nodes = exploded.select(
            "layout", "number", "node.key", "node.parent", "node.tag", "node.names"
        ).distinct()
        node_stats = lookup_join(layout_nodes, _build_style_trees(parsed), ["key"])
        nodes = F.sort_array(F.collect_list(F.struct(*node_stats.columns[1:])))
        return (
            node_stats.groupBy("layout")
            .agg(nodes.alias("nodes"))
            .select("layout", prune("nodes").alias("kept"))
        )

    def prune(self, nodes: list[dict]) -> list[bool]:
        """Return a mask of the nodes in one layout that hold main text, given their site-wide statistics."""
        children = [[] for _ in nodes]
        landmarks = [{node["tag"]} & _LANDMARKS for node in nodes]
        for index in range(len(nodes) - 1, 0, -1):
            children[nodes[index]["parent"]].append(index)
            landmarks[nodes[index]["parent"]] |= landmarks[index]
        in_article = [False]
        for node in nodes[1:]:
            in_article.append(
                self.use_hints
                and (in_article[node["parent"]] or node["tag"] in ("article", "main"))
            )
        # An article's headline often links to the article itself, so don't count it as link text.
        is_headline = (
            inside and node["tag"] == "h1" for node, inside in zip(nodes, in_article)
        )
        nodes = [
            node | {"link_chars": 0} if headline else node
            for node, headline in zip(nodes, is_headline)
        ]
        is_boilerplate = (
            _flag_boilerplate(nodes, landmarks, in_article)
            if self.use_hints
            else [False] * len(nodes)
        )
        chars, non_link_chars, importance = _composite_importance(
            nodes, children, is_boilerplate
        )
        content_scores = [size * weight for size, weight in zip(chars, importance)]
        main = self._main_branch(nodes, children, landmarks, content_scores)
        is_important = [
            0 < weight >= self.min_importance * importance[main]
            for weight in importance
        ]
        is_link_list = _flag_titled_link_lists(
            nodes, children, landmarks, chars, non_link_chars
        )
        keep = [False] * len(nodes)
        keep[main] = is_important[main]
        for index, node in enumerate(nodes[main + 1 :], main + 1):
            is_header = node["tag"] in HEADINGS or (
                node["tag"] in _TABLE_HEAD and "th" in landmarks[index]
            )
            is_structural = (
                in_article[index]
                and node["tag"] in ARTICLE_PARTS
                and 2 * non_link_chars[index] > chars[index]
            )
            is_content = is_important[index] and not is_link_list[index]
            keep[index] = (
                keep[node["parent"]]
                and not is_boilerplate[index]
                and (is_content or is_header or is_structural)
            )
        headlines = [
            index
            for index, node in enumerate(nodes[:main])
            if node["tag"] == "h1" and is_important[index]
        ]
        if headlines and "h1" not in landmarks[main]:
            keep[headlines[-1]] = True
        return keep

    def _main_branch(
        self,
        nodes: list[dict],
        children: list[list[int]],
        landmarks: list[set[str]],
        content_scores: list[float],
    ) -> int:
        """Find the main subtree by descending while one container holds most of the content, stopping at body text.

        A subtree is article-like if it is marked with ``article`` or ``main``, or has a headline and a style that varies
        across pages. The search descends past paragraphs, sections or the content of ``main`` only into a marked subtree.
        """

        def has_article_tag(index: int) -> bool:
            return self.use_hints and not landmarks[index].isdisjoint(
                {"article", "main"}
            )

        def score_subtree(index: int) -> float:
            article_like = has_article_tag(index) or (
                "h1" in landmarks[index] and nodes[index]["styles"] > 1
            )
            return content_scores[index] * (ARTICLE_WEIGHT if article_like else 1)

        def is_continuation(node: dict, other: dict) -> bool:
            same_markup = (
                node["tag"] == other["tag"] and node["names"] == other["names"]
            )
            return (
                node is not other
                and same_markup
                and (node["tag"] == "section" or bool(node["names"]))
            )

        main = 0
        while nodes[main]["tag"] != "article" and children[main]:
            best = max(reversed(children[main]), key=score_subtree)
            content_children = [
                child for child in children[main] if content_scores[child] > 0
            ]
            child_tags = {nodes[child]["tag"] for child in content_children}
            in_body_text = "h1" in child_tags or (
                main > 0 and not child_tags.isdisjoint({"h2", "p"})
            )
            is_multipart = any(
                is_continuation(nodes[child], nodes[best]) and "p" in landmarks[child]
                for child in content_children
            )
            if (
                not children[best]
                or score_subtree(best) < self.main_share * content_scores[main]
            ):
                break
            if (
                in_body_text
                or is_multipart
                or (nodes[main]["tag"] == "main" and self.use_hints)
            ) and not has_article_tag(best):
                break
            main = best
        return main


def _flag_boilerplate(
    nodes: list[dict], landmarks: list[set[str]], in_article: list[bool]
) -> list[bool]:
    """Flag subtrees that the markup identifies as boilerplate, excluding wrappers of the article.

    Regardless of its class, a subtree wraps the article if it contains a headline, paragraphs, and most of the
    non-link text outside other boilerplate.
    """
    is_candidate = [False] * len(nodes)
    article_like = [False] * len(nodes)
    body_chars = [0.0] * len(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        tag, subtree_tags, names = (
            node["tag"],
            landmarks[index],
            [set(name.split("-")) for name in node["names"].split()],
        )
        name_match = any(
            words & BOILERPLATE_WORDS and not words & STATE_WORDS for words in names
        )
        tag_match = tag in BOILERPLATE_TAGS or (
            tag == "header" and not in_article[index]
        )
        is_wrapper = (
            "main" in subtree_tags
            or {"article", "h1"} <= subtree_tags
            or (tag == "form" and "h1" in subtree_tags)
        )
        is_candidate[index], article_like[index] = (
            name_match or tag_match
        ) and not is_wrapper, {"h1", "p"} <= subtree_tags and not tag_match
        body_chars[index] += max(node["chars"] - node["link_chars"], 0) / node["pages"]
        if index and (article_like[index] or not is_candidate[index]):
            body_chars[node["parent"]] += body_chars[index]
    is_boilerplate = [False]
    for index, node in enumerate(nodes[1:], 1):
        wraps_article = article_like[index] and 2 * body_chars[index] > body_chars[0]
        is_boilerplate.append(
            is_boilerplate[node["parent"]]
            or (is_candidate[index] and not wraps_article)
        )
    return is_boilerplate


def _flag_titled_link_lists(
    nodes: list[dict],
    children: list[list[int]],
    landmarks: list[set[str]],
    chars: list[float],
    non_link_chars: list[float],
) -> list[bool]:
    """Flag subtrees that are mostly links and whose only other text is headings, unless they contain an ``h1``."""
    heading_chars = [0.0] * len(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        heading_chars[index] = (
            non_link_chars[index]
            if node["tag"] in HEADINGS
            else sum(heading_chars[child] for child in children[index])
        )
    return [
        "h1" not in subtree_tags
        and 2 * non_link_size < size
        and math.isclose(heading_size, non_link_size)
        for subtree_tags, size, non_link_size, heading_size in zip(
            landmarks, chars, non_link_chars, heading_chars
        )
    ]


def _composite_importance(
    nodes: list[dict], children: list[list[int]], is_boilerplate: list[bool]
) -> tuple[list[float], list[float], list[float]]:
    """Return the characters per page, non-link characters per page and importance (0 to 1) of each node's subtree.

    A subtree's content is weighted by its length, excluding link text. The more styles a node has, the more weight its
    own entropy gets; this can raise a subtree's importance but never lower it below that of its content.
    """
    chars, non_link_chars, importance = ([0.0] * len(nodes) for _ in range(3))
    for index, node in reversed(list(enumerate(nodes))):
        own_chars = node["chars"] / node["pages"]
        total = own_chars + sum(chars[child] for child in children[index])
        if is_boilerplate[index] or not total:
            continue
        n_other_pages = node["pages"] - 1
        smoothed = (n_other_pages * node["content_importance"] + PRIOR_PAGES) / (
            n_other_pages + PRIOR_PAGES
        )
        own_non_link = max(own_chars - node["link_chars"] / node["pages"], 0)
        weighted_mean = (
            own_non_link * smoothed
            + sum(chars[child] * importance[child] for child in children[index])
        ) / total
        content_weight = math.pow(ATTENUATION, node["styles"])
        blended = (1 - content_weight) * node[
            "style_importance"
        ] + content_weight * weighted_mean
        chars[index], importance[index] = total, (
            max(blended, weighted_mean) if weighted_mean else 0.0
        )
        non_link_chars[index] = own_non_link + sum(
            non_link_chars[child] for child in children[index]
        )
    return chars, non_link_chars, importance


def _build_style_trees(parsed: DataFrame) -> DataFrame:
    """Build the site style trees as one row per node, with entropies normalised by the node's page count.

    Style importance is the entropy of a node's styles across those pages. Content importance is higher the fewer
    pages each of its text blocks appears on, with blocks weighted by length.
    """
    features = parsed.select(F.inline("features")).groupBy("key", "is_style", "feature")
    feature_counts = features.agg(
        F.count("*").alias("pages"), F.sum("weight").alias("weight")
    )

    def mean_log_pages(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight") * F.log("pages"))) / F.sum(
            F.when(condition, F.col("weight"))
        )

    feature_stats = feature_counts.groupBy("key").agg(
        F.count_if("is_style").alias("styles"),
        mean_log_pages(F.col("is_style")).alias("style"),
        mean_log_pages(~F.col("is_style")).alias("content"),
    )
    nodes = parsed.select(F.inline("nodes")).groupBy("key")
    sizes = nodes.agg(
        F.count("*").alias("pages"),
        *(F.sum(name).alias(name) for name in ("chars", "link_chars")),
    )
    importances = {
        f"{name}_importance": 1
        - F.coalesce(F.try_divide(name, F.log("pages")), F.lit(0.0))
        for name in ("style", "content")
    }
    return (
        sizes.join(feature_stats, "key")
        .withColumns(importances)
        .drop("style", "content")
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        layouts, nodes, features, blocks = [], [], [], []
        for url, markup in zip(iter_strings(batch["url"]), iter_strings(batch["html"])):
            page = Page(_HOST_PATTERN.match(url.lower())[1], markup)
            weights = Counter(
                {
                    (node.key, True, hash_text(str(node.children))): 1
                    for node in page.nodes
                }
            )
            for index, text in page.blocks:
                weights[page.nodes[index].key, False, hash_text(text)] += len(text)
            layouts.append(hash_text(str([node.key for node in page.nodes])))
            nodes.append(
                [
                    (n.key, n.parent, n.tag, n.names, n.chars, n.link_chars)
                    for n in page.nodes
                ]
            )
            features.append([(*feature, weight) for feature, weight in weights.items()])
            blocks.append(page.blocks)
        yield pa.record_batch(
            [batch["page_id"], batch["url"], layouts, nodes, features, blocks],
            _PARSED_SCHEMA,
        )
