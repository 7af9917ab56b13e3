"""Main-text extraction by site template removal.

Every DOM subtree is hashed and the hashes are counted per host. Subtrees that recur across a host's
pages are removed from all of them, regardless of their markup. Boilerplate that frequency counts
cannot detect, such as comments, rotating ads or the menu of a single-page host, is then removed
based on its markup.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.markup import ParsedPage, subtree_digest
from dockwatch.llm.tasks import map_texts, text_bytes
from dockwatch.operators.joins import join_summary
from dockwatch.storage.scratch import write_scratch_table

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
_PAGE_KEY = ["url_hash", "html_hash"]


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count and fraction of a host's distinct pages a template subtree must appear on."""

    pages: int
    share: float


def extract_main_text(
    pages: DataFrame,
    outside_article: TemplateThreshold = TemplateThreshold(3, 0.05),
    inside_article: TemplateThreshold = TemplateThreshold(10, 0.8),
) -> DataFrame:
    """Extract the main text of each row (``page_id``, ``url``, ``html``) of ``pages``.

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, joined by single spaces),
    ``n_chars`` and ``n_template_blocks`` (the number of template blocks removed). Articles often
    quote each other, so subtrees inside an ``article`` element use a much higher threshold.

    Null or empty pages produce empty text. Duplicate pages are counted once and each keeps its
    text. Pages whose URL is null or has no host skip template removal. There is one output row per
    input row, including rows with null or duplicate ids.
    """
    keyed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.xxhash64("url").alias("url_hash"),
        F.xxhash64("html").alias("html_hash"),
        text_bytes("html"),
    )
    subtrees = _hash_subtrees(keyed_pages)
    templates = _find_templates(subtrees, outside_article, inside_article)
    page_templates = (
        subtrees.select(*_PAGE_KEY, "host", F.explode("subtrees").alias("subtree"))
        .join(templates, ["host", "subtree"])
        .groupBy(*_PAGE_KEY)
        .agg(F.collect_set("subtree").alias("template"))
    )
    joined = keyed_pages.join(
        write_scratch_table(page_templates, "deletions"), _PAGE_KEY, "left"
    ).drop(*_PAGE_KEY)
    schema = "page_id bigint, url string, text string, n_chars bigint, n_template_blocks bigint"
    return map_texts(joined, _extract_chunk_text, schema)


def _parse_pages(chunk) -> list[ParsedPage]:
    return [
        ParsedPage(html.decode("utf-8-sig", "replace"))
        for html in chunk["text"].to_pylist()
    ]


def _hash_subtrees(pages: DataFrame) -> DataFrame:
    """Compute the ``content`` hash and distinct subtree hashes of each page that has a host."""

    def hash_subtrees(chunk):
        parsed_pages = _parse_pages(chunk)
        return {
            **dict(zip(chunk.schema.names, chunk.columns)),
            "content": [subtree_digest(page.root) for page in parsed_pages],
            "subtrees": [
                list({element.digest for element in page.elements})
                for page in parsed_pages
            ],
        }

    host = F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1)
    pages_with_host = pages.filter(host != "").select(
        *_PAGE_KEY, F.xxhash64(host).alias("host"), "text"
    )
    schema = (
        "url_hash long, html_hash long, host long, content long, subtrees array<long>"
    )
    return write_scratch_table(
        map_texts(pages_with_host, hash_subtrees, schema), "subtrees"
    )


def _find_templates(
    subtrees: DataFrame,
    outside_article: TemplateThreshold,
    inside_article: TemplateThreshold,
) -> DataFrame:
    """Return template (``host``, ``subtree``) pairs, pre-aggregating counts before each shuffle."""
    distinct_pages = subtrees.select("host", "content", "subtrees").dropDuplicates(
        ["host", "content"]
    )
    host_counts = subtrees.groupBy("host").agg(
        F.count_distinct("content").alias("host_pages")
    )
    subtree_counts = (
        distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min(outside_article.pages, inside_article.pages))
    )
    min_pages_outside, min_pages_inside = (
        F.greatest(F.lit(rule.pages), rule.share * F.col("host_pages"))
        for rule in (outside_article, inside_article)
    )
    min_pages = F.when(F.col("subtree") % 2 == 1, min_pages_inside).otherwise(
        min_pages_outside
    )
    templates = join_summary(subtree_counts, host_counts, ["host"]).filter(
        F.col("pages") >= min_pages
    )
    return write_scratch_table(templates.select("host", "subtree"), "templates")


def _extract_chunk_text(chunk) -> dict:
    texts, removed_counts = [], []
    for page, template_hashes in zip(
        _parse_pages(chunk), chunk["template"].to_pylist()
    ):
        blocks = _remove_template_blocks(page, set(template_hashes or ()))
        removed_counts.append(len(page.blocks) - len(blocks))
        texts.append(_select_main_text(blocks))
    return {
        "page_id": chunk["page_id"],
        "url": chunk["url"],
        "text": texts,
        "n_chars": list(map(len, texts)),
        "n_template_blocks": removed_counts,
    }


def _remove_template_blocks(page: ParsedPage, template_hashes: set[int]) -> list:
    """Return the blocks that are not inside a template subtree.

    An article whose text mostly matches the template is treated as republished content and kept.
    """
    removed = set()
    for element in reversed(page.elements):
        if element.digest in template_hashes or element.parent in removed:
            removed.add(element)
    is_republished = 0 < sum(
        len(text) if element in removed else -len(text)
        for text, element, _ in page.blocks
        if element.in_article and not element.furniture
    )
    if is_republished:
        removed = {element for element in removed if not element.in_article}
    return [block for block in page.blocks if block[1] not in removed]


def _select_main_text(blocks: list) -> str:
    """Return the article text, falling back to prose in ``main`` and then to all page prose.

    As a last resort, use article text nested in boilerplate markup, such as a page-wide form.
    """
    articles = [(text, element) for text, element, _ in blocks if element.in_article]
    min_boilerplate_depth = min(
        (element.furniture for _, element in articles), default=0
    )
    prose = [
        (text, element)
        for text, element, is_link in blocks
        if not (is_link or element.furniture)
    ]
    return " ".join(
        [text for text, element in articles if not element.furniture]
        or [text for text, element in prose if element.in_main]
        or [text for text, _ in prose]
        or [
            text
            for text, element in articles
            if element.furniture == min_boilerplate_depth
        ]
    )
