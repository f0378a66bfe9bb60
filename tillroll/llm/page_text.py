"""The main text of web pages, found with templates that are deduced from each site's pages.

Pages of a site are made from a template, and tokens of the template occur on all of them alike. A token is an
element, told apart by its path in the page, or a whole text block. Its occurrence vector says how often each
page of the site has it. Tokens with equal vectors form a class (Arasu and Garcia-Molina, "Extracting Structured
Data from Web Pages"). The class of the page itself holds what every page has exactly once: nested elements,
which are the template, and texts that never change. What remains are the template's slots, which hold the
pages' own content; the main text is what fills the slots of the template's main element.

Vectors are never built: each page adds a hash of itself and its count to the token's sum, so tokens with
equal sums have equal vectors, and the pages of a large site are never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.page_blocks import ROOT, PageBlocks, key_of
from tillroll.llm.storage import Steps
from tillroll.sources.tables import read_source

#: A text counts as part of the template only on a site with so many pages.
TEMPLATE_PAGES = 10
#: The main element holds at least this share of a site's text outside of links.
MAIN_SHARE = 0.75
CONTAINERS = frozenset("article main body div section td center".split())
SEPARATOR = "\n\n"

_TOKENS = {
    "host": pa.string(), "token": pa.int64(), "is_text": pa.bool_(), "page": pa.int64(), "times": pa.int32(), "chars": pa.int64(), "rank": pa.int32()
}
_TOKEN_SCHEMA = "host string, token long, is_text boolean, page long, times int, chars long, rank int"


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the whole pages table."""
    found = extract_main_text(read_source(spark, f"{folder}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each page, without menus, headers, footers, notices, adverts, forms, comments and markup.

    `pages` has page_id, url and html; other columns are ignored. Returns one row per input row: page_id, url and
    text, the page's blocks in page order with an empty line between them. In each block, character references
    are decoded and white space becomes one space. A null or empty page has an empty text.

    Elements that their tag, class, id or role names as menus, adverts and the like are left out everywhere. A
    site's template then tells which element holds the main text: an article if every page has one, else the
    innermost element with three quarters of the site's text. A page with articles of its own inside of it is
    narrowed to them. Texts that all pages of a site repeat are left out too, on sites with ten pages or more,
    unless they make up half of a page's text, as on a site that repeats one article.

    Rows without a url count as pages of one site. Repeated rows get the same text. Bytes that are no valid UTF-8
    become U+FFFD.
    """
    steps = Steps(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    sites = pages.select("page_id", "url", host.alias("host"), F.make_valid_utf8("html").alias("html"))
    identity = F.xxhash64("page_id", "url", "html")
    tokens = sites.select("host", "html", identity.alias("page")).mapInArrow(_tokens, _TOKEN_SCHEMA)
    # Half of each hash's bits keep the sum of any number of pages in range.
    vector = F.sum(F.shiftright(F.xxhash64("page", "times"), 24))
    classes = steps.save(
        tokens.groupBy("host", "token", "is_text").agg(
            vector.alias("vector"), F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.max("rank").alias("rank")
        ).where(f"NOT is_text OR pages >= {TEMPLATE_PAGES}"),
        "token-classes",
    )
    template = steps.save(_templates(classes), "templates")
    steps.drop("token-classes")
    found = sites.join(template, "host", "left").select("page_id", "url", "html", "main", "fixed")
    return found.mapInArrow(_main_text, "page_id long, url string, text string")


def _templates(classes: DataFrame) -> DataFrame:
    """Each site's main element and the texts of its template."""
    page = classes.where(F.col("token") == ROOT).select("host", "vector", "pages", F.col("chars").alias("all_chars"))
    once = classes.join(page, ["host", "vector", "pages"])
    main = F.when(~F.col("is_text") & (F.col("rank") >= 0) & (F.col("chars") >= MAIN_SHARE * F.col("all_chars")), F.col("token"))
    # The elements that hold most of the text lie within one another, so the highest rank is unique.
    return once.groupBy("host").agg(
        F.max_by(main, F.when(main.isNotNull(), F.col("rank"))).alias("main"), F.collect_set(F.when(F.col("is_text"), F.col("token"))).alias("fixed")
    )


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's elements and texts, with how often they occur and how much text outside of links they hold."""
    for batch in batches:
        rows: list[tuple] = []
        for host, html, page in zip(*(batch[name].to_pylist() for name in ("host", "html", "page")), strict=True):
            read = PageBlocks(html or "")
            texts: dict[int, int] = {}
            for block in read.blocks:
                key = key_of(block.text)
                texts[key] = texts.get(key, 0) + 1
            for key, (times, depth, tag, chars) in read.elements.items():
                # An article goes before all other elements, and inner ones before those around them.
                rank = depth + (1_000_000 if tag == "article" else 0) if tag in CONTAINERS or key == ROOT else -1
                rows.append((host, key, False, page, times, chars, rank))
            rows.extend((host, key, True, page, times, 0, -1) for key, times in texts.items())
        columns = zip(*rows, strict=True) if rows else [[] for _ in _TOKENS]
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, _TOKENS.values(), strict=True)], list(_TOKENS))


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, main, fixed in zip(*(batch[name].to_pylist() for name in ("html", "main", "fixed")), strict=True):
            blocks = [block for block in PageBlocks(html or "", ROOT if main is None else main).blocks if block.element.main]
            blocks = [block for block in blocks if block.element.article] or blocks
            own = [block for block in blocks if key_of(block.text) not in fixed] if fixed else blocks
            if 2 * sum(len(block.text) for block in own) <= sum(len(block.text) for block in blocks):
                own = blocks
            texts.append(SEPARATOR.join(block.text for block in own))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])
