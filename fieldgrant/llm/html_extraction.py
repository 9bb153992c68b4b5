"""Extract the main text of web pages by inferring site templates from token equivalence classes.

Tokens generated by the same part of a template have matching counts on every page of the site
(Arasu and Garcia-Molina 2003). Tokens are therefore grouped by occurrence vector, and the valid
classes are nested to form the template. Text that does not match the template is slot content.
"""

import json
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_and,
    bool_or,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fieldgrant.llm.expressions import utf8_bytes
from fieldgrant.llm.html_pages import ROOT_TOKEN, read_page
from fieldgrant.llm.html_slots import MIN_VARYING_SHARE, Template, extract_article_text
from fieldgrant.llm.workers import ship_library, text_udf
from fieldgrant.operators.joins import skew_join
from fieldgrant.workspace import materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"

# Minimum number of tags for a class that repeats within a page to be a record, such as a comment.
MIN_RECORD_TAGS = 3

# An element is boilerplate, such as a rotating ad, if at least this share of its texts is frequent.
MIN_BOILERPLATE_SHARE = 0.9

# An element that also has rare texts and exceeds this many texts per page is article content.
MAX_PHRASES_PER_PAGE = 3

_TOKEN_FIELDS = ("token", "parent", "region", "is_text", "count", "position", "prose")
_TOKENS_TYPE = pa.list_(pa.struct(dict.fromkeys(_TOKEN_FIELDS, pa.int64())))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract each page's article text, removing menus, notices, ads, comments and markup.

    HTML entities are decoded, whitespace is collapsed, and blocks are joined with newlines; `<br>`
    ends a block. The article is the slot with the most variable text across the site, with ties
    going to the last one. Template text, explicitly marked noise and trailing optional records are
    removed from it. A page with no template (null URL or small site) is scored on its own text.
    Null or empty HTML returns an empty string, and an empty input returns no rows. Time and memory
    per page are linear in the page length.

    Args:
        pages: DataFrame with `page_id`, `url` and `html`; other columns are ignored.
        templates: Output of `infer_templates`, inferred from `pages` by default. Broadcast if
            small; otherwise the pages are shuffled, with large sites split across several tasks.

    Returns:
        `page_id`, `url` and `text` for every input row, including duplicates and null IDs.
    """
    ship_library(pages.sparkSession)
    if templates is None:
        templates = infer_templates(pages)
    entry = struct(
        "position",
        "token",
        "class_id",
        "parent_class",
        "pages",
        "kind",
        "varying",
        "stock",
    )
    template_json = to_json(sort_array(collect_list(entry))).alias("template")
    site_templates = materialize(templates.groupBy("site").agg(template_json))
    pages_with_site = pages.select("page_id", "url", "html", _extract_site())
    text = arrow_udf(_extract_main_texts, "string")(utf8_bytes("html"), "template")
    return skew_join(
        pages_with_site, site_templates, "site", spread_by=["page_id", "url"]
    ).select("page_id", "url", text.alias("text"))


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.05
) -> DataFrame:
    """Infer a template for each host from all its pages. Only hashes and counts are shuffled.

    Args:
        pages: DataFrame with `url` and `html`. Rows missing either are ignored.
        min_pages: Minimum number of a site's pages that must contain a token for it to be frequent.
        min_share: Minimum fraction of the site's pages that must also contain it. This limits the
            template size to 1 / min_share times that of an average page.

    Returns:
        One row per `site` and template `token`, with its mean `position`, page count (`pages`),
        `class_id` and enclosing `parent_class`. `kind` is `text` for boilerplate text, `record` for
        the tags of a repeating unit, and `tag` otherwise. `varying` and `stock` are the mean
        character counts of rare and frequent non-link text in the slot that a tag opens.
    """
    tokens = _compute_token_stats(pages)
    roots = tokens.filter((col("token") == ROOT_TOKEN) & (col("pages") >= min_pages))
    site_sizes = materialize(roots.select("site", col("pages").alias("site_pages")))
    meets_min_support = col("pages") >= greatest(
        lit(min_pages), min_share * col("site_pages")
    )
    tokens = skew_join(tokens, site_sizes, "site", "inner", "token").withColumn(
        "frequent", meets_min_support
    )

    text_tokens = tokens.filter("is_text")
    is_frequent = col("frequent")
    slot_stats = text_tokens.groupBy("site", col("region").alias("token")).agg(
        F.sum(when(~is_frequent, col("prose"))).alias("varying"),
        F.sum(when(is_frequent, col("prose"))).alias("stock"),
    )
    frequent_tokens = materialize(tokens.filter(is_frequent))
    # An element is article content if all its phrases co-occur with lines of duplicated articles.
    page_set_window = Window.partitionBy("site", "pages", "page_set")
    is_independent = bool_and(when(col("is_text"), col("rotates"))).over(
        page_set_window
    )
    is_boilerplate = bool_or("unattached").over(Window.partitionBy("site", "parent"))

    kind = (
        when(col("is_text"), "text").when(col("is_record"), "record").otherwise("tag")
    )
    return (
        _assign_nested_classes(frequent_tokens)
        .join(
            _find_text_parents(text_tokens, frequent_tokens), ["site", "parent"], "left"
        )
        .withColumn("unattached", is_independent)
        .withColumn("is_phrase", is_boilerplate)
        .filter(~col("is_text") | col("is_valid") | col("is_phrase"))
        .join(slot_stats, ["site", "token"], "left")
        .select(
            "site",
            "token",
            "position",
            "class_id",
            "parent_class",
            "pages",
            kind.alias("kind"),
            *(
                F.round(zeroifnull(c) / col("pages"), 1).alias(c)
                for c in ("varying", "stock")
            ),
        )
    )


def _extract_site() -> Column:
    return nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit("")).alias("site")


def _compute_token_stats(pages: DataFrame) -> DataFrame:
    """Aggregate occurrence statistics into one row per site and token.

    `vector` fingerprints the per-page counts as a sum of hashes. This allows partial aggregation,
    so no site is ever collected in a single task. `page_set` is the same without the counts.
    """
    fields = ", ".join(f"{name} long" for name in _TOKEN_FIELDS)
    tokenize_udf = text_udf(
        pages.sparkSession, _extract_page_tokens, f"array<struct<{fields}>>"
    )
    return materialize(
        pages.select(_extract_site(), "html")
        .dropna()
        .select("site", xxhash64("html").alias("page"), "html")
        .select("site", "page", inline(tokenize_udf(utf8_bytes("html"))))
        .groupBy(
            "site", "token", "parent", col("is_text").cast("boolean").alias("is_text")
        )
        .agg(
            F.count("*").alias("pages"),
            F.sum("count").alias("total"),
            F.sum(F.hash("page", "count")).alias("vector"),
            F.sum(F.hash("page")).alias("page_set"),
            avg("position").alias("position"),
            F.sum("prose").alias("prose"),
            F.min("region").alias("region"),
        )
    )


def _find_text_parents(text_tokens: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return each frequent text `parent`, setting `rotates` if it holds boilerplate on most pages.

    Lines of duplicated articles are frequent too. They are excluded because there are many per
    page, they share an element with text from other articles, or most pages lack their element.
    """
    is_frequent = col("frequent")
    parent_stats = text_tokens.groupBy("site", "parent").agg(
        F.sum("total").alias("texts"),
        F.sum(when(is_frequent, col("total"))).alias("phrases"),
        try_divide(F.sum(when(~is_frequent, col("prose"))), F.sum("prose")).alias(
            "varying"
        ),
    )
    tags = frequent_tokens.select(
        "site", col("token").alias("parent"), "pages", "site_pages"
    )
    text_count = col("texts")
    phrase_count = col("phrases")
    is_boilerplate = (phrase_count >= MIN_BOILERPLATE_SHARE * text_count) & (
        zeroifnull("varying") < MIN_VARYING_SHARE
    )
    on_most_pages = 2 * least(phrase_count, "pages") > col("site_pages")
    is_content = (phrase_count < text_count) & (
        text_count > MAX_PHRASES_PER_PAGE * col("pages")
    )
    is_rotating = (is_boilerplate & on_most_pages & ~is_content).alias("rotates")
    return parent_stats.join(tags, ["site", "parent"]).select(
        "site", "parent", is_rotating
    )


def _assign_nested_classes(frequent_tokens: DataFrame) -> DataFrame:
    """Add each token's `class_id`, `parent_class`, and class-level `is_valid` and `is_record`.

    A class is valid if all its text is inside its own elements. This prevents a line that several
    articles happen to share from being mistaken for template text.
    """
    vector_window = Window.partitionBy("site", "pages", "total", "vector")
    classified = frequent_tokens.withColumn(
        "class_id", F.min("token").over(vector_window)
    )
    for join_key in ("parent", "region"):
        classes = classified.select("site", "token", "class_id").toDF(
            "site", join_key, f"{join_key}_class"
        )
        classified = classified.join(classes, ["site", join_key], "left")

    class_id = col("class_id")
    is_text = col("is_text")
    is_class_root = ~class_id.eqNullSafe(col("parent_class"))
    is_orphan = (
        is_text
        & is_class_root
        & ~class_id.eqNullSafe(col("region_class"))
        & (class_id != ROOT_TOKEN)
    )

    def count_in_class(condition: Column) -> Column:
        return count_if(condition).over(Window.partitionBy("site", "class_id"))

    is_repeated = col("total") > col("pages")
    has_record_shape = (count_in_class(is_class_root) == 1) & (
        count_in_class(~is_text) >= MIN_RECORD_TAGS
    )
    return classified.withColumns(
        {
            "is_valid": count_in_class(is_orphan) == 0,
            "is_record": is_repeated & has_record_shape,
        }
    )


def _extract_page_tokens(htmls: pa.Array) -> pa.Array:
    def tokenize_page(html: bytes) -> list[tuple[int, ...]]:
        page = read_page(html.decode(errors="replace"))
        prose_lengths = {block.token: block.prose for block in page.blocks}
        rows = []
        for position, (token, count) in enumerate(Counter(page.tokens).items()):
            parent = page.holders[token]
            is_text = int(token in prose_lengths)
            size = count * prose_lengths.get(token, 0)
            rows.append(
                (
                    token,
                    parent.token,
                    parent.region.token,
                    is_text,
                    count,
                    position,
                    size,
                )
            )
        return rows

    return pa.array(map(tokenize_page, htmls.to_pylist()), _TOKENS_TYPE)


def _extract_main_texts(htmls: pa.Array, templates: pa.Array) -> pa.Array:
    parse_template = lru_cache(maxsize=256)(
        lambda raw_json: Template(json.loads(raw_json or "[]"))
    )
    texts = (
        extract_article_text(
            read_page(html.as_py().decode(errors="replace")),
            parse_template(template.as_py()),
        )
        for html, template in zip(htmls, templates, strict=True)
    )
    return pa.array(texts, pa.string())
