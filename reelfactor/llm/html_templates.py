"""Extract the main content of web pages by inferring each host's template.

The method follows Arasu and Garcia-Molina (2003). A token's occurrence vector holds its count in
each of the host's pages. Frequent tokens with the same vector come from the same part of the
template and form an equivalence class. The classes that are ordered and properly nested make up
the template, and the gaps between their tokens are slots for variable content.

Vectors are stored only as combined hashes, and every step is either pre-aggregated or runs per
page. This avoids skew: even a host with a third of all pages is distributed across the cluster.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reelfactor.functions import named_columns
from reelfactor.llm.arrays import python_values
from reelfactor.llm.columns import restore_columns, stash_columns, sanitize_text
from reelfactor.llm.html_slots import (
    Template,
    TemplateToken,
    check_nesting,
    content_blocks,
    main_text,
)
from reelfactor.llm.html_tokens import Page, PageParser
from reelfactor.llm.workers import apply_in_chunks, chunk_slices
from reelfactor.operators.lookup import Lookup
from reelfactor.scratch import materialize

_HOST = r"nullif(lower(regexp_extract(url, r'^(?:[^:/?#]*:)?//(?:[^/?#@]*@)?([^/?#:]*)')), '')"
_OUTLINE_TYPE = pa.struct(
    {
        "page": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "first_place": pa.list_(pa.int32()),
        "occurrences": pa.list_(pa.int32()),
        "slot_place": pa.list_(pa.int32()),
        "chars": pa.list_(pa.int32()),
    }
)
_NESTING_RESULTS_TYPE = pa.list_(
    pa.struct({"class_id": pa.int64(), "valid": pa.bool_(), "parent_class": pa.int64()})
)
_CHUNK_SIZE = 2**20


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for including an equivalence class in a template.

    A class must occur in at least ``min_pages`` pages and ``min_share`` of the pages with the same
    layout, which also limits a template to the size of a few average pages per layout. It must be
    valid in at least ``min_valid_share`` of the pages that contain it. If ``hints`` is set, tag
    names and attributes are also used to detect boilerplate.
    """

    min_pages: int = 4
    min_share: float = 0.2
    min_valid_share: float = 0.9
    hints: bool = True


def infer_templates(
    pages: DataFrame, deduction: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Infer templates from ``url`` and ``html``, returning one row per ``host`` and template token.

    The output has the fields of :class:`TemplateToken` plus ``parent_class``, the class that
    encloses the token's class. Pages are deduplicated by content, and pages without a host or
    without text are ignored.
    """
    outlines_df = _build_outlines(pages, deduction.hints)
    classes_df = materialize(_equivalence_classes(outlines_df, deduction))

    def validate_classes(tokens: list[int], template: Template) -> list[tuple]:
        return [
            (class_id, *result)
            for class_id, result in check_nesting(tokens, template).items()
        ]

    valid_df = (
        _build_template_lookup(classes_df)
        .join(outlines_df.select("host", "tokens"))
        .select(
            "host",
            _with_template(validate_classes, "tokens", _NESTING_RESULTS_TYPE).alias(
                "verdicts"
            ),
        )
        .selectExpr("host", "inline(verdicts)")
        .groupBy("host", "class_id")
        .agg(
            *named_columns(
                valid_share="avg(int(valid))", parent_class="mode(parent_class, true)"
            )
        )
        .where(f"valid_share >= {deduction.min_valid_share}")
    )
    return classes_df.join(valid_df.drop("valid_share"), ["host", "class_id"])


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    deduction: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add a ``text`` column with each page's main content blocks, in order and space-separated.

    Character references are decoded and whitespace is collapsed. If ``templates`` is not given, it
    is inferred from ``pages``. For a page without a template (null URL or too few pages on the
    host), extraction uses only its own markup and text. Null or empty HTML yields an empty string.
    Pages are never truncated, duplicate rows get identical text, and ID columns are not used.
    An existing ``text`` column is overwritten, and empty input produces empty output.
    """
    if templates is None:
        templates = infer_templates(pages, deduction)
    parser = PageParser(deduction.hints)

    def extract(raw_html: str, template: Template) -> str:
        return main_text(parser.parse(raw_html), template)

    joined_df = _build_template_lookup(templates).join(
        stash_columns(pages, host=_HOST, html=sanitize_text("html")), "left"
    )
    extracted_df = joined_df.withColumn(
        "text", _with_template(extract, "html", pa.string())
    )
    return restore_columns(extracted_df, pages, text="text")


def _build_outlines(pages: DataFrame, hints: bool) -> DataFrame:
    """Tokenize pages and deduplicate them by host and content hash, discarding the text."""
    parser = PageParser(hints)

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_outline(parser.parse(raw_html))
                for raw_html in python_values(html_batch)
            ],
            _OUTLINE_TYPE,
        )

    outline_col = apply_in_chunks(
        parse_batch, "html", from_arrow_type(_OUTLINE_TYPE).simpleString(), _CHUNK_SIZE
    )
    return materialize(
        pages.select(*named_columns(host=_HOST, html=sanitize_text("html")))
        .where("host IS NOT NULL")
        .select("host", outline_col.alias("outline"))
        .where("outline.page IS NOT NULL")
        .groupBy("host", F.col("outline.page").alias("content"))
        .agg(*named_columns(outline="min(outline)"))
        .select("host", "outline.*")
    )


def _build_outline(page: Page) -> tuple:
    """Return the content hash, the token sequence, and four lists with one item per distinct token."""
    content = "\n".join(block.text for block in content_blocks(page))
    occurrences = Counter(page.tokens)
    first_index = {
        token: index for index, token in reversed(list(enumerate(page.tokens)))
    }
    slots = {}
    char_counts = dict.fromkeys(occurrences, 0)
    for block in page.blocks:
        slots[block.token] = block.role.token
        char_counts[block.token] += block.plain_chars
        char_counts[block.role.token] += block.plain_chars
    return (
        xxhash.xxh3_64_intdigest(content.encode()) - 2**63 if content else None,
        page.tokens,
        [first_index[token] for token in occurrences],
        list(occurrences.values()),
        [first_index[slots.get(token, token)] for token in occurrences],
        list(char_counts.values()),
    )


def _equivalence_classes(
    outlines_df: DataFrame, deduction: TemplateSettings
) -> DataFrame:
    """Group frequent tokens by occurrence vector and rank them by position of first occurrence.

    Repeated non-template text has its own vector, so a class must contain a tag to be structural.
    """
    frequent_tokens_df = (
        outlines_df.selectExpr(
            "host",
            "page",
            "inline(transform(first_place, (place, i) -> named_struct('token', tokens[place],"
            " 'place', place, 'occurrences', occurrences[i], 'slot', tokens[slot_place[i]],"
            " 'chars', chars[i])))",
        )
        .groupBy("host", "token", "slot")
        .agg(
            *named_columns(
                class_id="bit_xor(xxhash64(page, occurrences))",
                support="count(*)",
                places="sum(place)",
                chars="sum(chars)",
            )
        )
        .where(f"support >= {deduction.min_pages}")
    )
    window_prefix = "OVER (PARTITION BY host, class_id"
    classes_df = materialize(
        frequent_tokens_df.selectExpr(
            "*",
            "chars / support AS mean_chars",
            f"row_number() {window_prefix} ORDER BY places, token) - 1 AS rank",
            f"count(*) {window_prefix}) AS size",
            f"bool_or(token = slot) {window_prefix}) AS has_tag",
        ).where("has_tag")
    )
    return (
        classes_df.join(_layout_sizes(outlines_df, classes_df), ["host", "class_id"])
        .where(f"support >= layout_pages * {deduction.min_share}")
        .select("host", *TemplateToken._fields)
    )


def _layout_sizes(outlines_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Compute ``layout_pages``: the number of pages sharing a layout, averaged over each class's pages.

    A page's layout is the path to its slot with the most variable text on average. This prevents
    duplicates of one article from counting as a layout just because they share a rare element.
    """
    slots_df = classes_df.groupBy(*named_columns(tag="xxhash64(host, slot)")).agg(
        *named_columns(
            class_id="max(if(token = slot, class_id, NULL))",
            pages="max(support)",
            variable_chars="sum(if(token = slot, chars, -chars)) / max(support)",
        )
    )
    page_tags_df = outlines_df.selectExpr(
        "host",
        "page",
        "explode(transform(array_distinct(slot_place), at -> tokens[at])) AS slot",
    ).selectExpr("host", "page", "xxhash64(host, slot) AS tag")
    return (
        Lookup.of(slots_df, "tag")
        .join(page_tags_df)
        .groupBy("host", "page")
        .agg(
            *named_columns(
                main="max(struct(variable_chars, pages))",
                classes="collect_set(class_id)",
            )
        )
        .selectExpr("host", "main.pages", "explode(classes) AS class_id")
        .groupBy("host", "class_id")
        .agg(*named_columns(layout_pages="avg(pages)"))
    )


def _build_template_lookup(tokens_df: DataFrame) -> Lookup:
    template_expr = (
        f"sort_array(collect_list(struct({', '.join(TemplateToken._fields)})))"
    )
    return Lookup.of(
        tokens_df.groupBy("host").agg(*named_columns(template=template_expr)), "host"
    )


def _with_template(
    func: Callable[[Any, Template], Any], input_col: str, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to each row's ``input_col`` value and host template (empty if there is none)."""

    def apply(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for hosts, templates, values in batches:
            hosts = python_values(hosts)
            templates_by_host = {}
            for row_index, host in enumerate(hosts):
                if host not in templates_by_host:
                    entries = templates[row_index].as_py() or []
                    templates_by_host[host] = {
                        entry["token"]: TemplateToken(**entry) for entry in entries
                    }
            for chunk in chunk_slices(values, _CHUNK_SIZE):
                results = map(
                    func,
                    python_values(values[chunk]),
                    map(templates_by_host.get, hosts[chunk]),
                )
                yield pa.array(list(results), return_type)

    udf = F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()
    return udf("host", "template", input_col)
