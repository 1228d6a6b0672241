"""Extract links and text from possibly malformed HTML using Spark regular expressions.

Parsing never fails, and all functions follow the same rules:

* Tag names are case-insensitive; attribute names are case-sensitive.
* Only single- or double-quoted attribute values are recognised, and they may contain ``>``.
* The content of comments and CDATA sections is ignored.
* Unclosed constructs extend to the end of the page.
* Entities are not decoded.

The patterns are possessive or atomic to avoid backtracking and stack growth on long pages.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.functions.evaluation import let
from batchlens.functions.text import words_of

_VALUE = r"""(?>=\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*))"""
_TAG_REST = rf"(?>[^>=]*)(?:{_VALUE}[^>=]*)*+"
_COMMENT = r"<!--(?s:.*?)(?:-->|\z)"
_CDATA = r"<!\[CDATA\[(?s:.*?)(?:\]\]>|\z)"
_TAG = rf"<(?=[/!?\p{{L}}]|\z){_TAG_REST}>?+"
_MARKUP = rf"(?>{_COMMENT}|{_CDATA}|{_TAG})"
_TEXT_OR_MARKUP = rf"(?>[^<]+|{_MARKUP}|<)"
# Group 2 is the text between the quotes.
_QUOTED = r"""(["'])((?>(?<=")[^"]*|[^']*))\1"""
_PIECES_PER_BLOCK = 512


def _tag_start_pattern(name: str) -> str:
    return rf"<(?i:{re.escape(name)})(?=[\s/>])"


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a regex that skips other attributes whole, so ``data-href`` cannot match ``href``."""
    target_pattern = rf"""{attribute}\s*+=\s*+(?=["'])"""
    return rf"(?:[\s/]+|{_VALUE}|(?!{target_pattern})[^\s/>=]+)*+{target_pattern}"


_ANCHOR = rf"{_tag_start_pattern('a')}{_attribute_prefix_pattern('href')}{_QUOTED}{_TAG_REST}>"
_OPEN_ANCHOR = rf"{_ANCHOR}(?<!/>)"
_ANCHOR_END = rf"{_tag_start_pattern('/a')}{_TAG_REST}>"


def extract_container_html(html: Column, tag: str, element_id: str | None) -> Column:
    """Extract the inner HTML of all ``tag`` elements, filtered by ``element_id`` if given.

    The id match is case-insensitive. Only elements with the same tag affect nesting, and
    self-closing elements are empty. Each section outside the containers becomes a single space.
    """
    sections = _split_sections(html, tag, element_id)
    inner_sections = F.transform(
        sections, lambda section, index: F.when(index % 2 == 1, section)
    )
    return F.array_join(inner_sections, "", null_replacement=" ")


def hrefs_of(html: Column) -> Column:
    """Return the raw ``href`` of every complete ``<a>`` tag, in document order."""
    return F.regexp_extract_all(html, F.lit(rf"\G{_TEXT_OR_MARKUP}*?{_ANCHOR}"), 2)


def extract_text(html: Column) -> Column:
    """Extract text by replacing each tag, comment and CDATA section with a space."""
    return F.regexp_replace(html, _MARKUP, " ")


def split_anchor_segments(html: Column, tag: str, element_id: str | None) -> Column:
    """Split the page after each ``</a>``, keeping only anchors that start inside a container.

    Anchor text extends to the end of its segment, which may be outside the container.
    """

    def strip_outside_markup(section: Column, index: Column) -> Column:
        stripped = F.regexp_replace(section, rf"({_ANCHOR_END})|{_MARKUP}", " $1")
        return F.when(index % 2 == 1, section).otherwise(stripped)

    filtered_html = F.array_join(
        F.transform(_split_sections(html, tag, element_id), strip_outside_markup), ""
    )
    return F.regexp_extract_all(
        filtered_html, F.lit(rf"\G{_TEXT_OR_MARKUP}*?{_ANCHOR_END}"), 0
    )


def parse_anchor_segment(segment: Column) -> Column:
    """Parse a segment into an array of ``(hrefs, words)`` structs.

    Each struct holds a group of links and the non-empty text up to the next link. A link's anchor
    text is the ``words`` of its own struct and all later ones, so the text is stored once however
    many anchors are unclosed. Self-closing anchors and anchors with no following text are dropped.
    """
    fragment_pattern = F.lit(
        rf"{_TEXT_OR_MARKUP}(?:(?!{_OPEN_ANCHOR}){_TEXT_OR_MARKUP})*+"
    )

    def parse_fragment(fragment: Column, index: Column) -> Column:
        href = F.regexp_extract(fragment, rf"\A{_OPEN_ANCHOR}", 2).alias("href")
        # Append a space so a "<" before the next link is not parsed as a truncated tag.
        words = F.array_join(
            words_of(extract_text(F.concat(fragment, F.lit(" ")))), " "
        ).alias("words")
        return F.struct((index + 1).alias("position"), href, words)

    def group_hrefs(fragments: Column, text_fragments: Column) -> Column:
        def build_group(text_fragment: Column, index: Column) -> Column:
            previous_position = F.zeroifnull(
                F.get(text_fragments, index - 1)["position"]
            )
            hrefs = _array_range(
                fragments, previous_position + 1, text_fragment["position"]
            )["href"]
            return F.struct(hrefs.alias("hrefs"), text_fragment["words"].alias("words"))

        return F.transform(text_fragments, build_group)

    def group_fragments(fragments: Column) -> Column:
        return let(
            F.filter(fragments, lambda x: x["words"] != ""),
            lambda non_empty: group_hrefs(fragments, non_empty),
        )

    return let(
        F.transform(F.regexp_extract_all(segment, fragment_pattern, 0), parse_fragment),
        group_fragments,
    )


def _split_sections(html: Column, tag: str, element_id: str | None) -> Column:
    """Split the page into sections alternately outside and inside a container, starting outside.

    The page is first split before each opening and closing ``tag``, so tracking the nesting depth
    takes one step per occurrence of ``tag`` rather than one for every tag on the page.
    """
    boundary_pattern = f"{_tag_start_pattern(tag)}|{_tag_start_pattern(f'/{tag}')}"
    fragment_pattern = (
        rf"{_TEXT_OR_MARKUP}(?:(?!{boundary_pattern}){_TEXT_OR_MARKUP})*+"
    )

    def merge_fragments(fragments: Column) -> Column:
        return let(
            _section_starts(fragments, tag, element_id),
            lambda starts: _concat_runs(fragments, starts),
        )

    return let(F.regexp_extract_all(html, F.lit(fragment_pattern), 0), merge_fragments)


def _concat_runs(fragments: Column, starts: Column) -> Column:
    """Concatenate the fragments from each position in ``starts`` up to the next."""

    def concat_run(start: Column, index: Column) -> Column:
        next_start = F.coalesce(F.get(starts, index + 1), F.size(fragments) + 1)
        return F.array_join(_array_range(fragments, start, next_start - 1), "")

    return F.transform(starts, concat_run)


def _array_range(values: Column, start: Column, end: Column) -> Column:
    """Return a 1-based, inclusive range of elements; ``slice`` would copy the whole array."""
    elements = F.transform(
        F.sequence(start, end), lambda position: F.element_at(values, position)
    )
    return F.when(start <= end, elements).otherwise(F.array())


def _section_starts(fragments: Column, tag: str, element_id: str | None) -> Column:
    """Return 1 and the position of each fragment that opens or closes an outermost container."""
    open_tag_pattern = rf"\A{_tag_start_pattern(tag)}(?={_TAG_REST}(?<!/)>)"
    container_pattern = open_tag_pattern
    if element_id is not None:
        container_pattern += (
            _attribute_prefix_pattern("id")
            + rf"""(["'])(?i:{re.escape(element_id)})\1"""
        )

    def scan_fragment(state: Column, fragment: Column) -> Column:
        was_outside = state["depth"] == 0
        position = state["position"] + 1

        def build_next_state(depth: Column) -> Column:
            starts = F.when(was_outside == (depth == 0), state["starts"]).otherwise(
                F.concat(state["starts"], F.array(position))
            )
            return _scan_state(position, depth, starts)

        depth_delta = F.when(fragment.startswith("</"), -1).otherwise(
            fragment.rlike(open_tag_pattern).cast("int")
        )
        opens_container = fragment.rlike(container_pattern).cast("int")
        return let(
            F.when(was_outside, opens_container).otherwise(
                state["depth"] + depth_delta
            ),
            build_next_state,
        )

    def scan_block(state: Column, block_start: Column) -> Column:
        def merge_starts(block_state: Column) -> Column:
            starts = F.concat(state["starts"], block_state["starts"])
            return _scan_state(block_state["position"], block_state["depth"], starts)

        initial_block_state = _scan_state(
            state["position"], state["depth"], F.array().cast("array<int>")
        )
        block = _array_range(
            fragments,
            block_start,
            F.least(block_start + _PIECES_PER_BLOCK - 1, F.size(fragments)),
        )
        return F.reduce(block, initial_block_state, scan_fragment, merge_starts)

    # Spark copies the accumulator at every step, so collect starts per block to keep it small.
    block_starts = F.sequence(F.lit(1), F.size(fragments) + 1, F.lit(_PIECES_PER_BLOCK))
    initial_state = _scan_state(F.lit(0), F.lit(0), F.array(F.lit(1)))
    return F.aggregate(block_starts, initial_state, scan_block)["starts"]


def _scan_state(position: Column, depth: Column, starts: Column) -> Column:
    return F.struct(
        position.alias("position"), depth.alias("depth"), starts.alias("starts")
    )
