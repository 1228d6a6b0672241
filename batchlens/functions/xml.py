"""XML 1.0 well-formedness check as a column expression that never raises or fetches resources.

Every ``&`` is treated as a literal character, so no entities are resolved. The rest of the
standard reduces to a regular grammar plus three constraints: properly nested tags, unique attribute
names per tag, and properly nested parentheses in content models. Namespaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.functions.evaluation import let

# Grammar productions from XML 1.0, fifth edition.
_FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_NAME_START = (
    r":A-Z_a-z\xC0-\xD6\xD8-\xF6\xF8-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}\x{200D}"
    r"\x{2070}-\x{218F}\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}"
    r"\x{10000}-\x{EFFFF}"
)
_TOKEN = rf"[{_NAME_START}\-.0-9\xB7\x{{300}}-\x{{36F}}\x{{203F}}\x{{2040}}]++"
_NAME = rf"(?=[{_NAME_START}]){_TOKEN}"
_EQUALS = r"\s*+=\s*+"


def _quoted_pattern(content: str) -> str:
    """Build a regex for single- or double-quoted ``content``, replacing ``Q`` with the quote."""
    return (
        "(?:"
        + "|".join(quote + content.replace("Q", quote) + quote for quote in "\"'")
        + ")"
    )


def _list_pattern(item: str, separator: str) -> str:
    return rf"\(\s*+{item}(?:\s*+[{separator}]\s*+{item})*+\s*+\)"


_VALUE = _quoted_pattern("[^<Q]*+")
_COMMENT = r"<!--(?:[^-]++|-(?!-))*+-->"
_INSTRUCTION = rf"<\?(?!(?i:xml)[\s?]){_NAME}(?>\?>|\s(?s:.*?)\?>)"
_CDATA = r"(?><!\[CDATA\[(?s:.*?)\]\]>)"
_MISC = rf"(?:\s++|{_COMMENT}|{_INSTRUCTION})*+"
_BETWEEN_TAGS = rf"(?:[^<\]]++|\](?!\]>)|{_COMMENT}|{_CDATA}|{_INSTRUCTION})*+"
_TAG = rf"<(?:/{_NAME}\s*+|{_NAME}(?:\s++{_NAME}{_EQUALS}{_VALUE})*+\s*+/?)>"
_XML_DECLARATION = (
    rf"<\?xml\s++version{_EQUALS}{_quoted_pattern('1[.][0-9]++')}"
    rf"(?:\s++encoding{_EQUALS}{_quoted_pattern('[A-Za-z][A-Za-z0-9._-]*+')})?"
    rf"(?:\s++standalone{_EQUALS}{_quoted_pattern('(?:yes|no)')})?\s*+\?>"
)

_PUBLIC_ID = r"PUBLIC\s++" + _quoted_pattern(
    r"[-\x20\r\nA-Za-z0-9'()+,./:=?;!*#@$_%&&[^Q]]*+"
)
_EXTERNAL_ID = rf"(?:SYSTEM|{_PUBLIC_ID})\s++{_quoted_pattern('[^Q]*+')}"
_ENTITY_VALUE = _quoted_pattern("[^%Q]*+")
_ATTRIBUTE_TYPE = (
    r"(?:CDATA|ID|IDREFS?|ENTITY|ENTITIES|NMTOKENS?"
    rf"|NOTATION\s++{_list_pattern(_NAME, '|')}|{_list_pattern(_TOKEN, '|')})"
)
_ATTRIBUTE = rf"\s++{_NAME}\s++{_ATTRIBUTE_TYPE}\s++(?:#REQUIRED|#IMPLIED|(?:#FIXED\s++)?{_VALUE})"
_MIXED = rf"\(\s*+#PCDATA(?:(?:\s*+\|\s*+{_NAME})*+\s*+\)\*|\s*+\))"
_FLAT_DECLARATION = (
    rf"(?>\s++|{_COMMENT}|{_INSTRUCTION}|%{_NAME};"
    rf"|<!(?:ELEMENT\s++{_NAME}\s++(?:EMPTY|ANY|{_MIXED})"
    rf"|ATTLIST\s++{_NAME}(?:{_ATTRIBUTE})*+"
    rf"|ENTITY\s++(?:%\s++)?{_NAME}\s++(?:{_ENTITY_VALUE}|{_EXTERNAL_ID})"
    rf"|ENTITY\s++{_NAME}\s++{_EXTERNAL_ID}\s++NDATA\s++{_NAME}"
    rf"|NOTATION\s++{_NAME}\s++(?:{_EXTERNAL_ID}|{_PUBLIC_ID}))\s*+>)"
)
# Group 1 is the content model.
_NESTED_DECLARATION = rf"<!ELEMENT\s++{_NAME}\s++(\([^>]*\)[?*+]?)\s*+>"
_DOCTYPE_START = rf"<!DOCTYPE\s++{_NAME}(?:\s++{_EXTERNAL_ID})?\s*+"
_SUBSET = rf"\[(?:{_FLAT_DECLARATION}|{_NESTED_DECLARATION})*+\]\s*+"
_OPENING = rf"\A(?:{_XML_DECLARATION})?+{_MISC}"
_PROLOG = rf"{_OPENING}(?:{_DOCTYPE_START}(?:{_SUBSET})?>{_MISC})?+"


def is_well_formed(text: Column) -> Column:
    """Return whether ``text`` is well-formed XML. Null input returns false."""

    def validate(document: Column) -> Column:
        grammar = rf"{_PROLOG}{_TAG}(?:{_BETWEEN_TAGS}{_TAG})*+{_MISC}\z"
        tags = F.regexp_extract_all(
            document, F.lit(rf"\G(?>{_PROLOG}|{_BETWEEN_TAGS})({_TAG})"), 2
        )
        has_valid_tags = let(
            tags,
            lambda all_tags: F.forall(all_tags, _has_unique_attributes)
            & _is_single_tree(all_tags),
        )
        matches_grammar = document.rlike(grammar) & ~document.rlike(_FORBIDDEN)
        return F.when(
            matches_grammar, has_valid_tags & _has_valid_content_models(document)
        ).otherwise(False)

    return let(text, validate)


def _has_unique_attributes(tag: Column) -> Column:
    attributes = F.regexp_extract_all(
        tag, F.lit(rf"\G\S*+\s++([^\s=]++){_EQUALS}{_VALUE}"), 1
    )
    return let(
        attributes, lambda names: F.size(names) == F.size(F.array_distinct(names))
    )


def _is_single_tree(tags: Column) -> Column:
    """Check that the tags are properly nested under a single root element.

    The accumulator is a stack of open tag names that starts as the sentinel ``<`` and stays null
    after the first mismatch. It is empty once the root is closed, after which no tag may follow.
    """

    def update_stack(stack: Column, tag: Column) -> Column:
        entry = F.concat(F.regexp_extract(tag, r"\A</?([^\s/>]++)", 1), F.lit(" "))
        pushed = F.when(tag.endswith("/>"), "").otherwise(entry)
        popped = F.when(
            stack.startswith(entry), F.substr(stack, F.instr(stack, " ") + 1)
        )
        return (
            F.when(tag.startswith("</"), popped)
            .when(stack == "<", pushed)
            .when(stack != "", F.concat(pushed, stack))
        )

    # Check tag counts first to avoid copying a deep stack on pages with thousands of unclosed tags.
    n_end_tags = F.size(F.filter(tags, lambda tag: tag.startswith("</")))
    n_self_closing = F.size(F.filter(tags, lambda tag: tag.endswith("/>")))
    counts_match = F.size(tags) == 2 * n_end_tags + n_self_closing
    return counts_match & F.aggregate(tags, F.lit("<"), update_stack).eqNullSafe("")


def _has_valid_content_models(document: Column) -> Column:
    """Check that collapsing innermost groups reduces each DTD content model to a single name."""
    particle = rf"{_NAME}[?*+]?"
    group_pattern = rf"(?<![^\s(,|])(?:{_list_pattern(particle, ',')}|{_list_pattern(particle, '|')})(?![^\s),|?*+])"

    def is_valid_model(model: Column) -> Column:
        passes = F.sequence(F.lit(1), F.regexp_count(model, F.lit(r"\(")))
        reduced = F.aggregate(
            passes, model, lambda acc, _: F.regexp_replace(acc, group_pattern, "x")
        )
        return reduced.rlike(r"\Ax[?*+]?\z")

    subset_start = rf"{_OPENING}{_DOCTYPE_START}\["
    model_pattern = (
        rf"\G(?:{subset_start}|(?!\A)){_FLAT_DECLARATION}*+{_NESTED_DECLARATION}"
    )
    content_models = F.regexp_extract_all(document, F.lit(model_pattern), 1)
    return ~document.contains("<!ELEMENT") | F.forall(content_models, is_valid_model)
