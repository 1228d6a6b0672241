"""Decode ``href`` values and extract target page names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a relative path to an .html file. Group 1 is the page name, which cannot contain a tilde.
ARTICLE_LINK = r"^\..*/([^~]+)\.html$"


def decode_href(href: Column) -> Column:
    """URL-decode as UTF-8: ``+`` becomes a space and invalid bytes become U+FFFD.

    If any ``%`` is not followed by two hex digits, the href is returned unchanged.
    """
    return F.when(href.rlike("%(?![0-9A-Fa-f]{2})"), href).otherwise(
        F.try_url_decode(href)
    )


def extract_link_target(decoded_href: Column, pattern: str = ARTICLE_LINK) -> Column:
    """Return the target page name (group 1 of ``pattern``), or an empty string if unmatched."""
    return F.regexp_extract(decoded_href, pattern, 1)
