"""Parse and analyse a wiki dump, which has one ``name:html`` line per page snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.markup import extract_container_html, extract_text
from batchlens.functions.text import words_of
from batchlens.functions.xml import is_well_formed
from batchlens.operators.malformed import OnMalformed, filter_valid_rows

# The HTML element that contains the article body, excluding navigation.
BODY_TAG = "div"
BODY_ID = "bodyContent"


def split_pages(lines: DataFrame, on_malformed: OnMalformed = "fail") -> DataFrame:
    """Split ``line`` into ``page`` and ``html`` at the first colon, which is required."""
    line = F.col("line")
    return (
        filter_valid_rows(lines, line.contains(":"), "no ':'", on_malformed)
        .withColumn("page", F.substring_index(line, ":", 1))
        .withColumn("html", F.substr(line, F.instr(line, ":") + 1))
        .drop("line")
    )


def filter_page_names(pages: DataFrame) -> DataFrame:
    """Keep articles, dropping empty names and names with ``~`` (talk, user and image pages)."""
    return pages.filter((F.col("page") != "") & ~F.col("page").contains("~"))


def parse_articles(lines: DataFrame, on_malformed: OnMalformed = "fail") -> DataFrame:
    """Parse dump lines into ``page`` and ``html``, keeping only articles."""
    return filter_page_names(split_pages(lines, on_malformed))


def check_markup(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``well_formed``: whether a strict XML parser would accept it.

    A leading DOCTYPE is ignored, and every ``&`` is treated as escaped.
    """
    document = F.regexp_replace("html", r"\A<!DOCTYPE[^>]*+>", "")
    return pages.withColumn("well_formed", is_well_formed(document)).drop("html")


def count_words_per_page(pages: DataFrame) -> DataFrame:
    """Return ``(word, page, count)`` for the article text, summed over all snapshots of a page."""
    body = extract_text(extract_container_html(F.col("html"), BODY_TAG, BODY_ID))
    words = pages.select("page", F.explode(words_of(body)).alias("word"))
    return words.groupBy("word", "page").count()


def count_body_words(pages: DataFrame) -> DataFrame:
    """Return each word's ``count`` in all article text and its distinct page count, ``n_pages``."""
    return (
        count_words_per_page(pages)
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.count("*").alias("n_pages"))
    )
