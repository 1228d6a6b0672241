"""Split text into lines, tokens and words. Only U+0020 delimits tokens; nothing is normalised."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(text: Column) -> Column:
    """Split text on CRLF, CR or LF. A trailing line break does not add an empty line."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"), 1)


def tokens_of(line: Column) -> Column:
    """Split a line on single spaces, keeping empty tokens except trailing ones.

    An empty line yields one empty token. A null or space-only line yields an empty array.
    """
    trimmed = F.rtrim(line)
    return F.when((trimmed != "") | (line == ""), F.split(trimmed, " ")).otherwise(
        F.array()
    )


def words_of(line: Column) -> Column:
    """Split a line on spaces and drop empty tokens."""
    return F.array_remove(F.split(line, " "), "")
