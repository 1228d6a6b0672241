"""Running word counts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators.words import count_words, tokenize
from batchlens.sources.keyed_table import DEFAULT_BUCKETS
from batchlens.streaming.plumbing import upsert_stream_to_table


def stream_word_counts(
    lines: DataFrame,
    output_path: str,
    until_caught_up: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain a table of the running ``count`` of each token in the input stream."""
    counts_df = count_words(tokenize(lines))
    return upsert_stream_to_table(
        counts_df, ["word"], output_path, until_caught_up, buckets=buckets
    )
