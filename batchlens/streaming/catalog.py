"""Registry of all streams by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from batchlens.streaming import weather, wiki, words


class StreamDefinition(NamedTuple):
    """A stream's input table and the function that starts its query."""

    table: str
    start: Callable[[DataFrame, str, bool], StreamingQuery]


STREAMS = {
    "word-counts": StreamDefinition("text_lines", words.stream_word_counts),
    "station-means": StreamDefinition("weather_lines", weather.stream_station_means),
    "daily-means": StreamDefinition("weather_lines", weather.stream_daily_means),
    "latest-readings": StreamDefinition(
        "weather_lines", weather.stream_latest_readings
    ),
    "sample": StreamDefinition("weather_lines", weather.stream_sample),
    "inlink-counts": StreamDefinition("wiki_links", wiki.stream_inlink_counts),
    "top-pages": StreamDefinition("wiki_dump", wiki.stream_top_pages),
}
