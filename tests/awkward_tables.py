"""Small synthetic test tables covering edge cases: nulls, ties, duplicates and malformed lines."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from batchlens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_BIG_ID = 2**40
_INT_MAX = 2**31 - 1
_EARLY = datetime(2024, 3, 1)
_LATE = datetime(2024, 12, 24)

_TEXT_LINES = [
    "a b a",
    " a  b  ",
    "",
    "  ",
    "A\tb",
    "(a,1) ,, ) (",
    "x\u00a0y x\u3000y x\u2028y x\u0085",
    "e\u0301 é \U0001d533 \uffee",
    "a " * 2000,
]

_FEED_LINES = [
    "S1,20240101,TMAX,10,,,E,",
    "S1,20240101,TMAX,10,,,E,",
    "S1,20240102,TMAX,+20,,G,E,0700,remark",
    "S1,20240223,TMAX,000000000000012",
    "S1,20240222,TMAX,-9999",
    "S1,20240102,TMIN,x",
    "S1,20220101,TMAX,-7",
    "S1,20220102,TMAX,-8",
    f"S2,20240229,TMAX,{_INT_MAX}",
    f"S2,20230229,TMAX,{_INT_MAX}",
    f"S2,20240301,TMAX,{_INT_MAX + 1}",
    f"S3,15821010,TMAX,{-_INT_MAX - 1}",
    "S3,00000101,TMAX,1",
    "S3,00010101,TMIN,1",
    "S3,99991231,TMAX,1",
    "S3,2024-01-01,TMAX,1",
    "S3,20240101,tmax,5",
    "S3,20240101,TMAX ,5",
    "S3,20240101,TMAX, 12",
    "S3,20240101,TMAX,1.5",
    "S3,20240101,TMAX,\u0661\u0662",
    "S3,20240101,TMAX,12\u2028",
    "S3,20240101,TMAX,",
    "S3,20240101,TMAX,,,,E",
    "S3,20240101,,5",
    ",20240101,TMAX,3",
    " (S1),20240101,TMAX,4",
    "S4,,",
    "S4,",
    ",x",
    ",,,,",
    "nocomma",
    "",
]


def _make_page_html(content: str) -> str:
    return (
        f'<html><a href="./Nav.html">n</a><div id="bodyContent">{content}</div></html>'
    )


_DUMP_LINES = [
    "A:"
    + _make_page_html(
        '<div><a href="../x/B.html">b</a></div><a href="./C.html"> <b>c</b>  d</a>'
    ),
    "A:"
    + _make_page_html(
        '<a href="./B.html">b</a><a href="./A.html">self</a><a href="./B.html">b</a>'
    ),
    'B:<!DOCTYPE html><html><DIV id="BODYCONTENT">x & y<A href="./A.html">a</A></DIV></html>',
    "D:"
    + _make_page_html(
        "<a title='1 > 0' data-href='./No.html' href='./%41.html'>a &amp; b</a >"
    ),
    "X;Y,Z:"
    + _make_page_html(
        '<a href="./100%.html">p</a><a href="./%FF+%-1.html"/><a href="">e</a>'
    ),
    "E:"
    + _make_page_html(
        '<!-- </div><a href="./H.html"> --><![CDATA[</div>]]><a href="./X;Y,Z.html">'
    ),
    'F:<div id="bodyContent"><a href="./A.html">one <a href="./%FF.html">two</div>out</a>',
    'G:<div id="bodyContent"/><a href="./A.html">a</a><div id="bodyContent">cut <a href="./B.ht',
    'H:<div ID="bodyContent"><a href="./A.html">a</a></div><div id=bodyContent>b</div>',
    'I:<div id="bodyContent">1 < 2 <a\thref = "./a+b.html" >time: 3</a> last<',
    "Talk~A:" + _make_page_html('<a href="./Z.html">z</a>'),
    ":" + _make_page_html('<a href="./Z.html">z</a>'),
    "J:<p>",
    "K:",
    "no colon",
    "",
]


def _make_readings() -> list[tuple]:
    rng = random.Random(1)

    def add_noise(baseline: int) -> int:
        return baseline + rng.randrange(60) + 900 * (rng.random() < 0.01)

    days = [date(2020, 12, 1) + timedelta(offset) for offset in range(800)]
    regular_rows = [
        (station, day, element, add_noise(baseline), None, _EARLY)
        for station in ("S1", "S2", "unlisted")
        for day in days
        for element, baseline in (("TMAX", 275), ("TMIN", 230), ("PRCP", -30))
        if rng.random() < 0.9
    ]
    day = date(2022, 1, 1)
    edge_case_rows = [
        ("S1", day, "TMAX", 500, "X", _LATE),
        ("S1", day, "TMAX", 400, None, _LATE),
        ("S1", day, "TMAX", None, None, _LATE + timedelta(1)),
        ("S1", None, "TMAX", 1, None, _EARLY),
        ("S1", day, None, 1, None, _EARLY),
        ("S1", day, "tmax", -7, None, _EARLY),
        (None, day, "TMAX", 1, None, _EARLY),
        (None, None, None, None, None, _EARLY),
        ("S3", day, "TMAX", _INT_MAX, None, _EARLY),
        ("S3", day, "TMIN", -_INT_MAX - 1, None, _EARLY),
        ("S4", day, "TMAX", -_INT_MAX - 1, "", _EARLY),
        ("S5", day, "TMAX", None, None, _EARLY),
        ("", date(2023, 1, 1), "TMAX", 0, None, _EARLY),
    ]
    return regular_rows + regular_rows[:50] + edge_case_rows + edge_case_rows


def _make_crawls() -> list[tuple]:
    rng = random.Random(2)
    page_names = [f"P{index}" for index in range(25)] + [
        "p1",
        "P1 ",
        "",
        "\U0001d533",
        "\uffee",
    ]
    records = [
        (
            rng.choice(page_names),
            rng.choices(page_names, k=rng.randrange(1, 9)),
            rng.choice([_EARLY, _LATE]),
        )
        for _ in range(45)
    ]
    records += [
        ("P1", ["Loop1", "Leaf", None], _EARLY),
        ("Loop1", ["Loop2"], _EARLY),
        ("Loop2", ["Loop1", "Loop2"], _EARLY),
        ("Island1", ["Island2"], _LATE),
        ("Selfish", ["Selfish"], _EARLY),
        ("Emptied", ["P2"], _EARLY),
        ("Emptied", [None], _LATE),
    ]
    crawl_rows = [
        (_BIG_ID - index, src, dst, pos, crawled_at)
        for index, (src, targets, crawled_at) in enumerate(records)
        for pos, dst in enumerate(targets)
    ]
    overlapping_crawl_rows = [
        (1, "Slow", "P3", 0, _EARLY),
        (2, "Slow", "P4", 0, _EARLY),
        (1, "Slow", "P5", 1, _LATE),
    ]
    return crawl_rows + crawl_rows[:9] + overlapping_crawl_rows


def _make_line_rows(lines: list[str]) -> list[tuple]:
    file_names = ["b.txt", "a b+c.txt", "é.txt"]
    return [
        (_BIG_ID - index, file_names[index % 3], line)
        for index, line in enumerate(lines)
    ]


ROWS_BY_TABLE = {
    "documents": list(
        enumerate(["a b\r\nb\r\rc \n", "\n", "", None, " \n a", "a b", "a b"])
    ),
    "pages": list(
        enumerate(
            [
                '<NAV>\n<a\nhref="/a"><nav><a href=\'\'></nav><a href="/a"/></nav><a href="/b">',
                '<nav/><a href="/out"><navy><a href="/out"><nav><a HREF="/no"><a href=" x>y ">',
                None,
                "",
            ]
        )
    ),
    "station_readings": _make_readings(),
    "text_lines": [*_make_line_rows(_TEXT_LINES), (1, "blank.txt", " ")],
    "weather_lines": [
        (line_id, file_name, _EARLY, line)
        for line_id, file_name, line in _make_line_rows(_FEED_LINES)
    ],
    "weather_stations": [
        ("S1", "ONE", "XA", -0.1, -180.0, 10.0),
        ("S2", None, "XA", 60.0, 10.0, 900.0),
        ("S3", "POLE", None, 90.0, 0.0, None),
        ("S4", "NOWHERE", "XB", float("nan"), 0.0, 1.0),
        ("", "NAMELESS", "", 5.0, 5.0, float("inf")),
        ("silent", "SILENT", "XB", None, None, None),
    ],
    "wiki_dump": [
        (line_id, file_name, _EARLY, line)
        for line_id, file_name, line in _make_line_rows(_DUMP_LINES)
    ],
    "wiki_links": _make_crawls(),
    "wiki_topics": [
        ("front", "P1"),
        ("front", "P1"),
        ("front", "Island1"),
        ("front", "Gone"),
        ("Front", "Selfish"),
        ("loops", "Loop1"),
        ("loops", None),
        ("lost", "Gone"),
        (None, "P2"),
    ],
}


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir``; tables without rows are written empty."""
    for table_name, schema_ddl in SCHEMAS.items():
        write_rows(
            data_dir / f"{table_name}.parquet",
            schema_ddl,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def write_rows(path: Path, schema_ddl: str, rows: list[tuple]) -> None:
    fields = map(str.split, schema_ddl.split(","))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
