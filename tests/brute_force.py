"""Naive pure-Python reference implementations of the library's Spark computations."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote_plus

from tests.support import sql_rows

_WHITESPACE = " \t\r\n\f\v"


class Token(NamedTuple):
    """An HTML token: text, a complete start, self-closing or end tag, or other markup."""

    kind: str
    value: str = ""
    attributes: dict | None = None


def scan(html: str) -> Iterator[Token]:
    pos = 0
    while pos < len(html):
        next_char = html[pos + 1 : pos + 2]
        if html.startswith("<!--", pos):
            pos = _index_after(html, "-->", pos + 4)
            token = Token("other")
        elif html.startswith("<![CDATA[", pos):
            pos = _index_after(html, "]]>", pos + 9)
            token = Token("other")
        elif html[pos] == "<" and (next_char in "/!?" or next_char.isalpha()):
            pos, token = _scan_tag(html, pos)
        else:
            pos, token = pos + 1, Token("text", html[pos])
        yield token


def _index_after(html: str, delimiter: str, start: int) -> int:
    index = html.find(delimiter, start)
    return len(html) if index < 0 else index + len(delimiter)


def _skip_chars(html: str, pos: int, characters: str, among: bool) -> int:
    while pos < len(html) and (html[pos] in characters) == among:
        pos += 1
    return pos


def _scan_tag(html: str, start: int) -> tuple[int, Token]:
    pos = _skip_chars(html, start + 2, _WHITESPACE + "/>=", among=False)
    name = html[start + 1 : pos].lower()
    attributes = {}
    if html[pos : pos + 1] == "=":
        name += "="
    while pos < len(html) and html[pos] != ">":
        key_start = _skip_chars(html, pos, _WHITESPACE + "/", among=True)
        key_end = _skip_chars(html, key_start, _WHITESPACE + "/>=", among=False)
        pos = _skip_chars(html, key_end, _WHITESPACE, among=True)
        if html[pos : pos + 1] == "=":
            value_start = _skip_chars(html, pos + 1, _WHITESPACE, among=True)
            if html[value_start : value_start + 1] in ("'", '"'):
                pos = _index_after(html, html[value_start], value_start + 1)
                attributes.setdefault(
                    html[key_start:key_end], html[value_start + 1 : pos - 1]
                )
            else:
                pos = _skip_chars(html, value_start, _WHITESPACE + ">", among=False)
    if pos >= len(html):
        return pos, Token("other")
    if name.startswith("/"):
        return pos + 1, Token("end", name[1:])
    return pos + 1, Token(
        "empty" if html[pos - 1] == "/" else "start", name, attributes
    )


def tokenize_html(
    html: str, tag="div", element_id="bodycontent"
) -> list[tuple[Token, bool]]:
    """Return each token paired with whether it is inside a matching container element."""
    tokens, depth = [], 0
    for token in scan(html):
        if token[:2] == ("start", tag):
            id_matches = element_id in (None, token.attributes.get("id", "").lower())
            depth += bool(depth or id_matches)
        elif token[:2] == ("end", tag) and depth:
            depth -= 1
        tokens.append((token, depth > 0))
    return tokens


def _get_href(token: Token) -> str | None:
    return (
        token.attributes.get("href")
        if token.attributes and token.value == "a"
        else None
    )


def extract_hrefs(html: str, **container) -> list[str]:
    hrefs = (
        _get_href(token) for token, inside in tokenize_html(html, **container) if inside
    )
    return [href for href in hrefs if href is not None]


def _extract_words(tokens: Iterable[Token]) -> list[str]:
    text = "".join(token.value if token.kind == "text" else " " for token in tokens)
    return [word for word in text.split(" ") if word]


def extract_body_words(html: str) -> list[str]:
    return _extract_words(token for token, inside in tokenize_html(html) if inside)


def anchors(html: str) -> Iterator[tuple[str, str]]:
    """Yield the href and anchor text of each body link that is followed by a closing tag."""
    open_anchors = []
    for token, inside in tokenize_html(html):
        if token[:2] == ("end", "a"):
            yield from (
                (href, " ".join(_extract_words(tokens)))
                for href, tokens in open_anchors
            )
            open_anchors = []
        for _, tokens in open_anchors:
            tokens.append(token)
        if inside and token.kind == "start" and _get_href(token) is not None:
            open_anchors.append((_get_href(token), []))


def decode(href: str) -> str:
    escapes_are_valid = href.count("%") == len(re.findall("%[0-9a-fA-F]{2}", href))
    return unquote_plus(href) if escapes_are_valid else href


def target(href: str) -> str | None:
    path = decode(href)
    stem = path.removesuffix(".html")
    slash = stem.rfind("/", 0, -1)
    name = stem[slash + 1 :]
    return (
        name
        if path.startswith(".") and stem != path and slash > 0 and "~" not in name
        else None
    )


def outlinks(page: str, html: str) -> list[str]:
    return [
        name
        for name in dict.fromkeys(map(target, extract_hrefs(html)))
        if name not in (None, page)
    ]


def load_dump_articles(data_dir: str) -> list[tuple[int, str, str]]:
    """Return ``(line_id, page, html)`` for each article, ordered by ``line_id``."""
    lines = sql_rows(data_dir, "SELECT line_id, line FROM wiki_dump ORDER BY line_id")
    records = [(line_id, *line.split(":", 1)) for line_id, line in lines if ":" in line]
    return [
        (line_id, page, html)
        for line_id, page, html in records
        if page and "~" not in page
    ]


def build_dump_edges(articles: Iterable[tuple[int, str, str]]) -> list[tuple]:
    return [
        (page, dst)
        for _, page, html in articles
        for dst in [None, *outlinks(page, html)]
    ]


def load_crawl_edges(
    data_dir: str, per_record: bool = False, condition: str = "true"
) -> list[tuple]:
    record_key = "record_id" if per_record else "0"
    sql = f"SELECT DISTINCT src, nullif(dst, src), {record_key} FROM wiki_links WHERE {condition}"
    return [row[:2] for row in sql_rows(data_dir, sql)]


def build_adjacency_list(edges: Iterable[tuple]) -> dict[str, list[str]]:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src] += [] if dst is None else [dst]
        if dst is not None:
            adjacency[dst] += []
    return dict(adjacency)


def reverse_edges(edges: Iterable[tuple]) -> list[tuple]:
    return [(src, None) if dst is None else (dst, src) for src, dst in edges]


def pagerank(
    edges, iterations=10, teleport=0.85, conserve=False, entries=None
) -> dict[str, float]:
    adjacency = build_adjacency_list(edges)
    entries = set(entries or adjacency)
    ranks = initial_ranks = {
        page: (page in entries) / len(entries) for page in adjacency
    }
    for _ in range(iterations):
        contributions = Counter()
        for page, rank in ranks.items():
            for dst in adjacency[page]:
                contributions[dst] += rank / len(adjacency[page])
        dangling_mass = sum(
            rank for page, rank in ranks.items() if conserve and not adjacency[page]
        )
        ranks = {
            page: teleport * initial_ranks[page]
            + (1 - teleport)
            * (contributions[page] + dangling_mass * initial_ranks[page])
            for page in (adjacency if conserve else contributions)
        }
    return ranks


def compute_hits_scores(edges, iterations=10) -> list[tuple]:
    forward = build_adjacency_list(edges)
    backward = build_adjacency_list(reverse_edges(edges))
    hub = authority = dict.fromkeys(forward, 1)
    for _ in range(iterations):
        authority = {page: sum(hub[src] for src in backward[page]) for page in forward}
        hub = {page: sum(authority[dst] for dst in forward[page]) for page in forward}
    hub_total = sum(hub.values()) or 1
    authority_total = sum(authority.values()) or 1
    return [
        (page, hub[page] / hub_total, authority[page] / authority_total)
        for page in forward
    ]


def bfs_depths(
    adjacency: dict[str, list[str]], sources: Iterable[str]
) -> dict[str, int]:
    depths = {page: 0 for page in sources if page in adjacency}
    queue = list(depths)
    for page in queue:
        for dst in adjacency[page]:
            if dst not in depths:
                depths[dst] = depths[page] + 1
                queue.append(dst)
    return depths


def strong_components(edges) -> list[tuple]:
    forward, backward, result = (
        build_adjacency_list(edges),
        build_adjacency_list(reverse_edges(edges)),
        {},
    )
    for page in forward:
        if page not in result:
            reachable = bfs_depths(forward, [page]).keys()
            members = reachable & bfs_depths(backward, [page]).keys()
            is_trap = len(members) > 1 and len(reachable) == len(members)
            result |= dict.fromkeys(members, (min(members), len(members), is_trap))
    return [(page, *component) for page, component in result.items()]


def connected_components(edges) -> list[tuple]:
    return [row[:3] for row in strong_components([*edges, *reverse_edges(edges)])]


def modularity(edges, community: dict[str, str]) -> float:
    pairs = {frozenset(edge) for edge in edges if edge[1] is not None}
    n_internal = sum(len({community[page] for page in pair}) == 1 for pair in pairs)
    volumes = Counter(community[page] for pair in pairs for page in pair)
    return n_internal / len(pairs) - sum(
        (volume / 2 / len(pairs)) ** 2 for volume in volumes.values()
    )


def is_sampled(text: str, fraction: float) -> bool:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) < int(fraction * 2**32)
