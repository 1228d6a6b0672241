"""PageRank and HITS queries over the crawled link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.graph import hits, topics
from batchlens.graph import pagerank as ranking
from batchlens.graph.convergence import converged_pagerank
from batchlens.graph.crawls import page_edges, record_edges
from batchlens.graph.layout import Graph
from batchlens.jobs.ranking import refresh_ranks, resumable_pagerank
from batchlens.operators.ordering import top_k_per_group
from batchlens.plans.graph import GRAPH_VIEWS
from batchlens.session import new_scratch_path
from batchlens.sources.tables import read_table

_USUAL_TELEPORT = 0.15


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_edges(read_table(spark, data_dir, "wiki_links"))


_N = "(SELECT count(*) FROM vertices)"
_START = f"""
{GRAPH_VIEWS},
shares AS MATERIALIZED (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM links),
ranks0 AS (SELECT page, 1 / {_N} AS rank FROM vertices)
"""


def _iterations_sql(teleport: float, conserve: bool, iterations: int = 10) -> str:
    """Build the CTEs ``ranks0``, ``ranks1``, ... holding the ranks after each iteration."""
    ctes = [_START]
    for i in range(iterations):
        incoming_sql = f"""
            SELECT dst AS page, sum(rank * share) AS incoming
            FROM shares JOIN ranks{i} ON src = page GROUP BY dst"""
        from_clause = f"({incoming_sql})"
        dangling_sum = "0"
        if conserve:
            from_clause = f"vertices LEFT JOIN {from_clause} USING (page)"
            dangling_pages = f"ranks{i} ANTI JOIN shares ON src = page"
            dangling_sum = f"(SELECT coalesce(sum(rank), 0) FROM {dangling_pages})"
        ctes.append(f"""
            ranks{i + 1} AS MATERIALIZED (
                SELECT page, {teleport}::DOUBLE / {_N}
                    + (1 - {teleport}::DOUBLE) * (coalesce(incoming, 0) + {dangling_sum} / {_N}) AS rank
                FROM {from_clause}
            )""")
    return ",".join(ctes)


def starting_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uniform initial rank of each page."""
    with Graph(_load_edges(spark, data_dir)) as graph:
        return graph.checkpoint(ranking.uniform_ranks(graph))


STARTING_RANKS_SQL = f"WITH {_START} SELECT * FROM ranks0"


def ranked_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link with the out-degree and initial rank of its source page."""
    return _join_initial_ranks(spark, data_dir)[0].select(
        "page", F.explode("outlinks").alias("dst"), "out_degree", "rank"
    )


RANKED_LINKS_SQL = f"""
WITH {_START}
SELECT page, dst, count(*) OVER (PARTITION BY page) AS out_degree, rank
FROM links JOIN ranks0 ON src = page
"""


def first_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's rank contribution in the first iteration."""
    return ranking.rank_contributions(_join_initial_ranks(spark, data_dir)[0])


FIRST_CONTRIBUTIONS_SQL = (
    f"SELECT page, dst, rank / out_degree AS share FROM ({RANKED_LINKS_SQL})"
)


def first_incoming_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each page's incoming rank contributions in the first iteration."""
    return ranking.incoming_rank(first_contributions(spark, data_dir))


FIRST_INCOMING_RANK_SQL = f"""
SELECT dst AS page, sum(share) AS incoming FROM ({FIRST_CONTRIBUTIONS_SQL}) GROUP BY dst
"""


def first_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks after the first iteration."""
    joined_df, n_vertices = _join_initial_ranks(spark, data_dir)
    incoming_df = ranking.incoming_rank(ranking.rank_contributions(joined_df))
    return ranking.update_ranks(incoming_df, n_vertices)


FIRST_RANKS_SQL = (
    f"WITH {_iterations_sql(0.85, conserve=False, iterations=1)} SELECT * FROM ranks1"
)


def _join_initial_ranks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    with Graph(_load_edges(spark, data_dir)) as graph:
        joined_df = ranking.join_ranks(graph, ranking.uniform_ranks(graph))
        return graph.checkpoint(joined_df), graph.n_vertices


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank with the defaults: ten iterations, teleport 0.85, no rank conservation."""
    return ranking.pagerank(_load_edges(spark, data_dir))


PAGERANK_SQL = f"WITH {_iterations_sql(0.85, conserve=False)} SELECT * FROM ranks10"


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranked page count, total rank and dangling mass per iteration of default PageRank."""
    return ranking.rank_trace(_load_edges(spark, data_dir))


DANGLING_MASS_SQL = f"WITH {_iterations_sql(0.85, conserve=False)}" + "UNION ALL".join(
    f"""
    SELECT {i} AS round_no, count(*) AS n_ranked, coalesce(sum(rank), 0) AS total_rank,
           coalesce(sum(rank) FILTER (page NOT IN (SELECT src FROM links)), 0) AS dangling_mass
    FROM ranks{i}
    """ for i in range(11)
)


def pagerank_conserving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run standard PageRank: ten iterations, teleport 0.15, dangling mass redistributed."""
    return ranking.pagerank(
        _load_edges(spark, data_dir), teleport=_USUAL_TELEPORT, conserve=True
    )


PAGERANK_CONSERVING_SQL = (
    f"WITH {_iterations_sql(0.15, conserve=True)} SELECT * FROM ranks10"
)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run standard PageRank until every rank converges to within 0.05%."""
    return converged_pagerank(
        _load_edges(spark, data_dir), _USUAL_TELEPORT, tolerance=5e-4
    )


def pagerank_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, stop_after: int = 5
) -> DataFrame:
    """Run mass-conserving PageRank for ``stop_after`` iterations, then resume from saved state."""
    state_path = output or new_scratch_path(spark, "saved_ranks")
    resumable_pagerank(_load_edges(spark, data_dir), state_path, iterations=stop_after)
    return resumable_pagerank(_load_edges(spark, data_dir), state_path)


PAGERANK_RESUME_SQL = (
    f"WITH {_iterations_sql(0.85, conserve=True)} SELECT * FROM ranks10"
)


def pagerank_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-12-01",
) -> DataFrame:
    """Write the converged ranks as of ``cutoff``, then refresh them using all crawls."""
    crawls_df = read_table(spark, data_dir, "wiki_links")
    table_path = output or new_scratch_path(spark, "ranks")
    refresh_ranks(
        record_edges(crawls_df.filter(F.col("crawled_at") < cutoff)), table_path
    )
    return refresh_ranks(record_edges(crawls_df), table_path)


def teleport_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pages for teleport probabilities of 15%, 50% and 85%."""
    ranks_df = ranking.teleport_sweep(_load_edges(spark, data_dir), [0.15, 0.5, 0.85])
    teleport_pct = F.round(F.col("teleport") * 100).cast("int").alias("teleport_pct")
    sweep_df = ranks_df.select(teleport_pct, "page", "rank")
    return top_k_per_group(sweep_df, "teleport_pct", "rank", "page", 100)


TELEPORT_SWEEP_SQL = "UNION ALL".join(f"""
    (WITH {_iterations_sql(teleport_pct / 100, conserve=True)}
     SELECT {teleport_pct} AS teleport_pct, * FROM ranks10 ORDER BY rank DESC, page LIMIT 100)
    """ for teleport_pct in (15, 50, 85))


def top_page_rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest rank contributors for each of the top 100 pages."""
    return ranking.rank_sources(_load_edges(spark, data_dir))


TOP_PAGE_RANK_SOURCES_SQL = f"""
WITH {_iterations_sql(0.85, conserve=True)},
best AS (SELECT * FROM ranks10 ORDER BY rank DESC, page LIMIT 100)
SELECT best.page, best.rank, src, sum(source.rank * share) AS contribution
FROM best JOIN shares ON dst = best.page JOIN ranks10 source ON source.page = src
GROUP BY best.page, best.rank, src
QUALIFY row_number() OVER (PARTITION BY best.page ORDER BY contribution DESC, src) <= 5
"""


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top 100 pages by topic-sensitive PageRank from its seed pages."""
    seeds_df = read_table(spark, data_dir, "wiki_topics")
    ranks_df = topics.topic_pagerank(_load_edges(spark, data_dir), seeds_df)
    return top_k_per_group(ranks_df, "topic", "rank", "page", 100)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each page."""
    return hits.hubs_and_authorities(
        page_edges(read_table(spark, data_dir, "wiki_links"))
    )
