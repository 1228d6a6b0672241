"""Link-graph analysis.

A graph is represented as ``edges``: a DataFrame with one ``(src, dst)`` row per link. Duplicate
edges count separately, there are no self-loops, and a row with a null ``dst`` only declares ``src``
as a vertex. :mod:`batchlens.graph.crawls` and :mod:`batchlens.operators.links` build these edge
lists from crawl records and HTML, respectively.
"""
