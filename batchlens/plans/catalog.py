"""Registry of built-in queries, keyed by name."""

import inspect

from batchlens.plans import archive, climate, feed, graph, ranking, wiki, words

QUERIES = {
    name: member
    for module in (words, feed, archive, climate, wiki, graph, ranking)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
