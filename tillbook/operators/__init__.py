"""DataFrame transformations.

Most are lazy and only extend the query plan. Those that reuse an intermediate result materialize
it eagerly in a working directory (see ``sources.workspace``).
"""
