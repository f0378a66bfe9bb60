"""Reference SQL for the queries whose result plain SQL can state.

Each ``<job>.sql`` file here holds the final SELECT of one job, written in the
direct join-then-aggregate form for DuckDB over the source tables
(customers, products, order_lines) registered as views under their names.
``_layers.sql`` defines the raw and enriched layers they share. The tests run
them and compare with the Spark jobs, which use different, pre-aggregating
plans.
"""

from __future__ import annotations

from importlib import resources

SHARED_LAYERS = "_layers.sql"


def oracle_queries() -> dict[str, str]:
    """Map of job name to its complete reference SQL text."""
    folder = resources.files(__name__)
    layers = folder.joinpath(SHARED_LAYERS).read_text(encoding="utf-8")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql") and entry.name != SHARED_LAYERS:
            out[entry.name[: -len(".sql")]] = layers + "\n" + entry.read_text(encoding="utf-8")
    return out
