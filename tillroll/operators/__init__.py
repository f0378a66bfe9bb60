"""DataFrame-in, DataFrame-out operators. None of them triggers a Spark action except the warn_* helpers."""
