"""Relational building blocks over DataFrames: cleaning, star build, aggregates,
rankings, baskets and rules, segments, catalogue and order-log cleaning."""
