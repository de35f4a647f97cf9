"""tiffin: food-delivery order analytics on Apache Spark.

The package turns raw order lines, restaurant listings and an older text
order log into a star schema, and computes platform and per-restaurant
figures, vegetarian-share trends across fasting seasons, basket rules,
customer segments and dish recommendations from that star.

Every operator is a function from DataFrames to a DataFrame built only from
Spark SQL and MLlib, so Catalyst plans it and the work runs on executors.

Layout:

* ``sources``   - declared table schemas, readers, CSV ingest and export,
                  a small versioned store for publishing tables together.
* ``functions`` - column expressions shared by the operators (rounding,
                  calendar names, time slots, text parsing, pricing).
* ``operators`` - the relational building blocks (cleaning, star build,
                  lines, aggregates, rankings, baskets, segments, catalogue,
                  order-log cleaning).
* ``plans``     - composed jobs and reports, and ``jobs`` with one
                  ``(spark, folder)`` entry point per named query.
* ``streaming`` - the running per-order totals over arriving order lines.
"""

__version__ = "0.1.0"
