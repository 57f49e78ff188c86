"""freightline: freight and supply-chain analytics on Spark DataFrames.

The package turns raw tender events, freight charges, tariff snapshots,
shipment events and master-data extracts into scorecards, cost facts and
dimensions.  Every transformation is a function from DataFrames to a
DataFrame built from Spark's own operators, so Catalyst plans the scans,
shuffles and joins.

Sub-packages:

* ``sources``   -- reading tables with declared schemas and writing tables
                   (overwrite, partition overwrite, keyed merges).
* ``functions`` -- ``Column`` expressions: text cleaning, dates, ratios.
* ``operators`` -- reusable relational building blocks (ties, pivots,
                   distributed ranking, graph iteration).
* ``plans``     -- the business pipelines, one module per subject area.
* ``streaming`` -- Structured Streaming versions of the running totals.
"""

__version__ = "0.1.0"
