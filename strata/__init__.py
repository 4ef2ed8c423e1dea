"""strata: a layered CRM/ERP sales warehouse built from Spark DataFrame operators.

Raw operational extracts (bronze) are cleansed (silver) and published as a
star schema (gold: two dimensions and one fact), with data-quality checks and
analytics over the star.  Every job is a declarative Spark plan: Catalyst
prunes columns and pushes filters into the Parquet scans, and the few wide
steps (deduplication, validity intervals, surrogate keys, lookups) are written
so that they stay partitioned and skew-tolerant on a large cluster.

Layout:
    functions/  column-level cleansing rules (pure ``Column -> Column``)
    operators/  reusable ``DataFrame -> DataFrame`` operators
    sources/    raw tables, CSV feed binding, versioned table storage
    plans/      the warehouse jobs: bronze, silver, gold, quality, analytics
    streaming/  Structured Streaming variants of the feed loaders
"""

__version__ = "0.1.0"
