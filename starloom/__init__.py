"""starloom: a retail sales warehouse on Spark.

The package loads drop folders of messy CSV files into typed raw tables, builds a
silver star schema (a sales fact with date, product, customer and territory
dimensions), checks it, keeps history, and answers OLAP questions over it.
Everything is expressed with the DataFrame API so Catalyst plans the work.

Subpackages:
    functions  column-level rules (defaults, codes, dates, keys, measures)
    sources    raw table readers and the CSV drop-folder pipeline
    plans      silver models and the OLAP / analytics plans over the star
    operators  warehouse sinks, data-quality checks, history and incremental loads
    streaming  Structured Streaming versions of the fact builds
    jobs       runnable entry points that take (spark, source_dir)
"""

__version__ = "0.1.0"
