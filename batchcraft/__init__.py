"""batchcraft: classic large-scale batch and streaming jobs written as Spark DataFrame plans.

The library covers the data work of a question-and-answer web site: web server log
analytics, weather station processing, account snapshots and change feeds, forum
export analysis, a web crawl database with its link graph, and a sort benchmark.

Layout:
    sources/    table schemas and readers for the raw inputs
    functions/  Column-level helpers (text normalization, log and fixed-width parsing, URLs)
    operators/  reusable DataFrame operators (top-k, sessions, sketches, graphs, upserts)
    plans/      the jobs, each a function of (spark, tables_dir) returning a DataFrame
    streaming/  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
