"""adlens: Spark jobs for labour-market analytics on job advertisements.

The package turns tables of fetched listing pages into typed, dated snapshots,
keeps those snapshot tables current with keyed inserts, change detection,
revisit lists and archiving, derives features and skill terms from ad text,
and reports sector summaries, keyword lists per occupation and a regression of
applicant counts.  Every operator takes and returns Spark DataFrames.

Layout:
    sources/    typed table scans, CSV import/export, versioned table store
    functions/  column expressions (parsing, slugs, flags, text rules)
    operators/  DataFrame-in/DataFrame-out operators (joins, windows, aggregates,
                page extraction, table maintenance, text statistics, regression)
    plans/      named jobs over a folder of stored tables
    streaming/  Structured Streaming ingest of delivered rows and pages
"""

__version__ = "0.1.0"
