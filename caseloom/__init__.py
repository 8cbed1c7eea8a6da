"""caseloom: reporting tables for visitation case management, built on Spark.

The package turns raw extracts of a case system (versioned referrals with
embedded JSON, workflow stages, versioned visit reports, incidents and nested
assessment documents) into a tenant base layer, flat reporting marts and a
delimited assessment delivery.  Every job is a declarative DataFrame plan:
Catalyst prunes columns and pushes filters into the parquet scans, and all
per-key work runs as shuffled aggregations, joins and windows on executors.

Layout:
    caseloom.config      constants and code maps
    caseloom.session     session settings and shared scratch locations
    caseloom.sources     declared schemas, readers and sinks
    caseloom.functions   column expressions (text, dates, JSON, codes)
    caseloom.operators   reusable DataFrame -> DataFrame operators
    caseloom.plans       base layer, marts, assessment extract, audits
    caseloom.streaming   incremental current-state table
    caseloom.jobs        one (spark, source_dir) entry point per table
"""

__version__ = "0.1.0"
