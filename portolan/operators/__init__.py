"""Operators over DataFrames: relational helpers, enrichment, quality gates, audits and sketches."""
