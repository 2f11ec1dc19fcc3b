"""clinicscope: Spark jobs for clinic sales analytics.

Reads a clinic-sales star schema and accounting-ledger journal lines, builds
analysis-ready extracts, and answers customer questions (follow-up consults,
dental visits after a consult, lapsed clients, active customers) plus revenue,
ledger and data-quality reports, all as DataFrame plans that run on a cluster.
"""

__version__ = "0.1.0"
