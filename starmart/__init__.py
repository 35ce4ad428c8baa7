"""starmart: a Spark-native telecom star-schema warehouse.

Loads subscriber, catalogue, usage, billing, payment and network feeds into a
star schema of eight dimensions and four facts, checks it against its data
contracts, and serves revenue, churn and network-quality marts, plus
enrichment, reconciliation, analytics and streaming jobs over the same feeds.
"""

__version__ = "0.1.0"
