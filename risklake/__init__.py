"""risklake: a Spark-native card-risk lakehouse.

Lands card transactions, cleans them through Bronze, Silver and Gold tables, applies
change data, scores fraud, builds customer and weekly risk marts, measures data quality,
masks personal data and answers questions from approved metrics with citations.

Every job is a composition of DataFrame / Structured Streaming transformations built
from Spark's own expressions, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
