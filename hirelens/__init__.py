"""hirelens: job-posting analytics on Spark.

Cleans and merges raw posting feeds, profiles the merged table, fits and
compares salary models, clusters postings and mines skill association rules.
Every step is a DataFrame transformation; nothing row-sized passes through the
Spark driver.
"""

__all__ = ["session", "presets"]
