"""farolkit: retail-bank client portfolio analytics on Spark.

Branch extracts (one line per client and product) are mapped to logical fields, typed,
rolled up to one row per branch, month and client, classified green / red / grey with
explicit reasons, scored for credit priority and reported on.  Every step is a DataFrame
transformation built from Spark built-ins, so the same code runs on one branch or a
whole bank.
"""

__all__ = ["constants", "functions", "sources", "operators", "plans", "streaming", "jobs"]
