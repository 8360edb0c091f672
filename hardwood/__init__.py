"""hardwood: a basketball-history warehouse built on Spark DataFrames.

Raw sources (people, drafts, awards, all-star box scores, Hall of Fame,
coaching stints, team seasons and playoff series) are cleaned by the staging
plans, combined into four fact tables by the mart plans and guarded by the
data-quality checks.  Everything is expressed with built-in Spark expressions
so Catalyst can push filters down, prune columns and plan the shuffles.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
