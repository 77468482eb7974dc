"""dailypanel: Spark analytics for daily per-entity panels.

Land messy case and vaccination feeds, stage them into one typed row per
entity and day, and derive rolling trends, running totals, rankings, surge
onsets, per-capita rates, worldwide series and coverage-tier comparisons.
Everything is expressed with Spark's DataFrame API and built-in functions.
"""

__version__ = "0.1.0"
