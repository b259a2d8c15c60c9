"""filingframe: Spark jobs over quarterly financial-statement filings.

The library turns the regulator's quarterly bulk dumps (filings, reported
numbers, statement lines and concept definitions) into current facts, rebuilt
statements, per-company quarterly revenue series and index-level totals.
Every operator is a function from DataFrames to DataFrames, so a whole run is
one lazy Spark plan that scales with the number of filers.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
