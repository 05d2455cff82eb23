"""terrastat — Spark analytics for a territorial school register.

Districts hold areas, areas hold sites, sites employ staff. The library loads dirty delimited
feeds into the register, and computes listings, searches, profiles, hierarchy rollups, rates,
grades and exports as Spark DataFrame plans.
"""

from .tables import Register, read_table

__all__ = ["Register", "read_table"]
