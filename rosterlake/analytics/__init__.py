"""Reports for fantasy managers. ``fact`` parameters take the output of ``star.fact.fact_rows``."""
