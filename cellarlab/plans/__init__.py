"""Jobs of the lab, modelling, registry and serving domains.

Each module holds DataFrame-to-DataFrame plans plus one job per report, named
after the report, that reads the tables of a data folder and returns the result.
"""
