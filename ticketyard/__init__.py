"""ticketyard: a customer-support ticket warehouse built on Spark DataFrames.

Raw CSV exports are parsed into a staging table, checked, loaded
incrementally into a star schema (five dimensions and a ticket fact),
audited, and summarised into period reports, pivots and statistics.
Every operator is a function from DataFrames to DataFrames; the jobs in
``ticketyard.plans`` read and write the tables.
"""

__version__ = "0.1.0"
