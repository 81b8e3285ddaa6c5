"""tillroll: a Spark-native retail sales warehouse.

Raw CSV deliveries are staged as text, cleaned and typed, merged into a star
schema (calendar, supplier, product and store dimensions plus a sales fact),
checked by ten data-quality rules whose results are logged, and reported on
with lazy DataFrame reports.  Every job is a DataFrame plan; Catalyst and AQE
choose the physical strategy.
"""

__version__ = "0.1.0"
