"""starmart: a Spark-native retail sales warehouse.

Raw pet-shop sales exports are cleaned into a staging table, modelled as a
star schema (a sales fact with customer, seller, product, store, supplier and
date dimensions) and summarised into reporting marts. Every step is a
DataFrame-to-DataFrame function built from Spark's own expressions, so
Catalyst plans, prunes and parallelises the work.
"""

__version__ = "0.1.0"
