"""Plans of the sales warehouse: staging, the star schema, marts, analyses and checks.

Each function takes DataFrames and returns a lazy DataFrame; nothing runs
until a job writes or collects it.
"""
