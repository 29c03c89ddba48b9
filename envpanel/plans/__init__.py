"""End-to-end jobs: each public function takes (spark, base) and returns a DataFrame.

``base`` is the folder holding the input Parquet tables.  The DataFrame-level
builders beside them take and return DataFrames so they can be composed.
"""
