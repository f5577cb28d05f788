"""Jobs and reports: each public function of (spark, data_dir) returns a DataFrame.

`data_dir` is a folder holding the input tables as `<name>.parquet`.
"""
