"""The jobs, by subject.

In each package the jobs take DataFrames and parameters. Its ``queries`` module runs them over a data folder with the
programme's standing parameters, and its ``.sql`` files state the same results in plain DuckDB SQL for the tests.
"""
