"""Inputs: extract tables, header matching, uploaded CSV files, workbooks."""
