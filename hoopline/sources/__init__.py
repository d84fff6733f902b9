"""File I/O for tables, landed feed responses, the warehouse, CSV snapshots and reports."""
