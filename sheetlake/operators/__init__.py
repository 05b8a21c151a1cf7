"""DataFrame-to-DataFrame operators over prepared table rows.

Prepared rows have the shape (table_name, source_no, member_no, sheet_no,
row_no, values array<string>), values in structure order. Operators that need
column names join the specs (one row per table, broadcast).
"""
