"""sheetlake: bulk ingestion of messy spreadsheet publications on Spark.

Files are rows. Listing pages lead to links, links to fetched files, files to
archive members and workbook sheets, sheets to headerless string grids, and
grids to positional, cleaned and cut tables that are loaded into targets with
row-count reconciliation. Every step takes and returns DataFrames, so the
fetching, unpacking and decoding run on executors and the rest is planned by
Catalyst.
"""

__version__ = "0.1.0"
