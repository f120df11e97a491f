"""ETL from source files to the merged table: ingest, clean, merge, export, and the batch job that orchestrates them."""
