"""Reading and writing data: data-set tables, the landing area and its
ledger, raw loading, file and database ingest."""
