"""End-to-end jobs: extraction replay, warehouse loads, backfill and dimension upsert."""
