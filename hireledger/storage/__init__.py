"""Storage layer: Parquet tables, the JSON Lines reject log and Avro snapshots."""
