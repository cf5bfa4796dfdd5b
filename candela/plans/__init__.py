"""Jobs over a folder of tables: reports, exports, ingest, upserts and the model run."""
