"""PySpark jobs that ingest, enrich, audit and analyse large music catalogs."""
