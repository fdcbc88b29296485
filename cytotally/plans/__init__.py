"""Study ingestion and analysis pipelines, composed from the operators."""
