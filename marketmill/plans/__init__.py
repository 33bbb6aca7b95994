"""Multi-stage pipelines that publish a snapshot as their final step."""
