"""Multi-step jobs: warehouse layout, batch ETL, data generation."""
