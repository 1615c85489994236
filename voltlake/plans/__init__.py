"""Domain jobs: warehouse, marts, quality, models, recommendations, retrieval, generation."""
