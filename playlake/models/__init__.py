"""Graph analytics and machine learning models for artists, songs and listeners."""
