"""Build, maintain and analyse a star-schema data lake of song plays with PySpark."""

__version__ = "0.1.0"
