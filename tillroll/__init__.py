"""PySpark pipelines for curating and reporting on raw retail sales feeds."""

__version__ = "0.1.0"
