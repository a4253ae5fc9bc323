"""Complete jobs: each function takes ``(spark, root)``, reads the tables it needs
from the table root and returns the result as a lazy DataFrame."""
