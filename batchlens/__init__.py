"""PySpark jobs for plain text, daily weather readings and wiki link graphs."""
