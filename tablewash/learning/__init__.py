"""Models fitted on cleaned tables with Spark MLlib."""
