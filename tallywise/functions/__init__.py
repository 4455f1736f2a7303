"""Row-level Spark expressions. They are stateless, so they also work on streaming DataFrames."""
