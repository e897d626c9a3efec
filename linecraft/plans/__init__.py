"""The queries: each is a function (spark, tables folder) -> DataFrame."""
