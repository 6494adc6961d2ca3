"""Models of the revenue cycle as functions of DataFrames."""
