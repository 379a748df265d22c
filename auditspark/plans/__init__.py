"""Reports, each a composition of operators over DataFrames."""
