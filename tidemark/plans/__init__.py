"""Jobs: each is a function of DataFrames (or of a folder of raw tables) to a DataFrame."""
