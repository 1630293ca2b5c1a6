"""Jobs with side effects: they take DataFrames and a destination, and write files or tables."""
