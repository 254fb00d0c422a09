"""Named jobs: each function takes a session and a data folder and returns a DataFrame."""
