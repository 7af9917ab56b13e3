"""Data sources: folders of feed files, Parquet datasets and replays of archived data."""
