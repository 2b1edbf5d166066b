"""Writers: CSV exports in the collectors' layouts and stored tables."""
