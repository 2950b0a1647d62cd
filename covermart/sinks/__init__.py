"""Writing reports: CSV report files and the demo report pack."""
