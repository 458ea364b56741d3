"""Writers: JSON Lines landing, staging, table creation, append, reload and file-system helpers."""
