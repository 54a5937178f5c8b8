"""Writers for files and existing catalog tables."""
