"""Where a load's rows come from: SQL over catalog tables, stored SQL files, delivered files."""
